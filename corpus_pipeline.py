"""From raw documents to packed training sequences.

Each stage reads what the stage before it kept, and its result is written before
the next one starts, so a stage can be run again on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerframe.llm.jaccard import jaccard_components
from tellerframe.llm.lines import dedup_lines
from tellerframe.llm.packing import TOKENIZER_FILE, packed_documents
from tellerframe.llm.quality import quality
from tellerframe.llm.storage import stored
from tellerframe.llm.toxicity import toxicity
from tellerframe.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ids are not in ``rejected``.

    Rows that share an id, or have none, are judged together: one that is rejected takes the others with it. The
    ids are stored first. So few of them can be broadcast, and then no text is shuffled.
    """
    ids = stored(rejected.select("doc_id").distinct(), "rejected-ids")
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, with all their columns.

    A NULL text counts as empty. Rows that share an id, or have none, stay or go together. No documents give none.
    """
    return _without(docs, quality(docs, read_table(spark, sf_dir, "labels")).filter("predicted = 0"))


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject, with all their columns.

    A NULL text counts as empty. Rows that share an id, or have none, stay or go together. No documents give none.
    """
    return _without(docs, toxicity(docs, read_table(spark, sf_dir, "labels")).filter("predicted = 1"))


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier document has; those with nothing left are dropped.

    Rows without an id or a text stay as they are. Of rows equal in id and text, all keep the same lines.
    """
    removed = "removed"
    while removed in docs.columns:
        removed += "_"
    left = dedup_lines(docs, removed).filter((F.size(removed) == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates.

    Rows without an id or without words have no duplicates. Rows that share an id stay or go together.
    """
    return _without(docs, jaccard_components(docs).filter("component_id <> doc_id"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where the tokens of each document go in sequences of 1024, the pieces of long ones row by row.

    A NULL text counts as empty, which is one token; repeated ids are documents of their own.
    """
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality", good_documents),
    ("toxicity", clean_documents),
    ("repeated lines", distinct_lines),
    ("near duplicates", distinct_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a folder through all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
