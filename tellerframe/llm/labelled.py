"""Bounded training samples of labelled documents, and the folds that keep some labels unseen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int):
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Texts and labels (0 or 1) of about ``limit`` labelled documents at most, spread by a hash of the id.

    The labels kept are so few that they are broadcast to the scan of the
    documents, which is not shuffled. Ids or labels that are NULL and ids with
    both labels are left out.
    """
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
             .filter("doc_id is not null and label in (0, 1)")
             .groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("other"))
             .filter("label = other").drop("other"))
    share = min(1.0, limit / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
