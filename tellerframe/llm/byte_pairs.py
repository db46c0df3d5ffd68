"""Byte-level BPE: encode texts with a table of ranked merges, and decode ids.

A word starts as its single bytes. The neighbouring pair whose joined bytes have
the lowest rank is merged, again and again, until no pair is in the table; the
ranks of what is left are the word's ids. Words repeat, so each Python worker
folds the merges once for each distinct word that it meets.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tellerframe.llm.pretokens import WordTable
from tellerframe.llm.words import slices
from tellerframe.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
Ranks = dict[bytes, int]

_known: dict[str, WordTable] = {}  # by rank table


def read_ranks(path: str) -> Ranks:
    """A rank file: a line has the base64 of a token's bytes and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def fold_merges(word: bytes, ranks: Ranks) -> list[int]:
    """The ids of one word."""
    if word in ranks:
        return [ranks[word]]
    none = len(ranks) + 1
    parts = [word[i:i + 1] for i in range(len(word))]
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (lowest := min(pairs)) < none:
        i = pairs.index(lowest)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
    return [ranks[p] for p in parts]


class SharedRanks:
    """A rank table sent to all executors once; ``id`` tells tables apart in a Python worker."""

    def __init__(self, spark: SparkSession, ranks: Ranks):
        self.sent = spark.sparkContext.broadcast(ranks)
        self.id = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()

    @property
    def value(self) -> Ranks:
        return self.sent.value

    def words(self) -> WordTable:
        """What this Python worker knows of the words' ids."""
        if self.id not in _known:
            _known.clear()
            ranks = self.value
            _known[self.id] = WordTable(lambda words: [fold_merges(w.encode(), ranks) for w in words])
        return _known[self.id]


def encode(docs: DataFrame, ranks: SharedRanks) -> DataFrame:
    """``doc_id`` and ``ids`` of every row: 32-bit little-endian integers in one binary value.

    A NULL or empty text has no ids. Special tokens are ordinary text. Only
    ``doc_id`` and ``text`` are read. The rank table has a fixed size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ranks.words()
        for batch in slices(batches, "text", 4 << 20):
            ids = [x.tobytes() for x in known.texts_ids(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: SharedRanks) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; NULL ids give NULL."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = {rank: token for token, rank in ranks.value.items()}
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            for part in (batch.slice(k, 256) for k in range(0, batch.num_rows, 256)):
                texts = [None if x is None else b"".join(map(pieces.__getitem__, np.frombuffer(x, "<u4").tolist())) for x in part.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids, and of the text they decode to.

    ``tokenizer_dir`` (default: the environment's TOKENIZER_DIR) holds the rank file.
    """
    ranks = SharedRanks(spark, read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)))
    both = decode(encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
