"""Pack tokenised documents into as few training sequences as possible.

Only lengths matter for the plan, and there are as many lengths as a sequence has
tokens. The plan is made from the number of pieces of each length: the longest
piece left opens a sequence, and the gap is closed exactly by one, two or three
lengths whose sum is the gap, as long as such pieces are available. Where no sum
fits, the longest piece that fits goes in and the rest of the gap is tried again.
A combination is used as often as its pieces last, so the plan stays small for any
number of documents; the pieces then look up their places in it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tellerframe.llm.pretokens import WordTable
from tellerframe.llm.storage import stored
from tellerframe.llm.words import slices
from tellerframe.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
CAPACITY = 1024
END = 2  # id after each document
GROUPS = 256  # in which the pieces of one length are numbered

_known: dict[str, WordTable] = {}  # by vocabulary


def _words(vocabulary: str) -> WordTable:
    """What this Python worker knows of the words' ids."""
    if vocabulary not in _known:
        _known.clear()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.encode_special_tokens = True
        _known[vocabulary] = WordTable(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)])
    return _known[vocabulary]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Tokenise every document and cut those above ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids``
    (32-bit little-endian integers). The id ``end`` closes each document, so a
    NULL or empty text is one piece of one token. All pieces of a long document
    are full but the first. Only ``doc_id`` and ``text`` are read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    closing = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(vocabulary.value)
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.texts_ids(batch.column("text").to_pylist())):
                ids = ids.tobytes() + closing
                n = len(ids) // 4
                first = (n - 1) % capacity + 1
                cuts = [0, *range(first, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def _closing(gap: int, left: np.ndarray) -> list[int]:
    """One, two or three available lengths, long ones first, whose sum is ``gap``; none if there are no such lengths."""
    def pair(total: int, counts: np.ndarray) -> list[int]:
        a = np.arange(total - 1, (total - 1) // 2, -1)
        b = total - a
        fits = np.flatnonzero((counts[a] > 0) & (counts[b] > (a == b)))
        return [int(a[fits[0]]), int(b[fits[0]])] if len(fits) else []

    if left[gap]:
        return [gap]
    if found := pair(gap, left):
        return found
    for a in np.flatnonzero(left[:gap - 1])[::-1]:
        if 3 * a < gap:
            break
        counts = left.copy()
        counts[a] -= 1
        counts[a + 1:] = 0
        if found := pair(gap - int(a), counts):
            return [int(a), *found]
    return []


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """Combinations of lengths and how many sequences use each; every piece is used once."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            chosen, rest, gap = [longest], left.copy(), capacity - longest
            rest[longest] -= 1
            while gap:
                found = _closing(gap, rest)
                if not found:
                    fitting = np.flatnonzero(rest[:gap + 1])
                    if not len(fitting):
                        break
                    found = [int(fitting[-1])]
                np.subtract.at(rest, found, 1)
                chosen += found
                gap -= sum(found)
            lengths, uses = np.unique(chosen, return_counts=True)
            times = int((left[lengths] // uses).min())
            left[lengths] -= uses * times
            plan.append((times, chosen))
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens (column ``length``).

    ``pieces`` must give the same rows each time it is read. Pieces of one
    length are alike, so which goes where is free, but fixed for given rows.
    """
    spark = pieces.sparkSession
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = pieces.select(*names).withColumn("_group", F.pmod(F.xxhash64(*names), F.lit(GROUPS)))
    groups = rows.groupBy("length", "_group").count()
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    used, places, sequence = dict.fromkeys(counts, 0), [], 0
    for times, lengths in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            places.append((length, used[length], used[length] + times, sequence - used[length], offset))
            used[length] += times
            offset += length
        sequence += times
    plan = spark.createDataFrame(places, "length long, _from long, _to long, _shift long, offset long")

    # A piece's number among those of its length: the pieces in earlier groups, and before it in its own.
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    earlier = groups.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_earlier"))
    own = Window.partitionBy("length", "_group").orderBy(*names)
    numbered = rows.withColumn("_own", F.row_number().over(own)).join(earlier, ["length", "_group"]).withColumn("_number", F.col("_earlier") + F.col("_own") - 1)
    return (numbered.join(F.broadcast(plan), "length").filter("_number >= _from and _number < _to")
            .select(*names, (F.col("_number") + F.col("_shift")).alias("sequence_id"), "offset"))


def packed_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_file).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces, "token-pieces"))


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens.

    ``tokenizer_dir`` (default: the environment's TOKENIZER_DIR) holds the vocabulary.
    """
    return packed_documents(read_table(spark, data_dir, "documents"), os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
