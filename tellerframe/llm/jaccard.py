"""Join documents whose sets of word shingles overlap, through groups with a token union.

Similar documents are partitioned into groups. A group keeps the union of its
members' shingles, sorted, with the members that have each. A document's overlap
with the union bounds its overlap with every member, so a document is compared
with the members only where that bound reaches the threshold.

Which groups can meet at all follows from each document's rarest shingles: if two
sets are similar enough, the rarest part of one shares several shingles with the
rarest part of the other. The longer that part, the more they must share: a common
passage or line is then not enough to bring two documents together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerframe.llm.components import Union, connected, links_between, marked, similar_groups
from tellerframe.llm.storage import frugal, stored
from tellerframe.llm.words import WHITE_SPACE, mix, shingles, slices, string_buffers, word_hashes
from tellerframe.sources.tables import read_table

SLOT_BITS = 16  # shingles are counted in 2**16 slots
GROUP_SIZE = 1 << 15  # shingles in a group, about
SHARE = 20  # similar sets have more than one in so many shingles in common among their rarest


def text_shingles(batch: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a batch's texts and the row of each."""
    hashes, rows, _ = word_hashes(*string_buffers(batch.column("text")), WHITE_SPACE)
    return shingles(hashes, rows, words)


def shingle_sets(batch: pa.RecordBatch, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, rows = text_shingles(batch, words)
    return [np.unique(x) for x in np.split(hashes, np.searchsorted(rows, np.arange(1, batch.num_rows)))]


def _texts(docs: DataFrame, *more: str) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *more)


def slot_levels(docs: DataFrame, words: int) -> np.ndarray:
    """How frequent the shingles of each slot are, from 0 for the usual count, in powers of two.

    Counted over all documents. The table has a fixed size, so it can be sent
    to every task. It only orders shingles: any order gives the same links.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount((text_shingles(batch, words)[0] >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=len(total))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), pa.array(total[slots])], ["slot", "n"])

    with frugal(docs.sparkSession):
        found = _texts(docs).select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(1 << SLOT_BITS)
    total[found["slot"]] = found["n"]
    return np.log2(1 + total / max(1, total.mean())).astype(np.uint8)


def _find_links(percent: int):
    """Links between two groups: pairs of items whose sets overlap enough, fewest that connect the same items."""
    def find(left: list[dict], right: list[dict]) -> Iterator[tuple[int, int]]:
        sets = [np.frombuffer(m["shingles"], np.uint64) for m in right]
        sizes, ids = np.array([len(s) for s in sets]), [m["item"] for m in right]
        union = np.concatenate(sets)
        order = np.argsort(union, kind="stable")
        union, owner = union[order], np.repeat(np.arange(len(sets)), sizes)[order]
        known = Union()
        for member in left:
            own = np.frombuffer(member["shingles"], np.uint64)
            low, high = np.searchsorted(union, own), np.searchsorted(union, own, "right")
            if 100 * np.count_nonzero(high > low) < percent * len(own):
                continue  # no member of the group can overlap enough
            many = high - low
            at = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            both = np.bincount(owner[at], minlength=len(sets))
            for k in np.flatnonzero(100 * both >= percent * (len(own) + sizes - both)):
                if known.join(member["item"], ids[k]):
                    yield member["item"], ids[k]
    return find


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Connect documents whose shingle sets have ``percent`` of their union in common.

    Words are runs without ASCII white space; A-Z count as a-z. A text with fewer
    than ``words`` words is one shingle; one without words has none and is linked
    with nothing, like a NULL text. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that is linked directly or through others,
    one row per row of ``docs``. Rows with a NULL id have no component; ids are
    expected to differ, and texts that share one are compared as one document. Reads
    ``doc_id`` and ``text`` only.
    """
    levels = docs.sparkSession.sparkContext.broadcast(slot_levels(docs, words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rare, keys, sizes = [], [], []
            for own in shingle_sets(batch, words):
                n = len(own)
                order = (levels.value[(own >> np.uint64(64 - SLOT_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (own >> np.uint64(8))
                size = min(n, n - (percent * n + 99) // 100 + 1 + n // SHARE)  # a similar set lacks n - percent * n / 100 at most
                rare.append(own[np.argpartition(order, size - 1)[:size]].view(np.int64) if n else np.zeros(0, np.int64))
                keys.append(int(mix(np.array([mix(own).sum(dtype=np.uint64) + np.uint64(n)])).view(np.int64)[0]))
                sizes.append(n)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(rare, pa.list_(pa.int64()))],
                                             ["doc_id", "n_shingles", "key", "rare"])

    sets = stored(_texts(docs).mapInArrow(describe, "doc_id long, n_shingles long, key long, rare array<long>"), "shingle-sets")

    # Documents with equal sets are one item, so copies cost nothing from here on.
    known = sets.filter("n_shingles > 0 and doc_id is not null")
    items = known.groupBy("key").agg(F.min("doc_id").alias("item"), F.first("n_shingles").alias("weight"), F.first("rare").alias("rare"))
    level = F.floor(F.log(F.col("weight").cast("double")) / -math.log(percent / 100 - 1e-9)).cast("int").alias("level")
    needed = F.min(1 + F.floor(F.floor(F.col("weight") * percent / 100) / SHARE)).alias("needed")  # by the smallest similar set
    sizes = items.groupBy("item", level).agg(F.max("weight").alias("weight"), needed)
    groups, pairs = similar_groups(items.select("item", F.explode("rare").alias("token")), sizes, GROUP_SIZE)

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            own = pa.array([s.tobytes() for s in shingle_sets(batch, words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("group"), batch.column("item"), own], ["group", "item", "shingles"])

    texts = marked(_texts(docs).withColumnRenamed("doc_id", "item"), groups, "item")
    members = texts.join(groups, "item").select("group", "item", "text").mapInArrow(full_sets, "group long, item long, shingles binary")
    reached = connected(links_between(members, pairs, "shingles", _find_links(percent)))

    classes = known.groupBy("key").agg(F.min("doc_id").alias("item")).join(reached, "item", "left").select("key", F.coalesce("root", "item").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "key").join(classes, "key", "left").select(
        "doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"), words=4, percent=85)
