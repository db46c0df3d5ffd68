"""Ranked search for the words of many queries, over bit-sliced Bloom signatures.

The index holds documents in blocks. A block is a bit matrix: each term sets three bits
in the column of its document, and again for each level that its count reaches. The
rows of a term, combined by AND, thus mark every document that holds it that often, and
a few others. Summed by weight they bound each score from above. Only
documents whose bound reaches the score of the k-th best known are read again
and scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerframe.llm.storage import stored
from tellerframe.llm.words import PUNCTUATION, mix, slices, string_buffers, word_hashes
from tellerframe.sources.tables import read_table

LEVELS = (1, 2, 3, 4, 6, 10, 20)  # counts of a term that a signature tells apart
HASHES = 3  # bits set for a term and level
SPARSE = 16  # rows of the matrix for each term and level of a document, at least
ROWS = (1 << 8, 1 << 20)  # rows of the matrix, at least and at most; beyond that bounds are only looser
BITS = 1 << 22  # of a block
TERMS_HELD = 1 << 20  # distinct terms that a task counts before it passes them on
QUERIES = 256  # in a block of queries
SCALE, LENGTH_SHARE = 1000, 75  # weights are in thousandths; 75% of the length correction follows the length

INDEX = "terms array<long>, docs array<long>, height int, ids array<long>, lengths array<long>, bits binary"
RESULT = "item long, doc_id long, score long"


def counted_terms(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct term of each row: the row, the term's 64-bit hash and its count.

    Terms are runs of letters, digits and characters beyond ASCII; the case of A-Z is ignored.
    """
    hashes, rows, _ = word_hashes(*string_buffers(text), PUNCTUATION)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    at = np.flatnonzero(new)
    return rows[at], hashes[at], np.diff(at, append=len(rows))


def _places(terms: np.ndarray, level: int, height: int) -> np.ndarray:
    """The rows of a block's matrix for the terms at a level: one line for each hash."""
    seed = mix(terms + np.uint64(level))
    return np.stack([(seed >> np.uint64(20 * j)) & np.uint64(height - 1) for j in range(HASHES)]).astype(np.int64)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    return pa.array([p.astype(np.int64) for p in parts], pa.list_(pa.int64()))


def _index_rows(terms=None, docs=None, height=None, ids=None, lengths=None, bits=None) -> pa.RecordBatch:
    lists = [pa.nulls(1, pa.list_(pa.int64())) if x is None else _lists([x]) for x in (terms, docs, ids, lengths)]
    return pa.RecordBatch.from_arrays([lists[0], lists[1], pa.array([height], pa.int32()), lists[2], lists[3], pa.array([bits], pa.binary())],
                                      ["terms", "docs", "height", "ids", "lengths", "bits"])


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents of about the same number of terms, and in how many documents each term occurs."""
    known, known_docs = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    waiting: dict[int, list] = {}

    def block(height: int) -> pa.RecordBatch:
        held = waiting.pop(height)
        matrix = np.zeros((height, -(-len(held) // 8) * 8), np.uint8)
        for column, (_, _, terms, counts) in enumerate(held):
            for level, least in enumerate(LEVELS):
                some = terms[counts >= least]
                if not len(some):
                    break
                matrix[_places(some, level, height), column] = 1
        return _index_rows(height=height, ids=np.array([h[0] for h in held]), lengths=np.array([h[1] for h in held]),
                           bits=np.packbits(matrix, axis=1).tobytes())

    for batch in slices(batches, "text", 2 << 20):
        rows, terms, counts = counted_terms(batch.column("text"))
        distinct, where = np.unique(np.concatenate([known, terms]), return_inverse=True)
        known_docs = np.bincount(where, np.concatenate([known_docs, np.ones(len(terms), np.int64)]), len(distinct)).astype(np.int64)
        known = distinct
        if len(known) > TERMS_HELD:
            yield _index_rows(terms=known.view(np.int64), docs=known_docs)
            known, known_docs = known[:0], known_docs[:0]
        starts = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        for i, doc in enumerate(batch.column("doc_id").to_pylist()):
            mine = slice(starts[i], starts[i + 1])
            if starts[i] == starts[i + 1]:
                continue
            entries = sum(int((counts[mine] >= least).sum()) for least in LEVELS)
            height = min(max(1 << (SPARSE * entries - 1).bit_length(), ROWS[0]), ROWS[1])
            held = waiting.setdefault(height, [])
            held.append((doc, int(counts[mine].sum()), terms[mine].copy(), counts[mine].copy()))
            if len(held) * height >= BITS:
                yield block(height)
    if len(known):
        yield _index_rows(terms=known.view(np.int64), docs=known_docs)
    for height in list(waiting):
        yield block(height)


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The stored index: rows with the documents per term, and rows that are blocks of signatures.

    Documents without an id are left out.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return stored(rows.filter("doc_id is not null and text is not null").mapInArrow(_build, INDEX), "search-index")


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, terms, counts = counted_terms(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(rows)), pa.array(terms.view(np.int64)), pa.array(counts)],
                                         ["item", "term", "times"])


def weighted_queries(items: DataFrame, index: DataFrame, total: int) -> DataFrame:
    """Per item the terms that documents hold, and for each its weight times its count in the query."""
    terms = items.select("item", "text").mapInArrow(_query_terms, "item long, term long, times long")
    found = (index.filter("terms is not null").select(F.explode(F.arrays_zip("terms", "docs")).alias("t"))
             .select(F.col("t.terms").alias("term"), F.col("t.docs").alias("docs"))
             .join(terms.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("docs").alias("docs")))
    weight = F.floor(SCALE * F.log(F.lit(2.0 * total + 2) / (2 * F.col("docs") + 1)))
    return (terms.join(found, "term").withColumn("weight", weight * F.col("times")).filter("weight > 0")
            .groupBy("item").agg(F.collect_list(F.struct("term", "weight")).alias("terms")))


def _length_part(lengths: np.ndarray, total: int, words: int) -> np.ndarray:
    return 8 * (100 - LENGTH_SHARE + LENGTH_SHARE * lengths * total // words)


def _gain(counts, part):
    """What a term adds for each unit of its weight, by its count and the document's length part."""
    return 1_000_000_000 * counts // (1000 * counts + part)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, of equal ones those with smaller ids."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _bounds(total: int, words: int, k: int):
    """Score bounds of a block of documents for a block of queries.

    Without a floor the k highest of each query are returned, otherwise all that may still reach its k best.
    """
    limits = np.array([level - 1 for level in LEVELS], np.int64)  # the most that a count below each level can be

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                ids, lengths = (np.asarray(row[c].values) for c in ("ids", "lengths"))
                height = row["height"].as_py()
                bits = np.frombuffer(row["bits"].as_buffer(), np.uint8).reshape(height, -1)
                part = _length_part(lengths, total, words)
                gains = np.stack([_gain(n, part) for n in limits] + [np.full(len(ids), 1_000_000)])
                found = [[], [], []]
                for query in row["queries"].as_py():
                    terms = np.array([t["term"] for t in query["terms"]], np.int64).view(np.uint64)
                    weights = np.array([t["weight"] for t in query["terms"]], np.int64)
                    bound = np.zeros(len(ids), np.int64)
                    for at in range(0, len(terms), 256):
                        some = terms[at:at + 256]
                        reached = np.zeros((len(some), len(ids)), np.int64)
                        held = np.full((len(some), bits.shape[1]), 255, np.uint8)
                        for level in range(len(LEVELS)):
                            held &= np.bitwise_and.reduce(bits[_places(some, level, height)], axis=0)
                            if not held.any():
                                break
                            reached += np.unpackbits(held, axis=1, count=len(ids))
                        bound += weights[at:at + 256] @ np.take_along_axis(gains, reached, 0)
                    if query["floor"] is None:
                        near = np.flatnonzero(bound)
                        near = near[_best(ids[near], bound[near], k)]
                    else:
                        near = np.flatnonzero((bound > query["floor"]) | ((bound == query["floor"]) & (ids <= query["last"])))
                    found[0].append(np.full(len(near), query["item"]))
                    found[1].append(ids[near])
                    found[2].append(bound[near])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in found], ["item", "doc_id", "score"])
    return run


def _scores(total: int, words: int):
    """Exact scores of documents for the queries that they come with."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            rows, terms, counts = counted_terms(batch.column("text"))
            starts = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            found = []
            for i, (doc, queries) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("queries"))):
                mine, often = terms[starts[i]:starts[i + 1]], counts[starts[i]:starts[i + 1]]
                if not len(mine):
                    continue
                part = _length_part(often.sum(), total, words)
                for query in queries.as_py():
                    asked = np.array([t["term"] for t in query["terms"]], np.int64).view(np.uint64)
                    at = np.minimum(np.searchsorted(mine, asked), len(mine) - 1)
                    n = np.where(mine[at] == asked, often[at], 0)
                    found.append((query["item"], doc, int((np.array([t["weight"] for t in query["terms"]], np.int64) * _gain(n, part)).sum())))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] if found else [pa.array([], pa.int64())] * 3,
                                             ["item", "doc_id", "score"])
    return run


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores for each query text.

    ``docs`` has ``doc_id`` (long) and ``text``, ``items`` has ``item_id`` and ``text``. Returns
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` (above 0); equal scores rank by smaller id.
    Texts that are NULL or have no terms neither ask nor answer, and documents without an id don't count.
    Repeated documents are separate answers; a repeated query is answered once, another text under the same
    item id is another query. Without documents or queries the result is empty.
    """
    spark = docs.sparkSession
    index = build_index(docs)
    blocks = index.filter("bits is not null").drop("terms", "docs")
    total, words = blocks.agg(F.sum(F.size("ids")), F.sum(F.expr("aggregate(lengths, 0L, (s, x) -> s + x)"))).first()
    asked = stored(items.select("item_id", F.col("text").cast("string")).filter("text is not null").distinct()
                   .select(F.monotonically_increasing_id().alias("item"), "item_id", "text"), "search-items")
    if not total:
        return asked.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    queries = stored(weighted_queries(asked, index, total), "search-queries")
    groups = max(1, math.ceil(queries.count() / QUERIES))

    def bounded(floors: DataFrame) -> DataFrame:
        """Every block of queries meets every block of documents."""
        packed = queries.join(floors, "item", "left").groupBy(F.pmod(F.xxhash64("item"), F.lit(groups)).alias("group"))
        packed = packed.agg(F.collect_list(F.struct("item", "terms", "floor", "last")).alias("queries")).select("queries")
        return blocks.crossJoin(packed).mapInArrow(_bounds(total, words, k), RESULT)

    def scored(near: DataFrame) -> DataFrame:
        chosen = stored(near.select("item", "doc_id").distinct(), "search-candidates")
        wanted = chosen.join(queries, "item").groupBy("doc_id").agg(F.collect_list(F.struct("item", "terms")).alias("queries"))
        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).filter("text is not null")
        return stored(_top(texts.join(wanted, "doc_id").mapInArrow(_scores(total, words), RESULT), k).filter("score > 0"), "search-scores")

    no_floor = spark.createDataFrame([], "item long, floor long, last long")
    floors = (scored(_top(bounded(no_floor), k)).filter(F.col("rank") == k)
              .select("item", F.col("score").alias("floor"), F.col("doc_id").alias("last")))
    # With fewer than k answers every document that may have a term is read.
    none = queries.select("item").join(floors, "item", "left_anti").select("item", F.lit(0).cast("long").alias("floor"), F.lit(-(1 << 63)).cast("long").alias("last"))
    return scored(bounded(floors.unionByName(none))).join(asked, "item").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents most like each benchmark passage."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
