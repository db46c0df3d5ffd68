"""Exact top-k search by inner product over vectors sorted by length.

Vectors are rotated to the principal axes of the corpus, so that the first few
coordinates carry most of an inner product. They are cut into blocks of
descending length. The block of the longest vectors gives every query a first
set of answers; its k-th score is a floor. In each later block the
Cauchy-Schwarz inequality bounds what is left of a product after the leading
coordinates, and only vectors whose bound reaches the floor are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerframe.llm.storage import stored
from tellerframe.sources.tables import read_table

BLOCK = 4096  # vectors in a block
LEADING = 16  # rotated coordinates that are summed before the bound
EXACT = 2.0 ** 52

RESULT = "query_id long, vec_id long, score long"
PACKED = "block long, longest double, n int, ids binary, vectors binary"


def _matrix(column, width: int) -> np.ndarray:
    """Rows of integers as doubles; short vectors end in zeros."""
    out = np.zeros((len(column), width))
    for i, x in enumerate(column):
        out[i, :len(x)] = x
    return out


def _gram(width: int):
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for pdf in batches:
            x = _matrix(pdf["vector"], width)
            total += x.T @ x
        yield pd.DataFrame({"cell": np.arange(width * width), "value": total.ravel()})
    return partial


def _pack(width: int, size: int):
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for at in range(0, len(pdf), size):
                part = pdf.iloc[at:at + size]
                x = _matrix(part["vector"], width)
                yield pd.DataFrame({
                    "block": [int(part["id"].iloc[0])], "longest": [float(np.sqrt((x * x).sum(1)).max())], "n": [len(part)],
                    "ids": [part["id"].to_numpy(np.int64).tobytes()], "vectors": [x.tobytes()]})
    return packed


def _search(width: int, k: int, rotation: np.ndarray):
    """Score pairs of a block of queries and a block of vectors."""
    def best(queries: np.ndarray, q_ids: np.ndarray, floors: np.ndarray, vectors: np.ndarray, v_ids: np.ndarray):
        lead = min(LEADING, width)
        q, v = queries @ rotation, vectors @ rotation
        q_rest, v_rest = (np.sqrt((x[:, lead:] ** 2).sum(1)) for x in (q, v))
        bound = q[:, :lead] @ v[:, :lead].T + np.outer(q_rest, v_rest)
        slack = 1e-6 * (1 + np.outer(np.sqrt((q * q).sum(1)), np.sqrt((v * v).sum(1))))
        for i, near in enumerate(bound + slack >= floors[:, None]):
            at = np.flatnonzero(near & (v_ids != q_ids[i]))
            if not len(at):
                continue
            top = np.abs(queries[i]).max(initial=0) * np.abs(vectors[at]).max(initial=0) * width
            kind = np.float64 if top < EXACT else np.int64  # doubles are exact, and faster, up to there
            score = (vectors[at].astype(kind) @ queries[i].astype(kind)).astype(np.int64)
            order = np.lexsort((v_ids[at], -score))[:k]
            for j in order:
                yield int(q_ids[i]), int(v_ids[at[j]]), int(score[j])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vectors, queries = (np.frombuffer(row[x]).reshape(-1, width) for x in ("vectors", "q_vectors"))
                found = list(best(queries, np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["floors"]),
                                  vectors, np.frombuffer(row["ids"], np.int64)))
                cols = list(zip(*found)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in cols], ["query_id", "vec_id", "score"])
    return run


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both inputs have ``id`` (long) and ``vector`` (array of whole numbers).
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal
    scores rank by smaller ``vec_id``. Rows with a NULL id or vector, or a NULL
    in the vector, take no part; a vector is never an answer to its own id;
    shorter vectors count as ending in zeros; repeated rows are separate
    answers, of repeated query ids one counts. Scores must fit a long. Without
    vectors or queries the result is empty.
    """
    spark = vectors.sparkSession
    clean = [df.select(F.col("id").cast("long"), F.col("vector").cast("array<double>"))
             .filter("id is not null and vector is not null and not exists(vector, x -> x is null)") for df in (vectors, queries)]
    rows = stored(clean[0].withColumn("length", F.expr("sqrt(aggregate(vector, 0D, (s, x) -> s + x * x))")), "vectors")
    asked = stored(clean[1].dropDuplicates(["id"]), "queries")
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, asked.agg(F.max(F.size("vector"))).first()[0] or 0)
    if not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    # Principal axes: a sum of width x width cells, whatever the number of rows.
    cells = rows.select("vector").mapInPandas(_gram(width), "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    gram = np.zeros(width * width)
    for cell, value in cells.collect():
        gram[cell] = value
    _, axes = np.linalg.eigh(gram.reshape(width, width))
    rotation = np.ascontiguousarray(axes[:, ::-1])

    ordered = rows.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    blocks = stored(ordered.select("id", "vector").mapInPandas(_pack(width, block), PACKED)
                    .withColumn("block", F.monotonically_increasing_id()), "vector-blocks")  # ids may repeat, blocks must not
    asked = stored(asked.mapInPandas(_pack(width, 1024), PACKED).select(
        F.col("block").alias("q_block"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), F.col("n").alias("q_n")), "query-blocks")

    # Every block of queries meets every block of vectors; a row is a block.
    search = _search(width, k, rotation)
    longest = blocks.orderBy(F.desc("longest"), "block").limit(1)
    no_floor = F.udf(lambda n: np.full(n, -np.inf).tobytes(), "binary")
    first = stored(_top(asked.withColumn("floors", no_floor("q_n")).crossJoin(longest)
                        .select("q_ids", "q_vectors", "floors", "ids", "vectors").mapInArrow(search, RESULT), k), "first-answers")

    # The k-th score of the longest vectors is each query's floor.
    floors = first.filter(F.col("rank") == k).select("query_id", "score")
    split = F.udf(lambda b: np.frombuffer(b, np.int64).tolist(), "array<long>")
    pack = F.udf(lambda xs: np.array([-np.inf if x["score"] is None else float(x["score"]) for x in sorted(xs, key=lambda x: x["at"])]).tobytes(), "binary")
    known = (asked.select("q_block", F.posexplode(split("q_ids")).alias("at", "query_id")).join(floors, "query_id", "left")
             .groupBy("q_block").agg(pack(F.collect_list(F.struct("at", "score"))).alias("floors")))
    rest = (blocks.join(longest.select("block"), "block", "left_anti")
            .crossJoin(asked.join(known, "q_block"))
            .select("q_ids", "q_vectors", "floors", "ids", "vectors").mapInArrow(search, RESULT))
    return _top(first.select("query_id", "vec_id", "score").unionByName(rest), k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best inner products for every hundredth embedding, components in 1/1024 steps."""
    rows = (read_table(spark, data_dir, "embeddings")
            .filter("not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
            .select(F.col("vec_id").alias("id"), F.expr("transform(embedding, x -> floor(1024 * double(x)))").alias("vector")))
    return top_products(rows, rows.filter("id % 100 = 0"))
