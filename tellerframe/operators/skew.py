"""Joins that spread keys with very many rows over several tasks.

Adaptive execution splits a join's partitions by their size in bytes. It does so only for large
partitions, and it cannot see a small input with a large output. Here keys
are split by their number of rows before the shuffle, whatever the plan around them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000
MOST_KEYS = 10_000


def heavy_keys(df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows, and the number of parts (``_parts``) to split each into.

    In a table of more than ``MOST_KEYS`` times that many rows, the limit rises to
    its ``MOST_KEYS``-th part. So fewer than ``MOST_KEYS`` keys can exceed it, and the result is safe to broadcast.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    limit = df.agg(F.greatest(F.lit(rows_per_task), F.ceil(F.count(F.lit(1)) / MOST_KEYS)).alias("_limit"))
    return (counts.crossJoin(F.broadcast(limit)).where(F.col("_rows") > F.col("_limit"))
            .select(key, F.ceil(F.col("_rows") / F.col("_limit")).cast("int").alias("_parts")))


def deal(df: DataFrame, key: str, heavy: DataFrame) -> DataFrame:
    """Add ``_part``: which part of its key a row belongs to, by a hash of the whole row (0 if the key has one part).

    Rows with a NULL key are dealt out as well.
    """
    row = F.xxhash64(*df.columns)
    part = F.when(F.col(key).isNull(), row).when(F.col("_parts").isNotNull(), F.pmod(row, F.col("_parts"))).otherwise(F.lit(0))
    return df.join(F.broadcast(heavy), key, "left").select(*df.columns, part.cast("long").alias("_part"))


def copy(df: DataFrame, key: str, heavy: DataFrame) -> DataFrame:
    """Add ``_part``, with a copy of each row for every part of its key."""
    last = F.coalesce("_parts", F.lit(1)).cast("long") - 1
    return df.join(F.broadcast(heavy), key, "left").select(*df.columns, F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("_part"))


def spread_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner",
                rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Equi-join on ``key`` (``inner`` or ``left``) in which a key of ``left`` may hold much of the table.

    The rows of a heavy key are dealt to parts, and the matching rows of ``right`` are copied
    to each, so ``right`` should have few rows per key. ``left`` is read to count
    its rows first, so it should be a stored table.
    """
    if left.count() <= rows_per_task:  # no key can be heavy
        return left.join(right, key, how)
    heavy = heavy_keys(left, key, rows_per_task)
    return deal(left, key, heavy).join(copy(right, key, heavy), [key, "_part"], how).drop("_part")
