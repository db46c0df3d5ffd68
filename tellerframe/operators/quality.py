"""Data-quality checks: one-way dependencies, reconciliations and audits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerframe.session import shared_dir


def dependency_violations(df: DataFrame, key: str, value: str, out: str, size: str,
                          key_alias: str | None = None) -> DataFrame:
    """Keys with more than one distinct non-null value, and those values sorted.

    Counts first and collects values only for the violating keys, so no
    list is built for the (many) keys that pass. The distinct pairs are
    checkpointed, so the input is read once.
    """
    pairs = df.select(key, value).where(F.col(key).isNotNull() & F.col(value).isNotNull()).distinct()
    shared_dir(df.sparkSession)  # sets the checkpoint folder
    pairs = pairs.checkpoint()
    bad = (pairs.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > 1).select(key))
    result = (pairs.join(bad, key, "left_semi")
              .groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(out))
              .withColumn(size, F.size(out)))
    if key_alias:
        result = result.withColumnRenamed(key, key_alias)
    return result


def count_violations(df: DataFrame, key: str, value: str) -> DataFrame:
    """Number of keys with more than one distinct non-null value, as a one-row frame.

    The smallest and largest value of a key differ exactly then, so no list is built.
    """
    ends = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias("_low"), F.max(value).alias("_high"))
    return ends.agg(F.count_if(F.coalesce(F.col("_low") != F.col("_high"), F.lit(False))).alias("n"))


def reconcile(checks: Sequence[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """One row per check: ``actual`` and ``expected`` (one-row, one-column frames) and ``ok``."""
    rows = []
    for name, actual, expected in checks:
        a = actual.select(F.col(actual.columns[0]).cast("bigint").alias("actual"))
        e = expected.select(F.col(expected.columns[0]).cast("bigint").alias("expected"))
        rows.append(a.crossJoin(e).select(F.lit(name).alias("check"), "actual", "expected",
                                          (F.col("actual") == F.col("expected")).alias("ok")))
    return reduce(lambda x, y: x.unionByName(y), rows)


def checks_table(checks: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row per check from one-row, one-column frames: ``(check, value)``."""
    rows = [df.select(F.lit(name).alias("check"), F.col(df.columns[0]).cast("bigint").alias("value"))
            for name, df in checks]
    return reduce(lambda x, y: x.unionByName(y), rows)


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """Number of rows as a one-row frame."""
    return df.agg(F.count(F.lit(1)).alias(name))


def failing_checks(checks: DataFrame, ok: str = "ok") -> list[str]:
    """Names of the checks that failed (a bounded list), for reporting without stopping."""
    return [r["check"] for r in checks.where(~F.col(ok)).select("check").collect()]
