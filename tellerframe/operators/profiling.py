"""Profiling: table sizes, distinct values, cardinalities and grouped lists.

Grouped lists are built last: values are first reduced to distinct
``(key, value)`` rows (or ``(key, value, repeats)``) with map-side
combining, so a hot key costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_sizes(**tables: DataFrame) -> DataFrame:
    """Rows and columns of each named table, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table"), "row_count", F.lit(len(df.columns)).alias("column_count"))
             for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def partition_sizes(df: DataFrame, feed: Column, time: str = "partition_time") -> DataFrame:
    """Rows per (feed, partition) and the source's column count."""
    width = len(df.columns)
    return (df.groupBy(feed.alias("feed"), F.col(time).alias("partition_time"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("column_count", F.lit(width)))


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct values (or tuples) of the columns, NULL kept as a value."""
    return df.select(*cols).distinct()


def _as_value(cols: Sequence[str]) -> Column:
    # A struct is never NULL, so NULL members count as a value of their own.
    return F.struct(*[F.col(c) for c in cols])


def cardinalities(df: DataFrame, **column_sets: Sequence[str] | str) -> DataFrame:
    """Exact distinct counts, one column per named column set; NULL counts as a value."""
    aggs = []
    for name, cols in column_sets.items():
        cols = [cols] if isinstance(cols, str) else list(cols)
        aggs.append(F.count_distinct(_as_value(cols)).alias(name))
    return df.agg(*aggs)


def approx_distinct(cols: Sequence[str] | str, lg_config_k: int = 14) -> Column:
    """Approximate distinct count of a column or tuple, NULL counting as a value.

    Uses the mergeable HLL sketch: below a few thousand values it keeps exact
    hash coupons, so small counts come out exact; above, the relative
    standard error at ``lg_config_k=14`` is under 1%.
    """
    cols = [cols] if isinstance(cols, str) else list(cols)
    if len(cols) == 1:
        c = F.col(cols[0])
        has_null = F.max(F.when(c.isNull(), 1).otherwise(0))
        # The sketch skips empty text, so every value gets a first character.
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), c.cast("string")), lg_config_k)) + has_null
    # Tuples: a JSON rendering names each non-null member, so tuples with
    # NULLs in different places stay distinct.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.to_json(_as_value(cols)), lg_config_k))


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per key; NULL is a group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_count_by(df: DataFrame, keys: Sequence[str], value: Sequence[str] | str,
                      name: str = "members") -> DataFrame:
    """Distinct ``value`` tuples per key (e.g. a customer once per snapshot)."""
    value = [value] if isinstance(value, str) else list(value)
    return (df.select(*keys, *value).distinct()
            .groupBy(*keys).agg(F.count(F.lit(1)).alias(name)))


def group_list(df: DataFrame, key: str, value: str, out: str = "values",
               size: str | None = "entries") -> DataFrame:
    """All values per key, duplicates kept, sorted ascending (NULL values kept, first).

    Rows are first counted per ``(key, value)``; the list is rebuilt from
    those counts, so the shuffle carries one row per distinct pair.
    """
    pairs = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    grouped = pairs.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))).alias("_vn"))
    expanded = F.flatten(F.transform("_vn", lambda x: F.array_repeat(x["v"], x["n"].cast("int"))))
    cols = [key, expanded.alias(out)]
    if size:
        cols.append(F.size(expanded).cast("bigint").alias(size))
    return grouped.select(*cols)


def group_set(df: DataFrame, key: Sequence[str] | str, value: str, out: str = "values",
              size: str | None = "count", drop_null_values: bool = True) -> DataFrame:
    """Distinct values per key, sorted ascending, with their number.

    ``key`` may name several columns; NULL keys form groups of their own.
    """
    keys = [key] if isinstance(key, str) else list(key)
    pairs = df.select(*keys, value)
    if drop_null_values:
        pairs = pairs.where(F.col(value).isNotNull())
    grouped = (pairs.distinct().groupBy(*keys)
               .agg(F.sort_array(F.collect_list(value)).alias(out)))
    if size:
        grouped = grouped.withColumn(size, F.size(out))
    return grouped


def group_set_keep_keys(df: DataFrame, key: str, value: str, out: str, size: str) -> DataFrame:
    """As :func:`group_set`, but every key appears, with an empty list when all its values are NULL."""
    # collect_list skips NULL, so one pass keeps the keys without values.
    sets = df.select(key, value).distinct().groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(out))
    return sets.withColumn(size, F.size(out))


def invert_mapping(df: DataFrame, key: str, values: str, new_key: str, out: str,
                   size: str | None = None) -> DataFrame:
    """Turn key -> [values] into value -> [keys] (distinct keys, sorted)."""
    pairs = df.select(F.col(key).alias("_k"), F.explode(values).alias(new_key))
    return group_set(pairs, new_key, "_k", out, size)


def grand_total(df: DataFrame, expr: Column | str, name: str = "total") -> DataFrame:
    """Sum of an expression over a table; 0 for an empty table."""
    e = F.col(expr) if isinstance(expr, str) else expr
    return df.agg(F.coalesce(F.sum(e), F.lit(0)).cast("bigint").alias(name))


def global_min(df: DataFrame, col: str, name: str) -> DataFrame:
    """Smallest non-null value of a column (NULL when none)."""
    return df.agg(F.min(col).alias(name))


def top_rows(df: DataFrame, n: int, *order_by: str) -> DataFrame:
    """The first ``n`` rows in the given order; planned as a bounded top-k."""
    return df.orderBy(*order_by).limit(n)
