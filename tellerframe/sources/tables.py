"""Parquet tables in a folder, result sinks, and SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerframe.session import run_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing an earlier result at ``path``.

    With ``partition_by`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite), so a rerun of one snapshot leaves the
    others alone. Vector columns keep their type.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`save_table` with its stored schema."""
    return spark.read.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to a new folder shared by the cluster and read it back.

    It is computed once, and a lost executor costs a read of it. Later plans
    begin at this table, which keeps those of long loops short.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Answer SQL text over the tables named in the call.

    The names hold for this text only: they take precedence over views and tables of the session, leave no trace in it, and may stand for other
    tables in the next call. To query a result, name it in a later call.
    """
    if not tables:
        return spark.sql(query)
    named = ", ".join(f"`{name}` AS (SELECT * FROM {{t{i}}})" for i, name in enumerate(tables))
    text = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {named} SELECT * FROM (\n{text}\n)", **{f"t{i}": df for i, df in enumerate(tables.values())})
