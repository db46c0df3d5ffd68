"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tellerframe.session import run_folder

# The shuffle files of a write have no further use after it: Spark deletes them at once, not when the driver collects
# its garbage. Python workers get texts by the size of their batch, as 10,000 long ones may be very large.
FRUGAL = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """Jobs started within the block leave no shuffle files and pass small batches to Python."""
    before = {key: spark.conf.get(key, None) for key in FRUGAL}
    for key, value in FRUGAL.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _write(df: DataFrame, path: str) -> DataFrame:
    with frugal(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Cuts the lineage: a lost executor costs a read of this table, not the
    work behind it.
    """
    return _write(df, run_folder(df.sparkSession, name))


@contextmanager
def stored_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """As ``stored``, for a large table that is deleted at the end of the block; what is made of it must be stored by then."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    try:
        yield _write(df, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
