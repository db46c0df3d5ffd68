"""Stored results at a fixed place, replaced safely.

A result is written to a new folder below its place and becomes current by one more row in the place's
log, written last. So readers see the old version or the new one, a run that fails leaves the old
one in force, and tables read earlier stay readable. A place may have parts, such as load
periods, which are replaced one by one. Nothing is deleted: older versions can be
removed by the retention rules of the storage. One writer at a time may use a place.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tellerframe.session import shared_dir

LOG = "version bigint, part string, folder string, schema string"


@dataclass(frozen=True)
class Version:
    """The current version of one part: its number, its folder and the schema of its table."""

    number: int
    folder: str
    schema: StructType


def result_place(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where a job keeps its result for one folder of tables unless the caller names a place."""
    return f"{shared_dir(spark)}/results/{name}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def current_versions(spark: SparkSession, place: str) -> dict[str, Version]:
    """The current version of each part; empty if nothing was published."""
    try:
        rows = spark.read.schema(LOG).parquet(f"{place}/log").collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    latest = {}
    for r in sorted(rows, key=lambda r: (r.version, r.folder)):
        latest[r.part] = Version(r.version, r.folder, StructType.fromJson(json.loads(r.schema)))
    return latest


def new_folder(place: str) -> str:
    """A folder for the next version. Files beside its ``table``, such as a model, become current with it."""
    return f"{place}/versions/{uuid.uuid4().hex}"


def make_current(spark: SparkSession, place: str, folder: str, schema: StructType = StructType(), part: str = "") -> None:
    """Let a completely written folder be the current version of ``part``."""
    number = 1 + max((v.number for v in current_versions(spark, place).values()), default=0)
    spark.createDataFrame([(number, part, folder, schema.json())], LOG).coalesce(1).write.mode("append").parquet(f"{place}/log")


def publish(df: DataFrame, place: str, part: str = "", folder: str | None = None) -> None:
    """Write ``df`` as the next version of ``part`` and make it current once it is complete."""
    folder = folder or new_folder(place)
    df.write.parquet(f"{folder}/table")
    make_current(df.sparkSession, place, folder, df.schema, part)


def published(spark: SparkSession, place: str) -> DataFrame:
    """The current table: all its parts together. Fails if nothing was published."""
    versions = current_versions(spark, place)
    if not versions:
        raise ValueError(f"no result was published at {place}")
    newest = max(versions.values(), key=lambda v: v.number)
    return spark.read.schema(newest.schema).parquet(*[f"{v.folder}/table" for v in versions.values()])
