"""Streaming event counts: per-customer feed counts and customer-to-ATM edge weights.

Event files are read as a file stream (oldest first). A stateful
aggregation keeps the running count per key in the checkpointed state
store; each micro-batch emits only the keys it changed (update mode).
``foreachBatch`` writes those rows to ``<output>/batch_id=<n>``, replacing
that folder if the batch is replayed after a failure, so the output is
exactly-once. The current table is the latest row per key across batches.

A restart with the same checkpoint resumes after the last committed
batch: files already counted are not read again and no file is skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerframe.schemas import EVENT_SCHEMA, THEMES

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_count_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                     keys: Sequence[str], where: Column, value: str = "events",
                     schema: StructType = EVENT_SCHEMA, files_per_batch: int | None = None,
                     file_format: str = "parquet") -> None:
    """Count rows per key over every file available under ``source``, then stop.

    Uses the ``availableNow`` trigger: all files present at start are
    processed, in batches of ``files_per_batch`` files when given (else the
    source's default batch size), and the query ends.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    # However late a file arrives, it counts: by default Spark skips files a week older than the newest.
    reader = spark.readStream.schema(schema).format(file_format).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counts = (reader.load(source).where(where)
              .groupBy(*keys).agg(F.count(F.lit(1)).alias(value)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    query = (counts.writeStream.outputMode("update")
             .foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_counts(spark: SparkSession, output: str, keys: Sequence[str],
                   value: str = "events") -> DataFrame:
    """The latest count per key across the written batches."""
    batches = spark.read.parquet(output)
    return batches.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))


def feed_counts_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                       themes: Sequence[str] = THEMES, files_per_batch: int | None = None) -> DataFrame:
    """Events per (actor, theme) over the listed themes, kept current as files arrive."""
    keys = ["actor_id", "theme"]
    run_count_stream(spark, source, output, checkpoint, keys, F.col("theme").isin(*themes),
                     files_per_batch=files_per_batch)
    return current_counts(spark, output, keys)


def atm_usage_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Customer-to-ATM edge weights, kept current as files arrive."""
    keys = ["actor_id", "channel_id"]
    where = ((F.col("theme") == "atm") & F.col("actor_id").isNotNull() & F.col("channel_id").isNotNull())
    run_count_stream(spark, source, output, checkpoint, keys, where, files_per_batch=files_per_batch)
    return current_counts(spark, output, keys)
