"""Inputs at the edge: one snapshot, no rows, columns with one value, files that come late."""

from __future__ import annotations

import os
import time

import pytest

from tellerframe.operators.activity import snapshot_pair
from tellerframe.operators.profiling import approx_distinct
from tellerframe.plans import holdings, profiles
from tellerframe.sources.tables import read_table
from tellerframe.streaming.counts import feed_counts_stream


@pytest.fixture
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_one_snapshot_has_no_end(spark):
    start, end = snapshot_pair(spark.createDataFrame([("a", 5), ("b", 5)], "customer_id string, partition_time long"))
    assert (start.count(), end.count()) == (2, 0)


def test_empty_text_is_a_value_of_its_own(spark):
    df = spark.createDataFrame([("",), ("a",), (None,), ("",)], "x string")
    assert df.agg(approx_distinct("x")).first()[0] == 3


def test_files_without_rows(spark, data_dir, scratch_dir):
    lines = read_table(spark, data_dir, "holdings_lines")
    lines.orderBy("line_no").limit(1).write.parquet(f"{scratch_dir}/empty/holdings_lines.parquet")
    read_table(spark, data_dir, "customer_profile").limit(0).write.parquet(f"{scratch_dir}/empty/customer_profile.parquet")
    for job in (holdings.ingest_holdings, holdings.ingest_holdings_with_tenure, holdings.cohort_history_job, holdings.holdings_rejects, profiles.current_customer_profile):
        assert job(spark, f"{scratch_dir}/empty").collect() == []


def test_stream_counts_a_file_dated_ten_days_back(spark, data_dir, scratch_dir):
    source, target, state = (f"{scratch_dir}/late/{x}" for x in ("source", "target", "state"))
    event = read_table(spark, data_dir, "bank_event").filter("theme = 'atm' and actor_id is not null").limit(1)
    event.coalesce(1).write.parquet(source)
    assert [r.events for r in feed_counts_stream(spark, source, target, state).collect()] == [1]
    known = set(os.listdir(source))
    event.coalesce(1).write.mode("append").parquet(source)
    for name in set(os.listdir(source)) - known:
        os.utime(f"{source}/{name}", times=(time.time() - 864_000,) * 2)
    assert [r.events for r in feed_counts_stream(spark, source, target, state).collect()] == [2]
