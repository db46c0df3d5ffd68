"""Stored results: a run replaces the last one, a failed one doesn't, and parts are replaced alone. SQL over named tables."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from oracle import data_dir
from tellerframe.plans import activity, atm, profiles
from tellerframe.sources.results import current_versions, publish, published
from tellerframe.sources.tables import read_table, run_sql


def values(df):
    return sorted(r[0] for r in df.collect())


def test_versions_replace_each_other(spark, tmp_path):
    place = str(tmp_path / "r")
    with pytest.raises(ValueError):
        published(spark, place)
    publish(spark.range(3), place)
    old = published(spark, place)
    publish(spark.range(5, 7), place)
    assert values(published(spark, place)) == [5, 6] and values(old) == [0, 1, 2]
    with pytest.raises(PySparkException):
        publish(spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("id")), place)
    assert values(published(spark, place)) == [5, 6]
    publish(spark.range(0), place)
    assert values(published(spark, place)) == []


def test_parts_are_replaced_alone(spark, tmp_path):
    place = str(tmp_path / "r")
    for part, n in (("a", 2), ("b", 1), ("a", 3)):
        publish(spark.range(n), place, part)
    assert values(published(spark, place)) == [0, 0, 1, 2]


def test_jobs_replace_their_result(spark, tmp_path):
    folder = data_dir("sf0.001")
    for job in (activity.channel_activity_status, activity.customer_segments, atm.customer_atm_dot_export):
        place = str(tmp_path / job.__name__)
        first, second = job(spark, folder, place), job(spark, folder, place)
        assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()
        assert current_versions(spark, place)[""].number == 2
    PipelineModel.load(f"{current_versions(spark, str(tmp_path / 'customer_segments'))[''].folder}/model")


def test_new_snapshots_merge_into_the_stored_profiles(spark, tmp_path):
    table = read_table(spark, data_dir("sf0.001"), "customer_profile")
    times = sorted(r[0] for r in table.where("partition_time is not null").select("partition_time").distinct().collect())
    place, number = str(tmp_path / "place"), lambda: current_versions(spark, place)[""].number
    for k, (upto, version) in enumerate([(3, 1), (4, 2), (4, 2), (6, 3), (5, 4)]):  # the last one lacks a merged snapshot
        folder = str(tmp_path / str(k))
        table.where(F.col("partition_time").isNull() | F.col("partition_time").isin(times[:upto])).write.parquet(f"{folder}/customer_profile.parquet")
        keys = ["customer_id", "partition_time", "first_seen", "snapshots"]
        found, whole = profiles.current_customer_profile(spark, folder, place).select(keys), profiles.current_customer_profile_at_once(spark, folder).select(keys)
        assert found.exceptAll(whole).isEmpty() and whole.exceptAll(found).isEmpty() and number() == version


def test_names_of_sql_tables_do_not_leak(spark):
    spark.range(9).createOrReplaceTempView("numbers")
    try:
        text = "SELECT sum(id) AS s, '{x}' AS b FROM numbers -- a comment"
        a, b = run_sql(spark, text, numbers=spark.range(3)), run_sql(spark, text + "\n;", numbers=spark.range(4))
        assert [tuple(r) for r in a.collect() + b.collect()] == [(3, "{x}"), (6, "{x}")]
        assert spark.table("numbers").count() == 9
        inner = run_sql(spark, "WITH x AS (SELECT s + 1 AS t FROM total) SELECT t FROM x ORDER BY t", total=a, numbers=b)
        assert inner.first().t == 4 and not spark.catalog.tableExists("total")
        assert run_sql(spark, "SELECT count(*) FROM numbers").first()[0] == 9
    finally:
        spark.catalog.dropTempView("numbers")


def test_uptake_adds_up_over_segments(spark):
    folder = data_dir("odd")
    found = activity.segment_product_uptake(spark, folder).groupBy("product").agg(*[F.sum(c).alias(c) for c in ("customers", "gained", "dropped")])
    status = activity.status_rows(spark, folder)
    for r in found.collect():
        count = lambda cond: status.where(cond).select("actor_id").distinct().count()
        s, e = f"start_{r['product']}", f"end_{r['product']}"
        assert (r.customers, r.gained, r.dropped) == (count("true"), count(f"{s} = 'N' and {e} = 'Y'"), count(f"{s} = 'Y' and {e} = 'N'"))
