"""Events in time: the profile known at each event, moves between feeds, and joins on very active customers."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oracle import data_dir, diff, duck
from tellerframe.operators.activity import feed_transitions
from tellerframe.operators.history import as_of_snapshot
from tellerframe.operators.skew import heavy_keys, spread_join
from tellerframe.plans import activity
from tellerframe.schemas import EVENT_SCHEMA, PROFILE_COLUMNS, PROFILE_SCHEMA
from tellerframe.sources.tables import read_table

VALUES = [c for c in PROFILE_COLUMNS if c not in ("customer_id", "partition_time")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_events_meet_their_snapshot(spark, scale):
    folder = data_dir(scale)
    found = activity.events_with_profile(spark, folder)
    assert found.columns == [f.name for f in EVENT_SCHEMA.fields] + ["profile_time", *VALUES]
    assert diff(found.drop(*VALUES), duck(folder), activity.EVENT_PROFILE_TIMES_SQL) is None
    rows = read_table(spark, folder, "customer_profile").select(F.col("customer_id").alias("actor_id"), F.col("partition_time").alias("profile_time"), *VALUES)
    met = found.where("profile_time is not null").select("actor_id", "profile_time", *VALUES)
    assert met.subtract(rows).isEmpty()
    assert found.where("profile_time is null and (birth_time is not null or aum is not null)").isEmpty()


def event(actor, time, theme="atm"):
    return ("cust", actor, "x", time, None, None, None, None, None, theme, 9)


def test_later_snapshots_change_nothing(spark):
    rng = random.Random(1)
    snaps = [(c, *[None] * 7, float(t), None, *"YNYN", t) for c in "abc" for t in rng.sample(range(0, 100, 5), 6)] + [("a", *[None] * 13, None), ("b", *[None] * 14)]
    events = [event(rng.choice(["a", "a", "a", "b", "c", "new", None]), rng.choice([None, *range(110)])) for _ in range(400)]
    known = {c: sorted(s[-1] for s in snaps if s[0] == c and s[-1] is not None) for c in "abc"}

    def join(upto):
        profiles = spark.createDataFrame([s for s in snaps if s[-1] is None or s[-1] <= upto], PROFILE_SCHEMA)
        return as_of_snapshot(spark.createDataFrame(events, EVENT_SCHEMA), profiles, rows_per_task=50).select("actor_id", "action_time", "profile_time", "aum")

    want = Counter()
    for _, actor, _, time, *_ in events:
        met = [t for t in known.get(actor, []) if time is not None and t <= time]
        want[actor, time, met[-1] if met else None, float(met[-1]) if met else None] += 1
    assert Counter(map(tuple, join(200).collect())) == want
    early = "action_time < 50"
    assert Counter(map(tuple, join(49).where(early).collect())) == Counter(map(tuple, join(200).where(early).collect()))


def test_heavy_keys_are_spread_over_tasks(spark):
    left = spark.range(4000).select(F.when(F.col("id") % 4 > 0, F.lit("hot")).when(F.col("id") % 8 > 0, F.col("id").cast("string")).alias("k"), "id")
    right = spark.createDataFrame([("hot", 1), ("4", 2), ("other", 3)], "k string, v int")
    assert [tuple(r) for r in heavy_keys(left, "k", 500).collect()] == [("hot", 6)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spread_join(left, right, "k", "left", rows_per_task=500)
        tasks = joined.groupBy("k", F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(t["k"] == "hot" for t in tasks) > 2 and max(t["count"] for t in tasks if t["k"] == "hot") < 2000
    assert sum(t["k"] is None for t in tasks) == 8
    assert Counter(r.v for r in joined.collect()) == {1: 3000, 2: 1, None: 999}
    assert spread_join(left, right, "k", rows_per_task=500).count() == 3001
    assert spread_join(left.limit(0), right, "k").count() == 0


@pytest.mark.parametrize("period", [1, 7, 1000])
def test_transitions_do_not_depend_on_the_period(spark, period):
    rng = random.Random(2)
    events = [event(rng.choice(["hot", "hot", "b", "c", None]), rng.choice([None, *range(-50, 150)]), rng.choice(["atm", "cti", "cc_txn", "mybank", "web_chat", None])) for _ in range(600)]
    steps = sorted({(e[1], e[3], e[9]) for e in events if e[1] and e[3] is not None and e[9] in ("atm", "cti", "cc_txn", "mybank")})
    moves = [(a[2], b[2], a[0], b[1] - a[1]) for a, b in zip(steps, steps[1:]) if a[0] == b[0]]
    found = {(r.from_theme, r.to_theme): r for r in feed_transitions(spark.createDataFrame(events, EVENT_SCHEMA), period=period).collect()}
    assert set(found) == {m[:2] for m in moves}
    for pair, r in found.items():
        mine = [m for m in moves if m[:2] == pair]
        assert (r.transitions, r.customers) == (len(mine), len({m[2] for m in mine}))
        assert r.mean_gap == pytest.approx(sum(m[3] for m in mine) / len(mine))
