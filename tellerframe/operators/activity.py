"""Customer activity per feed and product status at two snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerframe.functions.columns import log_score
from tellerframe.schemas import PROFILE_PRODUCTS, THEMES


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Concatenate feeds of one schema by column name, keeping repeats."""
    return reduce(lambda a, b: a.unionByName(b), feeds)


def activity_counts(events: DataFrame, themes: Sequence[str] = THEMES,
                    key: str = "actor_id", theme: str = "theme") -> DataFrame:
    """One row per actor, one count column per listed theme.

    A count of zero is NULL, like the cells of a pivot. Rows of unlisted
    themes are not counted, but an actor having only such rows still gets a
    row (all NULL). Written as conditional counts in one hash aggregate, so
    each task combines its rows before the shuffle and a hot actor costs one
    partial row per task.
    """
    counts = [F.nullif(F.count(F.when(F.col(theme) == t, F.lit(1))), F.lit(0)).alias(t)
              for t in themes]
    return events.groupBy(key).agg(*counts)


def snapshot_times(profiles: DataFrame, time: str = "partition_time") -> DataFrame:
    """Distinct non-null snapshot times, ascending, with their 0-based position."""
    distinct = profiles.select(time).where(F.col(time).isNotNull()).distinct()
    w = Window.orderBy(time)
    return (distinct
            .select(time, (F.row_number().over(w) - 1).cast("int").alias("snapshot_index"))
            .orderBy(time))


def first_snapshots(profiles: DataFrame, n: int = 2, time: str = "partition_time") -> list[int]:
    """The ``n`` earliest distinct snapshot times (a bounded list for the driver)."""
    rows = (profiles.select(time).where(F.col(time).isNotNull()).distinct()
            .orderBy(time).limit(n).collect())
    return [r[0] for r in rows]


def snapshot(profiles: DataFrame, time_value, time: str = "partition_time") -> DataFrame:
    """Rows of one snapshot; the predicate reaches the scan (and partition pruning)."""
    return profiles.where(F.col(time) == F.lit(time_value))


def snapshot_pair(profiles: DataFrame, start=None, end=None,
                  time: str = "partition_time") -> tuple[DataFrame, DataFrame]:
    """Start and end snapshots; by default the earliest and the second earliest.

    Where there is no second snapshot, the end has no rows.
    """
    if start is None or end is None:
        times = [*first_snapshots(profiles, 2, time), None, None]
        start = times[0] if start is None else start
        end = times[1] if end is None else end
    return snapshot(profiles, start, time), snapshot(profiles, end, time)


def actor_status(counts: DataFrame, start: DataFrame, end: DataFrame,
                 key: str = "actor_id", customer: str = "customer_id") -> DataFrame:
    """Activity counts with the four product flags at the start and at the end.

    Inner joins: actors with no counts row or absent from either snapshot are
    left out, and repeated profile rows repeat output rows.
    """
    def flags(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(F.col(customer).alias(key),
                         *[F.col(src).alias(f"{prefix}_{short}") for short, src in PROFILE_PRODUCTS])

    return (counts.where(F.col(key).isNotNull())
            .join(flags(start, "start"), key, "inner")
            .join(flags(end, "end"), key, "inner"))


def product_transitions(status: DataFrame, key: str = "actor_id") -> DataFrame:
    """Distinct actors per product and (start flag, end flag) pair; NULL is a flag value."""
    stacked = status.select(
        key,
        F.explode(F.array(*[
            F.struct(F.lit(short).alias("product"),
                     F.col(f"start_{short}").alias("start_flag"),
                     F.col(f"end_{short}").alias("end_flag"))
            for short, _ in PROFILE_PRODUCTS])).alias("p"))
    return (stacked.select(key, "p.*").distinct()
            .groupBy("product", "start_flag", "end_flag")
            .agg(F.count(F.lit(1)).alias("customers")))


def product_uptake(status: DataFrame, group: str = "prediction", key: str = "actor_id") -> DataFrame:
    """Distinct actors per group and product: all, holders at the start and the end, and those who gained or dropped it.

    Rows are first reduced to one per actor and product, so repeated profile rows count once.
    """
    stacked = status.select(group, key, F.explode(F.array(*[
        F.struct(F.lit(short).alias("product"), F.col(f"start_{short}").alias("s"), F.col(f"end_{short}").alias("e"))
        for short, _ in PROFILE_PRODUCTS])).alias("p"))
    s, e = F.col("p.s"), F.col("p.e")
    tests = {"start_holders": s == "Y", "end_holders": e == "Y", "gained": (s == "N") & (e == "Y"), "dropped": (s == "Y") & (e == "N")}
    actors = stacked.groupBy(group, "p.product", key).agg(*[F.max(F.coalesce(test, F.lit(False))).alias(n) for n, test in tests.items()])
    return actors.groupBy(group, "product").agg(F.count(F.lit(1)).alias("customers"), *[F.count_if(n).alias(n) for n in tests])


SCORE_COLUMNS = [("cctxn_score", "cc_txn"), ("atm_score", "atm"),
                 ("cti_score", "cti"), ("mybank_score", "mybank")]


def log_scores(status: DataFrame, key: str = "actor_id", eps: float = 1e-4) -> DataFrame:
    """ln(count + eps) per feed, a NULL count counting as zero."""
    return status.select(key, *[log_score(src, eps).alias(name) for name, src in SCORE_COLUMNS])


def late_arrivals(events: DataFrame, time: str = "action_time", part: str = "partition_time",
                  feed: str = "theme") -> DataFrame:
    """Rows per feed and load partition, and how many were done before the previous partition.

    A load partition delivers the events of the period since the previous
    partition time; a row whose ``action_time`` is on or before that earlier
    time arrived late. The partition sequence comes from the distinct
    partition times (a few rows). The events are counted per partition and
    second before they meet it, so a partition's rows never gather in one
    task. The first partition has no earlier one and no late rows.
    """
    times = events.select(part).where(F.col(part).isNotNull()).distinct()
    prev = times.select(part, F.lag(part).over(Window.orderBy(part)).alias("_prev"))
    tagged = events.groupBy(feed, part, time).agg(F.count(F.lit(1)).alias("_n")).join(prev, part, "left")
    late = F.when(F.col(time) <= F.col("_prev"), F.col("_n")).otherwise(0)
    return (tagged.groupBy(feed, part)
            .agg(F.sum("_n").alias("rows"), F.sum(late).alias("late_rows"))
            .withColumn("late_share", F.col("late_rows") / F.col("rows")))


def activity_by_period(events: DataFrame, themes: Sequence[str] = THEMES, key: str = "actor_id",
                       theme: str = "theme", part: str = "partition_time") -> DataFrame:
    """Events per actor and load partition, one count column per listed theme (zero is NULL).

    The per-period counterpart of :func:`activity_counts`: one hash aggregate
    on (actor, partition) with conditional counts.
    """
    counts = [F.nullif(F.count(F.when(F.col(theme) == t, F.lit(1))), F.lit(0)).alias(t) for t in themes]
    return events.groupBy(key, part).agg(*counts)


def feed_mix(events: DataFrame, themes: Sequence[str] = THEMES, key: str = "actor_id",
             theme: str = "theme") -> DataFrame:
    """Per actor: events over the listed feeds and each feed's share of them.

    Actors with no event in the listed feeds are left out. One hash
    aggregate with conditional counts; the shares are computed per row of
    the result.
    """
    listed = events.where(F.col(theme).isin(*themes))
    counts = listed.groupBy(key).agg(F.count(F.lit(1)).alias("events"),
                                     *[F.count_if(F.col(theme) == t).alias(f"_{t}") for t in themes])
    return counts.select(key, "events", *[(F.col(f"_{t}") / F.col("events")).alias(f"{t}_share") for t in themes])


def feed_transitions(events: DataFrame, themes: Sequence[str] = THEMES, key: str = "actor_id",
                     time: str = "action_time", theme: str = "theme", period: int = 86_400) -> DataFrame:
    """How often customers go from one feed to the same or another: transitions, customers and mean seconds between.

    A customer's steps are its distinct (time, feed) pairs in order. They are sorted within days
    (``period`` seconds), which bounds what one task sorts for a customer by the seconds of a day; the
    last step of a day is then linked to the first of the customer's next active day.
    """
    steps = (events.where(F.col(key).isNotNull() & F.col(time).isNotNull() & F.col(theme).isin(*themes))
             .select(F.col(key).alias("actor"), F.struct(F.col(time).alias("at"), F.col(theme).alias("feed")).alias("step")).distinct()
             .withColumn("day", F.floor(F.col("step.at") / period)))
    within = Window.partitionBy("actor", "day").orderBy("step")
    linked = steps.select("actor", "day", "step", F.lead("step").over(within).alias("next"), F.lag("step").over(within).alias("previous"))
    days = (linked.where(F.col("next").isNull() | F.col("previous").isNull()).groupBy("actor", "day")
            .agg(F.max("step").alias("step"), F.min("step").alias("first")))
    days = days.select("actor", "step", F.lead("first").over(Window.partitionBy("actor").orderBy("day")).alias("next"))
    pairs = linked.select("actor", "step", "next").unionByName(days).where(F.col("next").isNotNull())
    per_actor = (pairs.groupBy("actor", F.col("step.feed").alias("from_theme"), F.col("next.feed").alias("to_theme"))
                 .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("next.at") - F.col("step.at")).alias("gap")))
    return (per_actor.groupBy("from_theme", "to_theme")
            .agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("customers"), (F.sum("gap") / F.sum("n")).alias("mean_gap")))
