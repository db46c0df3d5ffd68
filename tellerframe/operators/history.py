"""Customer history across snapshots: ages, region moves and the current profile.

Per-customer work first reduces rows to one per (customer, snapshot) with
map-side combining, so a customer with very many rows never reaches a
single task unreduced; the window over a customer's snapshots then runs on
that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerframe.operators.skew import ROWS_PER_TASK, spread_join
from tellerframe.schemas import EPOCH_1900_OFFSET, PROFILE_COLUMNS


def bank_date(seconds: Column | str, offset: int = EPOCH_1900_OFFSET) -> Column:
    """UTC calendar date of a bank time (seconds from 1900-01-01), independent of session zone."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    days = F.floor((s - F.lit(offset)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def completed_years(birth: Column, at: Column) -> Column:
    """Largest Y with birth + Y years on or before ``at``; a 29 February birthday
    falls on 28 February in common years (as ``add_months`` does)."""
    y0 = F.year(at) - F.year(birth)
    return F.when(F.add_months(birth, y0 * 12) > at, y0 - 1).otherwise(y0).cast("int")


def customer_age(profiles: DataFrame, offset: int = EPOCH_1900_OFFSET) -> DataFrame:
    """Age in completed years per distinct (customer, snapshot, birth time)."""
    rows = (profiles.select("customer_id", "partition_time", "birth_time")
            .where(F.col("partition_time").isNotNull()).distinct())
    age = completed_years(bank_date("birth_time", offset), bank_date("partition_time", offset))
    return rows.select("customer_id", "partition_time", "birth_time",
                       F.when(F.col("birth_time").isNotNull(), age).alias("age"))


def value_moves(df: DataFrame, key: str, time: str, value: str,
                old: str = "old_value", new: str = "new_value", prev: str = "prev_time",
                now: str = "time") -> DataFrame:
    """Keys whose ``value`` differs from their previous ``time`` (NULL-safe).

    Each time after a key's first is compared with the key's latest earlier
    time (gaps allowed); one row per key, consecutive pair of times and
    differing (old, new) value pair. Rows are first reduced to one set of
    values per (key, time), so the window runs on a small table.
    """
    rows = df.select(key, time, value).where(F.col(time).isNotNull())
    per_time = rows.groupBy(key, time).agg(F.collect_set(F.struct(F.col(value).alias("v"))).alias("vals"))
    w = Window.partitionBy(key).orderBy(time)
    paired = per_time.select(
        key, F.col(time).alias(now), "vals",
        F.lag(time).over(w).alias(prev), F.lag("vals").over(w).alias("_prev_vals")).where(F.col(prev).isNotNull())
    moves = paired.select(
        key, prev, now,
        F.explode(F.flatten(F.transform(
            "_prev_vals",
            lambda o: F.transform(F.filter("vals", lambda n: ~n["v"].eqNullSafe(o["v"])),
                                  lambda n: F.struct(o["v"].alias(old), n["v"].alias(new))))))
        .alias("m"))
    return moves.select(key, prev, now, f"m.{old}", f"m.{new}")


def location_moves(profiles: DataFrame, loc: str = "contact_loc") -> DataFrame:
    """Customers whose contact region differs from their previous snapshot (NULL-safe)."""
    return value_moves(profiles, "customer_id", "partition_time", loc, "old_loc", "new_loc")


def as_of_snapshot(events: DataFrame, profiles: DataFrame, actor: str = "actor_id", at: str = "action_time",
                   rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Every event with the customer's profile as it was known when the event happened.

    That is the latest snapshot at or before ``at``, its time in ``profile_time``; of
    several rows of a customer in that snapshot, one is taken whole. Events before the
    customer's first snapshot, or without customer or time, keep NULLs, so
    each event gives one row and later snapshots change nothing.

    A customer's snapshots become one row, a sorted array with an entry per
    snapshot. The events are shuffled once to meet it, and those of a very active customer
    are spread over tasks of about ``rows_per_task`` rows.
    """
    values = [c for c in PROFILE_COLUMNS if c not in ("customer_id", "partition_time")]
    known = profiles.where(F.col("customer_id").isNotNull() & F.col("partition_time").isNotNull())
    one = known.groupBy("customer_id", "partition_time").agg(F.max(F.struct(*values)).alias("row"))
    history = (one.groupBy(F.col("customer_id").alias(actor))
               .agg(F.collect_list(F.struct(F.col("partition_time").alias("profile_time"), "row")).alias("_history")))
    joined = spread_join(events, history, actor, "left", rows_per_task=rows_per_task)
    latest = F.array_max(F.filter("_history", lambda s: s["profile_time"] <= F.col(at)))
    return (joined.select(*events.columns, latest.alias("_latest"))
            .select(*events.columns, "_latest.profile_time", *[F.col(f"_latest.row.{c}").alias(c) for c in values]))


CURRENT_COLUMNS = PROFILE_COLUMNS + ["first_seen", "snapshots"]


def _current_of(rows: DataFrame, priority: Column, seen: Column) -> DataFrame:
    """Collapse candidate rows per customer: latest time wins, ties go to higher priority."""
    picked = rows.groupBy("customer_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in PROFILE_COLUMNS if c != "customer_id"]),
                 F.struct(F.col("partition_time"), priority)).alias("row"),
        F.min("first_seen").alias("first_seen"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(seen)))).alias("seen_times"))
    return picked.select("customer_id", "row.*", "first_seen", "seen_times",
                         F.size("seen_times").alias("snapshots"))


def current_profile(profiles: DataFrame) -> DataFrame:
    """All snapshots at once: one row per customer from its latest snapshot.

    Also keeps ``seen_times`` (the customer's distinct snapshot times),
    which makes re-merging a snapshot a no-op.
    """
    rows = profiles.where(F.col("partition_time").isNotNull()).withColumn("first_seen", F.col("partition_time"))
    return _current_of(rows, F.lit(0), F.array(F.col("partition_time")))


def upsert_snapshot(current: DataFrame | None, snap: DataFrame) -> DataFrame:
    """Merge one snapshot into the stored current table (keyed by customer_id).

    A customer missing from ``snap`` keeps its row (no deletes); a newer
    snapshot replaces the row; on equal times the stored row is kept, so
    re-applying a merged snapshot changes nothing.
    """
    new = (snap.where(F.col("partition_time").isNotNull())
           .withColumn("first_seen", F.col("partition_time"))
           .withColumn("seen_times", F.array(F.col("partition_time")))
           .withColumn("_prio", F.lit(0)))
    if current is None:
        rows = new
    else:
        rows = current.select(*PROFILE_COLUMNS, "first_seen", "seen_times", F.lit(1).alias("_prio")) \
            .unionByName(new.select(*PROFILE_COLUMNS, "first_seen", "seen_times", "_prio"))
    return _current_of(rows, F.col("_prio"), F.col("seen_times"))


def current_columns(current: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The stored current table restricted to the published columns."""
    return current.select(*CURRENT_COLUMNS, *extra)
