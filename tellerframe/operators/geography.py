"""Region, postal-code and ATM maps, and the customer-to-ATM usage graph.

The small mapping tables (postal code to region, manual overrides) are
joined without hints: adaptive execution measures them at runtime and turns
the join into a broadcast only when they are below the broadcast threshold.
Machine, zip and customer lists are built from distinct pairs, so repeated
events never reach the final shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerframe.functions.columns import json_attr, payload_fields
from tellerframe.operators.profiling import group_set

DEFAULT_REGION = "O"


def feed_rows(events: DataFrame, theme: str) -> DataFrame:
    """Rows of one feed (theme compared exactly)."""
    return events.where(F.col("theme") == F.lit(theme))


def with_payload(events: DataFrame) -> DataFrame:
    """Events plus the payload fields the jobs read, parsed once per row."""
    return events.select("*", *payload_fields("attrs"))


def filter_attr(events: DataFrame, path: str, equals: str | None = None) -> DataFrame:
    """Events whose payload field at ``path`` is present (or equals ``equals``, as text)."""
    value = json_attr("attrs", path)
    return events.where(value.isNotNull() if equals is None else value == F.lit(equals))


def atm_rows(events: DataFrame) -> DataFrame:
    """ATM feed rows with their payload fields."""
    return with_payload(feed_rows(events, "atm"))


def profile_pairs(profiles: DataFrame) -> DataFrame:
    """Distinct (contact_code, contact_loc) with both present, over all snapshots."""
    return (profiles.select("contact_code", "contact_loc")
            .where(F.col("contact_code").isNotNull() & F.col("contact_loc").isNotNull())
            .distinct())


def machine_pairs(atm: DataFrame) -> DataFrame:
    """Distinct (channel_id, address_zipcode) of ATM rows with both present."""
    return (atm.select("channel_id", "address_zipcode")
            .where(F.col("channel_id").isNotNull() & F.col("address_zipcode").isNotNull())
            .distinct())


def resolve_mapping(pairs: DataFrame, overrides: DataFrame) -> DataFrame:
    """One region per postal code: the override when listed, else the smallest candidate.

    Output: contact_code, region, source ('override' or 'profile'), candidates.
    """
    cand = pairs.groupBy("contact_code").agg(
        F.min("contact_loc").alias("_first"), F.count(F.lit(1)).cast("int").alias("candidates"))
    ov = overrides.select("contact_code", F.col("contact_loc").alias("_override"))
    joined = cand.join(ov, "contact_code", "full_outer")
    return joined.select(
        "contact_code",
        F.coalesce("_override", "_first").alias("region"),
        F.when(F.col("_override").isNotNull(), F.lit("override")).otherwise(F.lit("profile")).alias("source"),
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
    )


def assign_region(df: DataFrame, code: str, mapping: DataFrame,
                  default: str = DEFAULT_REGION) -> DataFrame:
    """Add ``region`` for the postal code in ``code``; unknown or NULL codes get ``default``."""
    m = mapping.select(F.col("contact_code").alias("_code"), F.col("region").alias("_region"))
    return (df.join(m, df[code] == m["_code"], "left")
            .withColumn("region", F.coalesce("_region", F.lit(default)))
            .drop("_code", "_region"))


def region_machines(machines: DataFrame, mapping: DataFrame, default: str = DEFAULT_REGION) -> DataFrame:
    """Machines per region through their postal code; a machine with two codes counts twice."""
    located = assign_region(machines, "address_zipcode", mapping, default)
    return (located.groupBy("region")
            .agg(F.sort_array(F.collect_list("channel_id")).alias("machines"))
            .withColumn("machine_count", F.size("machines")))


def key_coverage(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Distinct non-null left keys found, and not found, among right keys, in one pass."""
    lk = left.select(F.col(left_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    rk = (right.select(F.col(right_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
          .withColumn("_hit", F.lit(True)))
    j = lk.join(rk, "_k", "left")
    return j.agg(F.count_if(F.col("_hit").isNotNull()).alias("matched"),
                 F.count_if(F.col("_hit").isNull()).alias("unmatched"),
                 F.count(F.lit(1)).alias("total"))


def usage_rows(atm: DataFrame) -> DataFrame:
    """ATM rows with both a customer and a machine."""
    return atm.where(F.col("actor_id").isNotNull() & F.col("channel_id").isNotNull())


def usage_edges(atm: DataFrame) -> DataFrame:
    """Customer-to-ATM edges weighted by number of events."""
    return (usage_rows(atm).groupBy("actor_id", "channel_id")
            .agg(F.count(F.lit(1)).alias("events")))


def machine_customers(atm: DataFrame) -> DataFrame:
    """Distinct customers per ATM, sorted, with their number."""
    return group_set(usage_rows(atm), "channel_id", "actor_id", "customers", "customer_count")


def customer_machines(atm: DataFrame) -> DataFrame:
    """Distinct ATMs per customer, sorted, with their number."""
    return group_set(usage_rows(atm), "actor_id", "channel_id", "machines", "machine_count")


def machine_users_by_snapshot(atm: DataFrame) -> DataFrame:
    """Distinct customers per (load partition, ATM), using the events' own times."""
    return group_set(usage_rows(atm), ["partition_time", "channel_id"], "actor_id",
                     "customers", "customer_count")


def dot_lines(edges: DataFrame, quote: bool = False) -> DataFrame:
    """One ``customer -> machine`` line per distinct edge."""
    pairs = edges.select("actor_id", "channel_id").distinct()
    if quote:
        def q(c: str):
            return F.concat(F.lit('"'), F.replace(F.col(c), F.lit('"'), F.lit('\\"')), F.lit('"'))

        return pairs.select(F.concat(q("actor_id"), F.lit(" -> "), q("channel_id")).alias("line"))
    return pairs.select(F.concat_ws(" -> ", "actor_id", "channel_id").alias("line"))


def shared_customers(atm: DataFrame, chunk: int = 1024) -> DataFrame:
    """ATM pairs (a < b) and the number of distinct customers who used both.

    Works on distinct (customer, machine) pairs, so repeated visits never
    multiply, and each joined row contributes exactly one shared customer.

    The self-join on the customer emits m*(m-1)/2 rows for a customer with m
    machines, all in one task if left alone, while that customer's input is
    only m small rows (too small for skew detection by size). Customers with
    more than ``chunk`` machines are therefore split: their first-side rows
    are spread over ceil(m / chunk) buckets by machine, and their
    second-side rows are copied to each bucket, so every task pairs at most
    about ``chunk`` machines with the customer's others. Customers with
    fewer machines use one bucket and are not copied.
    """
    pairs = usage_rows(atm).select("actor_id", "channel_id").distinct()
    sizes = pairs.groupBy("actor_id").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(chunk)).cast("int").alias("_buckets"))
    sized = pairs.join(sizes, "actor_id")
    a = sized.select("actor_id", F.col("channel_id").alias("machine_a"),
                     F.pmod(F.xxhash64("channel_id"), F.col("_buckets")).cast("int").alias("_bucket"))
    b = sized.select("actor_id", F.col("channel_id").alias("machine_b"),
                     F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)).alias("_bucket"))
    return (a.join(b, ["actor_id", "_bucket"]).where(F.col("machine_a") < F.col("machine_b"))
            .groupBy("machine_a", "machine_b").agg(F.count(F.lit(1)).alias("shared")))


def region_usage(atm: DataFrame, mapping: DataFrame, default: str = DEFAULT_REGION) -> DataFrame:
    """ATM events and distinct customers per region of the machine's postal code.

    Events are counted per postal code and customer before the mapping joins.
    """
    counts = atm.groupBy("actor_id", "address_zipcode").agg(F.count(F.lit(1)).alias("_n"))
    located = assign_region(counts, "address_zipcode", mapping, default)
    return located.groupBy("region").agg(F.sum("_n").alias("events"),
                                         F.count_distinct("actor_id").alias("customers"))


def region_flows(atm: DataFrame, profiles: DataFrame, mapping: DataFrame, default: str = DEFAULT_REGION) -> DataFrame:
    """ATM events and distinct customers per home region and region of the machine.

    A customer's home is its contact region in the snapshot of the event's own load partition (the
    smallest of several), ``default`` where there is none. Events are counted per customer, partition and
    postal code first, so an active customer brings few rows to the joins.
    """
    home = (profiles.where(F.col("contact_loc").isNotNull()).groupBy(F.col("customer_id").alias("actor_id"), "partition_time")
            .agg(F.min("contact_loc").alias("home_region")))
    counts = atm.groupBy("actor_id", "partition_time", "address_zipcode").agg(F.count(F.lit(1)).alias("_n"))
    located = assign_region(counts.join(home, ["actor_id", "partition_time"], "left"), "address_zipcode", mapping, default)
    return (located.groupBy(F.coalesce("home_region", F.lit(default)).alias("home_region"), F.col("region").alias("atm_region"))
            .agg(F.sum("_n").alias("events"), F.count_distinct("actor_id").alias("customers")))
