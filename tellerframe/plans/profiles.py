"""Profile jobs: sizes, cardinalities, region lists, snapshots, ages, moves and stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerframe.operators.activity import first_snapshots, snapshot, snapshot_times
from tellerframe.operators.history import (
    current_columns,
    current_profile,
    customer_age,
    location_moves,
    upsert_snapshot,
)
from tellerframe.operators.profiling import (
    approx_distinct,
    cardinalities,
    distinct_count_by,
    group_list,
    group_set,
    group_set_keep_keys,
    partition_sizes,
)
from tellerframe.operators.quality import (
    checks_table,
    count_violations,
    dependency_violations,
    row_count,
)
from tellerframe.operators.stats import bootstrap_intervals, group_means, linear_fit
from tellerframe.schemas import PROFILE_COLUMNS
from tellerframe.session import shared_dir
from tellerframe.sources.results import current_versions, new_folder, publish, published, result_place
from tellerframe.sources.tables import load_table, read_table, save_table


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_profile")


def profile_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct customers, regions, codes and region-code pairs (NULL is a value)."""
    return cardinalities(_profiles(spark, data_dir), customers="customer_id", regions="contact_loc",
                         codes="contact_code", pairs=["contact_loc", "contact_code"])


def approx_profile_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct counts of the same four quantities."""
    p = _profiles(spark, data_dir)
    return p.agg(approx_distinct("customer_id").alias("customers"),
                 approx_distinct("contact_loc").alias("regions"),
                 approx_distinct("contact_code").alias("codes"),
                 approx_distinct(["contact_loc", "contact_code"]).alias("pairs"))


def profiles_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-snapshot memberships per contact region, sorted by region."""
    return (distinct_count_by(_profiles(spark, data_dir), ["contact_loc"],
                              ["customer_id", "partition_time"], "members")
            .orderBy("contact_loc"))


def region_customer_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer id of every profile row per region, duplicates kept, sorted."""
    return group_list(_profiles(spark, data_dir), "contact_loc", "customer_id", "customers", "entries")


def members_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per snapshot and region, sorted, with their number."""
    return group_set(_profiles(spark, data_dir), ["partition_time", "contact_loc"], "customer_id",
                     "customers", "member_count")


def snapshot_region_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers of each snapshot and region, one per row, so that no region has to fit a row."""
    return (_profiles(spark, data_dir).where(F.col("customer_id").isNotNull())
            .select("partition_time", "contact_loc", "customer_id").distinct())


def approx_members_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct customers per snapshot and region."""
    return (_profiles(spark, data_dir).groupBy("partition_time", "contact_loc")
            .agg(approx_distinct("customer_id").cast("bigint").alias("member_count")))


def profile_at_snapshot(spark: SparkSession, data_dir: str, time_value=None) -> DataFrame:
    """Profile rows of one snapshot (by default the third earliest)."""
    p = _profiles(spark, data_dir)
    if time_value is None:
        times = first_snapshots(p, 3)
        if len(times) < 3:
            return p.limit(0)
        time_value = times[2]
    return snapshot(p, time_value)


def snapshot_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct snapshot times with their 0-based position."""
    return snapshot_times(_profiles(spark, data_dir))


def feed_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns per partition of the profile and of each event feed."""
    p = _profiles(spark, data_dir)
    e = read_table(spark, data_dir, "bank_event")
    return (partition_sizes(p, F.lit("profile")).unionByName(partition_sizes(e, F.col("theme"))))


def region_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null postal codes per contact region (NULL region a group)."""
    return group_set_keep_keys(_profiles(spark, data_dir), "contact_loc", "contact_code",
                               "codes", "code_count")


def code_region_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal codes reported under more than one region."""
    return dependency_violations(_profiles(spark, data_dir), "contact_code", "contact_loc",
                                 "regions", "region_count")


def members_total_check(p: DataFrame) -> DataFrame:
    """One row: 1 when memberships per region add up to distinct (customer, time, region)."""
    per_region = distinct_count_by(p, ["contact_loc"], ["customer_id", "partition_time"], "members")
    actual = per_region.agg(F.coalesce(F.sum("members"), F.lit(0)).alias("a"))
    expected = row_count(p.select("customer_id", "partition_time", "contact_loc").distinct(), "e")
    return actual.crossJoin(expected).select((F.col("a") == F.col("e")).cast("bigint").alias("ok"))


def profile_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes, cardinalities, ambiguous codes and a region total check, one row per check.

    The table is read once, into counts per combination of the audited
    fields; every check works on those.
    """
    shared_dir(spark)
    p = (_profiles(spark, data_dir).groupBy("customer_id", "partition_time", "contact_loc", "contact_code")
         .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    card = cardinalities(p, customers="customer_id", regions="contact_loc", codes="contact_code",
                         region_code_pairs=["contact_loc", "contact_code"])
    sizes = p.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows")).crossJoin(card)
    names = ["rows", "customers", "regions", "codes", "region_code_pairs"]
    stacked = sizes.select(F.expr(
        "stack({}, {}) AS (check, value)".format(
            len(names), ", ".join(f"'{n}', CAST({n} AS BIGINT)" for n in names))))
    return stacked.unionByName(checks_table([
        ("ambiguous_codes", count_violations(p, "contact_code", "contact_loc")),
        ("region_total_ok", members_total_check(p)),
    ]))


def _first_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _profiles(spark, data_dir)
    times = first_snapshots(p, 1)
    return snapshot(p, times[0]) if times else p.limit(0)


def gender_asset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean assets and profit per gender in the first snapshot, with 95% intervals."""
    return group_means(_first_snapshot(spark, data_dir), "gender",
                       [("aum", "n_aum", "aum"), ("net_profit", "n_profit", "profit")])


def profit_assets_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of profit on assets in the first snapshot, overall and per gender."""
    return linear_fit(_first_snapshot(spark, data_dir), "aum", "net_profit", by="gender")


def asset_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% bootstrap intervals of mean assets, mean profit and the profit-on-assets line in the first snapshot."""
    found = bootstrap_intervals(_first_snapshot(spark, data_dir), "aum", "net_profit", by="gender")
    return found.withColumn("measure", F.regexp_replace("measure", "^mean_net_profit$", "mean_profit"))


def customer_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age in completed years per customer and snapshot."""
    return customer_age(_profiles(spark, data_dir))


def location_moves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose contact region changed since their previous snapshot."""
    return location_moves(_profiles(spark, data_dir))


def current_customer_profile(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """Upsert the snapshots that are new into the stored current table; return its state.

    The table is kept at ``place``. It remembers each merged snapshot by its number of rows
    and a sum of their hashes. A run merges all snapshots it doesn't know in one write, and changes nothing if it
    knows them all. If a merged snapshot has changed since or is gone, the table is built again from all.
    """
    place = place or result_place(spark, "current_customer_profile", data_dir)
    p = _profiles(spark, data_dir).where(F.col("partition_time").isNotNull())
    digest = F.sum(F.xxhash64(*PROFILE_COLUMNS).cast("decimal(38, 0)")).cast("string")
    seen = {r[0]: (r[1], r[2]) for r in p.groupBy("partition_time").agg(F.count(F.lit(1)), digest).collect()}
    stored = current_versions(spark, place)
    merged = {r[0]: (r[1], r[2]) for r in load_table(spark, f"{stored[''].folder}/merged").collect()} if stored else {}
    if not stored or merged != seen:
        kept = all(seen.get(t) == v for t, v in merged.items())
        new = [t for t in seen if t not in merged or not kept]
        current = published(spark, place) if stored and kept else None
        folder = new_folder(place)
        spark.createDataFrame([(t, *v) for t, v in seen.items()], "time bigint, rows bigint, digest string").coalesce(1).write.parquet(f"{folder}/merged")
        publish(upsert_snapshot(current, p.where(F.col("partition_time").isin(new))), place, folder=folder)
    return current_columns(published(spark, place))


def current_customer_profile_at_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same table computed from all snapshots in one aggregation."""
    return current_columns(current_profile(_profiles(spark, data_dir)))


PROFILE_CARDINALITIES_SQL = """
SELECT COUNT(DISTINCT customer_id) AS customers,
       COUNT(DISTINCT {'v': contact_loc}) AS regions,
       COUNT(DISTINCT {'v': contact_code}) AS codes,
       COUNT(DISTINCT {'a': contact_loc, 'b': contact_code}) AS pairs
FROM customer_profile
"""

PROFILES_PER_REGION_SQL = """
SELECT contact_loc, COUNT(DISTINCT {'c': customer_id, 't': partition_time}) AS members
FROM customer_profile GROUP BY contact_loc ORDER BY contact_loc
"""

REGION_CUSTOMER_LISTS_SQL = """
SELECT contact_loc, list_sort(list(customer_id)) AS customers, COUNT(*) AS entries
FROM customer_profile GROUP BY contact_loc
"""

MEMBERS_BY_SNAPSHOT_SQL = """
SELECT partition_time, contact_loc, list_sort(list(DISTINCT customer_id)) AS customers,
       CAST(COUNT(DISTINCT customer_id) AS INTEGER) AS member_count
FROM customer_profile GROUP BY partition_time, contact_loc
"""

SNAPSHOT_REGION_CUSTOMERS_SQL = """
SELECT DISTINCT partition_time, contact_loc, customer_id FROM customer_profile WHERE customer_id IS NOT NULL
"""

PROFILE_AT_SNAPSHOT_SQL = """
SELECT * FROM customer_profile WHERE partition_time = (
  SELECT partition_time FROM (SELECT DISTINCT partition_time FROM customer_profile
                              WHERE partition_time IS NOT NULL) ORDER BY partition_time LIMIT 1 OFFSET 2)
"""

SNAPSHOT_TIMES_SQL = """
SELECT partition_time, CAST(ROW_NUMBER() OVER (ORDER BY partition_time) - 1 AS INTEGER) AS snapshot_index
FROM (SELECT DISTINCT partition_time FROM customer_profile WHERE partition_time IS NOT NULL)
ORDER BY partition_time
"""

FEED_PARTITION_SIZES_SQL = """
SELECT 'profile' AS feed, partition_time, COUNT(*) AS row_count, 15 AS column_count
FROM customer_profile GROUP BY partition_time
UNION ALL
SELECT theme, partition_time, COUNT(*), 11 FROM bank_event GROUP BY theme, partition_time
"""

REGION_POSTAL_CODES_SQL = """
SELECT contact_loc,
       COALESCE(list_sort(list(DISTINCT contact_code) FILTER (WHERE contact_code IS NOT NULL)), []) AS codes,
       CAST(COUNT(DISTINCT contact_code) AS INTEGER) AS code_count
FROM customer_profile GROUP BY contact_loc
"""

CODE_REGION_CONFLICTS_SQL = """
WITH pairs AS (SELECT DISTINCT contact_code, contact_loc FROM customer_profile
               WHERE contact_code IS NOT NULL AND contact_loc IS NOT NULL)
SELECT contact_code, list_sort(list(contact_loc)) AS regions, CAST(COUNT(*) AS INTEGER) AS region_count
FROM pairs GROUP BY contact_code HAVING COUNT(*) > 1
"""

PROFILE_AUDIT_SQL = f"""
WITH card AS ({PROFILE_CARDINALITIES_SQL}),
amb AS (SELECT COUNT(*) AS n FROM ({CODE_REGION_CONFLICTS_SQL})),
mem AS (SELECT SUM(members) AS a FROM ({PROFILES_PER_REGION_SQL})),
tri AS (SELECT COUNT(*) AS e FROM (SELECT DISTINCT customer_id, partition_time, contact_loc FROM customer_profile))
SELECT 'rows' AS "check", (SELECT COUNT(*) FROM customer_profile) AS value
UNION ALL SELECT 'customers', customers FROM card
UNION ALL SELECT 'regions', regions FROM card
UNION ALL SELECT 'codes', codes FROM card
UNION ALL SELECT 'region_code_pairs', pairs FROM card
UNION ALL SELECT 'ambiguous_codes', n FROM amb
UNION ALL SELECT 'region_total_ok', CASE WHEN a = e THEN 1 ELSE 0 END FROM mem, tri
"""

_FIRST_SNAPSHOT_SQL = """
first_snap AS (SELECT * FROM customer_profile
               WHERE partition_time = (SELECT MIN(partition_time) FROM customer_profile))
"""

GENDER_ASSET_STATS_SQL = f"""
WITH {_FIRST_SNAPSHOT_SQL},
g AS (SELECT gender, COUNT(aum) AS n_aum, AVG(aum) AS mean_aum, STDDEV_SAMP(aum) AS sd_aum,
             COUNT(net_profit) AS n_profit, AVG(net_profit) AS mean_profit, STDDEV_SAMP(net_profit) AS sd_profit
      FROM first_snap GROUP BY gender)
SELECT gender, n_aum, mean_aum,
       CASE WHEN n_aum >= 2 THEN mean_aum - 1.96 * sd_aum / SQRT(n_aum) END AS aum_low,
       CASE WHEN n_aum >= 2 THEN mean_aum + 1.96 * sd_aum / SQRT(n_aum) END AS aum_high,
       n_profit, mean_profit,
       CASE WHEN n_profit >= 2 THEN mean_profit - 1.96 * sd_profit / SQRT(n_profit) END AS profit_low,
       CASE WHEN n_profit >= 2 THEN mean_profit + 1.96 * sd_profit / SQRT(n_profit) END AS profit_high
FROM g
"""

PROFIT_ASSETS_REGRESSION_SQL = f"""
WITH {_FIRST_SNAPSHOT_SQL},
d AS (SELECT 'all' AS grp, aum, net_profit FROM first_snap WHERE aum IS NOT NULL AND net_profit IS NOT NULL
      UNION ALL
      SELECT gender, aum, net_profit FROM first_snap
      WHERE aum IS NOT NULL AND net_profit IS NOT NULL AND gender IS NOT NULL),
s AS (SELECT grp, COUNT(*) AS n, REGR_SXX(net_profit, aum) AS sxx, REGR_SXY(net_profit, aum) AS sxy,
             REGR_SYY(net_profit, aum) AS syy, AVG(aum) AS mx, AVG(net_profit) AS my FROM d GROUP BY grp),
f AS (SELECT *, sxy / NULLIF(sxx, 0) AS b, GREATEST(syy - sxy * sxy / NULLIF(sxx, 0), 0) / NULLIF(n - 2, 0) AS s2
      FROM s)
SELECT grp AS "group", n,
       CASE WHEN n >= 2 AND sxx <> 0 THEN b END AS slope,
       CASE WHEN n >= 2 AND sxx <> 0 THEN my - b * mx END AS intercept,
       CASE WHEN n >= 3 AND sxx <> 0 THEN SQRT(s2 / sxx) END AS slope_se,
       CASE WHEN n >= 3 AND sxx <> 0 THEN SQRT(s2 * (1.0 / n + mx * mx / sxx)) END AS intercept_se
FROM f
"""

CUSTOMER_AGE_SQL = """
WITH r AS (SELECT DISTINCT customer_id, partition_time, birth_time FROM customer_profile
           WHERE partition_time IS NOT NULL),
d AS (SELECT *, CAST(DATE '1970-01-01' + CAST(FLOOR((birth_time - 2208988800) / 86400) AS INTEGER) AS DATE) AS bd,
                CAST(DATE '1970-01-01' + CAST(FLOOR((partition_time - 2208988800) / 86400) AS INTEGER) AS DATE) AS sd
      FROM r)
SELECT customer_id, partition_time, birth_time,
       CAST(CASE WHEN birth_time IS NULL THEN NULL
            WHEN bd + TO_YEARS(CAST(year(sd) - year(bd) AS INTEGER)) > sd THEN year(sd) - year(bd) - 1
            ELSE year(sd) - year(bd) END AS INTEGER) AS age
FROM d
"""

LOCATION_MOVES_SQL = """
WITH t AS (SELECT DISTINCT customer_id, partition_time FROM customer_profile WHERE partition_time IS NOT NULL),
p AS (SELECT customer_id, partition_time AS time,
             LAG(partition_time) OVER (PARTITION BY customer_id ORDER BY partition_time) AS prev_time FROM t),
l AS (SELECT DISTINCT customer_id, partition_time, contact_loc FROM customer_profile
      WHERE partition_time IS NOT NULL)
SELECT p.customer_id, p.prev_time, p.time, o.contact_loc AS old_loc, n.contact_loc AS new_loc
FROM p JOIN l o ON o.customer_id = p.customer_id AND o.partition_time = p.prev_time
       JOIN l n ON n.customer_id = p.customer_id AND n.partition_time = p.time
WHERE p.prev_time IS NOT NULL AND o.contact_loc IS DISTINCT FROM n.contact_loc
"""


def region_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows per (region, customer): the long form of the region customer lists.

    One row per pair instead of one list per region, so a region holding a
    large share of the rows never has to fit in a single row.
    """
    return (_profiles(spark, data_dir).groupBy("contact_loc", "customer_id")
            .agg(F.count(F.lit(1)).alias("entries")))


REGION_CUSTOMER_COUNTS_SQL = """
SELECT contact_loc, customer_id, COUNT(*) AS entries FROM customer_profile GROUP BY contact_loc, customer_id
"""
