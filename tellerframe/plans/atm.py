"""ATM and region jobs: payload fields, usage graph, region maps, dependency checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerframe.operators.geography import (
    atm_rows,
    customer_machines,
    dot_lines,
    feed_rows,
    key_coverage,
    machine_customers,
    machine_pairs,
    machine_users_by_snapshot,
    profile_pairs,
    region_flows,
    region_machines,
    region_usage,
    resolve_mapping,
    shared_customers,
    usage_edges,
    with_payload,
)
from tellerframe.operators.history import value_moves
from tellerframe.operators.profiling import (
    count_by,
    distinct_count_by,
    group_set,
    group_set_keep_keys,
)
from tellerframe.operators.quality import (
    checks_table,
    count_violations,
    dependency_violations,
    reconcile,
    row_count,
)
from tellerframe.session import shared_dir
from tellerframe.sources.results import current_versions, make_current, new_folder, result_place
from tellerframe.sources.tables import read_table

log = logging.getLogger(__name__)

EVENT_READ = ["actor_id", "channel_id", "attrs", "theme", "partition_time"]


def _atm(spark: SparkSession, data_dir: str) -> DataFrame:
    return atm_rows(read_table(spark, data_dir, "bank_event"))


def payload_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card level, transaction type, postal code and target account of every event."""
    ev = read_table(spark, data_dir, "bank_event").select(*EVENT_READ)
    return with_payload(ev).select("actor_id", "theme", "channel_id", "partition_time",
                                   "card_level", "trans_type", "address_zipcode", "target_acct_nbr")


def atm_transaction_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ATM transaction types (NULL when some row has none)."""
    return _atm(spark, data_dir).select("trans_type").distinct()


def atm_events_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """ATM events per machine postal code."""
    return count_by(_atm(spark, data_dir), "address_zipcode", name="events")


def busiest_zip(atm: DataFrame) -> str | None:
    """The non-null postal code with most ATM rows, ties to the smallest."""
    row = (atm.where(F.col("address_zipcode").isNotNull())
           .groupBy("address_zipcode").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), "address_zipcode").limit(1).collect())
    return row[0][0] if row else None


def zip_event_lookup(spark: SparkSession, data_dir: str, zipcode: str | None = None) -> DataFrame:
    """All ATM rows recorded at one postal code, 11 columns unchanged."""
    ev = read_table(spark, data_dir, "bank_event")
    atm = atm_rows(ev)
    if zipcode is None:
        zipcode = busiest_zip(atm)
    return atm.where(F.col("address_zipcode") == F.lit(zipcode)).select(*ev.columns)


def card_level_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-feed events per non-null card level, most frequent first."""
    card = with_payload(feed_rows(read_table(spark, data_dir, "bank_event"), "cc_txn"))
    return (count_by(card.where(F.col("card_level").isNotNull()), "card_level", name="events")
            .orderBy(F.desc("events"), "card_level"))


def atm_usage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-to-ATM edges weighted by events."""
    return usage_edges(feed_rows(read_table(spark, data_dir, "bank_event"), "atm"))


def customer_atm_dot_export(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """Distinct ``customer -> machine`` lines, written as UTF-8 text files.

    The files are in ``text`` of the current folder of ``place`` and replace those of an earlier run.
    """
    lines = dot_lines(feed_rows(read_table(spark, data_dir, "bank_event"), "atm")
                      .where(F.col("actor_id").isNotNull() & F.col("channel_id").isNotNull()))
    place = place or result_place(spark, "customer_atm_dot_export", data_dir)
    folder = new_folder(place)
    lines.write.text(f"{folder}/text")
    make_current(spark, place, folder)
    return spark.read.text(f"{current_versions(spark, place)[''].folder}/text").withColumnRenamed("value", "line")


def machine_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per ATM."""
    return machine_customers(feed_rows(read_table(spark, data_dir, "bank_event"), "atm"))


def customer_machines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ATMs per customer."""
    return customer_machines(feed_rows(read_table(spark, data_dir, "bank_event"), "atm"))


def machine_users_by_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per ATM and load period."""
    return machine_users_by_snapshot(feed_rows(read_table(spark, data_dir, "bank_event"), "atm"))


def shared_atm_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """ATM pairs and the number of customers who used both."""
    return shared_customers(feed_rows(read_table(spark, data_dir, "bank_event"), "atm"))


def postal_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal code to region from profiles and manual overrides."""
    return resolve_mapping(profile_pairs(read_table(spark, data_dir, "customer_profile")),
                           read_table(spark, data_dir, "zip_override"))


def postal_region_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every postal code seen in profiles or overrides with exactly one region."""
    return postal_mapping(spark, data_dir)


def region_atm_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines per region of their postal code (unknown codes go to 'O').

    Runs the map's checks first and logs any that fail, without stopping:
    codes under several regions, machines with several codes, and machine
    counts per region against the number of machine pairs. The checks are
    gathered into one small table and read in one job.
    """
    rmap, code_conflicts, machine_conflicts, checks = region_atm_map_checked(spark, data_dir)
    summary = (checks.select("check", "ok", F.lit(0).cast("bigint").alias("n"))
               .unionByName(row_count(code_conflicts, "n").select(
                   F.lit("code_region_conflicts").alias("check"), F.lit(True).alias("ok"), "n"))
               .unionByName(row_count(machine_conflicts, "n").select(
                   F.lit("machine_zip_conflicts").alias("check"), F.lit(True).alias("ok"), "n")))
    for row in summary.collect():
        if not row["ok"]:
            log.warning("region map check failed: %s", row["check"])
        elif row["n"]:
            log.warning("%s: %d keys with more than one value", row["check"], row["n"])
    return rmap


def region_atm_map_checked(spark: SparkSession, data_dir: str):
    """The region map with its checks: code conflicts, machine conflicts, and totals.

    Returns (map, code_region_conflicts, machine_zip_conflicts, reconciliation).
    The machine pairs and the code mapping are small derived tables used
    several times; they are checkpointed once, so the events are scanned
    and their payloads parsed a single time.
    """
    shared_dir(spark)
    atm = _atm(spark, data_dir)
    profiles = read_table(spark, data_dir, "customer_profile")
    pairs = machine_pairs(atm).checkpoint()
    mapping = postal_mapping(spark, data_dir).checkpoint()
    rmap = region_machines(pairs, mapping)
    checks = reconcile([("machines_per_region",
                         rmap.agg(F.coalesce(F.sum("machine_count"), F.lit(0))), row_count(pairs))])
    return (rmap,
            dependency_violations(profile_pairs(profiles), "contact_code", "contact_loc", "regions",
                                  "region_count"),
            dependency_violations(pairs, "channel_id", "address_zipcode", "zipcodes", "zip_count"),
            checks)


def atm_zip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ATM postal codes that are, and are not, profile postal codes."""
    return key_coverage(_atm(spark, data_dir), read_table(spark, data_dir, "customer_profile"),
                        "address_zipcode", "contact_code")


def zip_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """ATMs per postal code."""
    return group_set(machine_pairs(_atm(spark, data_dir)), "address_zipcode", "channel_id",
                     "machines", "machine_count")


def machine_zip_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ATMs reporting more than one postal code."""
    return dependency_violations(_atm(spark, data_dir), "channel_id", "address_zipcode",
                                 "zipcodes", "zip_count")


def zip_account_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ATM postal codes whose events target more than one account."""
    return dependency_violations(_atm(spark, data_dir), "address_zipcode", "target_acct_nbr",
                                 "accounts", "account_count")


def account_zip_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target accounts seen at ATMs of more than one postal code."""
    return dependency_violations(_atm(spark, data_dir), "target_acct_nbr", "address_zipcode",
                                 "zipcodes", "zip_count")


def region_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sizes of the region maps against independently counted totals.

    Profiles and events are read once each, into the distinct values that the totals need.
    """
    shared_dir(spark)
    p = (read_table(spark, data_dir, "customer_profile")
         .select("customer_id", "partition_time", "contact_loc", "contact_code").distinct().checkpoint())
    codes = group_set_keep_keys(p, "contact_loc", "contact_code", "codes", "code_count")
    codes_expected = row_count(p.select("contact_loc", "contact_code")
                               .where(F.col("contact_code").isNotNull()).distinct())
    pairs = machine_pairs(_atm(spark, data_dir)).checkpoint()
    rmap = region_machines(pairs, resolve_mapping(profile_pairs(p), read_table(spark, data_dir, "zip_override")))
    members = distinct_count_by(p, ["contact_loc"], ["customer_id", "partition_time"], "members")
    members_expected = row_count(p.select("customer_id", "partition_time", "contact_loc").distinct())

    def total(df: DataFrame, c: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(c), F.lit(0)))

    return reconcile([
        ("codes_per_region", total(codes, "code_count"), codes_expected),
        ("machines_per_region", total(rmap, "machine_count"), row_count(pairs)),
        ("members_per_region", total(members, "members"), members_expected),
    ])


def region_atm_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """ATM events and distinct customers per region of the machine's postal code."""
    return region_usage(_atm(spark, data_dir), postal_mapping(spark, data_dir))


def region_atm_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """ATM events and customers from each home region to each region of machines."""
    return region_flows(_atm(spark, data_dir), read_table(spark, data_dir, "customer_profile"), postal_mapping(spark, data_dir))


def machine_zip_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ATMs whose postal code changes between consecutive load partitions.

    Per machine, the postal codes reported in each load partition (non-null
    codes only) are compared with those of the machine's previous partition;
    one row per machine, partition pair and differing (old, new) code pair.
    """
    atm = _atm(spark, data_dir).where(F.col("channel_id").isNotNull() & F.col("address_zipcode").isNotNull())
    return value_moves(atm, "channel_id", "partition_time", "address_zipcode", "old_zip", "new_zip")


def atm_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """ATM feed audit: sizes, distinct types and codes, dependency checks, events total.

    Events are read and parsed once, into counts per combination of the audited fields.
    """
    shared_dir(spark)
    atm = (_atm(spark, data_dir).groupBy("channel_id", "address_zipcode", "target_acct_nbr", "trans_type")
           .agg(F.count(F.lit(1)).alias("events")).checkpoint())
    sizes = atm.agg(F.coalesce(F.sum("events"), F.lit(0)).alias("rows"),
                    F.count_distinct(F.struct("trans_type")).alias("types"),
                    F.count_distinct(F.struct("address_zipcode")).alias("zips"))
    per_zip = atm.groupBy("address_zipcode").agg(F.sum("events").alias("events"))
    zip_total = (per_zip.agg(F.coalesce(F.sum("events"), F.lit(0)).alias("s"))
                 .crossJoin(sizes.select("rows"))
                 .select((F.col("s") == F.col("rows")).cast("bigint")))
    return checks_table([
        ("atm_rows", sizes.select("rows")),
        ("trans_types", sizes.select("types")),
        ("zipcodes", sizes.select("zips")),
        ("zips_with_several_accounts", count_violations(atm, "address_zipcode", "target_acct_nbr")),
        ("accounts_with_several_zips", count_violations(atm, "target_acct_nbr", "address_zipcode")),
        ("machines_with_several_zips", count_violations(atm, "channel_id", "address_zipcode")),
        ("zip_total_ok", zip_total),
    ])


# The payload as SQL: unwrap a JSON string literal once, then read paths;
# invalid JSON gives NULL for every path.
PAYLOAD_VIEW_SQL = """
ev AS (SELECT *, CASE WHEN json_valid(attrs) THEN
                   CASE WHEN json_type(attrs) = 'VARCHAR' THEN attrs->>'$' ELSE attrs END END AS _p
       FROM bank_event),
pe AS (SELECT *,
         CASE WHEN json_valid(_p) THEN _p->>'$.channel.card_level' END AS card_level,
         CASE WHEN json_valid(_p) THEN _p->>'$.action.trans_type' END AS trans_type,
         CASE WHEN json_valid(_p) THEN _p->>'$.channel.address_zipcode' END AS address_zipcode,
         CASE WHEN json_valid(_p) THEN _p->>'$.object.target_acct_nbr' END AS target_acct_nbr
       FROM ev),
atm AS (SELECT * FROM pe WHERE theme = 'atm')
"""

PAYLOAD_FIELDS_SQL = f"""
WITH {PAYLOAD_VIEW_SQL}
SELECT actor_id, theme, channel_id, partition_time, card_level, trans_type, address_zipcode, target_acct_nbr
FROM pe
"""

ATM_TRANSACTION_TYPES_SQL = f"WITH {PAYLOAD_VIEW_SQL} SELECT DISTINCT trans_type FROM atm"

ATM_EVENTS_PER_ZIP_SQL = f"""
WITH {PAYLOAD_VIEW_SQL} SELECT address_zipcode, COUNT(*) AS events FROM atm GROUP BY address_zipcode
"""

ZIP_EVENT_LOOKUP_SQL = f"""
WITH {PAYLOAD_VIEW_SQL},
z AS (SELECT address_zipcode FROM atm WHERE address_zipcode IS NOT NULL
      GROUP BY address_zipcode ORDER BY COUNT(*) DESC, address_zipcode LIMIT 1)
SELECT actor_type, actor_id, action_type, action_time, object_type, object_id, channel_type, channel_id,
       attrs, theme, partition_time
FROM atm WHERE address_zipcode = (SELECT address_zipcode FROM z)
"""

CARD_LEVEL_FREQUENCY_SQL = f"""
WITH {PAYLOAD_VIEW_SQL}
SELECT card_level, COUNT(*) AS events FROM pe WHERE theme = 'cc_txn' AND card_level IS NOT NULL
GROUP BY card_level ORDER BY events DESC, card_level
"""

_USAGE_SQL = """
usage AS (SELECT actor_id, channel_id, partition_time FROM bank_event
          WHERE theme = 'atm' AND actor_id IS NOT NULL AND channel_id IS NOT NULL)
"""

ATM_USAGE_EDGES_SQL = f"""
WITH {_USAGE_SQL} SELECT actor_id, channel_id, COUNT(*) AS events FROM usage GROUP BY actor_id, channel_id
"""

CUSTOMER_ATM_DOT_EXPORT_SQL = f"""
WITH {_USAGE_SQL} SELECT DISTINCT actor_id || ' -> ' || channel_id AS line FROM usage
"""

MACHINE_CUSTOMERS_SQL = f"""
WITH {_USAGE_SQL}
SELECT channel_id, list_sort(list(DISTINCT actor_id)) AS customers,
       CAST(COUNT(DISTINCT actor_id) AS INTEGER) AS customer_count
FROM usage GROUP BY channel_id
"""

CUSTOMER_MACHINES_SQL = f"""
WITH {_USAGE_SQL}
SELECT actor_id, list_sort(list(DISTINCT channel_id)) AS machines,
       CAST(COUNT(DISTINCT channel_id) AS INTEGER) AS machine_count
FROM usage GROUP BY actor_id
"""

MACHINE_USERS_BY_SNAPSHOT_SQL = f"""
WITH {_USAGE_SQL}
SELECT partition_time, channel_id, list_sort(list(DISTINCT actor_id)) AS customers,
       CAST(COUNT(DISTINCT actor_id) AS INTEGER) AS customer_count
FROM usage GROUP BY partition_time, channel_id
"""

SHARED_ATM_CUSTOMERS_SQL = f"""
WITH {_USAGE_SQL}, d AS (SELECT DISTINCT actor_id, channel_id FROM usage)
SELECT a.channel_id AS machine_a, b.channel_id AS machine_b, COUNT(*) AS shared
FROM d a JOIN d b ON a.actor_id = b.actor_id AND a.channel_id < b.channel_id
GROUP BY a.channel_id, b.channel_id
"""

_MAPPING_SQL = """
pp AS (SELECT DISTINCT contact_code, contact_loc FROM customer_profile
       WHERE contact_code IS NOT NULL AND contact_loc IS NOT NULL),
cand AS (SELECT contact_code, MIN(contact_loc) AS first_loc, COUNT(*) AS n FROM pp GROUP BY contact_code),
mapping AS (
  SELECT COALESCE(c.contact_code, o.contact_code) AS contact_code,
         COALESCE(o.contact_loc, c.first_loc) AS region,
         CASE WHEN o.contact_loc IS NOT NULL THEN 'override' ELSE 'profile' END AS source,
         CAST(COALESCE(c.n, 0) AS INTEGER) AS candidates
  FROM cand c FULL OUTER JOIN zip_override o ON c.contact_code = o.contact_code)
"""

POSTAL_REGION_MAPPING_SQL = f"WITH {_MAPPING_SQL} SELECT * FROM mapping"

_MACHINE_PAIRS_SQL = """
mp AS (SELECT DISTINCT channel_id, address_zipcode FROM atm
       WHERE channel_id IS NOT NULL AND address_zipcode IS NOT NULL)
"""

REGION_ATM_MAP_SQL = f"""
WITH {PAYLOAD_VIEW_SQL}, {_MAPPING_SQL}, {_MACHINE_PAIRS_SQL}
SELECT COALESCE(m.region, 'O') AS region, list_sort(list(mp.channel_id)) AS machines,
       CAST(COUNT(*) AS INTEGER) AS machine_count
FROM mp LEFT JOIN mapping m ON mp.address_zipcode = m.contact_code
GROUP BY COALESCE(m.region, 'O')
"""

ATM_ZIP_COVERAGE_SQL = f"""
WITH {PAYLOAD_VIEW_SQL},
z AS (SELECT DISTINCT address_zipcode AS k FROM atm WHERE address_zipcode IS NOT NULL),
p AS (SELECT DISTINCT contact_code AS k FROM customer_profile WHERE contact_code IS NOT NULL)
SELECT COUNT(p.k) AS matched, COUNT(*) - COUNT(p.k) AS unmatched, COUNT(*) AS total
FROM z LEFT JOIN p ON z.k = p.k
"""

ZIP_MACHINES_SQL = f"""
WITH {PAYLOAD_VIEW_SQL}, {_MACHINE_PAIRS_SQL}
SELECT address_zipcode, list_sort(list(channel_id)) AS machines, CAST(COUNT(*) AS INTEGER) AS machine_count
FROM mp GROUP BY address_zipcode
"""


def _conflicts_body(key: str, value: str, out: str, size: str) -> str:
    return f"""
WITH pr AS (SELECT DISTINCT {key}, {value} FROM atm WHERE {key} IS NOT NULL AND {value} IS NOT NULL)
SELECT {key}, list_sort(list({value})) AS {out}, CAST(COUNT(*) AS INTEGER) AS {size}
FROM pr GROUP BY {key} HAVING COUNT(*) > 1
"""


def _conflicts_sql(key: str, value: str, out: str, size: str) -> str:
    return f"WITH {PAYLOAD_VIEW_SQL} SELECT * FROM ({_conflicts_body(key, value, out, size)})"


MACHINE_ZIP_CONFLICTS_SQL = _conflicts_sql("channel_id", "address_zipcode", "zipcodes", "zip_count")
ZIP_ACCOUNT_CONFLICTS_SQL = _conflicts_sql("address_zipcode", "target_acct_nbr", "accounts", "account_count")
ACCOUNT_ZIP_CONFLICTS_SQL = _conflicts_sql("target_acct_nbr", "address_zipcode", "zipcodes", "zip_count")

REGION_TOTAL_RECONCILIATION_SQL = f"""
WITH {PAYLOAD_VIEW_SQL}, {_MAPPING_SQL}, {_MACHINE_PAIRS_SQL},
c AS (SELECT
        (SELECT SUM(n) FROM (SELECT contact_loc, COUNT(DISTINCT contact_code) AS n
                             FROM customer_profile GROUP BY contact_loc)) AS a,
        (SELECT COUNT(*) FROM (SELECT DISTINCT contact_loc, contact_code FROM customer_profile
                               WHERE contact_code IS NOT NULL)) AS e),
m AS (SELECT (SELECT COUNT(*) FROM mp LEFT JOIN mapping ON mp.address_zipcode = mapping.contact_code) AS a,
             (SELECT COUNT(*) FROM mp) AS e),
r AS (SELECT
        (SELECT SUM(n) FROM (SELECT contact_loc, COUNT(DISTINCT {{'c': customer_id, 't': partition_time}}) AS n
                             FROM customer_profile GROUP BY contact_loc)) AS a,
        (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, partition_time, contact_loc
                               FROM customer_profile)) AS e)
SELECT 'codes_per_region' AS "check", CAST(a AS BIGINT) AS actual, CAST(e AS BIGINT) AS expected, a = e AS ok FROM c
UNION ALL SELECT 'machines_per_region', CAST(a AS BIGINT), CAST(e AS BIGINT), a = e FROM m
UNION ALL SELECT 'members_per_region', CAST(a AS BIGINT), CAST(e AS BIGINT), a = e FROM r
"""

REGION_ATM_USAGE_SQL = f"""
WITH {PAYLOAD_VIEW_SQL}, {_MAPPING_SQL}
SELECT COALESCE(m.region, 'O') AS region, COUNT(*) AS events, COUNT(DISTINCT atm.actor_id) AS customers
FROM atm LEFT JOIN mapping m ON atm.address_zipcode = m.contact_code
GROUP BY COALESCE(m.region, 'O')
"""

REGION_ATM_FLOWS_SQL = f"""
WITH {PAYLOAD_VIEW_SQL}, {_MAPPING_SQL},
home AS (SELECT customer_id, partition_time, MIN(contact_loc) AS home FROM customer_profile GROUP BY ALL)
SELECT COALESCE(h.home, 'O') AS home_region, COALESCE(m.region, 'O') AS atm_region,
       COUNT(*) AS events, COUNT(DISTINCT atm.actor_id) AS customers
FROM atm LEFT JOIN mapping m ON atm.address_zipcode = m.contact_code
LEFT JOIN home h ON atm.actor_id = h.customer_id AND atm.partition_time = h.partition_time
GROUP BY ALL
"""

ATM_PAYLOAD_AUDIT_SQL = f"""
WITH {PAYLOAD_VIEW_SQL},
s AS (SELECT COUNT(*) AS n, COUNT(DISTINCT {{'v': trans_type}}) AS t, COUNT(DISTINCT {{'v': address_zipcode}}) AS z
      FROM atm),
za AS ({_conflicts_body("address_zipcode", "target_acct_nbr", "accounts", "account_count")}),
az AS ({_conflicts_body("target_acct_nbr", "address_zipcode", "zipcodes", "zip_count")}),
mz AS ({_conflicts_body("channel_id", "address_zipcode", "zipcodes", "zip_count")})
SELECT 'atm_rows' AS "check", n AS value FROM s
UNION ALL SELECT 'trans_types', t FROM s
UNION ALL SELECT 'zipcodes', z FROM s
UNION ALL SELECT 'zips_with_several_accounts', (SELECT COUNT(*) FROM za)
UNION ALL SELECT 'accounts_with_several_zips', (SELECT COUNT(*) FROM az)
UNION ALL SELECT 'machines_with_several_zips', (SELECT COUNT(*) FROM mz)
UNION ALL SELECT 'zip_total_ok',
  (SELECT CASE WHEN SUM(events) = (SELECT n FROM s) THEN 1 ELSE 0 END
   FROM (SELECT address_zipcode, COUNT(*) AS events FROM atm GROUP BY address_zipcode))
"""

MACHINE_ZIP_MOVES_SQL = f"""
WITH {PAYLOAD_VIEW_SQL},
z AS (SELECT DISTINCT channel_id, partition_time, address_zipcode FROM atm
      WHERE channel_id IS NOT NULL AND address_zipcode IS NOT NULL AND partition_time IS NOT NULL),
t AS (SELECT DISTINCT channel_id, partition_time FROM z),
p AS (SELECT channel_id, partition_time AS time,
             LAG(partition_time) OVER (PARTITION BY channel_id ORDER BY partition_time) AS prev_time FROM t)
SELECT p.channel_id, p.prev_time, p.time, o.address_zipcode AS old_zip, n.address_zipcode AS new_zip
FROM p JOIN z o ON o.channel_id = p.channel_id AND o.partition_time = p.prev_time
       JOIN z n ON n.channel_id = p.channel_id AND n.partition_time = p.time
WHERE p.prev_time IS NOT NULL AND o.address_zipcode <> n.address_zipcode
"""
