"""Activity jobs: event counts per feed, product status, scores and segments.

Each job takes the session and the folder holding the tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
the tables as views; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerframe.operators.activity import (
    activity_by_period,
    activity_counts,
    actor_status,
    feed_mix,
    feed_transitions,
    late_arrivals,
    log_scores,
    product_transitions,
    product_uptake,
    snapshot_pair,
)
from tellerframe.operators.history import as_of_snapshot
from tellerframe.operators.segments import (
    SCORES,
    assign_segments,
    fit_segments,
    project_2d,
    segment_centers,
    standardize,
)
from tellerframe.session import run_folder
from tellerframe.sources.results import new_folder, publish, published, result_place
from tellerframe.sources.tables import load_table, materialize, read_table, run_sql, save_table


def channel_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per actor and feed: one row per actor, NULL for a zero count."""
    return activity_counts(read_table(spark, data_dir, "bank_event"))


def status_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts joined to the start and end snapshots (unsorted).

    ``bank_event`` holds the feeds already unioned (raw feed folders are read
    as one table by ``sources.raw.read_event_feeds``, or joined with
    ``operators.activity.union_feeds`` when read separately); reading it once
    avoids one scan per feed.
    """
    events = read_table(spark, data_dir, "bank_event").select("actor_id", "theme")
    profiles = read_table(spark, data_dir, "customer_profile")
    start, end = snapshot_pair(profiles)
    return actor_status(activity_counts(events), start, end)


def channel_activity_status(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """Per active customer: counts per feed and product flags at start and end.

    The result is written as Parquet to ``place``, where it replaces that of an earlier run,
    and read back, sorted by actor.
    """
    place = place or result_place(spark, "channel_activity_status", data_dir)
    publish(status_rows(spark, data_dir), place)
    return published(spark, place).orderBy("actor_id")


def product_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers per product that kept, gained or dropped it."""
    return product_transitions(status_rows(spark, data_dir))


def activity_log_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four log activity scores per status row."""
    return log_scores(status_rows(spark, data_dir))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log scores centred and scaled to unit sample deviation, as an array."""
    return standardize(activity_log_scores(spark, data_dir))


def _fitted(spark: SparkSession, data_dir: str, folder: str):
    scores = activity_log_scores(spark, data_dir)
    scores_path = f"{folder}/scores"
    save_table(scores, scores_path)
    scores = load_table(spark, scores_path)
    model = fit_segments(scores)
    model.write().overwrite().save(f"{folder}/model")
    return scores, model


def customer_segments(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """Two k-means segments of standardised log activity.

    The per-customer assignment is written as Parquet to ``place``, with the fitted pipeline in ``model`` beside
    it; both replace those of an earlier run together. Returns the assignment read back.
    """
    place = place or result_place(spark, "customer_segments", data_dir)
    folder = new_folder(place)
    scores, model = _fitted(spark, data_dir, folder)
    publish(assign_segments(model, scores), place, folder=folder)
    return published(spark, place)


def segment_product_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and product: customers who held, gained and dropped it between the two snapshots."""
    status = materialize(status_rows(spark, data_dir), "uptake-status")
    scores = log_scores(status).distinct()
    segments = assign_segments(fit_segments(log_scores(status)), scores).select("actor_id", "prediction")
    return product_uptake(status.join(segments, "actor_id"))


def segment_centers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two cluster centres in standardised units."""
    folder = run_folder(spark, "segment_centers")
    _, model = _fitted(spark, data_dir, folder)
    return segment_centers(spark, model)


def segment_projection_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's standardised scores on the first two principal components."""
    folder = run_folder(spark, "segment_projection_2d")
    path = f"{folder}/standardized"
    save_table(standardized_features(spark, data_dir), path)
    return project_2d(load_table(spark, path))


def customer_activity_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per actor, load partition and feed: the per-period activity counts."""
    return activity_by_period(read_table(spark, data_dir, "bank_event").select("actor_id", "theme", "partition_time"))


def customer_feed_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, events over the four feeds and the share of each feed."""
    return feed_mix(read_table(spark, data_dir, "bank_event").select("actor_id", "theme"))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per feed and load partition, with how many arrived a partition late."""
    return late_arrivals(read_table(spark, data_dir, "bank_event"))


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """From which feed to which customers go next, how often and after how long."""
    return feed_transitions(read_table(spark, data_dir, "bank_event"))


ACTIVITY_TEXT = "SELECT actor_id, count(*) AS events FROM event WHERE actor_id IS NOT NULL GROUP BY actor_id"

WEALTH_TEXT = """
SELECT p.partition_time, p.wealth_flag, count(*) AS profile_rows, avg(a.events) AS mean_events, avg(p.aum) AS mean_aum
FROM profile p JOIN activity a ON p.customer_id = a.actor_id
GROUP BY p.partition_time, p.wealth_flag
"""


def activity_by_wealth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean activity and assets of active customers per snapshot and wealth flag, as two SQL texts over named tables."""
    activity = run_sql(spark, ACTIVITY_TEXT, event=read_table(spark, data_dir, "bank_event"))
    return run_sql(spark, WEALTH_TEXT, profile=read_table(spark, data_dir, "customer_profile"), activity=activity)


def events_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with the customer's profile as known when it happened."""
    return as_of_snapshot(read_table(spark, data_dir, "bank_event"), read_table(spark, data_dir, "customer_profile"))


_COUNTS_SQL = """
SELECT actor_id,
       NULLIF(COUNT(*) FILTER (WHERE theme = 'cc_txn'), 0) AS cc_txn,
       NULLIF(COUNT(*) FILTER (WHERE theme = 'atm'), 0) AS atm,
       NULLIF(COUNT(*) FILTER (WHERE theme = 'cti'), 0) AS cti,
       NULLIF(COUNT(*) FILTER (WHERE theme = 'mybank'), 0) AS mybank
FROM bank_event GROUP BY actor_id
"""

CHANNEL_ACTIVITY_COUNTS_SQL = _COUNTS_SQL

_STATUS_SQL = f"""
WITH counts AS ({_COUNTS_SQL}),
times AS (SELECT DISTINCT partition_time FROM customer_profile WHERE partition_time IS NOT NULL),
ranked AS (SELECT partition_time, ROW_NUMBER() OVER (ORDER BY partition_time) AS r FROM times),
s AS (SELECT p.* FROM customer_profile p JOIN ranked t ON p.partition_time = t.partition_time AND t.r = 1),
e AS (SELECT p.* FROM customer_profile p JOIN ranked t ON p.partition_time = t.partition_time AND t.r = 2)
SELECT c.actor_id, c.cc_txn, c.atm, c.cti, c.mybank,
       s.credit_card_flag AS start_cc, s.loan_flag AS start_loan,
       s.deposit_flag AS start_deposit, s.wealth_flag AS start_wealth,
       e.credit_card_flag AS end_cc, e.loan_flag AS end_loan,
       e.deposit_flag AS end_deposit, e.wealth_flag AS end_wealth
FROM counts c JOIN s ON c.actor_id = s.customer_id JOIN e ON c.actor_id = e.customer_id
"""

CHANNEL_ACTIVITY_STATUS_SQL = _STATUS_SQL + "ORDER BY c.actor_id"

PRODUCT_TRANSITIONS_SQL = f"""
WITH st AS ({_STATUS_SQL}),
longform AS (
  SELECT actor_id, 'cc' AS product, start_cc AS start_flag, end_cc AS end_flag FROM st
  UNION ALL SELECT actor_id, 'loan', start_loan, end_loan FROM st
  UNION ALL SELECT actor_id, 'deposit', start_deposit, end_deposit FROM st
  UNION ALL SELECT actor_id, 'wealth', start_wealth, end_wealth FROM st)
SELECT product, start_flag, end_flag, COUNT(DISTINCT actor_id) AS customers
FROM longform GROUP BY product, start_flag, end_flag
"""

ACTIVITY_LOG_SCORES_SQL = f"""
WITH st AS ({_STATUS_SQL})
SELECT actor_id,
       LN(COALESCE(cc_txn, 0) + 0.0001) AS cctxn_score,
       LN(COALESCE(atm, 0) + 0.0001) AS atm_score,
       LN(COALESCE(cti, 0) + 0.0001) AS cti_score,
       LN(COALESCE(mybank, 0) + 0.0001) AS mybank_score
FROM st
"""

STANDARDIZED_FEATURES_SQL = f"""
WITH sc AS ({ACTIVITY_LOG_SCORES_SQL}),
m AS (SELECT AVG(cctxn_score) m0, STDDEV_SAMP(cctxn_score) s0, AVG(atm_score) m1, STDDEV_SAMP(atm_score) s1,
             AVG(cti_score) m2, STDDEV_SAMP(cti_score) s2, AVG(mybank_score) m3, STDDEV_SAMP(mybank_score) s3
      FROM sc)
SELECT actor_id, cctxn_score, atm_score, cti_score, mybank_score,
       [CASE WHEN COALESCE(s0, 0) = 0 THEN 0.0 ELSE (cctxn_score - m0) / s0 END,
        CASE WHEN COALESCE(s1, 0) = 0 THEN 0.0 ELSE (atm_score - m1) / s1 END,
        CASE WHEN COALESCE(s2, 0) = 0 THEN 0.0 ELSE (cti_score - m2) / s2 END,
        CASE WHEN COALESCE(s3, 0) = 0 THEN 0.0 ELSE (mybank_score - m3) / s3 END] AS scaled
FROM sc, m
"""

CUSTOMER_ACTIVITY_BY_PERIOD_SQL = """
SELECT actor_id, partition_time,
       NULLIF(COUNT(*) FILTER (WHERE theme = 'cc_txn'), 0) AS cc_txn,
       NULLIF(COUNT(*) FILTER (WHERE theme = 'atm'), 0) AS atm,
       NULLIF(COUNT(*) FILTER (WHERE theme = 'cti'), 0) AS cti,
       NULLIF(COUNT(*) FILTER (WHERE theme = 'mybank'), 0) AS mybank
FROM bank_event GROUP BY actor_id, partition_time
"""

CUSTOMER_FEED_MIX_SQL = """
SELECT actor_id, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE theme = 'cc_txn') / COUNT(*) AS cc_txn_share,
       COUNT(*) FILTER (WHERE theme = 'atm') / COUNT(*) AS atm_share,
       COUNT(*) FILTER (WHERE theme = 'cti') / COUNT(*) AS cti_share,
       COUNT(*) FILTER (WHERE theme = 'mybank') / COUNT(*) AS mybank_share
FROM bank_event WHERE theme IN ('cc_txn', 'atm', 'cti', 'mybank') GROUP BY actor_id
"""

ACTIVITY_BY_WEALTH_SQL = """
SELECT p.partition_time, p.wealth_flag, COUNT(*) AS profile_rows, AVG(a.events) AS mean_events, AVG(p.aum) AS mean_aum
FROM customer_profile p JOIN (SELECT actor_id, COUNT(*) AS events FROM bank_event GROUP BY actor_id) a ON p.customer_id = a.actor_id
GROUP BY p.partition_time, p.wealth_flag
"""

CHANNEL_TRANSITIONS_SQL = """
WITH steps AS (SELECT DISTINCT actor_id, action_time, theme FROM bank_event
               WHERE actor_id IS NOT NULL AND action_time IS NOT NULL AND theme IN ('cc_txn', 'atm', 'cti', 'mybank')),
linked AS (SELECT actor_id, action_time, theme, LEAD(theme) OVER w AS to_theme, LEAD(action_time) OVER w AS to_time
           FROM steps WINDOW w AS (PARTITION BY actor_id ORDER BY action_time, theme))
SELECT theme AS from_theme, to_theme, COUNT(*) AS transitions, COUNT(DISTINCT actor_id) AS customers,
       AVG(to_time - action_time) AS mean_gap
FROM linked WHERE to_theme IS NOT NULL GROUP BY theme, to_theme
"""

# Which snapshot each event meets; the profile columns are those of any one row of it.
EVENT_PROFILE_TIMES_SQL = """
WITH p AS (SELECT DISTINCT customer_id, partition_time FROM customer_profile WHERE partition_time IS NOT NULL)
SELECT e.*, p.partition_time AS profile_time
FROM bank_event e ASOF LEFT JOIN p ON e.actor_id = p.customer_id AND e.action_time >= p.partition_time
"""

LATE_EVENTS_SQL = """
WITH t AS (SELECT DISTINCT partition_time FROM bank_event WHERE partition_time IS NOT NULL),
p AS (SELECT partition_time, LAG(partition_time) OVER (ORDER BY partition_time) AS prev FROM t)
SELECT e.theme, e.partition_time, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE e.action_time <= p.prev) AS late_rows,
       COUNT(*) FILTER (WHERE e.action_time <= p.prev) / COUNT(*) AS late_share
FROM bank_event e LEFT JOIN p ON e.partition_time = p.partition_time
GROUP BY e.theme, e.partition_time
"""
