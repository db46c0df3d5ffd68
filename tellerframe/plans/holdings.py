"""Holdings jobs: cleaning the raw file, cohorts, members, holders and product changes.

The raw file is parsed once per job into a Parquet table under the shared
folder; the cohort and count steps then read that table with column
pruning instead of splitting the text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerframe.operators.cohorts import (
    cohort_at,
    cohort_history,
    existing_members,
    monthly_holders,
    panel_balance,
    product_changes,
    product_retention,
)
from tellerframe.operators.profiling import top_rows
from tellerframe.operators.recommendation import CATEGORIES, fit_uptake, open_products, rank_products
from tellerframe.schemas import HOLDINGS_FLAGS
from tellerframe.session import run_folder
from tellerframe.sources.holdings import (
    clean_holdings,
    drop_header,
    field_widths,
    header_line,
    parse_holdings,
)
from tellerframe.sources.tables import materialize, read_table, save_table

# The reporting date of the cohort jobs and the join-date cutoff of the member jobs.
REPORTING_DATE = "2021-01-28"
CUTOFF_DATE = "2021-01-28"


def _body(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "holdings_lines")
    return drop_header(lines, header_line(lines))


def ingest(spark: SparkSession, data_dir: str, with_tenure: bool, name: str) -> DataFrame:
    """Clean the file into a Parquet table and a reject table; return the clean rows.

    The text is split once; one write partitioned by ``accepted`` stores both
    the clean rows and the rejected lines (with their ``line_no``).
    """
    folder = run_folder(spark, name)
    cols = ["fecha_dato", "ncodpers"] + (["fecha_alta"] if with_tenure else []) + HOLDINGS_FLAGS
    parsed = parse_holdings(_body(spark, data_dir))
    # Only a rejected line is kept as text. A table without rows has no files to take the schema from.
    rows = parsed.select("line_no", F.when(~F.col("accepted"), F.col("line")).alias("line"), *cols, "accepted")
    save_table(rows, folder, partition_by=["accepted"])
    return spark.read.schema(rows.schema).parquet(folder).where("accepted").select(*cols)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of an ingest run that gave no row, with their ``line_no``."""
    rows = spark.read.schema("line_no bigint, line string, accepted boolean").parquet(folder)
    return rows.where(~F.col("accepted")).select("line_no", "line")


def ingest_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed holdings rows: date, customer and 24 integer flags (rejects written aside)."""
    return ingest(spark, data_dir, False, "ingest_holdings")


def ingest_holdings_with_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`ingest_holdings`, also keeping each line's join date."""
    return ingest(spark, data_dir, True, "ingest_holdings_with_tenure")


def holdings_field_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per comma-separated width of the holdings file."""
    return field_widths(_body(spark, data_dir))


def cohort_history_job(spark: SparkSession, data_dir: str, date: str = REPORTING_DATE) -> DataFrame:
    """Cohort on a reporting date, each row once per panel row of its customer, sorted."""
    rows = ingest(spark, data_dir, False, "cohort_history")
    return cohort_history(cohort_at(rows, date), rows).orderBy("ncodpers")


def tenure_cohort_history(spark: SparkSession, data_dir: str, date: str = REPORTING_DATE) -> DataFrame:
    """The cohort history of the holdings with join dates."""
    rows = ingest(spark, data_dir, True, "tenure_cohort_history")
    return cohort_history(cohort_at(rows, date), rows).orderBy("ncodpers")


def top_cohort_rows(spark: SparkSession, data_dir: str, n: int = 5, date: str = REPORTING_DATE) -> DataFrame:
    """First ``n`` cohort-history rows by customer number (then the other columns).

    Every cohort row is in the history at least once, so only the first ``n`` of the cohort can be in the result.
    """
    rows = clean_holdings(_body(spark, data_dir))
    order = ["ncodpers", "fecha_dato", *HOLDINGS_FLAGS]
    return top_rows(cohort_history(top_rows(cohort_at(rows, date), n, *order), rows), n, *order)


def existing_members_job(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF_DATE,
                         exclude_date: str | None = None) -> DataFrame:
    """Rows of customers who joined on or before the cutoff (text comparison)."""
    body = _body(spark, data_dir)
    return existing_members(clean_holdings(body, with_tenure=True), cutoff, exclude_date)


def panel_balance_job(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF_DATE) -> DataFrame:
    """Existing-member rows modulo cohort rows."""
    return panel_balance(clean_holdings(_body(spark, data_dir), with_tenure=True), cutoff)


def holdings_monthly_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct holders per product and month."""
    return monthly_holders(clean_holdings(_body(spark, data_dir)))


def holdings_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products added and dropped since each customer's previous month."""
    return product_changes(clean_holdings(_body(spark, data_dir)))


def product_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers keep a product they add."""
    return product_retention(clean_holdings(_body(spark, data_dir)))


def next_product_ranking(spark: SparkSession, data_dir: str, predict: str | None = None, model_path: str | None = None) -> DataFrame:
    """Per customer, the products not held in the last month before ``predict``, ranked by the chance of holding them then.

    ``predict`` is a reporting date, by default the latest; rows of that date or later are not used.
    The fitted model is saved at ``model_path``, by default in a new folder of the shared one.
    """
    rows = clean_holdings(_body(spark, data_dir))
    months = sorted(r[0] for r in rows.select("fecha_dato").where("fecha_dato is not null").distinct().collect())
    predict = predict or (months[-1] if months else "")
    months = [m for m in months if m < predict]
    if not months:
        return spark.createDataFrame([], "ncodpers string, product string, score double, rank int")
    known = materialize(open_products(rows, months), "open-products")
    counts = known.where("taken is not null").groupBy("month", *CATEGORIES, "taken").agg(F.count(F.lit(1)).alias("n"))
    model = fit_uptake(counts, len(months) - 1)
    model.write().overwrite().save(model_path or run_folder(spark, "next_product_model"))
    return rank_products(model, known.where(F.col("month") == len(months)))


def _flag_list_sql() -> str:
    return ", ".join(f"flags[{i + 1}] AS {name}" for i, name in enumerate(HOLDINGS_FLAGS))


# Cleaning in SQL: drop header lines, remove spaces, split keeping empty
# fields, keep 48- or 49-field lines whose 24 last fields are flags.
_CLEAN_VIEW_SQL = f"""
hdr AS (SELECT line FROM holdings_lines ORDER BY line_no LIMIT 1),
body AS (SELECT line_no, line FROM holdings_lines WHERE line <> (SELECT line FROM hdr)),
sp AS (SELECT line_no, string_split(replace(line, ' ', ''), ',') AS parts FROM body),
fl AS (SELECT line_no, parts,
              list_transform(parts[-24:], lambda f: CASE WHEN f IN ('', 'NA') THEN 0
                                                    WHEN regexp_full_match(f, '[+-]?[0-9]+')
                                                    THEN TRY_CAST(f AS INTEGER) END) AS flags
       FROM sp),
ok AS (SELECT * FROM fl WHERE len(parts) IN (48, 49) AND len(list_filter(flags, lambda x: x IS NULL)) = 0),
clean AS (SELECT parts[1] AS fecha_dato, parts[2] AS ncodpers, {_flag_list_sql()} FROM ok),
tenure AS (SELECT parts[1] AS fecha_dato, parts[2] AS ncodpers, parts[7] AS fecha_alta, {_flag_list_sql()}
           FROM ok)
"""

INGEST_HOLDINGS_SQL = f"WITH {_CLEAN_VIEW_SQL} SELECT * FROM clean"

INGEST_HOLDINGS_WITH_TENURE_SQL = f"WITH {_CLEAN_VIEW_SQL} SELECT * FROM tenure"

HOLDINGS_FIELD_WIDTHS_SQL = f"""
WITH {_CLEAN_VIEW_SQL}
SELECT CAST(len(parts) AS INTEGER) AS width, COUNT(*) AS lines, len(parts) <> 48 AS unexpected
FROM sp GROUP BY len(parts)
"""

COHORT_HISTORY_SQL = f"""
WITH {_CLEAN_VIEW_SQL}
SELECT c.* FROM clean c JOIN clean h ON c.ncodpers = h.ncodpers
WHERE c.fecha_dato = '{REPORTING_DATE}' ORDER BY c.ncodpers
"""

TENURE_COHORT_HISTORY_SQL = f"""
WITH {_CLEAN_VIEW_SQL}
SELECT c.* FROM tenure c JOIN tenure h ON c.ncodpers = h.ncodpers
WHERE c.fecha_dato = '{REPORTING_DATE}' ORDER BY c.ncodpers
"""

TOP_COHORT_ROWS_SQL = f"""
WITH {_CLEAN_VIEW_SQL}
SELECT c.* FROM clean c JOIN clean h ON c.ncodpers = h.ncodpers
WHERE c.fecha_dato = '{REPORTING_DATE}'
ORDER BY c.ncodpers, c.fecha_dato, {", ".join("c." + n for n in HOLDINGS_FLAGS)} LIMIT 5
"""

EXISTING_MEMBERS_SQL = f"""
WITH {_CLEAN_VIEW_SQL} SELECT * FROM tenure WHERE fecha_alta <= '{CUTOFF_DATE}'
"""

PANEL_BALANCE_SQL = f"""
WITH {_CLEAN_VIEW_SQL},
c AS (SELECT COUNT(*) FILTER (WHERE fecha_alta <= '{CUTOFF_DATE}') AS existing,
             COUNT(*) FILTER (WHERE fecha_dato = '{CUTOFF_DATE}') AS cohort FROM tenure)
SELECT existing, cohort, CASE WHEN cohort <> 0 THEN existing % cohort END AS remainder FROM c
"""

HOLDINGS_MONTHLY_HOLDERS_SQL = f"""
WITH {_CLEAN_VIEW_SQL},
u AS (UNPIVOT clean ON {", ".join(HOLDINGS_FLAGS)} INTO NAME product VALUE v)
SELECT fecha_dato, product, COUNT(DISTINCT ncodpers) AS holders
FROM u WHERE v <> 0 GROUP BY fecha_dato, product
"""


def holdings_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the holdings file that give no row (wrong width or a bad flag), with line_no."""
    folder = run_folder(spark, "holdings_rejects")
    parsed = parse_holdings(_body(spark, data_dir))
    save_table(parsed.select("line_no", "line", "accepted"), folder, partition_by=["accepted"])
    return rejected_lines(spark, folder)


HOLDINGS_REJECTS_SQL = f"""
WITH {_CLEAN_VIEW_SQL}
SELECT fl.line_no, b.line FROM fl JOIN body b ON b.line_no = fl.line_no
WHERE NOT (len(parts) IN (48, 49) AND len(list_filter(flags, lambda x: x IS NULL)) = 0)
"""


def _change_list_sql(before: str, after: str) -> str:
    items = ", ".join(f"CASE WHEN {before}.{n} = 0 AND {after}.{n} <> 0 THEN '{n}' END" for n in HOLDINGS_FLAGS)
    return f"list_sort(list_filter([{items}], lambda x: x IS NOT NULL))"


HOLDINGS_PRODUCT_CHANGES_SQL = f"""
WITH {_CLEAN_VIEW_SQL},
d AS (SELECT DISTINCT * FROM clean),
m AS (SELECT DISTINCT ncodpers, fecha_dato FROM d),
p AS (SELECT ncodpers, fecha_dato,
             LAG(fecha_dato) OVER (PARTITION BY ncodpers ORDER BY fecha_dato) AS prev FROM m),
ch AS (SELECT c.ncodpers, c.fecha_dato, {_change_list_sql("o", "c")} AS added,
              {_change_list_sql("c", "o")} AS dropped
       FROM p JOIN d c ON c.ncodpers = p.ncodpers AND c.fecha_dato = p.fecha_dato
              JOIN d o ON o.ncodpers = p.ncodpers AND o.fecha_dato = p.prev)
SELECT * FROM ch WHERE len(added) > 0 OR len(dropped) > 0
"""

PRODUCT_RETENTION_SQL = f"""
WITH {_CLEAN_VIEW_SQL},
u AS (UNPIVOT clean ON {", ".join(HOLDINGS_FLAGS)} INTO NAME product VALUE v),
m AS (SELECT ncodpers, fecha_dato, product, bool_or(v <> 0) AS held,
             ROW_NUMBER() OVER (PARTITION BY ncodpers, product ORDER BY fecha_dato) AS i
      FROM u GROUP BY ncodpers, fecha_dato, product),
s AS (SELECT b.ncodpers, b.product, b.i FROM m a JOIN m b ON b.ncodpers = a.ncodpers AND b.product = a.product AND b.i = a.i + 1
      WHERE b.held AND NOT a.held),
later AS (SELECT s.product, m.i - s.i AS months, m.held,
                 COALESCE(bool_and(m.held) OVER (PARTITION BY s.ncodpers, s.product, s.i ORDER BY m.i
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS lasted
          FROM s JOIN m ON m.ncodpers = s.ncodpers AND m.product = s.product AND m.i > s.i),
r AS (SELECT product, months, COUNT(*) AS at_risk, COUNT(*) FILTER (WHERE NOT held) AS ended FROM later WHERE lasted GROUP BY product, months)
SELECT product, CAST(months AS INTEGER) AS months, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY product ORDER BY months) AS retained FROM r
"""
