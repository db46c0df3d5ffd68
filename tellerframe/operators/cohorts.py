"""Holdings cohorts, existing members, panel balance and product changes.

The cohort history repeats each cohort row once per panel row of the same
customer. Instead of joining the cohort to the whole panel, the panel is
first reduced to one count per customer (map-side combined), so the join
carries one row per customer and the copies are generated locally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerframe.schemas import HOLDINGS_FLAGS


def cohort_at(holdings: DataFrame, date: str, date_col: str = "fecha_dato") -> DataFrame:
    """Holdings rows reported on one date."""
    return holdings.where(F.col(date_col) == F.lit(date))


def cohort_history(cohort: DataFrame, holdings: DataFrame, key: str = "ncodpers",
                   distinct: bool = False) -> DataFrame:
    """Each cohort row once per panel row of its customer (or once, with ``distinct``).

    Keeps the cohort's columns and order. The panel contributes only a row
    count per customer.
    """
    if distinct:
        return cohort.join(holdings.select(key).distinct(), key, "left_semi")
    counts = holdings.groupBy(key).agg(F.count(F.lit(1)).alias("_copies"))
    joined = cohort.join(counts, key, "inner")
    copies = F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int")))
    return joined.select(*cohort.columns, copies.alias("_copy")).drop("_copy")


def existing_members(holdings: DataFrame, cutoff: str, exclude_date: str | None = None,
                     join_col: str = "fecha_alta", date_col: str = "fecha_dato",
                     drop_unknown: bool = False) -> DataFrame:
    """Rows whose join date is on or before ``cutoff``, compared as text.

    An empty join date sorts before every date and passes, as in the text
    comparison the holdings jobs rely on; ``NA`` sorts after digits and does
    not. ``drop_unknown`` leaves out both.
    """
    cond = F.col(join_col) <= F.lit(cutoff)
    if drop_unknown:
        cond = cond & ~F.col(join_col).isin("", "NA")
    if exclude_date is not None:
        cond = cond & (F.col(date_col) != F.lit(exclude_date))
    return holdings.where(cond)


def panel_balance(holdings: DataFrame, cutoff: str, date: str | None = None,
                  join_col: str = "fecha_alta", date_col: str = "fecha_dato") -> DataFrame:
    """Existing-member rows, cohort rows and the remainder of one by the other, in one scan."""
    date = cutoff if date is None else date
    counts = holdings.agg(F.count_if(F.col(join_col) <= F.lit(cutoff)).alias("existing"),
                          F.count_if(F.col(date_col) == F.lit(date)).alias("cohort"))
    return counts.select("existing", "cohort",
                         F.when(F.col("cohort") != 0, F.col("existing") % F.col("cohort"))
                         .cast("bigint").alias("remainder"))


def _flag_pairs():
    return F.array(*[F.struct(F.lit(n).alias("product"), F.col(n).alias("v")) for n in HOLDINGS_FLAGS])


def monthly_holders(holdings: DataFrame, key: str = "ncodpers", date_col: str = "fecha_dato") -> DataFrame:
    """Distinct customers holding each product (non-zero flag) per reporting month."""
    held = (holdings.select(date_col, key, F.explode(_flag_pairs()).alias("f"))
            .where(F.col("f.v") != 0)
            .select(date_col, F.col("f.product").alias("product"), key)
            .distinct())
    return held.groupBy(date_col, "product").agg(F.count(F.lit(1)).alias("holders"))


def product_changes(holdings: DataFrame, key: str = "ncodpers", date_col: str = "fecha_dato") -> DataFrame:
    """Products added (0 to non-zero) and dropped (non-zero to 0) since the previous reported month.

    Distinct rows are grouped per customer and month; each month after a
    customer's first is compared with the latest earlier one, every row of
    the earlier month against every row of the later. Repeated lines are
    combined before the shuffle, and the window runs on one row per
    customer and month.
    """
    per_month = holdings.groupBy(key, date_col).agg(
        F.collect_set(F.array(*[F.col(n) for n in HOLDINGS_FLAGS])).alias("cur"))
    w = Window.partitionBy(key).orderBy(date_col)
    paired = (per_month.select(key, date_col, "cur", F.lag("cur").over(w).alias("prev"))
              .where(F.col("prev").isNotNull()))
    names = F.array(*[F.lit(n) for n in HOLDINGS_FLAGS])

    def changes(p, c):
        idx = F.sequence(F.lit(0), F.lit(len(HOLDINGS_FLAGS) - 1))
        added = F.transform(F.filter(idx, lambda i: (p[i] == 0) & (c[i] != 0)), lambda i: names[i])
        dropped = F.transform(F.filter(idx, lambda i: (p[i] != 0) & (c[i] == 0)), lambda i: names[i])
        return F.struct(F.array_sort(added).alias("added"), F.array_sort(dropped).alias("dropped"))

    pairs = paired.select(
        key, date_col,
        F.explode(F.flatten(F.transform("prev", lambda p: F.transform("cur", lambda c: changes(p, c)))))
        .alias("ch"))
    return (pairs.select(key, date_col, "ch.added", "ch.dropped")
            .where((F.size("added") > 0) | (F.size("dropped") > 0)))


def product_retention(holdings: DataFrame, key: str = "ncodpers", date_col: str = "fecha_dato") -> DataFrame:
    """Share of newly added products still held after each further reported month (the product-limit estimate).

    A spell starts in a customer's month with a product that the month before lacked; a customer's
    first month starts none. ``at_risk`` counts the spells that have a month ``months`` later and
    lasted until then, ``ended`` those of them that ended in it, and ``retained`` multiplies the
    shares that stayed. Each month of a customer becomes one row of 24 bits before anything is
    ordered, and only months in which a product comes or goes are looked at further.
    """
    held = sum((F.when(F.col(name) != 0, F.lit(1 << i)).otherwise(F.lit(0)) for i, name in enumerate(HOLDINGS_FLAGS)), F.lit(0))
    by_month = holdings.groupBy(key, date_col).agg(F.bit_or(held).alias("held"))
    months = Window.partitionBy(key).orderBy(date_col)
    rows = by_month.select(key, "held", F.row_number().over(months).alias("month"), F.lag("held").over(months).alias("before"),
                           F.count(F.lit(1)).over(Window.partitionBy(key)).alias("last"))
    product = F.explode(F.array(*[F.struct(F.lit(n).alias("product"), F.lit(1 << i).alias("bit")) for i, n in enumerate(HOLDINGS_FLAGS)]))
    changes = (rows.where("held <> before").select("*", product.alias("p"))
               .where("(held ^ before) & p.bit <> 0")
               .select(key, "p.product", "month", "last", F.expr("held & p.bit <> 0").alias("starts")))
    following = F.lead("month").over(Window.partitionBy(key, "product").orderBy("month"))
    spells = (changes.withColumn("end", following).where("starts")
              .select("product", (F.coalesce("end", "last") - F.col("month")).cast("int").alias("span"), F.col("end").isNotNull().alias("over"))
              .where("span > 0").groupBy("product", "span", "over").agg(F.count(F.lit(1)).alias("n")))
    risks = (spells.select("*", F.explode(F.sequence(F.lit(1), F.col("span"))).alias("months"))
             .groupBy("product", "months").agg(F.sum("n").alias("at_risk"), F.sum(F.when(F.expr("over and months = span"), F.col("n")).otherwise(0)).alias("ended")))
    stayed = F.collect_list(1 - F.col("ended") / F.col("at_risk")).over(Window.partitionBy("product").orderBy("months"))
    return risks.select("product", "months", "at_risk", "ended", F.aggregate(stayed, F.lit(1.0), lambda total, share: total * share).alias("retained"))
