"""Which product a customer takes next: a calibrated model of the products not yet held.

Everything the model knows of a customer and product is one of a few hundred
combinations of categories. The history is reduced to counts of those in one
pass, so fitting takes the same time for any number of customers.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerframe.schemas import HOLDINGS_FLAGS

CATEGORIES = ["product", "last_held", "products_held", "product_last_held"]


def _band(value, edges: list[int]):
    """A number as the text of its band: the greatest edge that it reaches."""
    band = F.lit("none")
    for edge in edges:
        band = F.when(value >= edge, F.lit(str(edge))).otherwise(band)
    return band


def open_products(holdings: DataFrame, months: list[str], key: str = "ncodpers", date: str = "fecha_dato") -> DataFrame:
    """Customer, month and product not held then, with the categories and whether the next month has it (``taken``).

    ``months`` are the reporting dates in order. ``taken`` is NULL where the customer isn't reported in
    the next of them. A customer holds a product in a month if any of its rows then says so.
    """
    number = F.array_position(F.array(*map(F.lit, months)), F.col(date)).cast("int")
    monthly = (holdings.where(F.col(date).isin(months)).groupBy(key, date)
               .agg(*[F.max(F.coalesce(F.col(f) != 0, F.lit(False))).alias(f) for f in HOLDINGS_FLAGS]).withColumn("month", number))
    history = Window.partitionBy(key).orderBy("month")
    earlier = history.rowsBetween(Window.unboundedPreceding, -1)
    held = sum(F.col(f).cast("int") for f in HOLDINGS_FLAGS)
    follows = F.lead("month").over(history) == F.col("month") + 1
    products = F.array(*[F.struct(
        F.lit(f).alias("product"), F.col(f).alias("held"), (F.col("month") - F.max(F.when(F.col(f), F.col("month"))).over(earlier)).alias("ago"),
        F.when(follows, F.lead(f).over(history)).alias("taken")) for f in HOLDINGS_FLAGS])
    rows = (monthly.select(key, "month", held.alias("held"), products.alias("products")).select(key, "month", "held", F.explode("products").alias("p"))
            .where(~F.col("p.held")))
    last = _band(F.col("p.ago"), [1, 2, 3, 6, 12])
    return rows.select(key, "month", F.col("p.product").alias("product"), last.alias("last_held"), _band(F.col("held"), [1, 2, 3, 5, 8]).alias("products_held"),
                       F.concat_ws(" ", "p.product", last).alias("product_last_held"), F.col("p.taken").alias("taken"))


def fit_uptake(counts: DataFrame, latest: int) -> PipelineModel:
    """Fit the chance of taking a product on ``counts``: categories, ``month``, ``taken`` and the number ``n`` of such cases.

    A logistic regression learns from the months before ``latest``, whose outcome is the newest known.
    A second one, of one input, then fits its scores to the outcome of ``latest``, so that they are right for the
    present rate. With one known month both use it, and without any all scores are equal.
    """
    spark = counts.sparkSession
    # Counting ends in tasks of its own: only the few counts, not the memory that each part of the counting takes, meet in one task.
    cases = counts.select("month", *CATEGORIES, F.col("taken").cast("double").alias("label"), F.col("n").cast("double").alias("n")).repartition(1).persist()
    # One case of each outcome, of no product, keeps every chance above 0 and below 1.
    prior = spark.createDataFrame([("", "", "", "", y, 1.0) for y in (0.0, 1.0)], [*CATEGORIES, "label", "n"])
    try:
        hasher = FeatureHasher(inputCols=CATEGORIES, outputCol="features", numFeatures=1 << 12)
        past = cases.where(F.col("month") < latest)
        past = cases if past.isEmpty() else past
        base = LogisticRegression(weightCol="n", regParam=1e-5, rawPredictionCol="margin", probabilityCol="first", predictionCol="first_class")
        base = base.fit(hasher.transform(past.drop("month").unionByName(prior)))
        newest = base.transform(hasher.transform(cases.where(F.col("month") == latest).drop("month").unionByName(prior)))
        level = LogisticRegression(featuresCol="margin", weightCol="n", regParam=1e-5).fit(newest.select("margin", "label", "n"))
    finally:
        cases.unpersist()
    return PipelineModel([hasher, base, level])


def rank_products(model: PipelineModel, rows: DataFrame, key: str = "ncodpers") -> DataFrame:
    """Score the open products of each customer and rank them, ties by name.

    The model runs once per combination of categories; there are at most 24 x 6 x 6 of them, so their scores are broadcast.
    """
    chance = vector_to_array("probability")[1]
    scores = model.transform(rows.select(*CATEGORIES).distinct()).select(*CATEGORIES, chance.alias("score"))
    order = Window.partitionBy(key).orderBy(F.desc("score"), "product")
    return rows.join(F.broadcast(scores), CATEGORIES).select(key, "product", "score", F.row_number().over(order).alias("rank"))
