"""Customer segmentation: standardised log activity, k-means and a 2-D projection.

Only bounded values reach the driver: the column means and deviations, the
k cluster centres and the 4x2 component matrix. Scoring a row with them is a
plain Column expression, so assigning and projecting stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerframe.operators.activity import SCORE_COLUMNS

SCORES = [name for name, _ in SCORE_COLUMNS]


def standardize(df: DataFrame, cols: Sequence[str] = SCORES, out: str = "scaled") -> DataFrame:
    """Add ``out``: the array of (value - mean) / sample deviation per column.

    The statistics come from one global aggregate (a single row) joined back
    by broadcast; a column with one value, or one row, gives 0.
    """
    stats = df.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
                   *[F.when(F.min(c) != F.max(c), F.stddev_samp(c)).alias(f"s_{i}") for i, c in enumerate(cols)])
    scaled = [F.when(F.coalesce(F.col(f"s_{i}"), F.lit(0.0)) == 0, F.lit(0.0))
              .otherwise((F.col(c) - F.col(f"m_{i}")) / F.col(f"s_{i}"))
              for i, c in enumerate(cols)]
    return (df.crossJoin(F.broadcast(stats))
            .select(*df.columns, F.array(*scaled).alias(out)))


def assemble_features(df: DataFrame, cols: Sequence[str] = SCORES, out: str = "features") -> DataFrame:
    """Pack score columns into one vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def standardize_vectors(df: DataFrame, vec: str = "features", out: str = "scaled_features") -> DataFrame:
    """Centre and scale a vector column to unit sample deviation (Spark ML scaler)."""
    return StandardScaler(inputCol=vec, outputCol=out, withMean=True, withStd=True).fit(df).transform(df)


def segment_pipeline(cols: Sequence[str] = SCORES, k: int = 2, seed: int = 1,
                     max_iter: int = 200) -> Pipeline:
    """Assembler, standard scaler (mean and sample deviation) and k-means as one pipeline.

    ``tol=0`` makes k-means iterate until no centre moves, so the fitted
    centres are the means of the rows assigned to them.
    """
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(cols), outputCol="features"),
        StandardScaler(inputCol="features", outputCol="scaled_features",
                       withMean=True, withStd=True),
        KMeans(featuresCol="scaled_features", predictionCol="cluster", k=k, seed=seed,
               maxIter=max_iter, tol=0.0),
    ])


def fit_segments(df: DataFrame, cols: Sequence[str] = SCORES, k: int = 2, seed: int = 1,
                 max_iter: int = 200) -> PipelineModel:
    """Fit the segmentation pipeline on a persisted copy of ``df``.

    ``max_iter`` is where the first fit stops; if centres still move there, the
    fit is repeated with twice as many steps. Columns with one value have no
    part in the distances.
    """
    data = df.select(*cols).persist()
    try:
        ends = data.agg(*[F.min(c) for c in cols], *[F.max(c) for c in cols]).first()
        varied = data.select(*[F.col(c) if ends[i] != ends[i + len(cols)] else F.lit(0.0).alias(c) for i, c in enumerate(cols)])
        while True:
            model = segment_pipeline(cols, k, seed, max_iter).fit(varied)
            if model.stages[-1].summary.numIter < max_iter:
                return model
            max_iter *= 2
    finally:
        data.unpersist()


def _relabel(model: PipelineModel) -> list[int]:
    """New label per fitted cluster: clusters numbered by their centre's first coordinate."""
    centers = model.stages[-1].clusterCenters()
    order = sorted(range(len(centers)), key=lambda i: (float(centers[i][0]), i))
    label = [0] * len(centers)
    for new, old in enumerate(order):
        label[old] = new
    return label


def segment_centers(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Cluster centres in standardised units, one row per (renumbered) cluster."""
    centers = model.stages[-1].clusterCenters()
    label = _relabel(model)
    rows = sorted((label[i], [float(x) for x in c]) for i, c in enumerate(centers))
    return spark.createDataFrame(rows, "prediction int, center array<double>")


def assign_segments(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("actor_id",),
                    cols: Sequence[str] = SCORES) -> DataFrame:
    """Each row's scores and cluster; cluster 0 has the smaller first centre coordinate."""
    label = _relabel(model)
    mapping = F.array(*[F.lit(v) for v in label])
    out = model.transform(df)
    return out.select(*keep, *cols, mapping[F.col("cluster")].cast("int").alias("prediction"))


def principal_axes(df: DataFrame, vec: str = "scaled_features", k: int = 2) -> np.ndarray:
    """The first ``k`` principal components (columns), each signed so that its
    entry of largest magnitude is positive."""
    pc = np.array(PCA(k=k, inputCol=vec, outputCol="_pca").fit(df.select(vec)).pc.toArray(), copy=True)
    for j in range(pc.shape[1]):
        i = int(np.argmax(np.abs(pc[:, j])))
        if pc[i, j] < 0:
            pc[:, j] = -pc[:, j]
    return pc


def project_2d(df: DataFrame, scaled: str = "scaled", keep: Sequence[str] = ("actor_id",)) -> DataFrame:
    """Coordinates on the first two principal components of the ``scaled`` arrays.

    The components come from Spark ML's PCA on the sample covariance; the
    projection itself is a dot product with literal weights.
    """
    vectors = df.select(array_to_vector(F.col(scaled)).alias("v"))
    pc = principal_axes(vectors, "v", 2)
    arr = F.col(scaled)

    def dot(j: int):
        terms = [arr[i] * F.lit(float(pc[i, j])) for i in range(pc.shape[0])]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        return total

    return df.select(*keep, dot(0).alias("pc1"), dot(1).alias("pc2"))


def scaled_array(df: DataFrame, vec: str = "scaled_features", out: str = "scaled") -> DataFrame:
    """A vector column as ``array<double>``."""
    return df.withColumn(out, vector_to_array(F.col(vec)))
