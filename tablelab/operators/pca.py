"""Principal components.

The covariance is accumulated on the executors (MLlib's tree aggregate of
Gramians); only the d x d result and the d means reach the driver.  Scores
and reconstructions are narrow projections with the loadings as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class PcaModel:
    features: list[str]
    mean: np.ndarray          # (d,)
    loadings: np.ndarray      # (k, d), unit rows
    variances: np.ndarray     # (k,)
    total_variance: float

    @property
    def k(self) -> int:
        return len(self.variances)

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per (component, feature): loading, variance, ratio, mean."""
        rows = [
            (i + 1, f, float(self.loadings[i, j]), float(self.variances[i]), float(self.variances[i] / self.total_variance), float(self.mean[j]))
            for i in range(self.k)
            for j, f in enumerate(self.features)
        ]
        schema = "component long, feature string, loading double, variance double, ratio double, mean double"
        return spark.createDataFrame(rows, schema)


def fit_pca(df: DataFrame, cols: list[str], max_k: int = 8, variance_ratio: float = 0.99) -> PcaModel:
    """Fewest components whose variances reach ``variance_ratio`` of the total, at most ``max_k``.

    The columns are assembled into vectors; ``Summarizer`` gives the means and
    sample variances and MLlib's PCA accumulates the covariance (a JVM-side
    tree aggregate of d x d Gramians) and decomposes it.  Each loading vector
    has unit length and its largest-magnitude entry positive.  Rows must hold
    no null or NaN.
    """
    d = len(cols)
    vec = VectorAssembler(inputCols=list(cols), outputCol="_f", handleInvalid="error").transform(df).select("_f")
    summ = vec.select(Summarizer.metrics("mean", "variance", "count").summary(F.col("_f")).alias("s")).collect()[0]["s"]
    if summ is None or summ["count"] < 2:
        raise ValueError("PCA needs at least two complete rows")
    mean = np.asarray(summ["mean"].toArray(), dtype=float)
    total = float(np.sum(summ["variance"].toArray()))
    if not np.isfinite(total) or not np.all(np.isfinite(mean)):
        raise ValueError("PCA input holds NaN")
    fitted = PCA(k=d, inputCol="_f").fit(vec)
    vecs = np.asarray(fitted.pc.toArray(), dtype=float).T.copy()
    vals = np.clip(np.asarray(fitted.explainedVariance.toArray(), dtype=float) * total, 0.0, None)
    for i in range(len(vecs)):
        j = int(np.argmax(np.abs(vecs[i])))
        if vecs[i, j] < 0:
            vecs[i] = -vecs[i]
    cum = np.cumsum(vals) / total
    k = int(np.searchsorted(cum, variance_ratio - 1e-12) + 1)
    k = max(1, min(k, max_k, len(vals)))
    return PcaModel(list(cols), mean, vecs[:k], vals[:k], total)


def score_columns(model: PcaModel, prefix: str = "pc") -> dict[str, F.Column]:
    """``pc<i> = loading_i . (x - mean)`` as column expressions."""
    out = {}
    for i in range(model.k):
        acc = F.lit(0.0)
        for j, c in enumerate(model.features):
            acc = acc + F.lit(float(model.loadings[i, j])) * (F.col(f"`{c}`") - F.lit(float(model.mean[j])))
        out[f"{prefix}{i + 1}"] = acc
    return out


def scores_long(df: DataFrame, model: PcaModel, keys: list[str]) -> DataFrame:
    """One row per (keys..., component) with its score."""
    wide = df.select(*keys, *[e.alias(n) for n, e in score_columns(model).items()])
    stacked = F.explode(F.array(*[F.struct(F.lit(i + 1).cast("long").alias("component"), F.col(f"pc{i + 1}").alias("score")) for i in range(model.k)]))
    return wide.select(*keys, stacked.alias("_s")).select(*keys, "_s.component", "_s.score")


def reconstruct_long(scores: DataFrame, model: PcaModel, keys: list[str]) -> DataFrame:
    """``mean + sum_c loading(c, f) * score(c)`` per (keys..., feature) from long scores."""
    spark = scores.sparkSession
    load = spark.createDataFrame(
        [(i + 1, f, float(model.loadings[i, j]), float(model.mean[j])) for i in range(model.k) for j, f in enumerate(model.features)],
        T.StructType([
            T.StructField("component", T.LongType()), T.StructField("feature", T.StringType()),
            T.StructField("_l", T.DoubleType()), T.StructField("_m", T.DoubleType()),
        ]),
    )
    joined = scores.join(F.broadcast(load), "component")
    return joined.groupBy(*keys, "feature").agg((F.first("_m") + F.sum(F.col("_l") * F.col("score"))).alias("value"))
