"""Ridge-penalised logistic regression by Newton steps over Spark aggregates.

The posterior mode of ``P(y=1) = logistic(w . x)`` with ``w_j ~ N(0, 1/lam)``
priors maximises ``sum(y log p + (1-y) log(1-p)) - lam/2 |w|^2``.  Each step
computes the gradient (d numbers) and Hessian (d(d+1)/2 numbers) as one
aggregate over the rows and solves the d x d system on the driver.

The current weights enter each step as a one-row broadcast table rather than
as literals, so every step runs the same plan shape and reuses the code
generated for the first one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fit_ridge_logistic(df: DataFrame, features: list[str], label: str, lam: float = 1.0, tol: float = 1e-9, max_iter: int = 50) -> tuple[np.ndarray, float]:
    """Return the posterior-mode weights and the final gradient norm.

    The gradient is compared with ``tol`` times the largest entry of the
    Hessian, so rounding in large sums does not keep the fit going.  Once it is
    below, one more step is taken: near the mode each step squares the error,
    so the gradient ends far below that bound however many rows there are.
    More than ``max_iter`` steps are an error.
    """
    spark = df.sparkSession
    d = len(features)
    rows = df.select(*[F.col(f).cast("double").alias(f"x{j}") for j, f in enumerate(features)], F.col(label).cast("double").alias("y"))
    rows = rows.checkpoint(eager=True)
    weight_schema = T.StructType([T.StructField(f"w{j}", T.DoubleType(), False) for j in range(d)])
    eta = F.lit(0.0)
    for j in range(d):
        eta = eta + F.col(f"w{j}") * F.col(f"x{j}")
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    aggs = [F.sum((F.col("y") - F.col("p")) * F.col(f"x{j}")).alias(f"g{j}") for j in range(d)]
    aggs += [F.sum(F.col("p") * (F.lit(1.0) - F.col("p")) * F.col(f"x{i}") * F.col(f"x{j}")).alias(f"h{i}_{j}") for i, j in pairs]
    w = np.zeros(d)
    grad_norm, close = np.inf, False
    for _ in range(max_iter):
        weights = spark.createDataFrame([tuple(float(v) for v in w)], weight_schema)
        scored = rows.crossJoin(F.broadcast(weights)).select("y", *[f"x{j}" for j in range(d)], p.alias("p"))
        r = scored.agg(*aggs).collect()[0]
        g = np.array([r[f"g{j}"] or 0.0 for j in range(d)]) - lam * w
        h = np.zeros((d, d))
        for i, j in pairs:
            h[i, j] = h[j, i] = r[f"h{i}_{j}"] or 0.0
        h += lam * np.eye(d)
        grad_norm = float(np.max(np.abs(g)))
        if close:
            return w, grad_norm
        close = grad_norm < tol * max(1.0, float(np.max(np.abs(h))))
        w = w + np.linalg.solve(h, g)
    raise RuntimeError(f"logistic fit did not converge in {max_iter} steps (gradient {grad_norm:.3g})")
