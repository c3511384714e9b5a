"""Exact posteriors of two Gaussian group-effect models without a sampler.

Models, for rows ``y`` with a level ``w`` (for example a word) and a group
``s`` that each level belongs to:

* one-variance model: ``y ~ N(beta[w], v)``, ``beta[w] ~ N(0, 1)``,
  ``v ~ InverseGamma(3, 2)``;
* hierarchical model: ``y ~ N(alpha[s] + beta[w], v)`` with
  ``alpha[s] = mu + tau[s] * z[s]``, ``mu, z[s] ~ N(0, 1)`` and
  ``tau[s] ~ InverseGamma(3, 2)``.

Given the variances every effect is Gaussian, so the effects integrate out in
closed form and only the variances (and ``mu``) need numerical integration.
Spark computes, per level, the count ``n``, the mean ``ybar`` and the centred
sum of squares; these collapse further to one row per (group, n) with the
number of levels and the sums of ``ybar`` and ``ybar^2``.  That table has at
most groups x sqrt(2N) rows whatever the data size, and it is all the driver
sees.  The integrals run on adaptive grids: uniform in ``ln v`` (refined
around the posterior mass, whose width shrinks like sqrt(2/N)), uniform in
``mu`` and uniform in ``ln tau``.  Per-level posterior moments depend on the
level only through (group, n, ybar), so a small per-(group, n) expectation
table is broadcast back to the levels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.functions.random import normal

LOG_V_RANGE = (np.log(1e-8), np.log(1e8))
MU_GRID = np.linspace(-6.0, 6.0, 241)
LOG_TAU_GRID = np.linspace(np.log(5e-3), np.log(1e3), 200)


def level_stats(rows: DataFrame, y: str, level: str, group: str | None = None) -> DataFrame:
    """Per level (and its group): n, mean ybar and centred sum of squares ss."""
    keys = [level] + ([group] if group else [])
    v = rows.where(F.col(y).isNotNull())
    return v.groupBy(*keys).agg(
        F.count(F.col(y)).alias("n"),
        F.avg(F.col(y)).alias("ybar"),
        (F.var_pop(F.col(y)) * F.count(F.col(y))).alias("ss"),
    )


@dataclass
class Summary:
    """Per (group, n): number of levels, sum of ybar, sum of ybar^2; plus totals."""
    groups: np.ndarray     # group code per row
    n: np.ndarray
    count: np.ndarray
    sy: np.ndarray
    syy: np.ndarray
    total_n: float
    levels: float
    ss: float


def summarize(stats: DataFrame, group: str | None = None) -> Summary:
    g = F.col(group) if group else F.lit(0).cast("long")
    rows = (
        stats.groupBy(g.alias("g"), "n")
        .agg(F.count(F.lit(1)).alias("c"), F.sum("ybar").alias("sy"), F.sum(F.col("ybar") * F.col("ybar")).alias("syy"), F.sum("ss").alias("ss"))
        .collect()
    )
    if not rows:
        raise ValueError("no rows with a value")
    def arr(k: str) -> np.ndarray:
        return np.array([r[k] for r in rows], dtype=float)

    n, c = arr("n"), arr("c")
    return Summary(np.array([r["g"] for r in rows]), n, c, arr("sy"), arr("syy"), float((n * c).sum()), float(c.sum()), float(arr("ss").sum()))


def _base(summary: Summary, t: np.ndarray) -> np.ndarray:
    """Log posterior terms of v shared by both models (grid uniform in t = ln v)."""
    v = np.exp(t)
    lp = -3.0 * t - 2.0 / v - 0.5 * (summary.total_n - summary.levels) * t - summary.ss / (2.0 * v)
    lp -= 0.5 * (summary.count[None, :] * np.log(summary.n[None, :] + v[:, None])).sum(axis=1)
    return lp


def _refine(logpost, lo: float, hi: float, points: int = 801, passes: int = 5, drop: float = 45.0, final: int | None = None) -> np.ndarray:
    """Grid over the region where the log density is within ``drop`` of its maximum.

    Each pass evaluates ``points`` values and narrows the range to the
    non-negligible region (plus one step each side); the last grid has
    ``final`` points.
    """
    t = np.linspace(lo, hi, points)
    for i in range(passes):
        lp = logpost(t)
        keep = np.nonzero(lp > lp.max() - drop)[0]
        i0, i1 = max(keep[0] - 1, 0), min(keep[-1] + 1, len(t) - 1)
        t = np.linspace(t[i0], t[i1], final if (final and i == passes - 1) else points)
    return t


def _normalize(lp: np.ndarray) -> np.ndarray:
    w = np.exp(lp - lp.max())
    return w / w.sum()


# --------------------------------------------------------------------------
# One-variance model.

@dataclass
class SimplePosterior:
    summary: Summary
    t: np.ndarray          # ln v grid
    w: np.ndarray          # posterior weights on the grid

    @property
    def v_mean(self) -> float:
        return float((self.w * np.exp(self.t)).sum())

    @property
    def v_sd(self) -> float:
        v = np.exp(self.t)
        return float(np.sqrt(max((self.w * v * v).sum() - self.v_mean**2, 0.0)))

    def expectations(self, n_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """E[u] and E[u^2] for u = n / (n + v) at each n."""
        u = n_values[None, :] / (n_values[None, :] + np.exp(self.t)[:, None])
        return (self.w[:, None] * u).sum(axis=0), (self.w[:, None] * u * u).sum(axis=0)

    def sample_v(self, size: int, rng: np.random.Generator) -> np.ndarray:
        step = self.t[1] - self.t[0]
        idx = rng.choice(len(self.t), size=size, p=self.w)
        return np.exp(self.t[idx] + (rng.random(size) - 0.5) * step)


def fit_simple(summary: Summary) -> SimplePosterior:
    def logpost(t):
        v = np.exp(t)
        u = summary.n[None, :] / (summary.n[None, :] + v[:, None])
        return _base(summary, t) - 0.5 * (u * summary.syy[None, :]).sum(axis=1)

    t = _refine(logpost, *LOG_V_RANGE)
    return SimplePosterior(summary, t, _normalize(logpost(t)))


def simple_level_effects(stats: DataFrame, post: SimplePosterior) -> DataFrame:
    """Per level: posterior mean and sd of beta (stats: level, n, ybar)."""
    spark = stats.sparkSession
    ns = np.unique(post.summary.n)
    eu, eu2 = post.expectations(ns)
    table = spark.createDataFrame([(int(n), float(a), float(b)) for n, a, b in zip(ns, eu, eu2)], "n long, _eu double, _eu2 double")
    j = stats.join(F.broadcast(table), "n")
    mean = F.col("ybar") * F.col("_eu")
    var = F.lit(1.0) - F.col("_eu") + F.col("ybar") * F.col("ybar") * (F.col("_eu2") - F.col("_eu") * F.col("_eu"))
    return j.withColumn("beta_mean", mean).withColumn("beta_sd", F.sqrt(F.greatest(var, F.lit(0.0)))).drop("_eu", "_eu2")


# --------------------------------------------------------------------------
# Hierarchical model.

@dataclass
class HierarchicalPosterior:
    summary: Summary
    group_codes: np.ndarray   # (S,)
    t: np.ndarray             # ln v grid (Gv,)
    w: np.ndarray             # joint weights (Gv, Gmu)
    moments: dict             # name -> (Gv, Gmu, S) conditional moments given (v, mu)

    def scalar(self, name: str) -> tuple[float, float]:
        if name == "sigma2":
            x = np.exp(self.t)[:, None] * np.ones_like(self.w)
        else:
            x = np.ones_like(self.w) * MU_GRID[None, :]
        m = float((self.w * x).sum())
        return m, float(np.sqrt(max((self.w * x * x).sum() - m * m, 0.0)))

    def group_moment(self, first: str, second: str) -> tuple[np.ndarray, np.ndarray]:
        m = (self.w[:, :, None] * self.moments[first]).sum(axis=(0, 1))
        m2 = (self.w[:, :, None] * self.moments[second]).sum(axis=(0, 1))
        return m, np.sqrt(np.maximum(m2 - m * m, 0.0))

    def level_table(self) -> list[tuple[int, int, float, float, float, float, float]]:
        """Per (group, n): E[u], E[u^2], E[u alpha], E[u^2 alpha], E[u^2 alpha^2]."""
        v = np.exp(self.t)
        wv = self.w.sum(axis=1)
        out = []
        for si, g in enumerate(self.group_codes):
            a1 = (self.w * self.moments["alpha"][:, :, si]).sum(axis=1)
            a2 = (self.w * self.moments["alpha2"][:, :, si]).sum(axis=1)
            for n in np.unique(self.summary.n[self.summary.groups == g]):
                u = n / (n + v)
                out.append((int(g), int(n), float((wv * u).sum()), float((wv * u * u).sum()), float((u * a1).sum()),
                            float((u * u * a1).sum()), float((u * u * a2).sum())))
        return out


def _group_arrays(summary: Summary, codes: np.ndarray):
    return [(summary.n[summary.groups == g], summary.count[summary.groups == g], summary.sy[summary.groups == g], summary.syy[summary.groups == g]) for g in codes]


def _alpha_terms(summary: Summary, codes, v: np.ndarray):
    """P, m, Q per (v, group) for the alpha integral."""
    P = np.zeros((len(v), len(codes)))
    M = np.zeros_like(P)
    Q = np.zeros_like(P)
    for si, (n, c, sy, syy) in enumerate(_group_arrays(summary, codes)):
        u = n[None, :] / (n[None, :] + v[:, None])
        p = (u * c[None, :]).sum(axis=1)
        suy = (u * sy[None, :]).sum(axis=1)
        suyy = (u * syy[None, :]).sum(axis=1)
        m = suy / p
        P[:, si], M[:, si], Q[:, si] = p, m, suyy - p * m * m
    return P, M, Q


def _tau_log_kernel(P, M, mu):
    """log K(tau) on the tau grid: arrays broadcast to (..., S, Gmu, Gtau)."""
    tau = np.exp(LOG_TAU_GRID)
    c = 1.0 + P[..., None, None] * tau**2
    d = M[..., None, None] - mu[None, :, None]
    return -3.0 * LOG_TAU_GRID - 2.0 / tau - 0.5 * np.log(c) - P[..., None, None] * d * d / (2.0 * c), c, tau


def _logsumexp(a, axis):
    m = a.max(axis=axis, keepdims=True)
    return (m + np.log(np.exp(a - m).sum(axis=axis, keepdims=True))).squeeze(axis)


def _hier_chunk(summary, codes, t, want_moments: bool):
    v = np.exp(t)
    P, M, Q = _alpha_terms(summary, codes, v)
    lk, c, tau = _tau_log_kernel(P, M, MU_GRID)            # (Gv, S, Gmu, Gtau)
    lse = _logsumexp(lk, axis=-1)                           # (Gv, S, Gmu)
    lp = _base(summary, t)[:, None] - 0.5 * MU_GRID[None, :] ** 2 + (lse - 0.5 * Q[:, :, None]).sum(axis=1)
    if not want_moments:
        return lp, None
    p = np.exp(lk - lse[..., None])                         # tau posterior given (v, mu)
    Pb, Mb = P[:, :, None, None], M[:, :, None, None]
    mu = MU_GRID[None, None, :, None]
    a = (Pb * tau**2 * Mb + mu) / c
    b = tau**2 / c
    zm = Pb * tau * (Mb - mu) / c
    mom = {
        "alpha": (p * a).sum(-1), "alpha2": (p * (a * a + b)).sum(-1),
        "tau": (p * tau).sum(-1), "tau2": (p * tau * tau).sum(-1),
        "z": (p * zm).sum(-1), "z2": (p * (zm * zm + 1.0 / c)).sum(-1),
    }
    return lp, {k: np.moveaxis(x, 1, 2) for k, x in mom.items()}   # (Gv, Gmu, S)


def fit_hierarchical(summary: Summary, chunk: int = 8) -> HierarchicalPosterior:
    codes = np.unique(summary.groups)

    def marginal(t):
        out = []
        for i in range(0, len(t), chunk):
            lp, _ = _hier_chunk(summary, codes, t[i : i + chunk], False)
            out.append(_logsumexp(lp, axis=1))
        return np.concatenate(out)

    t = _refine(marginal, *LOG_V_RANGE, points=81, passes=5, final=201)
    lps, moms = [], []
    for i in range(0, len(t), chunk):
        lp, mom = _hier_chunk(summary, codes, t[i : i + chunk], True)
        lps.append(lp)
        moms.append(mom)
    lp = np.concatenate(lps)
    moments = {k: np.concatenate([m[k] for m in moms]) for k in moms[0]}
    return HierarchicalPosterior(summary, codes, t, _normalize(lp), moments)


def hierarchical_level_effects(stats: DataFrame, post: HierarchicalPosterior, group: str) -> DataFrame:
    """Per level: posterior mean and sd of beta (stats: level, group, n, ybar)."""
    spark = stats.sparkSession
    table = spark.createDataFrame(post.level_table(), f"{group} long, n long, _eu double, _eu2 double, _eua double, _eu2a double, _eu2a2 double")
    j = stats.join(F.broadcast(table), [group, "n"])
    yb = F.col("ybar")
    mean = yb * F.col("_eu") - F.col("_eua")
    second = F.lit(1.0) - F.col("_eu") + yb * yb * F.col("_eu2") - F.lit(2.0) * yb * F.col("_eu2a") + F.col("_eu2a2")
    return (
        j.withColumn("beta_mean", mean)
        .withColumn("beta_sd", F.sqrt(F.greatest(second - mean * mean, F.lit(0.0))))
        .drop("_eu", "_eu2", "_eua", "_eu2a", "_eu2a2")
    )


# --------------------------------------------------------------------------
# Posterior draws.

def _draw_index(chains: int, iterations: int):
    ch = np.repeat(np.arange(1, chains + 1), iterations)
    it = np.tile(np.arange(1, iterations + 1), chains)
    return ch, it


def simple_draws(stats: DataFrame, post: SimplePosterior, level: str, chains: int = 3, iterations: int = 500, seed: int = 1) -> DataFrame:
    """Long draws (chain, iteration, parameter, level, value): sigma2 and beta per level.

    sigma2 is drawn from its grid posterior on the driver (chains x iterations
    numbers); each beta is drawn on Spark from its exact conditional
    ``N(u * ybar, 1 - u)`` with a hashed normal, so the level table stays
    distributed.
    """
    spark = stats.sparkSession
    rng = np.random.default_rng([int(seed), 11])
    ch, it = _draw_index(chains, iterations)
    v = post.sample_v(len(ch), rng)
    draws = spark.createDataFrame([(int(a), int(b), float(c)) for a, b, c in zip(ch, it, v)], "chain long, iteration long, _v double")
    sig = draws.select("chain", "iteration", F.lit("sigma2").alias("parameter"), F.lit(None).cast("string").alias("level"), F.col("_v").alias("value"))
    u = F.col("n") / (F.col("n") + F.col("_v"))
    beta = stats.crossJoin(F.broadcast(draws)).select(
        "chain", "iteration", F.lit("beta").alias("parameter"), F.col(level).cast("string").alias("level"),
        (u * F.col("ybar") + F.sqrt(F.lit(1.0) - u) * normal(seed, "beta", F.col("chain"), F.col("iteration"), F.col(level).cast("string"))).alias("value"),
    )
    return sig.unionByName(beta)


def hierarchical_draw_table(post: HierarchicalPosterior, chains: int, iterations: int, seed: int) -> list[tuple]:
    """Driver-side draws of the low-dimensional parameters.

    Returns rows (chain, iteration, group, v, mu, tau, z, alpha), one per draw
    and group: (v, mu) from the joint grid with jitter inside the cell, tau
    from its conditional grid, alpha from its Gaussian conditional.
    """
    rng = np.random.default_rng([int(seed), 23])
    ch, it = _draw_index(chains, iterations)
    d = len(ch)
    gv, gm = post.w.shape
    cell = rng.choice(gv * gm, size=d, p=post.w.ravel())
    ti, mi = np.divmod(cell, gm)
    dt, dm = post.t[1] - post.t[0], MU_GRID[1] - MU_GRID[0]
    t = post.t[ti] + (rng.random(d) - 0.5) * dt
    mu = MU_GRID[mi] + (rng.random(d) - 0.5) * dm
    v = np.exp(t)
    P, M, _ = _alpha_terms(post.summary, post.group_codes, v)            # (D, S)
    tau_grid = np.exp(LOG_TAU_GRID)
    c = 1.0 + P[..., None] * tau_grid**2
    lk = -3.0 * LOG_TAU_GRID - 2.0 / tau_grid - 0.5 * np.log(c) - P[..., None] * (M[..., None] - mu[:, None, None]) ** 2 / (2.0 * c)
    pk = np.exp(lk - lk.max(axis=-1, keepdims=True))
    pk /= pk.sum(axis=-1, keepdims=True)
    cum = pk.cumsum(axis=-1)
    u = rng.random(P.shape)
    k = np.minimum((cum < u[..., None]).sum(axis=-1), len(tau_grid) - 1)
    dlt = LOG_TAU_GRID[1] - LOG_TAU_GRID[0]
    tau = np.exp(LOG_TAU_GRID[k] + (rng.random(P.shape) - 0.5) * dlt)
    cc = 1.0 + P * tau**2
    alpha = (P * tau**2 * M + mu[:, None]) / cc + np.sqrt(tau**2 / cc) * rng.standard_normal(P.shape)
    z = (alpha - mu[:, None]) / tau
    rows = []
    for di in range(d):
        for si, g in enumerate(post.group_codes):
            rows.append((int(ch[di]), int(it[di]), int(g), float(v[di]), float(mu[di]), float(tau[di, si]), float(z[di, si]), float(alpha[di, si])))
    return rows


DRAW_SCHEMA = T.StructType([
    T.StructField("chain", T.LongType()), T.StructField("iteration", T.LongType()), T.StructField("group", T.LongType()),
    T.StructField("_v", T.DoubleType()), T.StructField("_mu", T.DoubleType()), T.StructField("_tau", T.DoubleType()),
    T.StructField("_z", T.DoubleType()), T.StructField("_alpha", T.DoubleType()),
])


def hierarchical_draws(stats: DataFrame, post: HierarchicalPosterior, level: str, group: str, chains: int = 3, iterations: int = 500, seed: int = 1) -> DataFrame:
    """Long draws of sigma2, mu, tau, z (per group) and beta (per level)."""
    spark = stats.sparkSession
    draws = spark.createDataFrame(hierarchical_draw_table(post, chains, iterations, seed), DRAW_SCHEMA)
    scalar = draws.where(F.col("group") == int(post.group_codes[0]))
    none = F.lit(None).cast("string")
    out = scalar.select("chain", "iteration", F.lit("sigma2").alias("parameter"), none.alias("level"), F.col("_v").alias("value"))
    out = out.unionByName(scalar.select("chain", "iteration", F.lit("mu").alias("parameter"), none.alias("level"), F.col("_mu").alias("value")))
    for name, col in (("tau", "_tau"), ("z", "_z")):
        out = out.unionByName(draws.select("chain", "iteration", F.lit(name).alias("parameter"), F.col("group").cast("string").alias("level"), F.col(col).alias("value")))
    by_group = draws.withColumnRenamed("group", group)
    u = F.col("n") / (F.col("n") + F.col("_v"))
    beta = stats.join(F.broadcast(by_group), group).select(
        "chain", "iteration", F.lit("beta").alias("parameter"), F.col(level).cast("string").alias("level"),
        (u * (F.col("ybar") - F.col("_alpha")) + F.sqrt(F.lit(1.0) - u) * normal(seed, "beta", F.col("chain"), F.col("iteration"), F.col(level).cast("string"))).alias("value"),
    )
    return out.unionByName(beta)
