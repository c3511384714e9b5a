"""Queries over a long draws table ``(model, chain, iteration, parameter, level, value)``.

A *series* is one (model, parameter, level); within it each chain is ordered
by iteration.  A null level (a scalar parameter) is a level of its own, so
keys use null-safe comparisons.  Summaries, rolling windows and
autocorrelations are window functions and aggregates partitioned by series
or chain.  The convergence statistics need Geyer's sequential truncation of
the autocorrelation sum, so each series' few thousand values go through one
vectorised pandas step after a single shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.functions.stats import normal_quantile_array
from tablelab.operators.numbering import number_rows
from tablelab.session import broadcast_if_small

SERIES = ["model", "parameter", "level"]


def level_number(col: str = "level") -> Column:
    """Level as a number for ordering (non-numeric levels give null)."""
    return F.expr(f"try_cast({col} AS BIGINT)")


def draws_summary(draws: DataFrame) -> DataFrame:
    """Per series: n, mean, sample sd and the 2.5/25/50/75/97.5 % quantiles (linear interpolation)."""
    q = F.percentile("value", [0.025, 0.25, 0.5, 0.75, 0.975])
    agg = draws.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"), q.alias("_q")
    )
    names = ["q025", "q25", "q50", "q75", "q975"]
    return agg.select(*SERIES, "n", "mean", "sd", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def family_means(draws: DataFrame, model: str, family: str) -> DataFrame:
    """Mean and count of each level of one parameter family over all draws of a model."""
    rows = draws.where((F.col("model") == model) & (F.col("parameter") == family))
    return rows.groupBy("level").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"))


def iteration_rows(draws: DataFrame) -> DataFrame:
    """One row per (model, chain, iteration) with its tree depth and error flag."""
    return draws.groupBy("model", "chain", "iteration").agg(
        F.first("tree_depth").alias("tree_depth"), F.max(F.col("numerical_error").cast("int")).alias("error")
    )


def divergence_rate(draws: DataFrame) -> DataFrame:
    """Per chain: iterations, share with a numerical error, mean and largest tree depth."""
    it = iteration_rows(draws)
    return it.groupBy("model", "chain").agg(
        F.count(F.lit(1)).alias("iterations"),
        F.avg("error").alias("error_share"),
        F.avg("tree_depth").alias("depth_mean"),
        F.max("tree_depth").alias("depth_max"),
    )


def strided_rolling_stats(series: DataFrame, keys: list[str], order: str, cols: list[str], width: int = 6, step: int = 5) -> DataFrame:
    """Mean and sample sd of ``cols`` over forward windows of ``width`` rows starting every ``step`` rows.

    Windows start at positions 1, 1 + step, ...; only full windows are kept.
    One frame ``rowsBetween(0, width - 1)`` per key serves all statistics.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    frame = w.rowsBetween(0, width - 1)
    pos = F.row_number().over(w)
    out = series.select(*keys, F.col(order).alias("start"), pos.alias("_pos"), F.count(F.lit(1)).over(frame).alias("_n"),
                        *[F.avg(c).over(frame).alias(f"{c}_mean") for c in cols],
                        *[F.stddev_samp(c).over(frame).alias(f"{c}_sd") for c in cols])
    return out.where(((F.col("_pos") - 1) % step == 0) & (F.col("_n") == width)).drop("_pos", "_n")


def autocorrelation(draws: DataFrame, max_lag: int = 10) -> DataFrame:
    """acf at lags 1..max_lag per (model, chain, parameter, level), lags below the series length.

    One window pass computes the leads; the mean and the lagged products are
    then summed per series.  A constant series gives null.
    """
    keys = ["model", "chain", "parameter", "level"]
    part = Window.partitionBy(*keys)
    w = part.orderBy("iteration")
    x = draws.select(*keys, "iteration", "value", F.avg("value").over(part).alias("_m"), F.count(F.lit(1)).over(part).alias("_len"),
                     (F.min("value").over(part) < F.max("value").over(part)).alias("_varies"))
    x = x.select(*keys, "_len", "_varies", (F.col("value") - F.col("_m")).alias("d"),
                 *[F.lead(F.col("value") - F.col("_m"), k).over(w).alias(f"l{k}") for k in range(1, max_lag + 1)])
    agg = x.groupBy(*keys).agg(F.first("_len").alias("_len"), F.sum(F.when(F.col("_varies"), F.col("d") * F.col("d"))).alias("_ss"),
                              *[F.sum(F.col("d") * F.col(f"l{k}")).alias(f"p{k}") for k in range(1, max_lag + 1)])
    stacked = F.explode(F.array(*[F.struct(F.lit(k).cast("long").alias("lag"), F.col(f"p{k}").alias("p")) for k in range(1, max_lag + 1)]))
    long = agg.select(*keys, "_len", "_ss", stacked.alias("_s")).select(*keys, "_len", "_ss", "_s.lag", "_s.p")
    acf = F.when(F.col("_ss") > 0, F.col("p") / F.col("_ss"))
    return long.where(F.col("lag") < F.col("_len")).select(*keys, "lag", acf.alias("acf"))


def first_k_series(draws: DataFrame, k: int = 10) -> DataFrame:
    """All draws of the first ``k`` series per model (parameter text, then level as a number, null first).

    The rank filter is a window group limit: each partition keeps at most k
    series per model before the shuffle.
    """
    series = draws.select("model", "parameter", "level").distinct()
    w = Window.partitionBy("model").orderBy(F.col("parameter"), level_number().asc_nulls_first(), F.col("level").asc_nulls_first())
    top = series.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")
    cond = (draws["model"] == top["model"]) & (draws["parameter"] == top["parameter"]) & draws["level"].eqNullSafe(top["level"])
    return draws.join(broadcast_if_small(top), cond, "left_semi")


def group_intercepts(draws: DataFrame, model: str = "hierarchical") -> DataFrame:
    """alpha = mu + tau[g] * z[g] per (chain, iteration, g) with all three present."""
    d = draws.where(F.col("model") == model)
    tz = (
        d.where(F.col("parameter").isin("tau", "z") & F.col("level").isNotNull())
        .groupBy("chain", "iteration", "level")
        .agg(F.first(F.when(F.col("parameter") == "tau", F.col("value")), ignorenulls=True).alias("_tau"),
             F.first(F.when(F.col("parameter") == "z", F.col("value")), ignorenulls=True).alias("_z"))
        .where(F.col("_tau").isNotNull() & F.col("_z").isNotNull())
    )
    mu = d.where((F.col("parameter") == "mu") & F.col("level").isNull()).select("chain", "iteration", F.col("value").alias("_mu"))
    return tz.join(mu, ["chain", "iteration"]).select("chain", "iteration", "level", (F.col("_mu") + F.col("_tau") * F.col("_z")).alias("alpha"))


def scalar_records(draws: DataFrame, model: str = "hierarchical", fields: tuple[str, ...] = ("sigma2", "mu")) -> DataFrame:
    """One row per draw with the chosen scalar parameters as columns."""
    d = draws.where((F.col("model") == model) & F.col("level").isNull() & F.col("parameter").isin(list(fields)))
    return d.groupBy("chain", "iteration").agg(
        *[F.first(F.when(F.col("parameter") == f, F.col("value")), ignorenulls=True).alias(f) for f in fields]
    )


def effect_ranking(draws: DataFrame, levels: DataFrame, model: str = "hierarchical") -> DataFrame:
    """Mean beta per level, labelled from ``levels`` (word_code, word) and ranked from the largest.

    The ranking is a global row number (range-partitioned, no single-task
    window); ties go to the smaller level number.
    """
    means = draws.where((F.col("model") == model) & (F.col("parameter") == "beta")).groupBy("level").agg(F.avg("value").alias("mean_effect"))
    labelled = means.join(levels, level_number() == levels["word_code"], "left").select("level", "word", "mean_effect")
    ranked, _ = number_rows(labelled, [F.col("mean_effect").desc(), level_number().asc_nulls_last(), F.col("level")], name="rank")
    return ranked.select("level", "word", "mean_effect", F.col("rank").cast("long").alias("rank"))


# --------------------------------------------------------------------------
# Convergence (Vehtari, Gelman, Simpson, Carpenter and Buerkner, 2021).

def _average_ranks(x: np.ndarray) -> np.ndarray:
    """1-based ranks, ties sharing the mean of their ranks."""
    _, inverse, counts = np.unique(x, return_inverse=True, return_counts=True)
    last = np.cumsum(counts)
    return ((last - counts + 1 + last) / 2.0)[inverse]


def _z_scale(x: np.ndarray) -> np.ndarray:
    """Rank-normalise with the fractional offset 3/8."""
    flat = x.ravel()
    return normal_quantile_array((_average_ranks(flat) - 0.375) / (flat.size + 0.25)).reshape(x.shape)


def _split(pdf: pd.DataFrame) -> np.ndarray | None:
    """Chains (cut to the shortest) split into halves, a middle draw dropped; shape (2 * chains, half)."""
    chains = [g.sort_values("iteration")["value"].to_numpy(dtype=float) for _, g in pdf.groupby("chain", sort=True)]
    length = min(len(c) for c in chains)
    half = length // 2
    if half < 2:
        return None
    return np.stack([part for c in chains for part in (c[:half], c[length - half : length])])


def _autocov(x: np.ndarray) -> np.ndarray:
    """Biased autocovariance of each row (FFT), lags 0..n-1."""
    m, n = x.shape
    d = x - x.mean(axis=1, keepdims=True)
    size = 1 << int(np.ceil(np.log2(2 * n)))
    f = np.fft.rfft(d, size, axis=1)
    return np.fft.irfft(f * np.conj(f), size, axis=1)[:, :n] / n


def _rhat(x: np.ndarray) -> float:
    n = x.shape[1]
    w = x.var(axis=1, ddof=1).mean()
    b = n * x.mean(axis=1).var(ddof=1)
    return float(np.sqrt((b / w + n - 1) / n)) if w > 0 else float("nan")


def _ess(x: np.ndarray) -> float:
    """Effective sample size of chains (rows) by Geyer's initial monotone sequence.

    Autocorrelations over all chains are added in pairs of neighbouring lags;
    the pairs before the first negative one count, none more than the pair
    before it.
    """
    m, n = x.shape
    within = _autocov(x).mean(axis=0) * n / (n - 1)
    pooled = within[0] * (n - 1) / n + (x.mean(axis=1).var(ddof=1) if m > 1 else 0.0)
    if pooled <= 0:
        return float("nan")
    correlation = 1 - (within[0] - within * (n - 1) / n) / pooled
    correlation[0] = 1.0
    pairs = correlation[: n // 2 * 2].reshape(-1, 2).sum(axis=1)
    negative = np.flatnonzero(pairs < 0)
    pairs = np.minimum.accumulate(pairs[: negative[0]] if len(negative) else pairs)
    # Antithetic chains may exceed the number of draws, by its logarithm at most.
    return float(m * n / max(2 * pairs.sum() - 1, 1 / np.log10(m * n)))


def _convergence_group(pdf: pd.DataFrame) -> pd.DataFrame:
    out = {c: pdf[c].iloc[0] for c in SERIES}
    out.update(rhat=None, ess_bulk=None, ess_tail=None, mcse_mean=None)
    raw = _split(pdf)
    if raw is not None and np.ptp(raw) > 0:
        zb = _z_scale(raw)
        zf = _z_scale(np.abs(raw - np.median(raw)))
        rhat = max(_rhat(zb), _rhat(zf))
        q05, q95 = np.quantile(raw, [0.05, 0.95])
        tails = [t for t in (_ess((raw <= q05).astype(float)), _ess((raw <= q95).astype(float))) if np.isfinite(t)]
        ess_mean = _ess(raw)
        out.update(
            rhat=rhat if np.isfinite(rhat) else None,
            ess_bulk=_ess(zb),
            ess_tail=min(tails) if tails else None,
            mcse_mean=float(raw.std(ddof=1) / np.sqrt(ess_mean)) if np.isfinite(ess_mean) else None,
        )
    return pd.DataFrame([out])


def convergence(draws: DataFrame) -> DataFrame:
    """Per series: rank-normalised split R-hat, bulk and tail ESS, Monte Carlo sd of the mean.

    One shuffle brings each series' draws together (chains x iterations
    values, fixed by the sampler settings rather than by the data); a
    vectorised pandas step cuts the chains to the shortest, splits them,
    rank-normalises and applies Geyer's truncation.
    """
    rows = draws.select(*SERIES, "chain", "iteration", "value")
    schema = "model string, parameter string, level string, rhat double, ess_bulk double, ess_tail double, mcse_mean double"
    return rows.groupBy(*SERIES).applyInPandas(_convergence_group, schema)
