"""How well each of the two Gaussian group-effect models predicts rows it hasn't seen.

The score of a row is the log density of its ``y`` given all other rows.  No
model is fitted again for that.  Given the noise variance ``v`` (and the
intercept ``a`` of the row's group), a row depends on the others only through
its level's effect, so its density ``r(v, a)`` given the level's other rows is
normal and follows from the level's count and mean without the row.  Dividing
the posterior weight of every grid point by ``r`` takes the row out of it:
the density sought is ``sum(weight) / sum(weight / r)``.

The grids cover points of far less weight than the posterior itself needs,
since taking out an outlier can raise them.  They hold some thousand points
whatever the data's size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelab.operators import effects as ef

DROP = 200.0
CELLS_AT_ONCE = 1 << 21
# Steps between grid points, in units of the posterior's width near its centre.
STEP = 0.25


def variance_points(logpost, points: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid of ln v with its log posterior, down to ``DROP`` below the maximum."""
    t = ef._refine(logpost, *ef.LOG_V_RANGE, points=81, passes=6, drop=DROP, final=points)
    return t, logpost(t)


def simple_points(summary: ef.Summary) -> dict[int, np.ndarray]:
    """Grid of the one-variance model: rows of (v, intercept 0, log weight), the same for every group."""
    def logpost(t: np.ndarray) -> np.ndarray:
        u = summary.n[None, :] / (summary.n[None, :] + np.exp(t)[:, None])
        return ef._base(summary, t) - 0.5 * (u * summary.syy[None, :]).sum(axis=1)

    t, weight = variance_points(logpost, 161)
    points = np.stack([np.exp(t), np.zeros(len(t)), weight], axis=1)
    return {int(g): points for g in np.unique(summary.groups)}


def intercept_prior(distance: np.ndarray) -> np.ndarray:
    """Log density, up to a constant, of an intercept so far from the mean of intercepts."""
    far = np.arcsinh(np.abs(distance))
    grid = np.linspace(0.0, max(float(far.max()), 1e-3), 4000)
    tau = np.exp(ef.LOG_TAU_GRID)
    terms = -4.0 * ef.LOG_TAU_GRID - 2.0 / tau - 0.5 * (np.sinh(grid)[:, None] / tau) ** 2
    return np.interp(far, grid, ef._logsumexp(terms, axis=1))


def hierarchical_points(summary: ef.Summary) -> dict[int, np.ndarray]:
    """Grid of the hierarchical model for each group: rows of (v, intercept, log weight)."""
    codes = np.unique(summary.groups)

    def groups_and_mean(t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log likelihood of each group for every (v, mu), and the terms that all groups share."""
        spread, centre, rest = ef._alpha_terms(summary, codes, np.exp(t))
        groups = np.concatenate([
            ef._logsumexp(ef._tau_log_kernel(spread[i : i + 8], centre[i : i + 8], ef.MU_GRID)[0], axis=-1) for i in range(0, len(t), 8)
        ]) - 0.5 * rest[:, :, None]
        return groups, ef._base(summary, t)[:, None] - 0.5 * ef.MU_GRID[None, :] ** 2

    def logpost(t: np.ndarray) -> np.ndarray:
        groups, shared = groups_and_mean(t)
        return ef._logsumexp(shared + groups.sum(axis=1), axis=1)

    t, _ = variance_points(logpost, 81)
    groups, shared = groups_and_mean(t)
    spread, centre, rest = ef._alpha_terms(summary, codes, np.exp(t))
    out = {}
    for s, code in enumerate(codes):
        others = shared + groups.sum(axis=1) - groups[:, s]
        # Dense near the centre, and out to where only the prior holds an intercept.
        width = 1.0 / np.sqrt(1.0 + spread[:, s])
        reach = np.arcsinh(200.0 / width.min())
        x = np.linspace(-reach, reach, 2 * int(reach / STEP) + 1)
        offset = width[:, None] * np.sinh(x)
        intercept = centre[:, s, None] + offset
        weight = np.log(width[:, None] * np.cosh(x)) - 0.5 * (spread[:, s, None] * offset**2 + rest[:, s, None])
        near = weight + others.max(axis=1)[:, None]
        v, at = np.nonzero(near > near.max() - DROP)
        prior = np.concatenate([
            ef._logsumexp(others[v[i : i + 500]] + intercept_prior(intercept[v[i : i + 500], at[i : i + 500], None] - ef.MU_GRID), axis=1)
            for i in range(0, len(v), 500)
        ])
        out[int(code)] = np.stack([np.exp(t)[v], intercept[v, at], weight[v, at] + prior], axis=1)
    return out


def log_scores(points: np.ndarray, y: np.ndarray, n: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Log density of each ``y`` given the other rows; ``n`` and ``mean`` are those of its level with the row."""
    v, intercept, weight = points.T
    total = ef._logsumexp(weight, axis=0)
    others = n - 1.0
    without = np.where(others > 0, (n * mean - y) / np.maximum(others, 1.0), 0.0)
    out = np.empty(len(y))
    step = max(1, CELLS_AT_ONCE // len(v))
    for i in range(0, len(y), step):
        part = slice(i, i + step)
        u = others[part, None] / (others[part, None] + v)
        variance = 1.0 - u + v
        distance = y[part, None] - intercept - u * (without[part, None] - intercept)
        removed = weight + 0.5 * (np.log(2.0 * np.pi * variance) + distance**2 / variance)
        out[part] = total - ef._logsumexp(removed, axis=1)
    return out


def leave_one_out_score(points: dict[int, np.ndarray], group: Column, y: Column, n: Column, mean: Column) -> Column:
    """Score of a row under the model whose grid is given, from its level's count and mean."""

    @F.pandas_udf("double")
    def score(group: pd.Series, y: pd.Series, n: pd.Series, mean: pd.Series) -> pd.Series:
        out = pd.Series(np.nan, index=y.index)
        for code in group.unique():
            own = group == code
            out[own] = log_scores(points[int(code)], *(c[own].to_numpy(float) for c in (y, n, mean)))
        return out

    return score(group, y, n, mean)
