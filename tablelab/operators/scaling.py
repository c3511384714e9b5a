"""Standardisation: one small aggregate, then a narrow projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def standardize(df: DataFrame, col: str | Column, out: str, sign: int = 1, stats_from: DataFrame | None = None) -> DataFrame:
    """Add ``out = sign * (x - mean) / sd`` (sample sd over non-null x).

    The statistics come from ``stats_from`` (default ``df``) as a one-row
    aggregate that is broadcast onto the rows.  A zero or undefined sd gives
    null.
    """
    x = F.col(col) if isinstance(col, str) else col
    src = df if stats_from is None else stats_from
    stats = src.agg(F.avg(x).alias("_mu"), F.stddev_samp(x).alias("_sd"))
    z = F.try_divide(x - F.col("_mu"), F.when(F.col("_sd") != 0, F.col("_sd")))
    if sign < 0:
        z = F.try_divide(F.col("_mu") - x, F.when(F.col("_sd") != 0, F.col("_sd")))
    return df.crossJoin(F.broadcast(stats)).withColumn(out, z).drop("_mu", "_sd")


def fit_moments(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and sample sd of each column (nulls skipped), in one aggregate pass."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(f"`{c}`")).alias(f"m_{c}"), F.stddev_samp(F.col(f"`{c}`")).alias(f"s_{c}")]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def apply_moments(df: DataFrame, moments: dict[str, tuple[float | None, float | None]], suffix: str = "") -> DataFrame:
    """Replace (or add, with ``suffix``) each column by ``(x - mean) / sd``; zero sd gives null."""
    exprs = {}
    for c, (m, s) in moments.items():
        if m is None or s is None or s == 0:
            exprs[c + suffix] = F.lit(None).cast("double")
        else:
            exprs[c + suffix] = (F.col(f"`{c}`") - F.lit(m)) / F.lit(s)
    return df.withColumns(exprs)


def varying(moments: dict[str, tuple[float | None, float | None]]) -> list[str]:
    """Columns whose values differ, so that they can be scaled."""
    return [c for c, (_, s) in moments.items() if s]
