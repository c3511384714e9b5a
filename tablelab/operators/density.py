"""Gaussian kernel density curves as tables ``(group, point, x, density)``.

Per group: Silverman's bandwidth ``0.9 * min(sd, IQR / 1.34) * n^(-1/5)``
(falling back to ``0.9 * sd * n^(-1/5)`` when the IQR is 0; a group with zero
sd is dropped), and a grid of ``points`` evenly spaced values from
``min - 3h`` to ``max + 3h``.  Values are first collapsed to (value, count),
then joined to the small grid table and summed; the exact curve costs
distinct-values x points kernel evaluations.  The binned curve replaces the
values by per-bin (mean, count) pairs first, so its cost no longer grows with
the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.functions.stats import normal_pdf
from tablelab.session import broadcast_if_small, spread

GRID_POINTS = 256


def bandwidth_stats(values: DataFrame, group: list[str], value: str, approx_quantiles: bool = False) -> DataFrame:
    """Per group: n, min, max, sample sd, quartiles, bandwidth h and grid bounds.

    Exact quartiles use ``percentile``, whose per-group buffer holds one entry
    per distinct value (not per row); for continuous values at scale pass
    ``approx_quantiles`` to use bounded ``percentile_approx`` summaries.
    """
    v = F.col(value)
    q = F.percentile_approx(v, [0.25, 0.75], 10000) if approx_quantiles else F.percentile(v, [0.25, 0.75])
    g = values.where(v.isNotNull()).groupBy(*group).agg(
        F.count(v).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"), F.stddev_samp(v).alias("sd"),
        q.cast("array<double>").alias("_q"),
    )
    iqr = F.col("_q")[1] - F.col("_q")[0]
    scale = F.when(F.least(F.col("sd"), iqr / 1.34) > 0, F.least(F.col("sd"), iqr / 1.34)).otherwise(F.col("sd"))
    h = F.lit(0.9) * scale * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    return (
        g.where((F.col("n") >= 2) & (F.col("sd") > 0))
        .withColumn("h", h)
        .withColumn("x0", F.col("lo") - 3 * F.col("h"))
        .withColumn("step", (F.col("hi") - F.col("lo") + 6 * F.col("h")) / F.lit(GRID_POINTS - 1))
        .drop("_q")
    )


def grid(stats: DataFrame, group: list[str], points: int = GRID_POINTS) -> DataFrame:
    """``points`` grid rows per group: point 1..points and x."""
    return stats.select(*group, "h", "x0", "step", "n", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")).withColumn(
        "x", F.col("x0") + (F.col("point") - 1).cast("double") * F.col("step")
    )


def _curve(weighted: DataFrame, stats: DataFrame, group: list[str]) -> DataFrame:
    g = grid(stats, group)
    # The grid holds groups x 256 rows; while that is small it is broadcast,
    # so that a hot group's values are never funnelled through one join task.
    weighted = spread(weighted)
    g = broadcast_if_small(g)
    joined = weighted.join(g, group) if group else weighted.crossJoin(g)
    k = F.col("_w") * normal_pdf((F.col("x") - F.col("_v")) / F.col("h"))
    dens = joined.groupBy(*group, "point").agg(
        F.first("x").alias("x"), (F.sum(k) / (F.first("n") * F.first("h"))).alias("density")
    )
    return dens.select(*group, F.col("point").cast("long").alias("point"), "x", "density")


def kernel_density(values: DataFrame, value: str, group: list[str] | None = None) -> DataFrame:
    """Exact kernel density curve per group."""
    group = group or []
    v = values.where(F.col(value).isNotNull())
    stats = bandwidth_stats(v, group, value).checkpoint(eager=True)
    weighted = v.groupBy(*group, F.col(value).alias("_v")).agg(F.count(F.lit(1)).cast("double").alias("_w"))
    return _curve(weighted, stats, group)


def binned_kernel_density(values: DataFrame, value: str, group: list[str] | None = None, bins: int = 4096, approx_quantiles: bool = False) -> DataFrame:
    """Kernel density from ``bins`` equal-width bins per group (bin mean as location).

    The grid and bandwidth are those of the exact curve; each bin contributes
    its count at the mean of its values.
    """
    group = group or []
    v = values.where(F.col(value).isNotNull())
    stats = bandwidth_stats(v, group, value, approx_quantiles).checkpoint(eager=True)
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    b = F.least(F.floor((F.col(value) - F.col("lo")) / width), F.lit(bins - 1))
    binned = (
        v.join(F.broadcast(stats.select(*group, "lo", "hi")), group) if group else v.crossJoin(F.broadcast(stats.select("lo", "hi")))
    ).withColumn("_b", b)
    weighted = binned.groupBy(*group, "_b").agg(F.avg(value).alias("_v"), F.count(F.lit(1)).cast("double").alias("_w"))
    return _curve(weighted.drop("_b"), stats, group)


def histogram_kernel_density(values: DataFrame, value: str, group: list[str], lo: float = -50.0, hi: float = 50.0, bins: int = 16384) -> DataFrame:
    """Kernel density of many values from one pass: a fine fixed-width histogram.

    Each value falls in one of ``bins`` bins over [lo, hi] (values outside
    are clamped into the end bins); per (group, bin) the pass keeps the count,
    sum, sum of squares, minimum and maximum, all partial aggregates; the
    small histogram is checkpointed, so the values are generated once.  The
    group's exact count, mean, sd, minimum and maximum follow from the bins,
    the quartiles are interpolated inside their bins, and each bin enters the
    kernel sum at the mean of its values.  Suited to tens of millions of
    simulated values, where a second pass or an exact quantile would dominate.
    """
    width = (hi - lo) / bins
    v = F.col(value)
    b = F.greatest(F.lit(0), F.least(F.lit(bins - 1), F.floor((v - F.lit(lo)) / F.lit(width)).cast("int")))
    hist = values.where(v.isNotNull()).groupBy(*group, b.alias("_b")).agg(
        F.count(F.lit(1)).alias("_c"), F.sum(v).alias("_s"), F.sum(v * v).alias("_ss"), F.min(v).alias("_lo"), F.max(v).alias("_hi")
    ).checkpoint(eager=True)
    per_group = Window.partitionBy(*group)
    cum = hist.withColumn("_cum", F.sum("_c").over(per_group.orderBy("_b"))).withColumn("_n", F.sum("_c").over(per_group))

    def quantile(p: float) -> Column:
        # Position p * (n - 1) from 0; interpolate linearly inside the bin holding it.
        target = F.lit(p) * (F.col("_n") - 1)
        inside = (F.col("_cum") - F.col("_c") <= target) & (target < F.col("_cum"))
        frac = (target - (F.col("_cum") - F.col("_c")) + 0.5) / F.col("_c")
        return F.max(F.when(inside, F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.least(F.lit(1.0), frac)))

    g = cum.groupBy(*group).agg(
        F.sum("_c").alias("n"), F.sum("_s").alias("_sum"), F.sum("_ss").alias("_sumsq"), F.min("_lo").alias("lo"), F.max("_hi").alias("hi"),
        quantile(0.25).alias("_q25"), quantile(0.75).alias("_q75"),
    )
    sd = F.sqrt(F.greatest(F.lit(0.0), (F.col("_sumsq") - F.col("_sum") * F.col("_sum") / F.col("n")) / (F.col("n") - 1)))
    g = g.withColumn("sd", sd)
    iqr = F.col("_q75") - F.col("_q25")
    scale = F.when(F.least(F.col("sd"), iqr / 1.34) > 0, F.least(F.col("sd"), iqr / 1.34)).otherwise(F.col("sd"))
    stats = (
        g.where((F.col("n") >= 2) & (F.col("sd") > 0))
        .withColumn("h", F.lit(0.9) * scale * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
        .withColumn("x0", F.col("lo") - 3 * F.col("h"))
        .withColumn("step", (F.col("hi") - F.col("lo") + 6 * F.col("h")) / F.lit(GRID_POINTS - 1))
    )
    weighted = hist.select(*group, (F.col("_s") / F.col("_c")).alias("_v"), F.col("_c").cast("double").alias("_w"))
    return _curve(weighted, stats, group)


def values_on_grid(values: DataFrame, value: str, group: str, groups: list[str], start: float, step: float, points: int) -> DataFrame:
    """Density of many values at fixed points: the share of a group's values within half a step, per unit.

    One pass of counts; values beyond the grid are part of the total only.
    Every one of the ``groups`` gets all its points, with zeros where nothing lies.
    """
    point = F.floor((F.col(value) - F.lit(start)) / F.lit(step) + 0.5) + 1
    inside = F.when(point.between(1, points), point)
    counts = values.where(F.col(value).isNotNull()).groupBy(group, inside.alias("point")).agg(F.count(F.lit(1)).alias("_c"))
    counts = counts.withColumn("_n", F.sum("_c").over(Window.partitionBy(group))).where("point is not null")
    grid = values.sparkSession.range(1, points + 1).select(F.explode(F.array(*map(F.lit, groups))).alias(group), F.col("id").alias("point"))
    return grid.join(counts, [group, "point"], "left").select(
        group, "point", (F.lit(start) + (F.col("point") - 1) * F.lit(step)).alias("x"), F.coalesce(F.col("_c") / (F.col("_n") * F.lit(step)), F.lit(0.0)).alias("density")
    )
