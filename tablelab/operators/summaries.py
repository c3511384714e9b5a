"""Distribution summaries of very many values in one bounded pass.

Values fall into bins of equal width on the ``asinh`` scale (``per_unit``
bins per unit): a relative width of about ``1 / per_unit`` for large values
and an absolute width of ``1 / per_unit`` near zero.  Whatever the row count,
a group holds at most about ``1420 * per_unit`` bins (the ``asinh`` of the
largest double is about 710) plus one each for -inf, +inf and NaN, so the
per-(group, bin) partial aggregate keeps bounded state and the shuffle
carries bins, not values.

From the bins each group gets its exact count, mean and sample sd (the bins'
counts, means and sums of squared deviations combined by the parallel
variance formula, which stays accurate when the mean is far from zero) and
quantiles: a bin's values are taken as evenly spread from its smallest to its
largest, and a quantile between two bins interpolates from the first one's
largest value to the next one's smallest.  NaN sorts after +inf, as in Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# The bin of NaN; +inf and -inf sit next to it and at its negative.
_LAST = 2**62


def histogram_summary(values: DataFrame, value: str, group: list[str], probs: list[float], per_unit: int = 1000) -> DataFrame:
    """Per group: ``n``, ``mean``, ``sd`` and one column ``q<i>`` per entry of ``probs``.

    Null values are skipped.  A quantile at probability ``p`` sits at
    position ``p * (n - 1)`` (from 0) of the sorted values, interpolated
    linearly between the two values around it.  Values that each sit alone in
    their bin give the exact sample quantile.
    """
    v = F.col(value).cast("double")
    # NaN and the infinities get end bins of their own, in Spark's order
    # (-inf first, NaN after +inf); finite values stay well inside.
    b = (
        F.when(F.isnan(v), F.lit(_LAST))
        .when(v == F.lit(float("inf")), F.lit(_LAST - 1))
        .when(v == F.lit(float("-inf")), F.lit(-_LAST))
        .otherwise(F.floor(F.asinh(v) * F.lit(float(per_unit))))
        .cast("long")
    )
    bins = values.where(v.isNotNull()).groupBy(*group, b.alias("_b")).agg(
        F.count(F.lit(1)).alias("_c"),
        F.avg(v).alias("_m"),
        F.var_pop(v).alias("_v"),
        F.min(v).alias("_lo"),
        F.max(v).alias("_hi"),
    )
    # A window partition holds one group's bins, bounded as above, never its values.
    ordered = Window.partitionBy(*group).orderBy("_b") if group else Window.orderBy("_b")
    whole = Window.partitionBy(*group) if group else Window.partitionBy()
    cum = (
        bins.withColumn("_cum", F.sum("_c").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_n", F.sum("_c").over(whole))
        .withColumn("_mean", F.sum(F.col("_c") * F.col("_m")).over(whole) / F.col("_n"))
        .withColumn("_next_lo", F.lead("_lo").over(ordered))
    )

    def in_bin(k: Column) -> Column:
        # The value at position k of a bin spread evenly from its min to its max;
        # the ends are taken as they are, so infinite ends stay exact.
        step = F.when(F.col("_c") > 1, (k - (F.col("_cum") - F.col("_c"))) / (F.col("_c") - 1)).otherwise(F.lit(0.0))
        spread_value = F.col("_lo") + (F.col("_hi") - F.col("_lo")) * step
        return F.when(step <= 0, F.col("_lo")).when(step >= 1, F.col("_hi")).otherwise(spread_value)

    def quantile(p: float) -> Column:
        target = F.lit(p) * (F.col("_n") - 1)
        k = F.floor(target)
        inside = (F.col("_cum") - F.col("_c") <= k) & (k < F.col("_cum"))
        lower = in_bin(k)
        upper = F.when(k + 1 < F.col("_cum"), in_bin(k + 1)).otherwise(F.coalesce(F.col("_next_lo"), F.col("_hi")))
        between = F.when(target == k, lower).otherwise(lower + (target - k) * (upper - lower))
        return F.max(F.when(inside, between))

    m2 = F.sum(F.col("_c") * F.col("_v") + F.col("_c") * (F.col("_m") - F.col("_mean")) * (F.col("_m") - F.col("_mean")))
    out = cum.groupBy(*group).agg(
        F.first("_n").alias("n"),
        F.first("_mean").alias("mean"),
        m2.alias("_m2"),
        *[quantile(p).alias(f"q{i}") for i, p in enumerate(probs)],
    )
    sd = F.when(F.col("n") > 1, F.sqrt(F.col("_m2") / (F.col("n") - 1)))
    return out.select(*group, "n", "mean", sd.alias("sd"), *[f"q{i}" for i in range(len(probs))])
