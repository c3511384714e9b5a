"""Mix sources to target weights by Poisson replication.

Each document gets a number of copies from a Poisson distribution whose mean
is its source's target share of the output over its present share.  The
number is the inverse of the distribution at a hash of the document, so the
same seed repeats the same mix wherever the work runs.  The copies are then
dealt out and ordered by another hash, which shuffles the whole output.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.sources.tables import read_table


BROADCAST_STEPS = 1_000_000


def poisson_steps(mean: float) -> tuple[int, list[float]]:
    """Lowest count with a relevant chance, and the cumulative chances from there on."""
    if not mean > 0:
        return 0, []
    reach = 9 * math.sqrt(mean) + 30
    low, high = max(0, math.floor(mean - reach)), math.ceil(mean + reach)
    counts = np.arange(low, high + 1)
    logs = np.log(np.maximum(counts, 1))
    logs[0] = math.lgamma(low + 1)
    chances = np.exp(counts * math.log(mean) - mean - np.cumsum(logs))
    return low, np.cumsum(chances).tolist()


def unit_hash(seed: int, *columns: str | Column) -> Column:
    """A number in [0, 1) from a hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11).cast("double") / F.lit(float(1 << 53))


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    size: float = 1.0,
    seed: int = 17,
    key: str = "doc_id",
    source: str = "source",
    copy: str = "copy",
) -> DataFrame:
    """Repeat documents so that sources take their target shares, in random order.

    ``weights`` gives each source its share of the output (they are scaled to
    sum to 1; a source that is not named gets none); without it all sources
    take equal shares.  The output has about ``size`` times the input's rows.
    A null source is a source of its own.  ``copy`` numbers a document's
    copies from 1; an input column of that name is replaced.  Rows that are
    equal in key and text get equal numbers of copies.  An empty table gives
    an empty result.
    """
    sources = documents.groupBy(F.col(source).alias("name")).agg(F.count(F.lit(1)).alias("rows"))
    if weights is None:
        targets = sources.withColumn("weight", F.lit(1.0))
    else:
        named = documents.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "target string, weight double")
        targets = sources.join(named, F.col("name").cast("string").eqNullSafe(F.col("target")), "left").drop("target").fillna(0.0, ["weight"])
    totals = targets.agg(F.sum("rows"), F.sum("weight")).first()
    total, weight = float(totals[0] or 0), float(totals[1] or 0) or 1.0
    steps = F.pandas_udf(
        lambda means: pd.DataFrame([poisson_steps(m) for m in means], columns=["low", "chances"]),
        "low bigint, chances array<double>",
    )
    targets = targets.withColumn("steps", steps(F.col("weight") / weight * total * size / F.col("rows"))).select("name", "steps")
    # Eight bytes for each step; past the limit the join is left to Spark.
    if (targets.agg(F.sum(F.size("steps.chances") + 8)).first()[0] or 0) <= BROADCAST_STEPS:
        targets = F.broadcast(targets)

    kept = documents.drop(copy)
    rows = kept.select(F.struct("*").alias("row"), F.col(source).alias("of"), unit_hash(seed, key, "text").alias("u"))
    copies = F.when(F.size("steps.chances") == 0, F.lit(0).cast("long")).otherwise(
        F.col("steps.low") + F.size(F.filter("steps.chances", lambda c: c < F.col("u")))
    )
    return (
        rows.join(targets, F.col("of").eqNullSafe(F.col("name")))
        .select("row", copies.alias("copies"))
        .where(F.col("copies") > 0)
        .select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"))
        .withColumn("place", F.xxhash64(F.lit(seed + 1), F.col("row").getField(key), "copy"))
        .repartition("place")
        .sortWithinPartitions("place")
        .select("row.*", F.col("copy").alias(copy))
    )


def mixed_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """All documents, repeated or thinned so that every source takes the same share."""
    return mix_sources(read_table(spark, root, "documents"))
