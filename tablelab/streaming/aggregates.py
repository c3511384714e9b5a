"""Running aggregates over a file stream with exactly-once table output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.plans.surveys import yearly_sex_counts
from tablelab.plans.tornados import severe_tornado_counts
from tablelab.sources.bucketed import merge_into_buckets, read_buckets


def replace_by_key(keys: list[str]) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """Merge that replaces stored rows by the batch's rows with the same keys (null keys match)."""

    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        if current is None:
            return batch
        cond = [current[k].eqNullSafe(batch[k]) for k in keys]
        return current.join(batch, cond, "left_anti").unionByName(batch)

    return merge


def run_aggregate_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: list[str],
    checkpoint: str,
    output: str,
    files_per_batch: int = 1000,
    buckets: int = 16,
) -> None:
    """Process every file now in ``source`` and stop (``availableNow``).

    Files are taken in arrival order, at most ``files_per_batch`` per
    micro-batch, so a large backlog is worked off in a few batches, each
    committing its state and merging its groups once.
    No watermark is set: a row that arrives years after its event still
    updates its group, and the state holds one entry per group.  Each
    micro-batch upserts the groups it changed (update mode) into the output
    table, rewriting only the key buckets it touches; a micro-batch replayed
    after a failure writes the same rows again.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    merge = replace_by_key(keys)

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        # The merge reads the batch twice (its buckets, then its rows); keep
        # it for the epoch so the stateful aggregate is not run again.
        batch.persist()
        try:
            merge_into_buckets(batch.sparkSession, output, batch, merge, keys, buckets)
        finally:
            batch.unpersist()

    query = (
        aggregate(stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_epoch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --------------------------------------------------------------------------
# The jobs.

def yearly_sex_counts_stream(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, output: str, files_per_batch: int = 1000) -> DataFrame:
    """Captures per (year, sex) after 1978-01-01, kept current as survey files arrive."""
    run_aggregate_stream(spark, source, schema, yearly_sex_counts, ["year", "sex"], checkpoint, output, files_per_batch)
    return read_buckets(spark, output)


def monthly_plot_counts(surveys: DataFrame) -> DataFrame:
    """Captures per (census month, plot); rows without a census date are dropped."""
    rows = surveys.where(F.col("censusdate").isNotNull())
    return rows.groupBy(F.trunc("censusdate", "month").alias("month"), "plot").agg(F.count(F.lit(1)).alias("n"))


MONTHLY_PLOT_COUNTS_SQL = """
SELECT CAST(date_trunc('month', censusdate) AS DATE) AS month, plot, count(*) AS n
FROM surveys WHERE censusdate IS NOT NULL GROUP BY 1, 2
"""


def monthly_plot_captures_stream(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, output: str, files_per_batch: int = 1000) -> DataFrame:
    run_aggregate_stream(spark, source, schema, monthly_plot_counts, ["month", "plot"], checkpoint, output, files_per_batch)
    return read_buckets(spark, output)


def severe_tornado_counts_stream(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, output: str, files_per_batch: int = 1000) -> DataFrame:
    run_aggregate_stream(spark, source, schema, severe_tornado_counts, ["yr"], checkpoint, output, files_per_batch)
    return read_buckets(spark, output)


def draw_moments(draws: DataFrame) -> DataFrame:
    """Count, mean and sample sd per (model, parameter, level); mergeable, so order does not matter."""
    return draws.groupBy("model", "parameter", "level").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd")
    )


DRAW_MOMENTS_SQL = """
SELECT model, parameter, level, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd
FROM chain_draws GROUP BY model, parameter, level
"""


def draws_moments_stream(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, output: str, files_per_batch: int = 1000) -> DataFrame:
    run_aggregate_stream(spark, source, schema, draw_moments, ["model", "parameter", "level"], checkpoint, output, files_per_batch)
    return read_buckets(spark, output)
