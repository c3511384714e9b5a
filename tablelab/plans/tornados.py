"""Storm-track jobs: yearly severe-storm counts, state summaries, point grids.

Magnitude is unknown (null) for some storms, more often in later years; a
null in any tested column drops the row from a filter.  End points stored as
0.0 mean "unknown" in the source but are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.operators.gaps import runs_of_buckets
from tablelab.session import checkpoint_root
from tablelab.sources.tables import read_table


def severe_filter(min_year: int = 2010, min_mag: int = 4) -> Column:
    """Severe storms with known width from ``min_year`` on (the 1980 bound is subsumed)."""
    return (F.col("yr") >= 1980) & (F.col("mag") >= min_mag) & F.col("wid").isNotNull() & (F.col("yr") >= min_year)


def severe_tornado_counts(tornados: DataFrame) -> DataFrame:
    """Storm count (not deaths) per year among severe storms."""
    return tornados.where(severe_filter()).groupBy("yr").agg(F.count(F.lit(1)).alias("n"))


def severe_tornado_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return severe_tornado_counts(read_table(spark, root, "tornados"))


SEVERE_TORNADO_COUNTS_SQL = """
SELECT yr, count(*) AS n FROM tornados
WHERE yr >= 1980 AND mag >= 4 AND wid IS NOT NULL AND yr >= 2010 GROUP BY yr
"""


def tornado_magnitude_year_counts_query(spark: SparkSession, root: str) -> DataFrame:
    t = read_table(spark, root, "tornados")
    return t.groupBy("yr", "mag").agg(F.count(F.lit(1)).alias("n"), F.sum("inj").alias("inj"), F.sum("fat").alias("fat"))


TORNADO_MAGNITUDE_YEAR_COUNTS_SQL = """
SELECT yr, mag, count(*) AS n, CAST(sum(inj) AS BIGINT) AS inj, CAST(sum(fat) AS BIGINT) AS fat
FROM tornados GROUP BY yr, mag
"""


def tornado_state_year_summary_query(spark: SparkSession, root: str) -> DataFrame:
    """Per (state, year): storms, injuries, deaths, known damage, unknown magnitudes, largest magnitude."""
    t = read_table(spark, root, "tornados")
    return t.groupBy("st", "yr").agg(
        F.count(F.lit(1)).alias("storms"),
        F.sum("inj").alias("injuries"),
        F.sum("fat").alias("deaths"),
        F.sum("loss").alias("loss_known"),
        F.count(F.when(F.col("mag").isNull(), 1)).alias("unknown_mag"),
        F.max("mag").alias("max_mag"),
    )


TORNADO_STATE_YEAR_SUMMARY_SQL = """
SELECT st, yr, count(*) AS storms, CAST(sum(inj) AS BIGINT) AS injuries, CAST(sum(fat) AS BIGINT) AS deaths,
       sum(loss) AS loss_known, count(*) FILTER (WHERE mag IS NULL) AS unknown_mag, max(mag) AS max_mag
FROM tornados GROUP BY st, yr
"""


def point_density_grid(points: DataFrame, cell: float = 1.0) -> DataFrame:
    """Counts of points per (end, lon_cell, lat_cell); points with a null coordinate are skipped."""
    c = F.lit(float(cell))
    return (
        points.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .select("end", F.floor(F.col("lon") / c).cast("long").alias("lon_cell"), F.floor(F.col("lat") / c).cast("long").alias("lat_cell"))
        .groupBy("end", "lon_cell", "lat_cell")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def tornado_track_density_query(spark: SparkSession, root: str, cell: float = 1.0) -> DataFrame:
    """Start and end points of magnitude-4+ storms since 1980 counted per grid cell."""
    t = read_table(spark, root, "tornados").where((F.col("yr") >= 1980) & (F.col("mag") >= 4))
    points = t.select(
        F.explode(F.array(
            F.struct(F.lit("start").alias("end"), F.col("slon").alias("lon"), F.col("slat").alias("lat")),
            F.struct(F.lit("end").alias("end"), F.col("elon").alias("lon"), F.col("elat").alias("lat")),
        )).alias("p")
    ).select("p.*")
    return point_density_grid(points, cell)


TORNADO_TRACK_DENSITY_SQL = """
WITH t AS (SELECT * FROM tornados WHERE yr >= 1980 AND mag >= 4),
p AS (SELECT 'start' AS "end", slon AS lon, slat AS lat FROM t UNION ALL SELECT 'end', elon, elat FROM t)
SELECT "end", CAST(floor(lon / 1.0) AS BIGINT) AS lon_cell, CAST(floor(lat / 1.0) AS BIGINT) AS lat_cell, count(*) AS n
FROM p WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY ALL
"""


def tornado_width_quantiles_approx_query(spark: SparkSession, root: str, accuracy: int = 2000) -> DataFrame:
    """Approximate 50/90/99 % path widths per magnitude from bounded per-group summaries."""
    t = read_table(spark, root, "tornados").where(F.col("wid").isNotNull())
    q = F.percentile_approx("wid", [0.5, 0.9, 0.99], accuracy)
    return t.groupBy("mag").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "mag", "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99")
    )


def tornado_decade_severity_query(spark: SparkSession, root: str) -> DataFrame:
    """Per decade: storms, storms of known magnitude, severe (4+) storms and their share of the known ones.

    Unknown magnitudes are counted apart rather than treated as weak, since
    they become more common in later years.
    """
    t = read_table(spark, root, "tornados").where(F.col("yr").isNotNull())
    decade = (F.floor(F.col("yr") / 10) * 10).cast("long")
    agg = t.groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("storms"),
        F.count("mag").alias("known_mag"),
        F.count(F.when(F.col("mag") >= 4, 1)).alias("severe"),
    )
    return agg.withColumn("severe_share", F.try_divide(F.col("severe").cast("double"), F.col("known_mag").cast("double")))


TORNADO_DECADE_SEVERITY_SQL = """
SELECT CAST(floor(yr / 10) * 10 AS BIGINT) AS decade, count(*) AS storms, count(mag) AS known_mag,
       count(*) FILTER (WHERE mag >= 4) AS severe,
       CASE WHEN count(mag) > 0 THEN (count(*) FILTER (WHERE mag >= 4)) / count(mag) END AS severe_share
FROM tornados WHERE yr IS NOT NULL GROUP BY 1
"""


def tornado_magnitude_casualties_query(spark: SparkSession, root: str) -> DataFrame:
    """Per magnitude (unknown as its own group): storms, injuries, deaths, deadly storms,
    mean deaths per storm and the magnitude's share of all deaths.

    One partial-then-final aggregate; the share divides by the total over the
    aggregated rows, at most one per magnitude, so the unpartitioned window
    there holds a handful of rows whatever the table size.
    """
    t = read_table(spark, root, "tornados")
    agg = t.groupBy("mag").agg(
        F.count(F.lit(1)).alias("storms"),
        F.sum("inj").alias("injuries"),
        F.sum("fat").alias("deaths"),
        F.count(F.when(F.col("fat") > 0, 1)).alias("deadly_storms"),
        F.avg("fat").alias("deaths_per_storm"),
    )
    total = F.sum("deaths").over(Window.partitionBy())
    return agg.withColumn("death_share", F.try_divide(F.col("deaths").cast("double"), total.cast("double")))


TORNADO_MAGNITUDE_CASUALTIES_SQL = """
SELECT mag, count(*) AS storms, sum(inj) AS injuries, sum(fat) AS deaths,
       count(*) FILTER (WHERE fat > 0) AS deadly_storms, avg(fat) AS deaths_per_storm,
       CASE WHEN sum(sum(fat)) OVER () <> 0 THEN sum(fat) / sum(sum(fat)) OVER () END AS death_share
FROM tornados GROUP BY mag
"""


def local_instant(date: Column, time: Column, zone: Column) -> Column:
    """Instant of a wall-clock time ``HH:MM:SS`` in a named time zone; null for an invalid time or unknown zone.

    A time that the clock shows twice is the earlier instant; one that it
    skips is read with the offset before the change.
    """
    part = [F.substring(time, at, 2).try_cast("int") for at in (1, 4, 7)]
    valid = time.rlike(r"\A[0-2][0-9]:[0-5][0-9]:[0-5][0-9]\z")
    instant = F.try_make_timestamp(F.year(date), F.month(date), F.day(date), part[0], part[1], part[2].cast("decimal(16,6)"), zone)
    return F.when(valid, instant)


def tornado_outbreaks(tornados: DataFrame, gap_hours: float = 6) -> DataFrame:
    """Longest runs of two or more storms that each start at most ``gap_hours`` after the one before.

    Storms are summed up by stretches of time as long as the gap and by state
    before anything is put in order, so neither a busy day nor a busy state
    goes through one task.
    """
    gap = int(gap_hours * 3600)
    storms = tornados.select(F.unix_seconds(local_instant(F.col("date"), F.col("time"), F.col("tz"))).alias("at"), "st", "inj", "fat", "mag")
    by_state = storms.where(F.col("at").isNotNull()).groupBy(F.floor(F.col("at") / gap).alias("bucket"), "st").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("storms"),
        F.sum("inj").alias("injuries"), F.sum("fat").alias("deaths"), F.max("mag").alias("max_mag"),
    ).checkpoint()
    runs = runs_of_buckets(by_state.groupBy("bucket").agg(F.min("first").alias("first"), F.max("last").alias("last")), gap)
    outbreaks = by_state.join(runs, "bucket").groupBy("run").agg(
        F.timestamp_seconds(F.min("first")).alias("started_at"), F.timestamp_seconds(F.max("last")).alias("ended_at"),
        F.sum("storms").alias("storms"), F.count_distinct("st").alias("states"),
        F.sum("injuries").alias("injuries"), F.sum("deaths").alias("deaths"), F.max("max_mag").alias("max_mag"),
    )
    return outbreaks.where("storms > 1").drop("run")


def tornado_outbreaks_query(spark: SparkSession, root: str, gap_hours: float = 6) -> DataFrame:
    checkpoint_root(spark)
    return tornado_outbreaks(read_table(spark, root, "tornados"), gap_hours)
