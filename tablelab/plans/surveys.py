"""Field-survey jobs: small-mammal captures, one row per capture.

The survey table is dirty: ``sex`` holds case and white-space variants and the
literal ``NA``; records are corrected by later rows that reuse ``record_id``
with a later ``entered_at``; exact repeat rows occur.  Every job here states
how it treats those rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.functions.dates import month_start, year_start
from tablelab.operators.numbering import attach_codes
from tablelab.session import scratch_path
from tablelab.sources.bucketed import merge_into_buckets
from tablelab.sources.tables import read_table

DEFAULT_CUTOFF = dt.date(1978, 1, 1)


# --------------------------------------------------------------------------
# Captures per year and sex after a cut-off date.

def yearly_sex_counts(surveys: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF, null_token: str | None = None) -> DataFrame:
    """Captures per (year, sex) with censusdate strictly after ``cutoff``.

    A null censusdate or sex drops the row, as does a sex equal to
    ``null_token`` when one is given.  Sex values are compared exactly.
    """
    kept = surveys.where((F.col("censusdate") > F.lit(cutoff)) & F.col("sex").isNotNull())
    if null_token is not None:
        kept = kept.where(F.col("sex") != F.lit(null_token))
    return kept.groupBy("year", "sex").agg(F.count(F.lit(1)).alias("groupsize"))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def yearly_sex_counts_query(spark: SparkSession, root: str, cutoff: dt.date = DEFAULT_CUTOFF, null_token: str | None = None) -> DataFrame:
    """Read surveys, count captures per year and sex, write the counts table."""
    counts = yearly_sex_counts(read_table(spark, root, "surveys"), cutoff, null_token)
    return write_table(counts, scratch_path(spark, "yearly_sex_counts"))


YEARLY_SEX_COUNTS_SQL = """
SELECT year, sex, count(*) AS groupsize
FROM surveys
WHERE censusdate > DATE '1978-01-01' AND sex IS NOT NULL
GROUP BY year, sex
"""


# --------------------------------------------------------------------------
# Captures per plot, species and year.

def plot_species_year_counts_query(spark: SparkSession, root: str) -> DataFrame:
    """Captures per (plot, species_id, year); null species is its own group."""
    s = read_table(spark, root, "surveys")
    return s.groupBy("plot", "species_id", "year").agg(F.count(F.lit(1)).alias("n"))


PLOT_SPECIES_YEAR_COUNTS_SQL = """
SELECT plot, species_id, year, count(*) AS n FROM surveys GROUP BY plot, species_id, year
"""


# --------------------------------------------------------------------------
# Weight statistics per species.

def species_weight_stats(surveys: DataFrame) -> DataFrame:
    """Count, mean and sample sd of non-null weights per species_id."""
    return surveys.groupBy("species_id").agg(
        F.count("weight").alias("n"),
        F.avg("weight").alias("mean"),
        F.stddev_samp("weight").alias("sd"),
    )


def species_weight_stats_query(spark: SparkSession, root: str) -> DataFrame:
    return species_weight_stats(read_table(spark, root, "surveys"))


SPECIES_WEIGHT_STATS_SQL = """
SELECT species_id, count(weight) AS n, avg(weight) AS mean, stddev_samp(weight) AS sd
FROM surveys GROUP BY species_id
"""


def survey_weight_quantiles_approx_query(spark: SparkSession, root: str, accuracy: int = 2000) -> DataFrame:
    """Approximate weight quartiles per species.

    ``percentile_approx`` keeps a bounded summary per group and merges the
    partial summaries, so a hot species costs no more than any other.  With
    ``accuracy`` A the rank error is at most n / A.
    """
    s = read_table(spark, root, "surveys").select("species_id", "weight")
    q = F.percentile_approx("weight", [0.25, 0.5, 0.75], accuracy)
    return s.groupBy("species_id").agg(F.count("weight").alias("n"), q.alias("_q")).select(
        "species_id", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def distinct_captures(surveys: DataFrame, *cols: str) -> DataFrame:
    """Surveys without exact repeats, projected to ``cols``.

    Rows equal in (record_id, entered_at) are copies of each other, so the
    distinct rows of this projection (which always holds those two keys) are
    the projections of the distinct full rows; the shuffle carries only the
    needed columns rather than the long notes.
    """
    keep = ["record_id", "entered_at", *[c for c in cols if c not in ("record_id", "entered_at")]]
    return surveys.select(*keep).distinct()


def survey_weight_outliers(surveys: DataFrame, z: float = 3.0) -> DataFrame:
    """Captures whose weight lies more than ``z`` sample sds from the species mean.

    Species statistics are a partial-then-final aggregate; the small per-species
    table is joined back on a null-safe key (null species is a group).
    """
    rows = distinct_captures(surveys, "species_id", "weight").where(F.col("weight").isNotNull())
    stats = rows.groupBy("species_id").agg(F.avg("weight").alias("_m"), F.stddev_samp("weight").alias("_s"))
    joined = rows.join(stats, rows["species_id"].eqNullSafe(stats["species_id"])).drop(stats["species_id"])
    score = (F.col("weight") - F.col("_m")) / F.col("_s")
    return (
        joined.where(F.col("_s").isNotNull() & (F.col("_s") > 0) & (F.abs(F.col("weight") - F.col("_m")) > F.lit(z) * F.col("_s")))
        .select("record_id", "entered_at", "species_id", "weight", score.alias("score"))
    )


def survey_weight_outliers_query(spark: SparkSession, root: str) -> DataFrame:
    return survey_weight_outliers(read_table(spark, root, "surveys"))


SURVEY_WEIGHT_OUTLIERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM surveys),
w AS (SELECT * FROM d WHERE weight IS NOT NULL),
s AS (SELECT species_id, avg(weight) AS m, stddev_samp(weight) AS s FROM w GROUP BY species_id)
SELECT w.record_id, w.entered_at, w.species_id, w.weight, (w.weight - s.m) / s.s AS score
FROM w JOIN s ON w.species_id IS NOT DISTINCT FROM s.species_id
WHERE s.s IS NOT NULL AND s.s > 0 AND abs(w.weight - s.m) > 3 * s.s
"""


# --------------------------------------------------------------------------
# Entry delay.

def survey_late_arrivals_query(spark: SparkSession, root: str) -> DataFrame:
    """Per census year: rows, rows keyed more than 30 and 365 days late, largest delay."""
    s = read_table(spark, root, "surveys").where(F.col("censusdate").isNotNull())
    lag = F.datediff(F.to_date("entered_at"), F.col("censusdate"))
    return (
        s.select(F.year("censusdate").cast("long").alias("year"), lag.cast("long").alias("lag"))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("lag") > 30, 1)).alias("late30"),
            F.count(F.when(F.col("lag") > 365, 1)).alias("late365"),
            F.max("lag").alias("max_lag"),
        )
    )


SURVEY_LATE_ARRIVALS_SQL = """
WITH l AS (SELECT CAST(year(censusdate) AS BIGINT) AS year,
                  CAST(CAST(entered_at AS DATE) - censusdate AS BIGINT) AS lag
           FROM surveys WHERE censusdate IS NOT NULL)
SELECT year, count(*) AS rows, count(*) FILTER (WHERE lag > 30) AS late30,
       count(*) FILTER (WHERE lag > 365) AS late365, max(lag) AS max_lag
FROM l GROUP BY year
"""


# --------------------------------------------------------------------------
# Derived dates and dictionary codes.

def survey_month_dates_query(spark: SparkSession, root: str) -> DataFrame:
    s = read_table(spark, root, "surveys")
    return s.select(
        "record_id",
        month_start(F.col("year"), F.col("month")).alias("month_date"),
        year_start(F.col("year")).alias("year_date"),
    )


SURVEY_MONTH_DATES_SQL = """
SELECT record_id,
       CASE WHEN month BETWEEN 1 AND 12 THEN make_date(year, month, 1) END AS month_date,
       make_date(year, 1, 1) AS year_date
FROM surveys
"""


def survey_categorical_codes_query(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary codes for plot and sex; values are kept, null has no code."""
    s = read_table(spark, root, "surveys").select("record_id", "plot", "sex")
    s = attach_codes(s, "plot", "plot_code")
    s = attach_codes(s, "sex", "sex_code")
    return s.select("record_id", "plot", "plot_code", "sex", "sex_code")


SURVEY_CATEGORICAL_CODES_SQL = """
WITH p AS (SELECT plot, CAST(dense_rank() OVER (ORDER BY plot) AS BIGINT) AS plot_code
           FROM (SELECT DISTINCT plot FROM surveys WHERE plot IS NOT NULL)),
     x AS (SELECT sex, CAST(dense_rank() OVER (ORDER BY sex) AS BIGINT) AS sex_code
           FROM (SELECT DISTINCT sex FROM surveys WHERE sex IS NOT NULL))
SELECT s.record_id, s.plot, p.plot_code, s.sex, x.sex_code
FROM surveys s LEFT JOIN p ON s.plot = p.plot LEFT JOIN x ON s.sex = x.sex
"""


# --------------------------------------------------------------------------
# Partitioned export.

def write_partitioned_by_year(surveys: DataFrame, path: str, years: list[int] | None = None) -> None:
    """Write the distinct survey rows partitioned by ``year``.

    Only the year partitions present in the written rows are replaced
    (dynamic partition overwrite); ``years`` restricts a rerun to those years,
    and a listed year without rows becomes an empty partition.
    Rows are range-partitioned on (year, record_id) before deduplication, so
    each task holds a contiguous slice of one or two years and writes few
    files, while a large year is still spread over many tasks.
    """
    rows = surveys if years is None else surveys.where(F.col("year").isin(list(years)))
    rows = rows.repartitionByRange("year", "record_id").distinct()
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(path)
    )
    if years is not None:
        filled = {r["year"] for r in rows.select("year").distinct().collect()}
        for year in sorted(set(years) - filled):
            surveys.drop("year").limit(0).write.mode("overwrite").parquet(f"{path}/year={year}")


SURVEY_COLUMNS = [
    "record_id", "censusdate", "year", "month", "day", "period", "plot", "species_id", "sex",
    "hindfoot_length", "weight", "note", "entered_at",
]


def survey_partitioned_export_query(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "surveys_by_year")
    write_partitioned_by_year(read_table(spark, root, "surveys"), path)
    return spark.read.parquet(path).select(*SURVEY_COLUMNS)


SURVEY_PARTITIONED_EXPORT_SQL = "SELECT DISTINCT * FROM surveys"


# --------------------------------------------------------------------------
# Record history (type-2 slowly changing dimension) and latest-entry upsert.

HISTORY_COLUMNS = ["record_id", "version", "valid_from", "valid_to", "is_current", "weight"]


def _versions(entries: DataFrame) -> DataFrame:
    # Entries of one record at the same time are ordered by weight, so the
    # numbering is the same however often the record is re-versioned.
    w = Window.partitionBy("record_id").orderBy("valid_from", "weight")
    return entries.select(
        "record_id",
        F.row_number().over(w).cast("long").alias("version"),
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        F.lead("valid_from").over(w).isNull().alias("is_current"),
        "weight",
    )


def merge_history(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of survey rows into the record history.

    The stored versions and the new entries are combined (an entry already
    stored is not added twice), numbered per record, and each version is
    closed at the next later entry.  A record's versions depend only on its
    own entries, so records untouched by the batch come out as they were
    stored, without joining the batch's keys against the table.
    """
    new = batch.select("record_id", F.col("entered_at").alias("valid_from"), "weight")
    if history is None:
        return _versions(new.distinct())
    old = history.select("record_id", "valid_from", "weight")
    return _versions(old.unionByName(new).distinct())


def survey_record_history_query(spark: SparkSession, root: str) -> DataFrame:
    """Merge the survey rows into a record-history table (one batch) and return it."""
    surveys = read_table(spark, root, "surveys")
    table = merge_into_buckets(spark, scratch_path(spark, "survey_history"), surveys, merge_history)
    return table.select(*HISTORY_COLUMNS)


SURVEY_RECORD_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT record_id, entered_at, weight FROM surveys)
SELECT record_id,
       CAST(row_number() OVER (PARTITION BY record_id ORDER BY entered_at) AS BIGINT) AS version,
       entered_at AS valid_from,
       lead(entered_at) OVER (PARTITION BY record_id ORDER BY entered_at) AS valid_to,
       lead(entered_at) OVER (PARTITION BY record_id ORDER BY entered_at) IS NULL AS is_current,
       weight
FROM d
"""


def latest_entries(rows: DataFrame) -> DataFrame:
    """One row per record_id: the row with the greatest entered_at.

    ``max_by`` is a partial-then-final aggregate, so a record with many
    corrections is combined map-side before the shuffle.  Rows with a column
    ``bucket``, which follows from the key, are grouped where they are if they
    were shuffled by it.
    """
    cols = [c for c in rows.columns]
    packed = F.max_by(F.struct(*cols), F.col("entered_at")).alias("_r")
    return rows.groupBy(*(c for c in ("bucket", "record_id") if c in cols)).agg(packed).select("_r.*")


def upsert_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch into the latest-entry table keyed by record_id.

    Keys absent from the batch keep their row; for keys in the batch the
    stored row competes with the batch rows and the latest entry wins.
    Replaying a batch yields the same table.  The stored table holds one row
    per key, so this is the latest entry over stored and batch rows together:
    one partial-then-final aggregate, no joins.
    """
    if current is None:
        return latest_entries(batch)
    return latest_entries(current.unionByName(batch.select(*current.columns)))


SURVEY_RECORD_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY entered_at DESC) AS rn FROM surveys)
WHERE rn = 1
"""


def survey_sex_code_variants_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw sex codes with their row counts, an upper-cased trimmed form and whether that form is M or F.

    The report shows how much of the table a cleaning rule would recover
    (``f``, ``F `` -> F) and what stays unknown (``NA``, other letters, null).
    """
    s = read_table(spark, root, "surveys")
    norm = F.upper(F.trim(F.col("sex")))
    return s.groupBy("sex").agg(F.count(F.lit(1)).alias("rows")).select(
        "sex", "rows", F.upper(F.trim(F.col("sex"))).alias("normalised"), norm.isin("M", "F").alias("standard")
    )


SURVEY_SEX_CODE_VARIANTS_SQL = """
SELECT sex, count(*) AS rows, upper(trim(sex)) AS normalised, upper(trim(sex)) IN ('M', 'F') AS standard
FROM surveys GROUP BY sex
"""


def survey_species_sex_ratio_query(spark: SparkSession, root: str) -> DataFrame:
    """Per species and decade of the census year, the share of females among captures sexed M or F.

    Codes are normalised first (trimmed, upper-cased), so ``f`` and ``F ``
    count as F; other codes, null sex, species or year are left out.  One
    aggregate with conditional counts; the decade key keeps groups few.
    """
    s = read_table(spark, root, "surveys")
    code = F.upper(F.trim(F.col("sex")))
    known = s.where(code.isin("M", "F") & F.col("species_id").isNotNull() & F.col("year").isNotNull())
    decade = (F.floor(F.col("year") / 10) * 10).cast("long")
    counts = known.groupBy("species_id", decade.alias("decade")).agg(
        F.count(F.when(code == "F", 1)).alias("females"),
        F.count(F.when(code == "M", 1)).alias("males"),
    )
    return counts.withColumn("female_share", F.col("females") / (F.col("females") + F.col("males")))


SURVEY_SPECIES_SEX_RATIO_SQL = """
WITH k AS (SELECT species_id, CAST(floor(year / 10) * 10 AS BIGINT) AS decade, upper(trim(sex)) AS code
           FROM surveys
           WHERE upper(trim(sex)) IN ('M', 'F') AND species_id IS NOT NULL AND year IS NOT NULL)
SELECT species_id, decade, count(*) FILTER (WHERE code = 'F') AS females, count(*) FILTER (WHERE code = 'M') AS males,
       count(*) FILTER (WHERE code = 'F') / count(*) AS female_share
FROM k GROUP BY species_id, decade
"""


# --------------------------------------------------------------------------
# Clean records.

def tagged_records(surveys: DataFrame) -> DataFrame:
    """The latest entry of every record with the first ``reason`` to set it aside, null if there is none."""
    day = F.col("censusdate")
    same_day = (F.year(day) == F.col("year")) & (F.month(day) == F.col("month")) & (F.day(day) == F.col("day"))
    too_small = [F.coalesce((F.col(c) <= 0) | F.isnan(F.col(c).cast("double")), F.lit(False)) for c in ("weight", "hindfoot_length")]
    reason = F.when(~F.coalesce(same_day, F.lit(False)), "date").when(too_small[0] | too_small[1], "measure")
    return latest_entries(surveys).withColumn("reason", reason)


def write_clean_records(surveys: DataFrame, clean_path: str, aside_path: str) -> None:
    """Write usable records with tidy sex codes to one table, the others with their reason to another."""
    tagged = tagged_records(surveys).checkpoint()
    code = F.upper(F.trim("sex"))
    clean = tagged.where("reason is null").withColumn("sex", F.when(code.isin("M", "F"), code))
    clean.select("record_id", "censusdate", "plot", "species_id", "sex", "hindfoot_length", "weight").write.parquet(clean_path)
    tagged.where("reason is not null").write.parquet(aside_path)


def survey_clean_records_query(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "survey_records")
    write_clean_records(read_table(spark, root, "surveys"), f"{base}/clean", f"{base}/aside")
    return spark.read.parquet(f"{base}/clean")


SURVEY_CLEAN_RECORDS_SQL = f"""
WITH l AS ({SURVEY_RECORD_UPSERT_SQL})
SELECT record_id, censusdate, plot, species_id,
       CASE WHEN upper(trim(sex)) IN ('M', 'F') THEN upper(trim(sex)) END AS sex, hindfoot_length, weight
FROM l
WHERE year(censusdate) = year AND month(censusdate) = month AND day(censusdate) = day
  AND (weight IS NULL OR (weight > 0 AND NOT isnan(weight))) AND (hindfoot_length IS NULL OR hindfoot_length > 0)
"""
