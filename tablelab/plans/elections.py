"""Presidential returns by county: party totals, winners and line checks.

Return lines are dirty: a county and party may be reported on several lines
(which add up), party codes come in variants (``DEM``, ``dem``, ``REP `` with
a trailing space, ``DEMOCRAT``), and vote counts can be missing.  A missing
count makes its total unknown rather than silently smaller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.text import strip_suffix
from tablelab.operators.relational import larger_label, strict_sum
from tablelab.session import broadcast_if_small, scratch_path
from tablelab.sources.tables import read_table


def two_party_lines(elections: DataFrame) -> DataFrame:
    """Lines whose party contains DEM or REP (case-sensitive) and whose county is known."""
    p = F.col("party")
    return elections.where((p.contains("DEM") | p.contains("REP")) & F.col("county").isNotNull())


def county_party_votes(elections: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Vote total per (county, exact party); any missing count makes the total null
    unless ``skip_nulls`` sums the known counts only."""
    total = F.sum("votes") if skip_nulls else strict_sum("votes")
    return two_party_lines(elections).groupBy("county", "party").agg(total.alias("sum_votes"))


def county_party_votes_query(spark: SparkSession, root: str) -> DataFrame:
    return county_party_votes(read_table(spark, root, "us_elections"))


COUNTY_PARTY_VOTES_SQL = """
SELECT county, party,
       CASE WHEN count(votes) = count(*) THEN CAST(sum(votes) AS BIGINT) END AS sum_votes
FROM us_elections
WHERE (party LIKE '%DEM%' OR party LIKE '%REP%') AND county IS NOT NULL
GROUP BY county, party
"""


def winners(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Two-party winner per ``keys`` from the exact DEM and REP totals.

    One aggregate computes both totals (no pivot, no second shuffle).  Ties go
    to REP; an absent party or an unknown total gives a null winner.
    """
    party = F.col("party")
    agg = lines.groupBy(*keys).agg(
        strict_sum("votes", party == "DEM").alias("dem"),
        strict_sum("votes", party == "REP").alias("rep"),
    )
    return agg.withColumn("winner", larger_label(F.col("dem"), F.col("rep"), "DEM", "REP"))


def county_winners_by_state_query(spark: SparkSession, root: str) -> DataFrame:
    e = read_table(spark, root, "us_elections")
    lines = e.where(F.col("state").isNotNull() & F.col("county").isNotNull() & F.col("party").isin("DEM", "REP"))
    return winners(lines, ["state", "county"]).select("state", "county", "dem", "rep", "winner")


COUNTY_WINNERS_BY_STATE_SQL = """
WITH t AS (
  SELECT state, county,
         CASE WHEN count(*) FILTER (WHERE party = 'DEM') > 0
               AND count(*) FILTER (WHERE party = 'DEM') = count(votes) FILTER (WHERE party = 'DEM')
              THEN CAST(sum(votes) FILTER (WHERE party = 'DEM') AS BIGINT) END AS dem,
         CASE WHEN count(*) FILTER (WHERE party = 'REP') > 0
               AND count(*) FILTER (WHERE party = 'REP') = count(votes) FILTER (WHERE party = 'REP')
              THEN CAST(sum(votes) FILTER (WHERE party = 'REP') AS BIGINT) END AS rep
  FROM us_elections
  WHERE state IS NOT NULL AND county IS NOT NULL AND party IN ('DEM', 'REP')
  GROUP BY state, county)
SELECT state, county, dem, rep,
       CASE WHEN dem > rep THEN 'DEM' WHEN dem <= rep THEN 'REP' END AS winner
FROM t
"""


def county_name_winners(elections: DataFrame) -> DataFrame:
    """Winner per county name, pooling same-named counties across states."""
    return winners(two_party_lines(elections), ["county"]).select("county", "winner")


def stripped_counties(counties: DataFrame) -> DataFrame:
    return counties.withColumn("short_name", strip_suffix("county_name", "County"))


def county_name_strip_query(spark: SparkSession, root: str) -> DataFrame:
    c = read_table(spark, root, "counties")
    return stripped_counties(c).select("county_fips_code", "county_name", "short_name")


COUNTY_NAME_STRIP_SQL = """
SELECT county_fips_code, county_name, regexp_replace(county_name, '\\s+County$', '') AS short_name FROM counties
"""


def unmatched_election_counties_query(spark: SparkSession, root: str) -> DataFrame:
    """Election counties (two-party lines) that match no stripped dictionary name."""
    lines = two_party_lines(read_table(spark, root, "us_elections"))
    names = stripped_counties(read_table(spark, root, "counties")).select(F.col("short_name").alias("county")).distinct()
    return lines.join(names, "county", "left_anti").groupBy("county").agg(F.count(F.lit(1)).alias("lines"))


UNMATCHED_ELECTION_COUNTIES_SQL = """
WITH l AS (SELECT county FROM us_elections
           WHERE (party LIKE '%DEM%' OR party LIKE '%REP%') AND county IS NOT NULL),
     n AS (SELECT DISTINCT regexp_replace(county_name, '\\s+County$', '') AS county FROM counties)
SELECT county, count(*) AS lines FROM l WHERE county NOT IN (SELECT county FROM n) GROUP BY county
"""


# --------------------------------------------------------------------------
# Line validation with a quarantine table.

def line_reason(elections: DataFrame) -> DataFrame:
    """Tag each line with its first failing check, or ``clean``."""
    reason = (
        F.when(F.col("county").isNull() | F.col("county").rlike(r"^\s*$"), "no_county")
        .when(F.col("party").isNull(), "no_party")
        .when(F.col("votes").isNull(), "no_votes")
        .when(F.col("votes") < 0, "negative_votes")
        .otherwise("clean")
    )
    return elections.withColumn("reason", reason)


def quarantine_lines(elections: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean lines and failing lines (with their reason) to two tables.

    Returns the line count per reason, read from the written tables.
    """
    tagged = line_reason(elections)
    tagged.where(F.col("reason") == "clean").drop("reason").write.mode("overwrite").parquet(clean_path)
    tagged.where(F.col("reason") != "clean").write.mode("overwrite").parquet(quarantine_path)
    spark = elections.sparkSession
    clean = spark.read.parquet(clean_path).agg(F.count(F.lit(1)).alias("n")).select(F.lit("clean").alias("reason"), "n")
    bad = spark.read.parquet(quarantine_path).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    return clean.where(F.col("n") > 0).unionByName(bad)


def election_returns_quarantine_query(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "election_lines")
    return quarantine_lines(read_table(spark, root, "us_elections"), f"{base}/clean", f"{base}/quarantine")


ELECTION_RETURNS_QUARANTINE_SQL = """
SELECT reason, count(*) AS n FROM (
  SELECT CASE WHEN county IS NULL OR regexp_matches(county, '^\\s*$') THEN 'no_county'
              WHEN party IS NULL THEN 'no_party'
              WHEN votes IS NULL THEN 'no_votes'
              WHEN votes < 0 THEN 'negative_votes'
              ELSE 'clean' END AS reason
  FROM us_elections) GROUP BY reason
"""


# --------------------------------------------------------------------------
# County codes of returns.

def plain_county_name(col: str) -> Column:
    """A county name without white space at its end and without a final County, Parish, Borough or city."""
    return F.regexp_replace(F.regexp_replace(col, r"\s+\z", ""), r"\s+(County|Parish|Borough|city)\z", "")


def election_county_codes(elections: DataFrame, counties: DataFrame) -> DataFrame:
    """The county code of every distinct (state, county, fips) of the returns, and how it was found.

    ``match`` is ``code`` if the reported code is known, ``name`` if exactly
    one county of the state has the name, ``several`` if more have it (the
    code is then null), and ``none`` otherwise.
    """
    named = elections.groupBy("state", "county", "fips").agg(F.count(F.lit(1)).alias("lines")).withColumn("name", plain_county_name("county"))
    codes = broadcast_if_small(counties.select(F.col("county_fips_code").alias("fips"), F.lit(True).alias("known")).distinct())
    names = counties.groupBy(F.col("state_abbreviation").alias("state"), plain_county_name("county_name").alias("name")).agg(
        F.count(F.lit(1)).alias("counties"), F.min("county_fips_code").alias("named_code")
    )
    found = named.join(codes, "fips", "left").join(broadcast_if_small(names), ["state", "name"], "left")
    match = F.when(F.col("known"), "code").when(F.col("counties") == 1, "name").when(F.col("counties") > 1, "several").otherwise("none")
    code = F.when(F.col("match") == "code", F.col("fips")).when(F.col("match") == "name", F.col("named_code"))
    return found.withColumn("match", match).select("state", "county", "fips", "lines", "match", code.alias("county_fips_code"))


def election_county_codes_query(spark: SparkSession, root: str) -> DataFrame:
    return election_county_codes(read_table(spark, root, "us_elections"), read_table(spark, root, "counties"))


_PLAIN_NAME_SQL = r"regexp_replace(regexp_replace({}, '\s+$', ''), '\s+(County|Parish|Borough|city)$', '')"
ELECTION_COUNTY_CODES_SQL = f"""
WITH e AS (SELECT state, county, fips, count(*) AS lines FROM us_elections GROUP BY ALL),
n AS (SELECT e.*, (SELECT count(*) FROM counties c WHERE c.state_abbreviation = e.state
                   AND {_PLAIN_NAME_SQL.format("c.county_name")} = {_PLAIN_NAME_SQL.format("e.county")}) AS named,
             (SELECT min(county_fips_code) FROM counties c WHERE c.state_abbreviation = e.state
              AND {_PLAIN_NAME_SQL.format("c.county_name")} = {_PLAIN_NAME_SQL.format("e.county")}) AS code,
             coalesce(fips IN (SELECT county_fips_code FROM counties), false) AS known
      FROM e)
SELECT state, county, fips, lines,
       CASE WHEN known THEN 'code' WHEN named = 1 THEN 'name' WHEN named > 1 THEN 'several' ELSE 'none' END AS match,
       CASE WHEN known THEN fips WHEN named = 1 THEN code END AS county_fips_code
FROM n
"""
