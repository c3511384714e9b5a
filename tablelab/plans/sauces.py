"""Hot-sauce jobs: heat statistics, name tokens and the model-ready word table.

Sauce names mix English and Spanish words, accents, possessives, digits and
punctuation.  The tokenizer keeps ASCII letters and ( ) ? < = ' |, so
``Jalapeño`` becomes ``Jalape`` and ``o`` and ``7th`` becomes an empty token
and ``th``; stop words remove the fragments afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.functions.text import tokens
from tablelab.operators.density import binned_kernel_density, kernel_density
from tablelab.operators.numbering import attach_codes
from tablelab.operators.relational import min_frequency
from tablelab.operators.sampling import bootstrap_means
from tablelab.operators.scaling import standardize
from tablelab.sources.tables import read_table

# Tokens dropped from the word table (case-sensitive, '' is the empty token).
STOP_WORDS = ["with", "and", "th", "is", "o", "O", "", "N", "of"]

# Words that put a sauce word in the Spanish language group (group_code 2).
SPANISH_WORDS = ["El", "Chile", "Habanero", "Chipotle", "Adobloco", "Los", "Calientes", "Jalape", "Shaquanda", "Lengua", "de", "Fuego"]


def log_heat(col: str = "scoville") -> F.Column:
    """Natural log of the heat as a double; null unless the heat is positive."""
    return F.when(F.col(col) > 0, F.log(F.col(col).cast("double")))


def sauce_distinct_rows_query(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sauces").distinct()


SAUCE_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM sauces"


def hottest_sauces_per_season(sauces: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` sauces per season by heat (ties: sauce_number, then sauce_id).

    The rank filter lets Spark cut each season to k rows per partition before
    the shuffle (a window group limit), so a large season moves k rows.
    """
    rows = sauces.distinct().where(F.col("scoville").isNotNull())
    w = Window.partitionBy("season").orderBy(F.col("scoville").desc(), F.col("sauce_number").asc(), F.col("sauce_id").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("season", F.col("rank").cast("long").alias("rank"), "sauce_id", "sauce_name", "scoville")


def hottest_sauces_per_season_query(spark: SparkSession, root: str) -> DataFrame:
    return hottest_sauces_per_season(read_table(spark, root, "sauces"))


HOTTEST_SAUCES_PER_SEASON_SQL = """
SELECT season, rank, sauce_id, sauce_name, scoville FROM (
  SELECT *, row_number() OVER (PARTITION BY season ORDER BY scoville DESC, sauce_number, sauce_id) AS rank
  FROM (SELECT DISTINCT * FROM sauces WHERE scoville IS NOT NULL))
WHERE rank <= 3
"""


def season_heat_stats_query(spark: SparkSession, root: str) -> DataFrame:
    s = read_table(spark, root, "sauces").distinct().withColumn("_l", log_heat())
    return s.groupBy("season").agg(
        F.count(F.lit(1)).alias("sauces"),
        F.count("_l").alias("heated"),
        F.avg("_l").alias("log_mean"),
        F.stddev_samp("_l").alias("log_sd"),
    )


SEASON_HEAT_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM sauces),
l AS (SELECT season, CASE WHEN scoville > 0 THEN ln(CAST(scoville AS DOUBLE)) END AS l FROM d)
SELECT season, count(*) AS sauces, count(l) AS heated, avg(l) AS log_mean, stddev_samp(l) AS log_sd
FROM l GROUP BY season
"""


def heat_standardize(sauces: DataFrame, sign: int = 1) -> DataFrame:
    """``y = sign * (ln heat - mean) / sd`` over all rows with positive heat."""
    s = sauces.select("sauce_id", "scoville").withColumn("_l", log_heat())
    return standardize(s, "_l", "y", sign=sign).select("sauce_id", "scoville", "y")


def heat_standardize_query(spark: SparkSession, root: str) -> DataFrame:
    return heat_standardize(read_table(spark, root, "sauces"))


HEAT_STANDARDIZE_SQL = """
WITH l AS (SELECT sauce_id, scoville, CASE WHEN scoville > 0 THEN ln(CAST(scoville AS DOUBLE)) END AS l FROM sauces),
s AS (SELECT avg(l) AS m, stddev_samp(l) AS sd FROM l)
SELECT sauce_id, scoville, CASE WHEN sd <> 0 THEN (l - m) / sd END AS y FROM l CROSS JOIN s
"""


def sauce_tokens(sauces: DataFrame) -> DataFrame:
    """One row per token of each named sauce, with its 1-based position."""
    named = sauces.where(F.col("sauce_name").isNotNull())
    exploded = named.select("sauce_id", "scoville", F.posexplode(tokens("sauce_name")).alias("_p", "token"))
    return exploded.select("sauce_id", (F.col("_p") + 1).cast("long").alias("position"), "token", "scoville")


def sauce_tokens_query(spark: SparkSession, root: str) -> DataFrame:
    return sauce_tokens(read_table(spark, root, "sauces"))


_TOKENS_SQL = r"""
t AS (SELECT sauce_id, scoville,
        string_split(regexp_replace(regexp_replace(regexp_replace(regexp_replace(sauce_name,
          '[^A-Za-z()?<=''|]', ' ', 'g'), '''s|[()]', ' ', 'g'), '\s{2,}', ' ', 'g'), '\s$', ''), ' ') AS toks
      FROM sauces WHERE sauce_name IS NOT NULL)
"""
SAUCE_TOKENS_SQL = f"""
WITH {_TOKENS_SQL}
SELECT sauce_id, CAST(generate_subscripts(toks, 1) AS BIGINT) AS position, unnest(toks) AS token, scoville FROM t
"""


def word_rows(sauces: DataFrame, stop_words: list[str] = STOP_WORDS) -> DataFrame:
    """Distinct (scoville, word) pairs of words seen with at least two heats, stop words removed."""
    named = sauces.where(F.col("sauce_name").isNotNull() & F.col("scoville").isNotNull())
    pairs = named.select("scoville", F.explode(tokens("sauce_name")).alias("word")).distinct()
    kept = min_frequency(pairs, "word", 2)
    return kept.where(~F.col("word").isin(list(stop_words)))


def word_counts_query(spark: SparkSession, root: str) -> DataFrame:
    rows = word_rows(read_table(spark, root, "sauces"))
    return rows.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


_STOP_SQL = ", ".join("'" + w + "'" for w in STOP_WORDS)
_SPANISH_SQL = ", ".join("'" + w + "'" for w in SPANISH_WORDS)
_WORD_ROWS_SQL = f"""
{_TOKENS_SQL.strip().replace("FROM sauces WHERE sauce_name IS NOT NULL", "FROM sauces WHERE sauce_name IS NOT NULL AND scoville IS NOT NULL")},
p AS (SELECT DISTINCT scoville, unnest(toks) AS word FROM t),
w AS (SELECT * FROM p WHERE word IN (SELECT word FROM p GROUP BY word HAVING count(*) >= 2)
      AND word NOT IN ({_STOP_SQL}))
"""
WORD_COUNTS_SQL = f"WITH {_WORD_ROWS_SQL} SELECT word, count(*) AS n FROM w GROUP BY word"


def sauce_word_features(sauces: DataFrame, stop_words: list[str] = STOP_WORDS, spanish: list[str] = SPANISH_WORDS) -> DataFrame:
    """The model-ready word table: word, scoville, y, word_code, group_code.

    ``y`` standardises ln(scoville) over the word rows (not the sauce rows);
    ``word_code`` is the 1-based rank of the word in binary string order.  The
    word rows are checkpointed once, because the statistics, the dictionary
    and the final projection all read them.
    """
    rows = word_rows(sauces, stop_words).checkpoint(eager=True)
    rows = rows.withColumn("_l", log_heat())
    rows = standardize(rows, "_l", "y")
    rows = attach_codes(rows, "word", "word_code")
    group = F.when(F.col("word").isin(list(spanish)), F.lit(2)).otherwise(F.lit(1)).cast("long")
    return rows.select("word", "scoville", "y", "word_code", group.alias("group_code"))


def sauce_word_features_query(spark: SparkSession, root: str) -> DataFrame:
    return sauce_word_features(read_table(spark, root, "sauces"))


SAUCE_WORD_FEATURES_SQL = f"""
WITH {_WORD_ROWS_SQL},
l AS (SELECT *, CASE WHEN scoville > 0 THEN ln(CAST(scoville AS DOUBLE)) END AS l FROM w),
s AS (SELECT avg(l) AS m, stddev_samp(l) AS sd FROM l),
c AS (SELECT word, CAST(row_number() OVER (ORDER BY word) AS BIGINT) AS word_code FROM (SELECT DISTINCT word FROM w))
SELECT l.word, l.scoville, CASE WHEN sd <> 0 THEN (l.l - s.m) / s.sd END AS y, c.word_code,
       CAST(CASE WHEN l.word IN ({_SPANISH_SQL}) THEN 2 ELSE 1 END AS BIGINT) AS group_code
FROM l CROSS JOIN s JOIN c USING (word)
"""


def sorted_word_levels_query(spark: SparkSession, root: str) -> DataFrame:
    feats = sauce_word_features(read_table(spark, root, "sauces"))
    return feats.select("word_code", "word").distinct()


SORTED_WORD_LEVELS_SQL = f"""
WITH {_WORD_ROWS_SQL}
SELECT CAST(row_number() OVER (ORDER BY word) AS BIGINT) AS word_code, word FROM (SELECT DISTINCT word FROM w)
"""


def heat_density_curve_query(spark: SparkSession, root: str) -> DataFrame:
    """Exact kernel density of standardised log heat per language group."""
    feats = sauce_word_features(read_table(spark, root, "sauces"))
    return kernel_density(feats, "y", ["group_code"]).select("group_code", "point", "x", "density")


def heat_density_binned_query(spark: SparkSession, root: str) -> DataFrame:
    """Binned kernel density of ln heat over all sauce rows."""
    v = read_table(spark, root, "sauces").select(log_heat().alias("l"))
    return binned_kernel_density(v, "l").select("point", "x", "density")


def heat_bootstrap_means_query(spark: SparkSession, root: str, replicates: int = 1000, seed: int = 1) -> DataFrame:
    v = read_table(spark, root, "sauces").select(log_heat().alias("l"))
    return bootstrap_means(v, "l", replicates=replicates, seed=seed)
