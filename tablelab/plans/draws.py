"""Sampler-output jobs over ``chain_draws``: summaries, diagnostics, traces.

``tree_depth`` and ``numerical_error`` belong to an iteration and repeat on
each of its parameter rows, so iteration-level figures first collapse to one
row per (model, chain, iteration).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.operators import draws as dr
from tablelab.plans.sauces import SORTED_WORD_LEVELS_SQL, sauce_word_features
from tablelab.sources.tables import read_table


def _draws(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chain_draws")


def draws_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return dr.draws_summary(_draws(spark, root))


DRAWS_SUMMARY_SQL = """
SELECT model, parameter, level, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
       quantile_cont(value, 0.025) AS q025, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, quantile_cont(value, 0.975) AS q975
FROM chain_draws GROUP BY model, parameter, level
"""


def draws_family_means_query(spark: SparkSession, root: str, model: str = "hierarchical", family: str = "beta") -> DataFrame:
    return dr.family_means(_draws(spark, root), model, family)


DRAWS_FAMILY_MEANS_SQL = """
SELECT level, count(*) AS n, avg(value) AS mean FROM chain_draws
WHERE model = 'hierarchical' AND parameter = 'beta' GROUP BY level
"""


def draws_divergence_rate_query(spark: SparkSession, root: str) -> DataFrame:
    return dr.divergence_rate(_draws(spark, root))


DRAWS_DIVERGENCE_RATE_SQL = """
WITH i AS (SELECT model, chain, iteration, any_value(tree_depth) AS d, max(CAST(numerical_error AS INT)) AS e
           FROM chain_draws GROUP BY model, chain, iteration)
SELECT model, chain, count(*) AS iterations, avg(e) AS error_share, avg(d) AS depth_mean, max(d) AS depth_max
FROM i GROUP BY model, chain
"""


def trace_rolling_stats_query(spark: SparkSession, root: str, width: int = 6, step: int = 5) -> DataFrame:
    """Strided forward-window mean and sd of tree depth and error flags per chain."""
    it = dr.iteration_rows(_draws(spark, root)).withColumn("error", F.col("error").cast("double"))
    out = dr.strided_rolling_stats(it, ["model", "chain"], "iteration", ["tree_depth", "error"], width, step)
    return out.select(
        "model", "chain", F.col("start").cast("long").alias("start"),
        F.col("tree_depth_mean").alias("depth_mean"), F.col("tree_depth_sd").alias("depth_sd"),
        F.col("error_mean").alias("error_mean"), F.col("error_sd").alias("error_sd"),
    )


TRACE_ROLLING_STATS_SQL = """
WITH i AS (SELECT model, chain, iteration, any_value(tree_depth) AS d, CAST(max(CAST(numerical_error AS INT)) AS DOUBLE) AS e
           FROM chain_draws GROUP BY model, chain, iteration),
w AS (SELECT model, chain, iteration,
             row_number() OVER (PARTITION BY model, chain ORDER BY iteration) AS pos,
             count(*) OVER f AS n, avg(d) OVER f AS depth_mean, stddev_samp(d) OVER f AS depth_sd,
             avg(e) OVER f AS error_mean, stddev_samp(e) OVER f AS error_sd
      FROM i WINDOW f AS (PARTITION BY model, chain ORDER BY iteration ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING))
SELECT model, chain, iteration AS start, depth_mean, depth_sd, error_mean, error_sd
FROM w WHERE (pos - 1) % 5 = 0 AND n = 6
"""


def draws_autocorrelation_query(spark: SparkSession, root: str, max_lag: int = 10) -> DataFrame:
    return dr.autocorrelation(_draws(spark, root), max_lag)


DRAWS_AUTOCORRELATION_SQL = """
WITH s AS (SELECT *, avg(value) OVER p AS m, count(*) OVER p AS len
           FROM chain_draws WINDOW p AS (PARTITION BY model, chain, parameter, level)),
x AS (SELECT s.model, s.chain, s.parameter, s.level, s.len, s.iteration, s.value - s.m AS d,
             row_number() OVER (PARTITION BY s.model, s.chain, s.parameter, s.level ORDER BY s.iteration) AS t
      FROM s),
ss AS (SELECT model, chain, parameter, level, any_value(len) AS len, sum(d * d) AS ss FROM x GROUP BY ALL),
lags AS (SELECT unnest(range(1, 11)) AS lag),
p AS (SELECT a.model, a.chain, a.parameter, a.level, lags.lag, sum(a.d * b.d) AS p
      FROM x a CROSS JOIN lags JOIN x b
        ON a.model = b.model AND a.chain = b.chain AND a.parameter = b.parameter
       AND a.level IS NOT DISTINCT FROM b.level AND b.t = a.t + lags.lag
      GROUP BY ALL)
SELECT ss.model, ss.chain, ss.parameter, ss.level, CAST(lags.lag AS BIGINT) AS lag,
       CASE WHEN ss.ss > 0 THEN coalesce(p.p, 0) / ss.ss END AS acf
FROM ss CROSS JOIN lags
LEFT JOIN p ON p.model = ss.model AND p.chain = ss.chain AND p.parameter = ss.parameter
           AND p.level IS NOT DISTINCT FROM ss.level AND p.lag = lags.lag
WHERE lags.lag < ss.len
"""


def draws_convergence_query(spark: SparkSession, root: str) -> DataFrame:
    return dr.convergence(_draws(spark, root))


def first_k_parameters_query(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    d = _draws(spark, root)
    return dr.first_k_series(d, k).select("model", "chain", "iteration", "parameter", "level", "value")


FIRST_K_PARAMETERS_SQL = """
WITH s AS (SELECT DISTINCT model, parameter, level FROM chain_draws),
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY parameter,
                 try_cast(level AS BIGINT) NULLS FIRST, level NULLS FIRST) AS r FROM s)
SELECT d.model, d.chain, d.iteration, d.parameter, d.level, d.value
FROM chain_draws d JOIN r ON d.model = r.model AND d.parameter = r.parameter AND d.level IS NOT DISTINCT FROM r.level
WHERE r.r <= 10
"""


def derived_group_intercepts_query(spark: SparkSession, root: str) -> DataFrame:
    return dr.group_intercepts(_draws(spark, root))


DERIVED_GROUP_INTERCEPTS_SQL = """
WITH h AS (SELECT * FROM chain_draws WHERE model = 'hierarchical'),
t AS (SELECT chain, iteration, level, value AS tau FROM h WHERE parameter = 'tau' AND level IS NOT NULL),
z AS (SELECT chain, iteration, level, value AS z FROM h WHERE parameter = 'z' AND level IS NOT NULL),
m AS (SELECT chain, iteration, value AS mu FROM h WHERE parameter = 'mu' AND level IS NULL)
SELECT t.chain, t.iteration, t.level, m.mu + t.tau * z.z AS alpha
FROM t JOIN z USING (chain, iteration, level) JOIN m USING (chain, iteration)
"""


def draw_scalar_records_query(spark: SparkSession, root: str, model: str = "hierarchical", fields: tuple[str, ...] = ("sigma2", "mu")) -> DataFrame:
    return dr.scalar_records(_draws(spark, root), model, fields)


DRAW_SCALAR_RECORDS_SQL = """
SELECT chain, iteration,
       max(value) FILTER (WHERE parameter = 'sigma2') AS sigma2, max(value) FILTER (WHERE parameter = 'mu') AS mu
FROM chain_draws WHERE model = 'hierarchical' AND level IS NULL AND parameter IN ('sigma2', 'mu')
GROUP BY chain, iteration
"""


def word_effect_ranking_query(spark: SparkSession, root: str, model: str = "hierarchical") -> DataFrame:
    """Mean sampled word effect per word code, labelled from the word dictionary and ranked."""
    levels = sauce_word_features(read_table(spark, root, "sauces")).select("word_code", "word").distinct()
    return dr.effect_ranking(_draws(spark, root), levels, model)


WORD_EFFECT_RANKING_SQL = f"""
WITH levels AS ({SORTED_WORD_LEVELS_SQL}),
m AS (SELECT level, avg(value) AS mean_effect FROM chain_draws
      WHERE model = 'hierarchical' AND parameter = 'beta' GROUP BY level)
SELECT m.level, levels.word, m.mean_effect,
       CAST(row_number() OVER (ORDER BY m.mean_effect DESC, try_cast(m.level AS BIGINT) NULLS LAST, m.level) AS BIGINT) AS rank
FROM m LEFT JOIN levels ON try_cast(m.level AS BIGINT) = levels.word_code
"""
