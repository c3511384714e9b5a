"""Effect of each sauce word on standardised log heat, with predictive checks.

Data are the word rows of the model-ready word table with a known ``y``:
each word is a level, its language group the group.  The one-variance model
gives every word an effect; the hierarchical model adds a group intercept
``alpha = mu + tau * z``.  Posteriors are exact grid integrals over
per-word sufficient statistics (see ``tablelab.operators.effects``); draws
and predictions are generated on Spark with hashed random numbers, so the
same seed gives the same rows however the data are partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.random import inverse_gamma_3_2, normal, normal_pair
from tablelab.operators import effects as ef
from tablelab.operators.density import histogram_kernel_density, values_on_grid
from tablelab.operators.leave_one_out import hierarchical_points, leave_one_out_score, simple_points
from tablelab.operators.summaries import histogram_summary
from tablelab.plans.sauces import sauce_word_features
from tablelab.session import broadcast_if_small, spread
from tablelab.sources.tables import read_table


@dataclass
class HeatData:
    rows: DataFrame        # every word row: word, scoville, y, word_code, group_code
    stats: DataFrame       # per word with a known y: word, word_code, group_code, n, ybar, ss
    summary: ef.Summary


def heat_data(spark: SparkSession, root: str) -> HeatData:
    """Word rows (checkpointed: every model job reads them several times) and their statistics."""
    rows = sauce_word_features(read_table(spark, root, "sauces")).checkpoint(eager=True)
    codes = rows.select("word", "word_code").distinct()
    stats = ef.level_stats(rows, "y", "word", "group_code").join(codes, "word").checkpoint(eager=True)
    return HeatData(rows, stats, ef.summarize(stats, "group_code"))


def word_effects_posterior_query(spark: SparkSession, root: str) -> DataFrame:
    """Per word: n, posterior mean and sd of its effect, and the posterior mean of sigma2."""
    d = heat_data(spark, root)
    post = ef.fit_simple(d.summary)
    eff = ef.simple_level_effects(d.stats, post)
    return eff.select("word", "n", "beta_mean", "beta_sd", F.lit(post.v_mean).alias("sigma2_mean"))


def group_effects_table(spark: SparkSession, d: HeatData, post: ef.HierarchicalPosterior) -> DataFrame:
    """Long table (parameter, level, mean, sd) of the hierarchical posterior."""
    small = []
    for name in ("mu", "sigma2"):
        m, s = post.scalar(name)
        small.append((name, None, m, s))
    for name in ("alpha", "tau", "z"):
        m, s = post.group_moment(name, name + "2")
        small += [(name, str(int(g)), float(m[i]), float(s[i])) for i, g in enumerate(post.group_codes)]
    scalars = spark.createDataFrame(small, "parameter string, level string, mean double, sd double")
    beta = ef.hierarchical_level_effects(d.stats, post, "group_code").select(
        F.lit("beta").alias("parameter"), F.col("word").alias("level"), F.col("beta_mean").alias("mean"), F.col("beta_sd").alias("sd")
    )
    return scalars.unionByName(beta)


def group_effects_posterior_query(spark: SparkSession, root: str) -> DataFrame:
    d = heat_data(spark, root)
    return group_effects_table(spark, d, ef.fit_hierarchical(d.summary))


def word_row_predictions_query(spark: SparkSession, root: str) -> DataFrame:
    """Each word row with fit = posterior mean alpha of its group + posterior mean beta of its word."""
    d = heat_data(spark, root)
    post = ef.fit_hierarchical(d.summary)
    m, _ = post.group_moment("alpha", "alpha2")
    alphas = spark.createDataFrame([(int(g), float(m[i])) for i, g in enumerate(post.group_codes)], "group_code long, _alpha double")
    beta = ef.hierarchical_level_effects(d.stats, post, "group_code").select("word", F.col("beta_mean").alias("_beta"))
    j = d.rows.join(beta, "word", "left").join(F.broadcast(alphas), "group_code", "left")
    fit = F.coalesce(F.col("_alpha"), F.lit(0.0)) + F.coalesce(F.col("_beta"), F.lit(0.0))
    return j.select("word", "scoville", "y", fit.alias("fit"))


def posterior_draws_query(spark: SparkSession, root: str, chains: int = 3, iterations: int = 500, seed: int = 1) -> DataFrame:
    """Independent joint posterior draws of the one-variance model; beta levels are word codes."""
    d = heat_data(spark, root)
    post = ef.fit_simple(d.summary)
    return ef.simple_draws(d.stats, post, "word_code", chains, iterations, seed)


def hierarchical_posterior_draws_query(spark: SparkSession, root: str, chains: int = 3, iterations: int = 500, seed: int = 1) -> DataFrame:
    """Independent joint posterior draws of the hierarchical model in the long draws layout."""
    d = heat_data(spark, root)
    post = ef.fit_hierarchical(d.summary)
    return ef.hierarchical_draws(d.stats, post, "word_code", "group_code", chains, iterations, seed)


# --------------------------------------------------------------------------
# Predictive checks.

def _noise_sd(variance: F.Column, noise_scale: str) -> F.Column:
    """Noise sd from a drawn variance: its square root, or (``"variance"``) the variance itself."""
    if noise_scale not in ("sd", "variance"):
        raise ValueError("noise_scale is 'sd' or 'variance'")
    return F.sqrt(variance) if noise_scale == "sd" else variance


def prior_predictions(rows: DataFrame, draws: int, seed: int, noise_scale: str = "sd") -> DataFrame:
    """(model, y') for every word row and prior draw of both models.

    Draw-level parameters (both variances, mu, and each group's tau, z and
    alpha) are computed once in the draw table, whose size is draws x groups;
    it is broadcast onto the rows.  Per (row, draw) only the word effect and
    the noise are drawn, both models sharing one Box-Muller pair each.  A
    word's effect is a hash of (draw, word), so its rows share it within a
    draw; the fan-out is pipelined straight into the aggregate that follows.
    """
    spark = rows.sparkSession
    draw = F.col("draw")
    dr = spark.range(1, draws + 1).withColumnRenamed("id", "draw").select(
        "draw",
        inverse_gamma_3_2(seed, "prior:simple:sigma2", draw).alias("_s2s"),
        inverse_gamma_3_2(seed, "prior:h:sigma2", draw).alias("_s2h"),
        normal(seed, "prior:h:mu", draw).alias("_mu"),
    )
    groups = rows.select("group_code").distinct()
    gc = F.col("group_code")
    dg = dr.crossJoin(groups).withColumn(
        "_alpha", F.col("_mu") + inverse_gamma_3_2(seed, "prior:h:tau", draw, gc) * normal(seed, "prior:h:z", draw, gc)
    ).drop("_mu")
    j = spread(rows.select("word_code", "group_code", "scoville")).join(broadcast_if_small(dg), "group_code")
    wc, sc = F.col("word_code"), F.col("scoville")
    beta_s, beta_h = normal_pair(seed, "prior:beta", draw, wc)
    noise_s, noise_h = normal_pair(seed, "prior:noise", draw, wc, sc)
    y_simple = beta_s + _noise_sd(F.col("_s2s"), noise_scale) * noise_s
    y_h = F.col("_alpha") + beta_h + _noise_sd(F.col("_s2h"), noise_scale) * noise_h
    both = F.explode(F.array(
        F.struct(F.lit("simple").alias("model"), y_simple.alias("y")),
        F.struct(F.lit("hierarchical").alias("model"), y_h.alias("y")),
    ))
    return j.select(both.alias("p")).select("p.*")


def prior_predictive_check_query(spark: SparkSession, root: str, draws: int = 1000, seed: int = 1, noise_scale: str = "sd") -> DataFrame:
    """Per model: n = rows x draws, mean, sd and 5 % / 95 % quantiles of prior predictions.

    ``noise_scale="variance"`` uses the drawn variance itself as the noise sd
    (a reading some model code makes by mistake); the default is its root.
    The rows x draws predictions are summarised in one pass of bounded
    state: exact count, mean and sd, and quantiles from a histogram whose
    bins are about 0.5 % of a value wide (200 per unit of ``asinh``), with
    the quantile interpolated inside its bin.
    """
    rows = heat_data(spark, root).rows
    p = prior_predictions(rows, draws, seed, noise_scale)
    return histogram_summary(p, "y", ["model"], [0.05, 0.95], per_unit=200).select(
        "model", "n", "mean", "sd", F.col("q0").alias("q05"), F.col("q1").alias("q95")
    )


def posterior_predictions(spark: SparkSession, d: HeatData, draws: int, replicates: int, seed: int, noise_scale: str = "sd") -> DataFrame:
    """(scenario, y') for every word row, posterior draw, replicate and forced group.

    Draw-level parameters (sigma2 and each group's alpha) come from the grid
    posterior on the driver, ``draws`` x groups numbers.  Each word's effect
    is drawn from its conditional given its own group's alpha, once per draw,
    and reused in every scenario and replicate.
    """
    post = ef.fit_hierarchical(d.summary)
    table = ef.hierarchical_draw_table(post, 1, draws, seed)
    codes = [int(g) for g in post.group_codes]
    by_draw: dict[int, dict[int, tuple[float, float]]] = {}
    for _, it, g, v, _, _, _, a in table:
        by_draw.setdefault(it, {})[g] = (v, a)
    wide = [
        (it, g, by_draw[it][g][0], by_draw[it][g][1], [by_draw[it][c][1] for c in codes])
        for it in sorted(by_draw) for g in codes
    ]
    dr = spark.createDataFrame(wide, "draw long, group_code long, _v double, _alpha_own double, _alphas array<double>")
    stats = d.stats.select("word", "n", "ybar")
    rows = d.rows.select("word", "word_code", "group_code", "scoville").join(stats, "word", "left")
    j = spread(rows).join(F.broadcast(dr), "group_code")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("double")
    u = n / (n + F.col("_v"))
    beta = u * (F.coalesce(F.col("ybar"), F.lit(0.0)) - F.col("_alpha_own")) + F.sqrt(F.lit(1.0) - u) * normal(seed, "post:beta", F.col("draw"), F.col("word_code"))
    j = j.withColumn("_beta", beta)
    if replicates > 1:
        j = j.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
    else:
        j = j.withColumn("replicate", F.lit(1).cast("long"))
    # One Box-Muller pair gives the noise of two scenarios.
    noise = []
    for i in range(0, len(codes), 2):
        a, b = normal_pair(seed, "post:noise", F.lit(i), F.col("draw"), F.col("replicate"), F.col("word_code"), F.col("scoville"))
        noise += [a, b]
    sd = _noise_sd(F.col("_v"), noise_scale)
    preds = F.array(*[
        F.struct(F.lit(c).cast("long").alias("scenario"), (F.col("_alphas")[i] + F.col("_beta") + sd * noise[i]).alias("y"))
        for i, c in enumerate(codes)
    ])
    return j.select(F.explode(preds).alias("_p")).select("_p.scenario", "_p.y")


def posterior_predictive_check_query(spark: SparkSession, root: str, draws: int = 1500, replicates: int = 1, seed: int = 1, noise_scale: str = "sd") -> DataFrame:
    """Per forced group: n = rows x draws x replicates, mean and sd of posterior predictions."""
    d = heat_data(spark, root)
    p = posterior_predictions(spark, d, draws, replicates, seed, noise_scale)
    return p.groupBy("scenario").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"), F.stddev_samp("y").alias("sd"))


def posterior_predictive_density_query(spark: SparkSession, root: str, draws: int = 1500, seed: int = 1) -> DataFrame:
    """Binned kernel density of posterior predictions per forced group."""
    d = heat_data(spark, root)
    p = posterior_predictions(spark, d, draws, 1, seed)
    return histogram_kernel_density(p, "y", ["scenario"]).select("scenario", "point", "x", "density")


def prior_predictive_density_query(spark: SparkSession, root: str, draws: int = 1000, seed: int = 1) -> DataFrame:
    """Density of each model's prior predictions from -50 to 50 in steps of 0.1.

    Values beyond the ends count in the total and nowhere else, so heavy tails
    don't pile up at the ends.
    """
    predictions = prior_predictions(heat_data(spark, root).rows, draws, seed)
    return values_on_grid(predictions, "y", "model", ["simple", "hierarchical"], -50.0, 0.1, 1001)


def heat_model_comparison_query(spark: SparkSession, root: str) -> DataFrame:
    """Sum of both models' scores for rows they haven't seen, their difference and its standard error."""
    d = heat_data(spark, root)
    words = broadcast_if_small(d.stats.select("word", "n", "ybar"))
    rows = spread(d.rows.where("y is not null").select("word", "group_code", "y")).join(words, "word")
    known = (F.col("group_code"), F.col("y"), F.col("n"), F.col("ybar"))
    scores = rows.select(
        leave_one_out_score(simple_points(d.summary), *known).alias("simple"),
        leave_one_out_score(hierarchical_points(d.summary), *known).alias("hierarchical"),
    )
    gain = F.col("hierarchical") - F.col("simple")
    return scores.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("simple").alias("elpd_simple"),
        F.sum("hierarchical").alias("elpd_hierarchical"),
        F.sum(gain).alias("difference"),
        (F.sqrt(F.count(F.lit(1))) * F.stddev_samp(gain)).alias("difference_se"),
    )
