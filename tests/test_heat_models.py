import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelab.operators import effects as ef
from tablelab.plans import heat_models as hm


@pytest.fixture(scope="module")
def model_input(spark):
    # Invented model rows: three words in two groups.
    rows = [(-1.2, 1, 1), (-0.8, 1, 1), (-1.0, 1, 1), (0.1, 2, 1), (0.3, 2, 1), (0.6, 3, 2), (1.2, 3, 2), (0.8, 3, 2)]
    df = spark.createDataFrame(rows, "y double, w long, g long")
    stats = ef.level_stats(df, "y", "w", "g")
    return stats, ef.summarize(stats, "g")


def test_simple_posterior_fixture(model_input):
    stats, summary = model_input
    post = ef.fit_simple(summary)
    assert post.v_mean == pytest.approx(0.4611, abs=0.01)
    got = {r["w"]: r["beta_mean"] for r in ef.simple_level_effects(stats, post).collect()}
    assert got[1] == pytest.approx(-0.8703, abs=0.01)
    assert got[2] == pytest.approx(0.1638, abs=0.01)
    assert got[3] == pytest.approx(0.7543, abs=0.01)


def test_hierarchical_posterior_fixture(model_input):
    stats, summary = model_input
    post = ef.fit_hierarchical(summary)
    assert post.scalar("sigma2")[0] == pytest.approx(0.4669, abs=0.01)
    alpha, _ = post.group_moment("alpha", "alpha2")
    assert alpha[0] == pytest.approx(-0.1827, abs=0.01)
    assert alpha[1] == pytest.approx(0.3491, abs=0.01)
    got = {r["w"]: r["beta_mean"] for r in ef.hierarchical_level_effects(stats, post, "g").collect()}
    assert got[1] == pytest.approx(-0.7101, abs=0.01)
    assert got[2] == pytest.approx(0.3129, abs=0.01)
    assert got[3] == pytest.approx(0.4491, abs=0.01)


def _dense_simple_posterior(y, words):
    """Independent check: y ~ N(0, v I + Z Z') integrated over v on a fine grid."""
    levels = sorted(set(words))
    z = np.array([[1.0 if w == l else 0.0 for l in levels] for w in words])
    ts = np.linspace(math.log(0.05), math.log(20), 600)
    logs, means = [], []
    for t in ts:
        v = math.exp(t)
        cov = v * np.eye(len(y)) + z @ z.T
        sign, logdet = np.linalg.slogdet(cov)
        sol = np.linalg.solve(cov, y)
        lp = -0.5 * logdet - 0.5 * y @ sol + (-3 * t - 2 / v)
        logs.append(lp)
        means.append(z.T @ sol)
    w = np.exp(np.array(logs) - max(logs))
    w /= w.sum()
    return levels, float((w * np.exp(ts)).sum()), (w[:, None] * np.array(means)).sum(axis=0)


def test_word_effects_match_dense_oracle(spark, sf0001):
    d = hm.heat_data(spark, sf0001)
    rows = [(r["y"], r["word"]) for r in d.rows.collect() if r["y"] is not None]
    levels, v_mean, beta = _dense_simple_posterior(np.array([r[0] for r in rows]), [r[1] for r in rows])
    got = {r["word"]: r for r in hm.word_effects_posterior_query(spark, sf0001).collect()}
    assert set(got) == set(levels)
    for i, w in enumerate(levels):
        assert got[w]["beta_mean"] == pytest.approx(beta[i], abs=0.01, rel=0.01)
        assert got[w]["sigma2_mean"] == pytest.approx(v_mean, abs=0.01, rel=0.01)


def test_posterior_draws_match_posterior(spark, sf0001):
    d = hm.heat_data(spark, sf0001)
    post = ef.fit_simple(d.summary)
    exact = {str(r["word_code"]): (r["beta_mean"], r["beta_sd"]) for r in ef.simple_level_effects(d.stats, post).collect()}
    exact[None] = (post.v_mean, post.v_sd)
    draws = hm.posterior_draws_query(spark, sf0001, seed=3)
    again = hm.posterior_draws_query(spark, sf0001, seed=3)
    assert sorted(map(tuple, draws.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    summ = draws.groupBy("parameter", "level").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("m"), F.stddev("value").alias("s")).collect()
    assert len(summ) == len(exact)
    for r in summ:
        m, s = exact[r["level"]]
        assert r["n"] == 1500
        assert abs(r["m"] - m) <= 4 * s / math.sqrt(1500) + 0.01
        assert r["s"] == pytest.approx(s, rel=0.15)
    assert draws.where("parameter = 'sigma2' AND value <= 0").count() == 0


def test_hierarchical_draws_match_posterior(spark, sf0001):
    d = hm.heat_data(spark, sf0001)
    post = ef.fit_hierarchical(d.summary)
    table = {(r["parameter"], r["level"]): (r["mean"], r["sd"]) for r in hm.group_effects_table(spark, d, post).collect()}
    code_of = {r["word"]: str(r["word_code"]) for r in d.stats.collect()}
    exact = {}
    for (p, lvl), v in table.items():
        if p == "beta":
            exact[("beta", code_of[lvl])] = v
        elif p != "alpha":
            exact[(p, lvl)] = v
    draws = hm.hierarchical_posterior_draws_query(spark, sf0001, seed=4)
    summ = draws.groupBy("parameter", "level").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("m"), F.stddev("value").alias("s")).collect()
    assert len(summ) == len(exact)
    for r in summ:
        m, s = exact[(r["parameter"], r["level"])]
        assert r["n"] == 1500
        assert abs(r["m"] - m) <= 4 * s / math.sqrt(1500) + 0.01, r
        assert r["s"] == pytest.approx(s, rel=0.15), r


def test_prior_predictive(spark, sf0001):
    d = hm.heat_data(spark, sf0001)
    n_rows = d.rows.count()
    got = {r["model"]: r for r in hm.prior_predictive_check_query(spark, sf0001, draws=1000, seed=2).collect()}
    assert got["simple"]["n"] == n_rows * 1000 == got["hierarchical"]["n"]
    assert abs(got["simple"]["mean"]) <= 0.1
    assert got["simple"]["sd"] == pytest.approx(math.sqrt(2), rel=0.1)
    assert got["simple"]["q05"] < 0 < got["simple"]["q95"]


def test_posterior_predictive(spark, sf0001):
    d = hm.heat_data(spark, sf0001)
    n_rows = d.rows.count()
    post = ef.fit_hierarchical(d.summary)
    table = {(r["parameter"], r["level"]): r["mean"] for r in hm.group_effects_table(spark, d, post).collect()}
    words = [r["word"] for r in d.rows.collect()]
    got = {r["scenario"]: r for r in hm.posterior_predictive_check_query(spark, sf0001, draws=400, seed=5).collect()}
    for g in (1, 2):
        assert got[g]["n"] == n_rows * 400
        target = np.mean([table[("alpha", str(g))] + table[("beta", w)] for w in words])
        assert abs(got[g]["mean"] - target) <= 0.05
    dens = hm.posterior_predictive_density_query(spark, sf0001, draws=200, seed=5).collect()
    for g in (1, 2):
        pts = sorted((r["point"], r["x"], r["density"]) for r in dens if r["scenario"] == g)
        assert len(pts) == 256
        assert abs(sum(p[2] for p in pts) * (pts[1][1] - pts[0][1]) - 1) < 0.02


def test_word_row_predictions(spark, sf0001):
    d = hm.heat_data(spark, sf0001)
    post = ef.fit_hierarchical(d.summary)
    table = {(r["parameter"], r["level"]): r["mean"] for r in hm.group_effects_table(spark, d, post).collect()}
    group = {r["word"]: r["group_code"] for r in d.rows.collect()}
    got = hm.word_row_predictions_query(spark, sf0001).collect()
    assert len(got) == len(group) or len(got) == d.rows.count()
    for r in got:
        assert r["fit"] == pytest.approx(table[("alpha", str(group[r["word"]]))] + table[("beta", r["word"])], abs=1e-9)
