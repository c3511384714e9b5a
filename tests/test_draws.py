import math

import numpy as np
import pytest

from tablelab.operators import draws as dr
from tablelab.plans import draws as pd_
from tablelab.plans import sauces as sc
from oracle import check_against_sql, duck


@pytest.mark.parametrize(
    "query,sql",
    [
        (pd_.draws_summary_query, pd_.DRAWS_SUMMARY_SQL),
        (pd_.draws_family_means_query, pd_.DRAWS_FAMILY_MEANS_SQL),
        (pd_.draws_divergence_rate_query, pd_.DRAWS_DIVERGENCE_RATE_SQL),
        (pd_.trace_rolling_stats_query, pd_.TRACE_ROLLING_STATS_SQL),
        (pd_.draws_autocorrelation_query, pd_.DRAWS_AUTOCORRELATION_SQL),
        (pd_.first_k_parameters_query, pd_.FIRST_K_PARAMETERS_SQL),
        (pd_.derived_group_intercepts_query, pd_.DERIVED_GROUP_INTERCEPTS_SQL),
        (pd_.draw_scalar_records_query, pd_.DRAW_SCALAR_RECORDS_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_queries_match_sql(spark, data_dir, folder, query, sql):
    root = f"{data_dir}/{folder}"
    check_against_sql(query(spark, root), sql, root)


def test_rolling_fixture(spark):
    rows = [("m", 1, i, float(i), 0.0) for i in range(1, 501)]
    df = spark.createDataFrame(rows, "model string, chain long, iteration long, tree_depth double, error double")
    out = sorted(map(tuple, dr.strided_rolling_stats(df, ["model", "chain"], "iteration", ["tree_depth"]).collect()))
    assert len(out) == 99
    assert out[0][2] == 1 and out[-1][2] == 491
    assert out[0][3] == 3.5 and out[-1][3] == 493.5
    assert all(abs(r[4] - 1.8708) < 1e-4 for r in out)


def test_word_effect_ranking(spark, sf001):
    got = pd_.word_effect_ranking_query(spark, sf001).collect()
    con = duck(sf001)
    means = dict(con.execute("SELECT level, avg(value) FROM chain_draws WHERE model='hierarchical' AND parameter='beta' GROUP BY level").fetchall())
    words = dict((str(r["word_code"]), r["word"]) for r in sc.sorted_word_levels_query(spark, sf001).collect())
    assert len(got) == len(means)
    order = sorted(means, key=lambda l: (-means[l], int(l)))
    for r in got:
        assert r["mean_effect"] == pytest.approx(means[r["level"]])
        assert r["word"] == words.get(r["level"])
        assert order[r["rank"] - 1] == r["level"]


def _np_convergence(chains):
    """Straightforward re-implementation on a (chains, n) array for the test."""
    from statistics import NormalDist

    x = np.asarray(chains, float)
    n = x.shape[1]
    h = n // 2
    s = np.concatenate([x[:, :h], x[:, n - h:]])
    flat = s.ravel()

    def ranks(v):
        order = np.argsort(v, kind="mergesort")
        r = np.empty(len(v))
        r[order] = np.arange(1, len(v) + 1)
        for val in np.unique(v):
            idx = v == val
            r[idx] = r[idx].mean()
        return r

    def z(v):
        r = ranks(v)
        return np.array([NormalDist().inv_cdf((q - 0.375) / (len(v) + 0.25)) for q in r]).reshape(s.shape)

    zb = z(flat)
    zf = z(np.abs(flat - np.median(flat)))
    return max(dr._rhat(zb), dr._rhat(zf)), dr._ess(zb)


def test_convergence_on_autocorrelated_chains(spark):
    rng = np.random.default_rng(0)
    rows, arr = [], []
    for c in range(1, 5):
        x = np.zeros(400)
        for t in range(1, 400):
            x[t] = 0.9 * x[t - 1] + rng.standard_normal()
        x += 0.5 * c
        arr.append(x)
        rows += [("m", c, t + 1, "theta", None, float(v)) for t, v in enumerate(x)]
    rows += [("m", c, t, "const", None, 1.0) for c in range(1, 5) for t in range(1, 401)]
    df = spark.createDataFrame(rows, "model string, chain long, iteration long, parameter string, level string, value double")
    got = {r["parameter"]: r for r in dr.convergence(df).collect()}
    rhat, ess = _np_convergence(arr)
    assert got["theta"]["rhat"] == pytest.approx(rhat, rel=1e-6)
    assert got["theta"]["ess_bulk"] == pytest.approx(ess, rel=1e-6)
    assert got["theta"]["rhat"] > 1.01
    assert 10 < got["theta"]["ess_bulk"] < 400
    assert got["const"]["rhat"] is None and got["const"]["ess_bulk"] is None


def test_convergence_independent_draws(spark):
    rng = np.random.default_rng(1)
    rows = [("m", c, t, "p", "1", float(rng.standard_normal())) for c in range(1, 4) for t in range(1, 501)]
    df = spark.createDataFrame(rows, "model string, chain long, iteration long, parameter string, level string, value double")
    r = dr.convergence(df).collect()[0]
    assert abs(r["rhat"] - 1) < 0.02
    assert 1000 < r["ess_bulk"] < 2200 and 800 < r["ess_tail"] < 2200
    assert r["mcse_mean"] == pytest.approx(1 / math.sqrt(1500), rel=0.3)


def test_normal_quantile_matches_python(spark):
    from statistics import NormalDist

    from tablelab.functions.stats import normal_quantile
    from pyspark.sql import functions as F

    ps = [1e-12, 1e-6, 0.001, 0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.975, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(normal_quantile(F.col("p"))).collect()]
    for p, q in zip(ps, got):
        assert q == pytest.approx(NormalDist().inv_cdf(p), rel=1e-12, abs=1e-12)


def test_effective_size_of_a_known_series():
    """An AR(1) series with coefficient 0.5 is worth a third of its draws."""
    random = np.random.default_rng(2)
    x = np.zeros((4, 20_000))
    for t in range(1, x.shape[1]):
        x[:, t] = 0.5 * x[:, t - 1] + random.normal(size=4)
    assert dr._ess(x) / x.size == pytest.approx(1 / 3, rel=0.06)


def test_constant_series_has_no_autocorrelation(spark):
    rows = [("m", 1, i, "beta", "1", 0.1) for i in range(500)]
    table = spark.createDataFrame(rows, "model string, chain bigint, iteration bigint, parameter string, level string, value double")
    assert dr.autocorrelation(table).where("acf is not null").count() == 0
