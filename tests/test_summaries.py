import numpy as np

from tablelab.operators.summaries import histogram_summary


def _exact_quantile(x: np.ndarray, p: float) -> float:
    return float(np.quantile(x, p, method="linear"))


def test_histogram_summary_matches_numpy(spark):
    rng = np.random.default_rng(7)
    # Made-up values: a heavy-tailed group, a group far from zero with many
    # ties, a single-value group, and nulls that must be skipped.
    heavy = rng.standard_t(3, size=20000) * 5
    offset = 1e6 + np.round(rng.normal(size=5000), 1)
    rows = [("heavy", float(v)) for v in heavy] + [("offset", float(v)) for v in offset] + [("one", 3.5), ("one", None), ("heavy", None)]
    df = spark.createDataFrame(rows, "g string, y double").repartition(7)
    probs = [0.0, 0.05, 0.5, 0.95, 1.0]
    got = {r["g"]: r for r in histogram_summary(df, "y", ["g"], probs).collect()}
    for name, x in (("heavy", heavy), ("offset", offset)):
        r = got[name]
        assert r["n"] == len(x)
        assert np.isclose(r["mean"], x.mean(), rtol=1e-12, atol=1e-9)
        assert np.isclose(r["sd"], x.std(ddof=1), rtol=1e-9)
        for i, p in enumerate(probs):
            exact = _exact_quantile(x, p)
            # A bin is 1/1000 wide on the asinh scale.
            assert abs(r[f"q{i}"] - exact) <= 2e-3 * max(1.0, abs(exact)), (name, p, r[f"q{i}"], exact)
    assert got["one"]["n"] == 1 and got["one"]["sd"] is None
    assert got["one"]["q2"] == 3.5


def test_histogram_summary_without_groups(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 101)], "y double")
    r = histogram_summary(df, "y", [], [0.5]).collect()[0]
    assert r["n"] == 100 and r["mean"] == 50.5
    assert r["q0"] == 50.5


def test_histogram_summary_non_finite_values(spark):
    # Made-up values with both infinities and a NaN, which Spark orders after +inf.
    rows = [(1.0,), (2.0,), (float("nan"),), (float("inf"),), (float("-inf"),)]
    r = histogram_summary(spark.createDataFrame(rows, "y double"), "y", [], [0.0, 0.5, 0.75, 1.0]).collect()[0]
    assert r["n"] == 5
    assert r["q0"] == float("-inf") and r["q1"] == 2.0 and r["q2"] == float("inf")
    assert r["q3"] != r["q3"]  # NaN
