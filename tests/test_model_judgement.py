"""Scores of unseen rows, prior densities and held-out predictions against direct computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import check_against_sql
from tablelab.operators import effects as ef
from tablelab.operators.leave_one_out import hierarchical_points, log_scores, simple_points
from tablelab.operators.logistic import fit_ridge_logistic
from tablelab.plans import childcare as cc
from tablelab.plans import elections, heat_models

# Invented rows: value, word and group; one word has a single row, one group a single word.
ROWS = [(0.3, 1, 1), (0.9, 1, 1), (-1.2, 2, 1), (-0.4, 2, 1), (2.5, 3, 1), (1.4, 4, 2), (0.2, 4, 2)]


def log_marginal(rows, hierarchical):
    """Integrate the joint normal density of all rows over the variances, on a plain grid."""
    y, word, group = map(np.array, zip(*rows, strict=True))
    t = np.linspace(np.log(0.03), np.log(60), 60)
    tau = np.linspace(np.log(0.12), np.log(60), 45) if hierarchical else np.zeros(1)
    v, a, b = (g.ravel() for g in np.meshgrid(t, tau, tau, indexing="ij"))
    cov = np.exp(v)[:, None, None] * np.eye(len(y)) + (word[:, None] == word)
    prior = -3 * v - 2 / np.exp(v)
    if hierarchical:
        for code, scale in ((1, a), (2, b)):
            cov = cov + np.exp(2 * scale)[:, None, None] * np.outer(group == code, group == code)
            prior = prior - 3 * scale - 2 / np.exp(scale)
        cov = cov + 1
    fit = -0.5 * (np.linalg.slogdet(cov)[1] + np.einsum("i,kij,j->k", y, np.linalg.inv(cov), y) + len(y) * np.log(2 * np.pi))
    return np.log(np.exp(prior + fit).sum())


@pytest.mark.parametrize("hierarchical", [False, True])
def test_scores_equal_ratios_of_marginal_likelihoods(spark, hierarchical):
    table = spark.createDataFrame(ROWS, "y double, word long, grp long")
    summary = ef.summarize(ef.level_stats(table, "y", "word", "grp"), "grp")
    points = (hierarchical_points if hierarchical else simple_points)(summary)
    whole = log_marginal(ROWS, hierarchical)
    for i, (y, word, group) in enumerate(ROWS):
        same = [r[0] for r in ROWS if r[1] == word]
        got = log_scores(points[group], np.array([y]), np.array([float(len(same))]), np.array([np.mean(same)]))[0]
        assert got == pytest.approx(whole - log_marginal(ROWS[:i] + ROWS[i + 1 :], hierarchical), abs=2e-3)


def test_the_comparison_counts_every_row_with_heat(spark, sf0001):
    got = heat_models.heat_model_comparison_query(spark, sf0001).first()
    assert got.n == heat_models.heat_data(spark, sf0001).rows.where("y is not null").count()
    assert got.difference == pytest.approx(got.elpd_hierarchical - got.elpd_simple, abs=1e-6) and got.difference_se > 0


def test_prior_densities_are_near_the_exact_ones(spark, sf0001):
    rows = heat_models.prior_predictive_density_query(spark, sf0001).collect()
    t = np.exp(np.linspace(np.log(0.05), np.log(300), 600))
    weight = t**-3 * np.exp(-2 / t)
    weight /= weight.sum()
    for model in ("simple", "hierarchical"):
        own = sorted((r.point, r.x, r.density) for r in rows if r.model == model)
        assert [p for p, _, _ in own] == list(range(1, 1002)) and 9.8 <= sum(d for *_, d in own) <= 10.1
        x = np.array([x for _, x, _ in own])
        variances = [(1 + s, w) for s, w in zip(t, weight, strict=True)]
        if model == "hierarchical":
            few = np.exp(np.linspace(np.log(0.05), np.log(300), 80))
            part = few**-3 * np.exp(-2 / few)
            part /= part.sum()
            variances = [(2 + s + u * u, w * z) for s, w in zip(few, part, strict=True) for u, z in zip(few, part, strict=True)]
        exact = sum(w * np.exp(-0.5 * x**2 / v) / np.sqrt(2 * np.pi * v) for v, w in variances)
        assert np.abs(exact - [d for *_, d in own]).max() < 0.02


@pytest.fixture(scope="module")
def constant_indicator(spark, sf001, tmp_path_factory):
    """Childcare costs of which one indicator is the same in every row."""
    root = str(tmp_path_factory.mktemp("constant"))
    costs = spark.read.parquet(f"{sf001}/childcare_costs.parquet").withColumn("households", F.lit(7.0))
    costs.write.parquet(f"{root}/childcare_costs.parquet")
    for name in ("counties", "us_elections"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    return root


def test_components_leave_out_a_constant_indicator(spark, constant_indicator):
    features = {r.feature for r in cc.childcare_components_query(spark, constant_indicator).collect()}
    assert features == set(cc.INDICATORS) - {"households"}
    for query in (cc.component_scores_reversed_query, cc.childcare_pca_scores_query):
        assert query(spark, constant_indicator).count() > 0


def test_held_out_winners_follow_from_train_counties(spark, constant_indicator):
    ca = cc.component_analysis(spark, constant_indicator)
    labels = cc.winner_labels(spark, constant_indicator)
    got = {r.county_fips_code: r for r in cc.winner_holdout_predictions(ca, labels).collect()}
    # The same from the rows themselves: components, scores and Newton steps.
    rows = ca.z.select("county_fips_code", "part", *ca.features).join(labels, "county_fips_code", "left").collect()
    x = np.array([[r[f] for f in ca.features] for r in rows])
    train = np.array([r.part == "train" for r in rows])
    values, vectors = np.linalg.eigh(np.cov(x[train].T))
    score = (x - x[train].mean(axis=0)) @ vectors[:, ::-1][:, : ca.model.k]
    score /= score[train].std(axis=0, ddof=1)
    known = np.array([r.label is not None for r in rows])
    fit = train & known
    y, w = np.array([r.label == "REP" for r in rows], float), np.zeros(ca.model.k)
    for _ in range(30):
        p = 1 / (1 + np.exp(-score[fit] @ w))
        w += np.linalg.solve((score[fit].T * (p * (1 - p))) @ score[fit] + np.eye(len(w)), score[fit].T @ (y[fit] - p) - w)
    want = {r.county_fips_code: 1 / (1 + np.exp(-s @ w)) for r, s, t, k in zip(rows, score, train, known, strict=True) if k and not t}
    assert got.keys() == want.keys() and len(want) > 3
    for county, p in want.items():
        assert got[county].p_rep == pytest.approx(p, abs=1e-6) and got[county].predicted == ("REP" if p >= 0.5 else "DEM")


def test_the_gradient_ends_near_zero_for_many_rows(spark):
    rows = spark.range(40_000).selectExpr("sin(id) * 3 as a", "cos(id * 7) as b", "cast(hash(id) % 3 = 0 or sin(id) > 0.4 as double) as y")
    assert fit_ridge_logistic(rows, ["a", "b"], "y")[1] < 1e-6


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_county_codes_match_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    check_against_sql(elections.election_county_codes_query(spark, root), elections.ELECTION_COUNTY_CODES_SQL, root)


def test_ways_to_find_a_county(spark):
    counties = spark.createDataFrame(
        [(1, "Lake County ", "AA"), (2, "Lake", "AA"), (3, "Ash city", "AA"), (4, "Ash Parish", "BB"), (5, "Elm", None)],
        "county_fips_code long, county_name string, state_abbreviation string",
    )
    returns = spark.createDataFrame(
        [("AA", "Lake", None), ("AA", "Lake", 2), ("AA", "Ash", 99), ("AA", "Ash", 99), ("BB", "ash", None), (None, "Elm", None), ("BB", None, 4)],
        "state string, county string, fips long",
    )
    got = {tuple(r)[:3]: tuple(r)[3:] for r in elections.election_county_codes(returns, counties).collect()}
    assert got == {
        ("AA", "Lake", None): (1, "several", None), ("AA", "Lake", 2): (1, "code", 2), ("AA", "Ash", 99): (2, "name", 3),
        ("BB", "ash", None): (1, "none", None), (None, "Elm", None): (1, "none", None), ("BB", None, 4): (1, "code", 4),
    }
