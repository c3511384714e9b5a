import numpy as np
import pytest

from tablelab.plans import childcare as cc
from tablelab.plans import elections as el
from oracle import check_against_sql, duck


@pytest.mark.parametrize(
    "query,sql",
    [
        (el.county_party_votes_query, el.COUNTY_PARTY_VOTES_SQL),
        (el.county_winners_by_state_query, el.COUNTY_WINNERS_BY_STATE_SQL),
        (el.county_name_strip_query, el.COUNTY_NAME_STRIP_SQL),
        (el.unmatched_election_counties_query, el.UNMATCHED_ELECTION_COUNTIES_SQL),
        (el.election_returns_quarantine_query, el.ELECTION_RETURNS_QUARANTINE_SQL),
        (cc.childcare_columns_by_position_query, cc.CHILDCARE_COLUMNS_BY_POSITION_SQL),
        (cc.childcare_row_quality_query, cc.CHILDCARE_ROW_QUALITY_SQL),
        (cc.childcare_state_price_medians_query, cc.CHILDCARE_STATE_PRICE_MEDIANS_SQL),
        (cc.county_winner_features_query, cc.COUNTY_WINNER_FEATURES_SQL),
        (cc.childcare_alternating_split_query, cc.CHILDCARE_ALTERNATING_SPLIT_SQL),
        (cc.childcare_feature_vectors_query, cc.CHILDCARE_FEATURE_VECTORS_SQL),
        (cc.childcare_zscore_query, cc.CHILDCARE_ZSCORE_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_queries_match_sql(spark, data_dir, folder, query, sql):
    root = f"{data_dir}/{folder}"
    check_against_sql(query(spark, root), sql, root)


def test_winner_fixture(spark):
    # Invented counties and return lines: pooled names, a tie, an absent party.
    counties = spark.createDataFrame(
        [(1, "Lake County", "North"), (2, "Lake County", "South"), (3, "Pine County", "North"),
         (4, "Oak Parish", "South"), (5, "Elm County", "North"), (6, "Ash County", "South")],
        "county_fips_code long, county_name string, state_name string",
    )
    childcare = spark.createDataFrame(
        [(1, 2017, 9.0, 9.0), (1, 2018, 1.0, 2.0), (2, 2018, 2.0, 1.0), (3, 2018, 4.0, 5.0),
         (4, 2018, 3.0, 3.0), (5, 2018, None, 1.0), (6, 2018, 6.0, 4.0)],
        "county_fips_code long, study_year long, f1 double, f2 double",
    )
    lines = spark.createDataFrame(
        [("Lake", "DEM", 10), ("Lake", "REP", 4), ("Lake", "DEM", 1), ("Lake", "REP", 5), ("Pine", "DEM", 7),
         ("Pine", "REP", 7), ("Pine", "LIB", 9), ("Pine", None, 2), ("Oak", "DEM", 3), ("Oak", "REP", 1),
         ("Elm", "DEM", 2), ("Elm", "REP", 1), ("Ash", "DEM", 8), (None, "DEM", 5)],
        "county string, party string, votes long",
    )
    got = sorted(map(tuple, cc.winner_feature_rows(childcare, counties, lines).collect()), key=str)
    assert got == sorted(
        [("North", "Lake", "DEM", 1.0, 2.0), ("South", "Lake", "DEM", 2.0, 1.0),
         ("North", "Pine", "REP", 4.0, 5.0), ("South", "Ash", None, 6.0, 4.0)], key=str)


def _base_z(con):
    rows = con.execute(cc.CHILDCARE_ZSCORE_SQL).fetchall()
    codes = sorted({r[0] for r in rows})
    parts = {r[0]: r[1] for r in rows}
    idx = {c: i for i, c in enumerate(codes)}
    fidx = {f: j for j, f in enumerate(cc.INDICATORS)}
    z = np.zeros((len(codes), len(cc.INDICATORS)))
    for code, _, f, v in rows:
        z[idx[code], fidx[f]] = v
    return codes, parts, z


def _numpy_pca(x, max_k=8, ratio=0.99):
    mean = x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order].T
    for i in range(len(vecs)):
        if vecs[i, np.argmax(np.abs(vecs[i]))] < 0:
            vecs[i] = -vecs[i]
    k = min(max_k, int(np.searchsorted(np.cumsum(vals) / vals.sum(), ratio - 1e-12) + 1))
    return mean, vecs[:k], vals[:k], vals.sum()


def test_components_scores_reconstruction_match_numpy(spark, sf001):
    con = duck(sf001)
    codes, parts, z = _base_z(con)
    train = np.array([parts[c] == "train" for c in codes])
    mean, load, var, total = _numpy_pca(z[train])
    comp = cc.childcare_components_query(spark, sf001).collect()
    k = max(r["component"] for r in comp)
    assert k == len(var)
    fidx = {f: j for j, f in enumerate(cc.INDICATORS)}
    for r in comp:
        assert r["loading"] == pytest.approx(load[r["component"] - 1, fidx[r["feature"]]], abs=1e-6)
        assert r["variance"] == pytest.approx(var[r["component"] - 1], rel=1e-6)
        assert r["ratio"] == pytest.approx(var[r["component"] - 1] / total, rel=1e-6)
        assert r["mean"] == pytest.approx(mean[fidx[r["feature"]]], abs=1e-9)
    scores = {(r["county_fips_code"], r["component"]): r["score"] for r in cc.childcare_component_scores_query(spark, sf001).collect()}
    expected = (z[~train] - mean) @ load.T
    test_codes = [c for c in codes if parts[c] == "test"]
    for i, c in enumerate(test_codes):
        for j in range(k):
            assert scores[(c, j + 1)] == pytest.approx(expected[i, j], abs=1e-6)
    rec = {(r["county_fips_code"], r["feature"]): r["value"] for r in cc.childcare_reconstruction_query(spark, sf001).collect()}
    back = mean + expected @ load
    for i, c in enumerate(test_codes):
        for f, j in fidx.items():
            assert rec[(c, f)] == pytest.approx(back[i, j], abs=1e-6)


def test_reversed_scores_and_classifier(spark, sf001):
    con = duck(sf001)
    codes, _, z = _base_z(con)
    mean, load, _, _ = _numpy_pca(z)
    sc = (z - mean) @ load.T
    s = (sc.mean(axis=0) - sc) / sc.std(axis=0, ddof=1)
    got = {(r["county_fips_code"], r["component"]): r["s"] for r in cc.component_scores_reversed_query(spark, sf001).collect()}
    for i, c in enumerate(codes):
        for j in range(load.shape[0]):
            assert got[(c, j + 1)] == pytest.approx(s[i, j], abs=1e-6)
    # Classifier: the gradient of the penalised log-likelihood vanishes at the answer.
    labels = {r["county_fips_code"]: r["label"] for r in cc.winner_labels(spark, sf001).collect()}
    w = np.array([r["w"] for r in sorted(cc.winner_classifier_query(spark, sf001).collect())])
    x = np.zeros((len(codes), 8))
    x[:, : s.shape[1]] = s
    keep = [i for i, c in enumerate(codes) if labels.get(c) is not None]
    y = np.array([1.0 if labels[codes[i]] == "REP" else 0.0 for i in keep])
    xk = x[keep]
    p = 1 / (1 + np.exp(-xk @ w))
    assert np.max(np.abs(xk.T @ (y - p) - w)) < 1e-6
