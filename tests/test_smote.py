import numpy as np
import pytest

from tablelab.operators.smote import smote_with_parents
from tablelab.plans import squirrels as sq


def _brute_neighbours(ids, x, i, k):
    d = ((x - x[i]) ** 2).sum(axis=1)
    order = sorted((d[j], ids[j]) for j in range(len(ids)) if j != i)
    return {o[1] for o in order[:k]}


def test_smote_parents_are_exact_neighbours(spark, sf001):
    feats = sq.behaviour_features(sq.read_table(spark, sf001, "squirrels"))
    out = smote_with_parents(feats, "primary_fur_color", "sighting_id", sq.BEHAVIOURS, ["Black", "Cinnamon"], n=300, k=5, seed=9).collect()
    base = feats.where("primary_fur_color IN ('Black', 'Cinnamon')").collect()
    for cls in ("Black", "Cinnamon"):
        rows = [r for r in base if r["primary_fur_color"] == cls]
        ids = [r["sighting_id"] for r in rows]
        x = np.array([[r[b] for b in sq.BEHAVIOURS] for r in rows])
        pos = {v: i for i, v in enumerate(ids)}
        mine = [r for r in out if r["primary_fur_color"] == cls]
        assert len(mine) == 300
        for r in mine:
            i, j = pos[r["x_id"]], pos[r["y_id"]]
            assert r["y_id"] in _brute_neighbours(ids, x, i, 5)
            assert 0 <= r["u"] <= 1
            s = np.array([r[b] for b in sq.BEHAVIOURS])
            assert np.allclose(s, x[i] + r["u"] * (x[j] - x[i]))


def test_fur_class_rebalance_shape_and_determinism(spark, sf0001):
    a = sq.fur_class_rebalance_query(spark, sf0001, n=50, seed=4).collect()
    b = sq.fur_class_rebalance_query(spark, sf0001, n=50, seed=4).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sorted({r["fur_color"] for r in a}) == ["Black", "Cinnamon"]
    assert sum(r["fur_color"] == "Black" for r in a) == 50
    for r in a:
        assert all(0.0 <= r[f] <= 1.0 for f in sq.BEHAVIOURS)


def test_smote_fixture_cinnamon_pair(spark):
    # Invented sightings: two identical Cinnamon rows interpolate to themselves.
    rows = [(1, "Gray", 1.0, 0.0), (2, "Gray", 0.0, 0.0), (3, "Gray", 0.0, 1.0), (4, "Black", 0.0, 0.0),
            (5, "Black", 1.0, 1.0), (6, "Cinnamon", 1.0, 0.0), (7, "Cinnamon", 1.0, 0.0)]
    df = spark.createDataFrame(rows, "sighting_id long, primary_fur_color string, running double, tail_flags double")
    out = smote_with_parents(df, "primary_fur_color", "sighting_id", ["running", "tail_flags"], ["Black", "Cinnamon"], n=20, k=5, seed=1).collect()
    for r in out:
        if r["primary_fur_color"] == "Cinnamon":
            assert (r["running"], r["tail_flags"]) == (1.0, 0.0)
        else:
            assert r["running"] == r["tail_flags"] and 0 <= r["running"] <= 1
    with pytest.raises(ValueError):
        smote_with_parents(df, "primary_fur_color", "sighting_id", ["running"], ["Purple"], n=5)
