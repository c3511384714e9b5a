import math
import tracemalloc

import numpy as np
import pytest

from tablelab.operators.sampling import sums_of_draws
from tablelab.plans import sauces as sc
from oracle import check_against_sql, duck


@pytest.mark.parametrize(
    "query,sql",
    [
        (sc.sauce_distinct_rows_query, sc.SAUCE_DISTINCT_ROWS_SQL),
        (sc.hottest_sauces_per_season_query, sc.HOTTEST_SAUCES_PER_SEASON_SQL),
        (sc.season_heat_stats_query, sc.SEASON_HEAT_STATS_SQL),
        (sc.heat_standardize_query, sc.HEAT_STANDARDIZE_SQL),
        (sc.sauce_tokens_query, sc.SAUCE_TOKENS_SQL),
        (sc.word_counts_query, sc.WORD_COUNTS_SQL),
        (sc.sauce_word_features_query, sc.SAUCE_WORD_FEATURES_SQL),
        (sc.sorted_word_levels_query, sc.SORTED_WORD_LEVELS_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_queries_match_sql(spark, data_dir, folder, query, sql):
    root = f"{data_dir}/{folder}"
    check_against_sql(query(spark, root), sql, root)


def test_tokenizer_cases(spark):
    # Invented sauce names covering accents, possessives, digits and symbols.
    names = ["Jalapeño Fuego", "Mia's Hot (Red) Sauce", "7th Ring of Fuego!", "Rock 'N' Roll", "Why? A|B", "123"]
    df = spark.createDataFrame([(i, n, 10) for i, n in enumerate(names)], "sauce_id long, sauce_name string, scoville long")
    got = {}
    for r in sc.sauce_tokens(df).orderBy("sauce_id", "position").collect():
        got.setdefault(r["sauce_id"], []).append(r["token"])
    assert got == {
        0: ["Jalape", "o", "Fuego"], 1: ["Mia", "Hot", "Red", "Sauce"], 2: ["", "th", "Ring", "of", "Fuego"],
        3: ["Rock", "'N'", "Roll"], 4: ["Why?", "A|B"], 5: [""],
    }


def test_word_features_fixture(spark):
    # Invented sauces: a repeated row, a possessive, digits and a Spanish word.
    rows = [("Jalapeño Fuego", 100), ("Jalapeño Fuego", 100), ("Mia's Hot (Red) Sauce", 1000),
            ("7th Ring of Fuego!", 10000), ("Hot Sauce of Doom", 100000)]
    df = spark.createDataFrame(rows, "sauce_name string, scoville long")
    got = sorted((r["word"], r["scoville"], round(r["y"], 4), r["word_code"], r["group_code"])
                 for r in sc.sauce_word_features(df, stop_words=["", "o", "th", "of"], spanish=["Fuego", "Jalape"]).collect())
    assert got == [
        ("Fuego", 100, -1.3762, 1, 2), ("Fuego", 10000, 0.2752, 1, 2), ("Hot", 1000, -0.5505, 2, 1),
        ("Hot", 100000, 1.1010, 2, 1), ("Sauce", 1000, -0.5505, 3, 1), ("Sauce", 100000, 1.1010, 3, 1),
    ]


def _silverman(v):
    v = np.asarray(v, dtype=float)
    n, sd = len(v), v.std(ddof=1)
    q25, q75 = np.quantile(v, [0.25, 0.75])
    s = min(sd, (q75 - q25) / 1.34)
    if s <= 0:
        s = sd
    return 0.9 * s * n ** -0.2


def _kde(v, xs, h):
    v = np.asarray(v)[:, None]
    return np.exp(-0.5 * ((xs[None, :] - v) / h) ** 2).sum(axis=0) / (len(v) * h * math.sqrt(2 * math.pi))


def test_density_curve_brute_force(spark, sf001):
    rows = sc.sauce_word_features_query(spark, sf001).collect()
    got = sc.heat_density_curve_query(spark, sf001).collect()
    for g in (1, 2):
        v = [r["y"] for r in rows if r["group_code"] == g and r["y"] is not None]
        h = _silverman(v)
        xs = np.linspace(min(v) - 3 * h, max(v) + 3 * h, 256)
        dens = _kde(v, xs, h)
        mine = sorted((r["point"], r["x"], r["density"]) for r in got if r["group_code"] == g)
        assert len(mine) == 256
        assert np.allclose([m[1] for m in mine], xs, atol=1e-9)
        assert np.allclose([m[2] for m in mine], dens, atol=1e-9)
        assert abs(sum(m[2] for m in mine) * (xs[1] - xs[0]) - 1) < 0.02


def test_binned_density_close_to_exact(spark, sf001):
    con = duck(sf001)
    v = [r[0] for r in con.execute("SELECT ln(scoville) FROM sauces WHERE scoville > 0").fetchall()]
    h = _silverman(v)
    xs = np.linspace(min(v) - 3 * h, max(v) + 3 * h, 256)
    exact = _kde(v, xs, h)
    got = sorted((r["point"], r["x"], r["density"]) for r in sc.heat_density_binned_query(spark, sf001).collect())
    assert np.allclose([g[1] for g in got], xs, atol=1e-9)
    assert np.max(np.abs(np.array([g[2] for g in got]) - exact)) <= 0.01 * exact.max()


def test_bootstrap_means_properties(spark, sf001):
    con = duck(sf001)
    v = np.array([r[0] for r in con.execute("SELECT ln(scoville) FROM sauces WHERE scoville > 0").fetchall()])
    n, s = len(v), v.std(ddof=1)
    a = sc.heat_bootstrap_means_query(spark, sf001, replicates=400, seed=7).collect()
    b = sc.heat_bootstrap_means_query(spark, sf001, replicates=400, seed=7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sorted(r["replicate"] for r in a) == list(range(1, 401))
    assert all(r["n"] == n for r in a)
    means = np.array([r["mean"] for r in a])
    assert abs(means.mean() - v.mean()) <= 4 * s / math.sqrt(n * 400)
    assert abs(means.std(ddof=1) / (s / math.sqrt(n)) - 1) < 0.15


def test_bootstrap_draws_every_value_uniformly(spark):
    # Values 0..9 in blocks of 3: each replicate mean is a sum of n draws of them.
    df = spark.createDataFrame([(float(i),) for i in range(10)], "v double")
    from tablelab.operators.sampling import bootstrap_means

    rows = bootstrap_means(df, "v", replicates=3000, seed=3, block_size=3).collect()
    means = np.array([r["mean"] for r in rows])
    assert abs(means.mean() - 4.5) < 4 * np.std(np.arange(10)) / math.sqrt(10 * 3000)
    assert np.allclose((means * 10) % 1, 0, atol=1e-9) | np.allclose((means * 10) % 1, 1, atol=1e-9)


def test_bootstrap_draws_take_bounded_memory():
    values, draws = np.arange(1000.0), np.full(500, 20_000)
    tracemalloc.start()
    sums = sums_of_draws(values, draws, np.random.default_rng(1))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # All ten million draws at once would take 160 MB.
    assert peak < 2_000_000 and abs(sums.mean() / 20_000 - 499.5) < 1
