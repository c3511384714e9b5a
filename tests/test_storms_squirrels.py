import datetime as dt

import pytest

from tablelab.plans import squirrels as sq
from tablelab.plans import tornados as tn
from oracle import check_against_sql, duck


@pytest.mark.parametrize(
    "query,sql",
    [
        (tn.severe_tornado_counts_query, tn.SEVERE_TORNADO_COUNTS_SQL),
        (tn.tornado_magnitude_year_counts_query, tn.TORNADO_MAGNITUDE_YEAR_COUNTS_SQL),
        (tn.tornado_state_year_summary_query, tn.TORNADO_STATE_YEAR_SUMMARY_SQL),
        (tn.tornado_track_density_query, tn.TORNADO_TRACK_DENSITY_SQL),
        (tn.tornado_magnitude_casualties_query, tn.TORNADO_MAGNITUDE_CASUALTIES_SQL),
        (sq.squirrel_fur_counts_query, sq.SQUIRREL_FUR_COUNTS_SQL),
        (sq.squirrel_hectare_shift_counts_query, sq.SQUIRREL_HECTARE_SHIFT_COUNTS_SQL),
        (sq.squirrel_id_count_distinct_query, sq.SQUIRREL_ID_COUNT_DISTINCT_SQL),
        (sq.squirrel_id_distinct_query, sq.SQUIRREL_ID_DISTINCT_SQL),
        (sq.fur_behaviour_rates_query, sq.FUR_BEHAVIOUR_RATES_SQL),
        (sq.squirrel_resightings_query, sq.SQUIRREL_RESIGHTINGS_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_queries_match_sql(spark, data_dir, folder, query, sql):
    root = f"{data_dir}/{folder}"
    check_against_sql(query(spark, root), sql, root)


def test_severe_fixture(spark):
    # Invented storm rows: an old severe storm, a weak one, unknown magnitude and width.
    rows = [(1979, 5, 100), (2009, 4, 100), (2010, 4, 200), (2010, 3, 200), (2011, 5, 900), (2011, 4, 400),
            (2011, None, 50), (2012, 4, None)]
    df = spark.createDataFrame(rows, "yr long, mag long, wid long")
    assert sorted(map(tuple, tn.severe_tornado_counts(df).collect())) == [(2010, 1), (2011, 2)]


def test_width_quantiles_rank_error(spark, sf001):
    con = duck(sf001)
    for r in tn.tornado_width_quantiles_approx_query(spark, sf001).collect():
        cond = "mag IS NULL" if r["mag"] is None else f"mag = {r['mag']}"
        for p, q in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            lo, hi = con.execute(
                f"SELECT count(*) FILTER (WHERE wid < {q}), count(*) FILTER (WHERE wid <= {q}) FROM tornados "
                f"WHERE wid IS NOT NULL AND {cond}").fetchall()[0]
            assert lo - 0.01 * r["n"] - 1 <= p * r["n"] <= hi + 0.01 * r["n"] + 1


def test_approx_distinct_ids_within_error(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute("SELECT hectare, count(DISTINCT unique_squirrel_id) FROM squirrels GROUP BY ROLLUP (hectare)").fetchall())
    rows = dict(con.execute("SELECT hectare, count(*) FROM squirrels GROUP BY ROLLUP (hectare)").fetchall())
    got = sq.squirrel_ids_approx_distinct_query(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r["hectare"]]
        assert r["rows"] == rows[r["hectare"]]
        assert abs(r["approx_ids"] - e) <= (2 if e < 40 else 0.05 * e)


def test_added_reports_match_sql(spark, data_dir):
    from tablelab.plans import childcare as cc
    from tablelab.plans import surveys as sv

    for folder in ("sf0.01", "odd"):
        root = f"{data_dir}/{folder}"
        check_against_sql(tn.tornado_decade_severity_query(spark, root), tn.TORNADO_DECADE_SEVERITY_SQL, root)
        check_against_sql(sv.survey_sex_code_variants_query(spark, root), sv.SURVEY_SEX_CODE_VARIANTS_SQL, root)
        check_against_sql(cc.childcare_price_trend_query(spark, root), cc.CHILDCARE_PRICE_TREND_SQL, root)


def test_resightings_fixture(spark, tmp_path):
    # Invented sightings: one squirrel in two hectares and shifts, one seen
    # twice in the same place, one seen once, and rows with no identifier.
    d1, d2 = dt.date(2018, 10, 6), dt.date(2018, 10, 14)
    rows = [
        ("A", "01A", "AM", d1), ("A", "02B", "PM", d2), ("A", "02B", "PM", d1),
        ("B", "05C", "AM", d2), ("B", "05C", "AM", d2),
        ("C", "07D", "PM", d1), (None, "01A", "AM", d1), (None, "01A", "PM", d2),
    ]
    spark.createDataFrame(rows, "unique_squirrel_id string, hectare string, shift string, sighting_date date").write.parquet(str(tmp_path / "squirrels.parquet"))
    got = {r["squirrel_id"]: tuple(r)[1:] for r in sq.squirrel_resightings_query(spark, str(tmp_path)).collect()}
    assert got == {"A": (3, 2, 2, d1, d2), "B": (2, 1, 1, d2, d2)}


def test_magnitude_casualties_fixture(spark, tmp_path):
    # Invented storms: unknown magnitude, unknown deaths, and a deadly storm.
    rows = [(0, 1, 0), (0, None, None), (3, 10, 2), (3, 0, 0), (None, 5, 2)]
    schema = "mag long, inj long, fat long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "a" / "tornados.parquet"))
    got = {r["mag"]: tuple(r)[1:] for r in tn.tornado_magnitude_casualties_query(spark, str(tmp_path / "a")).collect()}
    assert got == {0: (2, 1, 0, 0, 0.0, 0.0), 3: (2, 10, 2, 1, 1.0, 0.5), None: (1, 5, 2, 1, 2.0, 0.5)}
    # With no deaths at all the share is undefined.
    spark.createDataFrame([(1, 0, 0)], schema).write.parquet(str(tmp_path / "b" / "tornados.parquet"))
    assert tn.tornado_magnitude_casualties_query(spark, str(tmp_path / "b")).collect()[0]["death_share"] is None
