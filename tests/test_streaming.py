import pytest
from pyspark.sql import functions as F

from tablelab.plans import surveys as sv
from tablelab.plans import tornados as tn
from tablelab.sources.tables import read_table
from tablelab.streaming import aggregates as agg


def _land(parts, path):
    for p in parts:
        p.coalesce(1).write.mode("append").parquet(path)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_yearly_counts_stream_restart_equals_batch(spark, sf0001, tmp_path):
    s = read_table(spark, sf0001, "surveys")
    parts = [s.where(F.year("entered_at") < 1990), s.where(F.year("entered_at").between(1990, 2005)), s.where(F.year("entered_at") > 2005)]
    src, ck, out = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    _land(parts[:1], src)
    first = agg.yearly_sex_counts_stream(spark, src, s.schema, ck, out)
    assert _rows(first) == _rows(sv.yearly_sex_counts(parts[0]))
    _land(parts[1:], src)
    final = agg.yearly_sex_counts_stream(spark, src, s.schema, ck, out)
    assert _rows(final) == _rows(sv.yearly_sex_counts(s))
    again = agg.yearly_sex_counts_stream(spark, src, s.schema, ck, out)
    assert _rows(again) == _rows(final)


def test_late_rows_update_old_months(spark, tmp_path):
    import datetime as dt

    # Invented captures: the last row is keyed in years after its census month.
    schema = "censusdate date, plot long, entered_at timestamp_ntz"
    early = spark.createDataFrame([(dt.date(1990, 5, 3), 1, dt.datetime(1990, 5, 9)), (None, 1, dt.datetime(1990, 5, 9))], schema)
    late = spark.createDataFrame([(dt.date(1990, 5, 20), 1, dt.datetime(1996, 1, 1))], schema)
    src, ck, out = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    _land([early], src)
    agg.monthly_plot_captures_stream(spark, src, early.schema, ck, out)
    _land([late], src)
    got = _rows(agg.monthly_plot_captures_stream(spark, src, early.schema, ck, out))
    assert got == [(dt.date(1990, 5, 1), 1, 2)]


def test_tornado_and_draw_streams_equal_batch(spark, sf0001, tmp_path):
    t = read_table(spark, sf0001, "tornados")
    src = str(tmp_path / "t")
    _land([t.where(F.col("yr") % 2 == 0), t.where(F.col("yr") % 2 == 1)], src)
    # One file per micro-batch: the second batch updates the first one's state.
    got = agg.severe_tornado_counts_stream(spark, src, t.schema, str(tmp_path / "tck"), str(tmp_path / "tout"), files_per_batch=1)
    assert _rows(got) == _rows(tn.severe_tornado_counts(t))
    d = read_table(spark, sf0001, "chain_draws")
    src = str(tmp_path / "d")
    _land([d.where(F.col("iteration") > 300), d.where(F.col("iteration") <= 300)], src)
    got = {(r[0], r[1], r[2]): r for r in agg.draws_moments_stream(spark, src, d.schema, str(tmp_path / "dck"), str(tmp_path / "dout"), files_per_batch=1).collect()}
    want = agg.draw_moments(d).collect()
    assert len(got) == len(want)
    for w in want:
        g = got[(w[0], w[1], w[2])]
        assert g["n"] == w["n"]
        assert g["mean"] == pytest.approx(w["mean"], rel=1e-9, abs=1e-12)
        assert (g["sd"] is None and w["sd"] is None) or g["sd"] == pytest.approx(w["sd"], rel=1e-9, abs=1e-12)


def test_csv_round_trip_with_null_token(spark, tmp_path):
    from tablelab.sources.csv import read_csv

    # Invented rows: a quote inside text, an empty text, a literal NA and nulls.
    df = spark.createDataFrame(
        [(1, 'say "hi"', 2.5), (2, "", None), (3, "NA", 1.0), (None, None, None)], "a long, b string, c double"
    )
    p = str(tmp_path / "c")
    df.write.option("header", True).option("escape", '"').option("nullValue", "NA").csv(p)
    back = read_csv(spark, p, schema=df.schema, null_token="NA")
    # A quoted empty text keeps its value; only the unquoted token is null.
    assert _rows(back) == sorted([(1, 'say "hi"', 2.5), (2, "", None), (3, None, 1.0), (None, None, None)], key=str)
    p2 = str(tmp_path / "d")
    df.write.option("header", True).option("escape", '"').csv(p2)
    inferred = read_csv(spark, p2, cast_to=df.schema)
    assert inferred.schema == df.schema
    assert _rows(inferred) == sorted([(1, 'say "hi"', 2.5), (2, None, None), (3, "NA", 1.0), (None, None, None)], key=str)
