import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tablelab.plans import surveys as sv
from oracle import check_against_sql


@pytest.mark.parametrize(
    "query,sql",
    [
        (sv.yearly_sex_counts_query, sv.YEARLY_SEX_COUNTS_SQL),
        (sv.plot_species_year_counts_query, sv.PLOT_SPECIES_YEAR_COUNTS_SQL),
        (sv.species_weight_stats_query, sv.SPECIES_WEIGHT_STATS_SQL),
        (sv.survey_weight_outliers_query, sv.SURVEY_WEIGHT_OUTLIERS_SQL),
        (sv.survey_late_arrivals_query, sv.SURVEY_LATE_ARRIVALS_SQL),
        (sv.survey_month_dates_query, sv.SURVEY_MONTH_DATES_SQL),
        (sv.survey_categorical_codes_query, sv.SURVEY_CATEGORICAL_CODES_SQL),
        (sv.survey_partitioned_export_query, sv.SURVEY_PARTITIONED_EXPORT_SQL),
        (sv.survey_record_history_query, sv.SURVEY_RECORD_HISTORY_SQL),
        (sv.survey_species_sex_ratio_query, sv.SURVEY_SPECIES_SEX_RATIO_SQL),
    ],
)
def test_survey_queries_match_sql(spark, sf001, query, sql):
    check_against_sql(query(spark, sf001), sql, sf001)


def test_yearly_counts_fixture(spark):
    # Invented capture rows: the cut-off day, a missing date, blank and NA sex.
    rows = [
        (dt.date(1977, 12, 11), 1977, "M"),
        (dt.date(1978, 1, 1), 1978, "F"),
        (dt.date(1978, 1, 8), 1978, "F"),
        (dt.date(1978, 2, 18), 1978, "F"),
        (dt.date(1978, 2, 18), 1978, "M"),
        (dt.date(1979, 3, 1), 1979, None),
        (dt.date(1979, 3, 1), 1979, "NA"),
        (None, 1979, "M"),
    ]
    df = spark.createDataFrame(rows, "censusdate date, year long, sex string")
    got = sorted(tuple(r) for r in sv.yearly_sex_counts(df).collect())
    assert got == [(1978, "F", 2), (1978, "M", 1), (1979, "NA", 1)]
    got = sorted(tuple(r) for r in sv.yearly_sex_counts(df, null_token="NA").collect())
    assert got == [(1978, "F", 2), (1978, "M", 1)]


def test_quantiles_within_rank_error(spark, sf001):
    df = sv.survey_weight_quantiles_approx_query(spark, sf001)
    from oracle import duck

    con = duck(sf001)
    for r in df.collect():
        if r["n"] == 0:
            assert r["q25"] is None
            continue
        assert r["q25"] <= r["q50"] <= r["q75"]
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            cond = "species_id IS NULL" if r["species_id"] is None else f"species_id = '{r['species_id']}'"
            lo, hi = con.execute(
                f"SELECT count(*) FILTER (WHERE weight < {q}), count(*) FILTER (WHERE weight <= {q}) "
                f"FROM surveys WHERE weight IS NOT NULL AND {cond}"
            ).fetchall()[0]
            target = p * r["n"]
            assert lo - 0.01 * r["n"] - 1 <= target <= hi + 0.01 * r["n"] + 1


def test_history_merge_in_batches_equals_one_merge(spark):
    t = dt.datetime
    # Invented record entries: record 1 corrected twice, record 2 once, one copy.
    rows = [
        Row(record_id=1, entered_at=t(2000, 1, 1), weight=10.0),
        Row(record_id=2, entered_at=t(2000, 1, 2), weight=20.0),
        Row(record_id=1, entered_at=t(2000, 2, 1), weight=11.0),
        Row(record_id=1, entered_at=t(2000, 2, 1), weight=11.0),
        Row(record_id=2, entered_at=t(2001, 1, 1), weight=21.0),
        Row(record_id=1, entered_at=t(2002, 1, 1), weight=12.0),
    ]
    df = spark.createDataFrame(rows)
    whole = sorted(tuple(r) for r in sv.merge_history(None, df).collect())
    h = sv.merge_history(None, df.where("entered_at < '2000-06-01'"))
    h = sv.merge_history(h, df.where("entered_at >= '2000-06-01'"))
    h = sv.merge_history(h, df.where("entered_at >= '2001-06-01'"))
    assert sorted(tuple(r) for r in h.collect()) == whole
    assert [r for r in whole if r[0] == 1] == [
        (1, 1, t(2000, 1, 1), t(2000, 2, 1), False, 10.0),
        (1, 2, t(2000, 2, 1), t(2002, 1, 1), False, 11.0),
        (1, 3, t(2002, 1, 1), None, True, 12.0),
    ]


def test_history_ties_keep_their_numbers(spark):
    t = dt.datetime
    # Invented entries: record 3 has two entries at the same time with different weights.
    schema = "record_id long, entered_at timestamp, weight double"
    tied = spark.createDataFrame([(3, t(2000, 1, 1), 31.0), (3, t(2000, 1, 1), 30.0), (4, t(2000, 1, 1), 40.0)], schema)
    later = spark.createDataFrame([(4, t(2001, 1, 1), 41.0)], schema)
    h = sv.merge_history(sv.merge_history(None, tied), later)
    assert sorted(tuple(r) for r in h.where("record_id = 3").collect()) == [
        (3, 1, t(2000, 1, 1), t(2000, 1, 1), False, 30.0),
        (3, 2, t(2000, 1, 1), None, True, 31.0),
    ]


def test_upsert_replay_is_harmless(spark, sf0001):
    from tablelab.sources.tables import read_table

    s = read_table(spark, sf0001, "surveys")
    first = s.where("entered_at < '1995-01-01'")
    second = s.where("entered_at >= '1995-01-01'")
    t = sv.upsert_latest(None, first)
    t = sv.upsert_latest(t, second)
    t2 = sv.upsert_latest(t, second)
    a = sorted(map(tuple, t.collect()), key=str)
    assert a == sorted(map(tuple, t2.collect()), key=str)
    from oracle import duck

    con = duck(sf0001)
    b = con.execute(sv.SURVEY_RECORD_UPSERT_SQL).fetchall()
    assert len(a) == len(b)
    assert sorted((r[0], r[-1]) for r in a) == sorted((r[0], r[-1]) for r in b)


def test_partitioned_rerun_replaces_only_its_years(spark, sf0001, tmp_path):
    from tablelab.sources.tables import read_table

    s = read_table(spark, sf0001, "surveys")
    path = str(tmp_path / "by_year")
    sv.write_partitioned_by_year(s, path)
    before = spark.read.parquet(path).count()
    sv.write_partitioned_by_year(s.where("year = 1990 AND plot = 1"), path, years=[1990])
    after = spark.read.parquet(path)
    n1990 = s.where("year = 1990 AND plot = 1").distinct().count()
    assert after.where("year = 1990").count() == n1990
    assert after.where("year != 1990").count() == before - s.where("year = 1990").distinct().count()


def test_bucketed_upsert_rewrites_only_touched_buckets(spark, sf0001, tmp_path):
    from tablelab.sources.bucketed import published_buckets
    from tablelab.sources.tables import read_table

    s = read_table(spark, sf0001, "surveys")
    path = str(tmp_path / "latest")
    sv.merge_into_buckets(spark, path, s.where("entered_at < '1995-01-01'"), sv.upsert_latest, buckets=16)
    one = s.where("entered_at >= '1995-01-01'").orderBy("entered_at").limit(1)
    touched = one.select(F.pmod(F.xxhash64("record_id"), F.lit(16)).alias("b")).collect()[0][0]
    _, before = published_buckets(spark, path)
    sv.merge_into_buckets(spark, path, one, sv.upsert_latest, buckets=16)
    _, after = published_buckets(spark, path)
    changed = {d for d in after if after[d] != before.get(d)}
    assert changed == {touched}
    t = sv.merge_into_buckets(spark, path, s.where("entered_at >= '1995-01-01'"), sv.upsert_latest, buckets=16)
    t = sv.merge_into_buckets(spark, path, s.where("entered_at >= '1995-01-01'"), sv.upsert_latest, buckets=16)
    from oracle import duck

    b = duck(sf0001).execute(sv.SURVEY_RECORD_UPSERT_SQL).fetchall()
    a = t.collect()
    assert len(a) == len(b)
    assert sorted((r["record_id"], r["entered_at"]) for r in a) == sorted((r[0], r[-1]) for r in b)


def test_species_sex_ratio_fixture(spark, tmp_path):
    # Invented capture rows: code variants, unknown codes, null species and year.
    rows = [
        ("DM", 1978, "F"), ("DM", 1979, "f"), ("DM", 1979, "F "), ("DM", 1981, "M"),
        ("DM", 1979, "m"), ("DM", 1979, "NA"), ("DM", 1979, None), ("DM", None, "F"),
        (None, 1979, "F"), ("PP", 1990, "M"), ("PP", 1999, " m"),
    ]
    spark.createDataFrame(rows, "species_id string, year long, sex string").write.parquet(str(tmp_path / "surveys.parquet"))
    got = {(r["species_id"], r["decade"]): (r["females"], r["males"], r["female_share"]) for r in sv.survey_species_sex_ratio_query(spark, str(tmp_path)).collect()}
    assert got == {("DM", 1970): (3, 1, 0.75), ("DM", 1980): (0, 1, 0.0), ("PP", 1990): (0, 2, 0.0)}


def test_yearly_counts_cutoff_and_null_token_match_sql(spark, sf001):
    got = sv.yearly_sex_counts_query(spark, sf001, cutoff=dt.date(1990, 6, 30), null_token="NA")
    sql = """
    SELECT year, sex, count(*) AS groupsize FROM surveys
    WHERE censusdate > DATE '1990-06-30' AND sex IS NOT NULL AND sex <> 'NA'
    GROUP BY year, sex
    """
    rows = check_against_sql(got, sql, sf001)
    assert all(r[1] != "NA" for r in rows)


def test_export_empties_listed_years_without_rows(spark, tmp_path):
    path = str(tmp_path / "by_year")
    rows = spark.createDataFrame([(1, 1990), (2, 1991)], "record_id long, year long")
    sv.write_partitioned_by_year(rows, path)
    sv.write_partitioned_by_year(rows.where("year = 1991"), path, years=[1990, 1991])
    assert [tuple(r) for r in spark.read.parquet(path).select("record_id", "year").collect()] == [(2, 1991)]


def test_first_merge_without_rows_leaves_an_empty_table(spark, tmp_path):
    path = str(tmp_path / "merged")
    rows = spark.createDataFrame([(1, "a")], "record_id long, note string")
    merge = lambda current, batch: batch if current is None else current.unionByName(batch)
    assert sv.merge_into_buckets(spark, path, rows.limit(0), merge).count() == 0
    assert [tuple(r) for r in sv.merge_into_buckets(spark, path, rows, merge).collect()] == [(1, "a")]


def test_csv_reads_line_breaks_inside_quotes(spark, tmp_path):
    from tablelab.sources.csv import read_csv

    (tmp_path / "notes.csv").write_text('id,note\n1,"two\nlines"\n2,one\n')
    rows = read_csv(spark, str(tmp_path / "notes.csv"), "id long, note string", multi_line=True).collect()
    assert [tuple(r) for r in rows] == [(1, "two\nlines"), (2, "one")]


def test_a_merge_stopped_before_it_is_published_changes_nothing(spark, tmp_path, monkeypatch):
    from tablelab.sources import bucketed

    path = str(tmp_path / "latest")
    columns = "record_id long, entered_at timestamp_ntz, weight double"
    first = spark.createDataFrame([(i, dt.datetime(2000, 1, 1), 1.0) for i in range(50)], columns)
    second = spark.createDataFrame([(i, dt.datetime(2001, 1, 1), 2.0) for i in range(40, 60)], columns)
    bucketed.merge_into_buckets(spark, path, first, sv.upsert_latest, buckets=4)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(bucketed, "publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            bucketed.merge_into_buckets(spark, path, second, sv.upsert_latest, buckets=4)
    assert sorted(map(tuple, bucketed.read_buckets(spark, path).collect())) == sorted(map(tuple, first.collect()))
    for _ in range(2):  # the batch again, and once more
        table = bucketed.merge_into_buckets(spark, path, second, sv.upsert_latest, buckets=4)
        assert sorted((r.record_id, r.weight) for r in table.collect()) == [(i, 1.0 if i < 40 else 2.0) for i in range(60)]


def test_an_upsert_in_buckets_shuffles_each_row_once(spark, tmp_path):
    path, plans = str(tmp_path / "latest"), []
    columns = "record_id long, entered_at timestamp_ntz, weight double"
    first = spark.createDataFrame([(i, dt.datetime(2000, 1, 1), 1.0) for i in range(50)], columns)
    second = spark.createDataFrame([(i, dt.datetime(2001, 1, 1), 2.0) for i in [*range(40, 60), 45]], columns)

    def merge(current, batch):
        merged = sv.upsert_latest(current, batch)
        plans.append(merged._jdf.queryExecution().executedPlan().toString())
        return merged

    for batch in (first, second, second):
        table = sv.merge_into_buckets(spark, path, batch, merge, buckets=4, in_buckets=True)
    assert sorted((r.record_id, r.weight) for r in table.collect()) == [(i, 1.0 if i < 40 else 2.0) for i in range(60)]
    assert [plan.count("Exchange") for plan in plans] == [1, 2, 2]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_records_match_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    check_against_sql(sv.survey_clean_records_query(spark, root), sv.SURVEY_CLEAN_RECORDS_SQL, root)


def test_records_are_set_aside_for_their_first_reason(spark):
    # Captures made up for this test; the first record's later entry is the bad one.
    day, entered = dt.date(2000, 5, 1), dt.datetime(2000, 6, 1)
    rows = [
        (1, day, 2000, 5, 1, 9.0, 20, entered), (1, None, 2000, 5, 1, -1.0, 20, dt.datetime(2001, 1, 1)), (2, day, 2000, 5, 2, 9.0, 20, entered),
        (3, day, 2000, 5, 1, float("nan"), 20, entered), (4, day, 2000, 5, 1, None, 0, entered), (5, day, 2000, 5, 1, None, None, entered),
    ]
    table = spark.createDataFrame(rows, "record_id long, censusdate date, year long, month long, day long, weight double, hindfoot_length long, entered_at timestamp_ntz")
    assert {r.record_id: r.reason for r in sv.tagged_records(table).collect()} == {1: "date", 2: "date", 3: "measure", 4: "measure", 5: None}
