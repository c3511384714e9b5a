"""Storm outbreaks, behaviour tests and the colour classifier against plain computations."""

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.stat import ChiSquareTest

from oracle import duck
from tablelab.functions.stats import chi_squared_tail
from tablelab.operators import gaps
from tablelab.plans import squirrels as sq
from tablelab.plans import tornados as tn

STORMS = "date date, time string, tz string, st string, inj bigint, fat bigint, mag bigint"


def outbreaks(rows, gap):
    """Sort all storms by instant and cut where the gap is too long."""
    known = []
    for date, time, tz, *rest in rows:
        local = dt.datetime.combine(date, dt.time.fromisoformat(time), ZoneInfo(tz))
        known.append((int(local.timestamp()), *rest))
    runs = []
    for storm in sorted(known, key=lambda s: s[0]):
        if not runs or storm[0] - runs[-1][-1][0] > gap:
            runs.append([])
        runs[-1].append(storm)
    out = []
    for run in runs:
        if len(run) > 1:
            mags = [s[4] for s in run if s[4] is not None]
            out.append((run[0][0], run[-1][0], len(run), len({s[1] for s in run}), sum(s[2] for s in run), sum(s[3] for s in run), max(mags, default=None)))
    return out


def instants(df):
    ends = df.selectExpr("unix_seconds(started_at)", "unix_seconds(ended_at)", "storms", "states", "injuries", "deaths", "max_mag")
    return sorted(map(tuple, ends.collect()))


@pytest.mark.parametrize(("folder", "stretch", "hours"), [("sf0.01", 4096, 6), ("odd", 3, 30), ("odd", 4096, 1.5)])
def test_outbreaks_equal_a_plain_scan(spark, data_dir, monkeypatch, folder, stretch, hours):
    monkeypatch.setattr(gaps, "STRETCH", stretch)
    root = f"{data_dir}/{folder}"
    rows = duck(root).execute("SELECT date, time, tz, st, inj, fat, mag FROM tornados").fetchall()
    assert instants(tn.tornado_outbreaks_query(spark, root, hours)) == outbreaks(rows, hours * 3600)


def test_clock_changes_and_unusable_times(spark):
    # Storms made up for this test, on the days the clocks change.
    spring, autumn = dt.date(2020, 3, 8), dt.date(2020, 11, 1)
    good = [
        (spring, "02:30:00", "America/Chicago", "IL", 1, 0, None), (spring, "08:31:00", "UTC", "XX", 0, 0, None),
        (autumn, "01:30:00", "America/Chicago", "IL", 0, 0, 2), (autumn, "06:29:00", "UTC", "IL", 0, 2, None),
    ]
    bad = [(spring, t, z, "IL", 9, 9, 5) for t, z in [("25:00:00", "UTC"), ("02:30", "UTC"), (None, "UTC"), ("08:30:00", "Nowhere/Town"), ("08:30:00", None), ("08:30:60", "UTC")]]
    got = instants(tn.tornado_outbreaks(spark.createDataFrame(good + bad, STORMS), 1 / 60))
    assert got == [(1583656200, 1583656260, 2, 2, 1, 0, None), (1604212140, 1604212200, 2, 1, 0, 2, 2)]
    assert tn.tornado_outbreaks(spark.createDataFrame([], STORMS)).count() == 0


def test_chi_squared_tails_match_tables():
    for x, df in [(3.841459, 1), (5.991465, 2), (7.814728, 3), (9.487729, 4), (18.307038, 10), (19.675138, 11)]:
        assert chi_squared_tail(x, df) == pytest.approx(0.05, rel=1e-5)
    assert chi_squared_tail(0.0, 3) == 1.0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_behaviour_tests_equal_those_of_the_library(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {r.behaviour: r for r in sq.fur_behaviour_tests_query(spark, root).collect()}
    rows = spark.read.parquet(f"{root}/squirrels.parquet").withColumn("colour", sq.colour_name()).where("colour is not null")
    rows = rows.selectExpr("colour", *[f"cast({b} as int) as {b}" for b in sq.BEHAVIOURS])
    rows = VectorAssembler(inputCols=sq.BEHAVIOURS, outputCol="flags").transform(StringIndexer(inputCol="colour", outputCol="label").fit(rows).transform(rows))
    want = ChiSquareTest.test(rows, "flags", "label").first()
    for i, b in enumerate(sq.BEHAVIOURS):
        assert got[b].chi2 == pytest.approx(want.statistics[i]) and got[b].df == want.degreesOfFreedom[i]
        assert got[b].p_value == pytest.approx(want.pValues[i], rel=1e-6, abs=1e-9) and 0 <= got[b].strength <= 1


def test_behaviours_that_cannot_be_tested(spark):
    columns = ", ".join(f"{b} boolean" for b in sq.BEHAVIOURS)
    flags = [True] * 11
    rows = [("Gray ", *flags, True), ("gray", *flags, False), ("Black", *flags, False), (" ", *flags, True), (None, *flags, True)]
    table = spark.createDataFrame(rows, f"primary_fur_color string, {columns}")
    got = {r.behaviour: tuple(r)[1:] for r in sq.fur_behaviour_tests(table).collect()}
    assert got["running"] == (3, 1, None, None, None) and got["runs_from"][2] == pytest.approx(0.75)
    alone = sq.fur_behaviour_tests(table.where("primary_fur_color != 'Black'")).collect()
    assert {tuple(r)[1:] for r in alone} == {(2, 0, None, None, None)}


def test_the_colour_classifier_is_judged_on_animals_it_never_saw(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.fur_color: r for r in sq.fur_color_classifier_query(spark, root).collect()}
    rows = spark.read.parquet(f"{root}/squirrels.parquet").withColumn("colour", sq.colour_name()).where("colour is not null")
    apart = rows.where(sq.held_out())
    assert {c: r.tested for c, r in got.items()} == {r["colour"]: r["count"] for r in apart.groupBy("colour").count().collect()}
    assert sum(r.trained + r.tested for r in got.values()) == rows.count() and sum(r.predicted for r in got.values()) == apart.count()
    assert sum(r.recall for r in got.values()) / len(got) > 1 / len(got) + 0.1
