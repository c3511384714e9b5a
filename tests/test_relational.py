import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablelab.operators import relational as rel
from tablelab.operators.numbering import attach_codes, number_rows


def test_pivot_wide_nulls_and_duplicates(spark):
    df = spark.createDataFrame([("a", "DEM", 1), ("a", "REP", 2), ("b", "DEM", 3)], "k string, p string, v long")
    got = sorted(map(tuple, rel.pivot_wide(df, ["k"], "p", "v", ["DEM", "REP"]).collect()))
    assert got == [("a", 1, 2), ("b", 3, None)]
    dup = df.unionByName(spark.createDataFrame([("b", "DEM", 4)], df.schema))
    with pytest.raises(Exception):
        rel.pivot_wide(dup, ["k"], "p", "v", ["DEM", "REP"]).collect()


def test_small_helpers(spark):
    df = spark.createDataFrame([(1, "Lake County", True, None), (2, None, False, 1.0), (3, "Oak", None, float("nan"))],
                               "id long, name string, flag boolean, x double")
    assert [r.id for r in rel.filter_regex(df, "name", "County").collect()] == [1]
    assert [r.id for r in rel.complete_cases(df, ["name", "x"]).collect()] == [3]
    assert [r.id for r in rel.no_nan(df.where("x IS NOT NULL"), ["x"]).collect()] == [2]
    assert [r[0] for r in df.select(rel.bool_to_int("flag", 1)).collect()] == [2, 1, None]
    assert rel.count_distinct_with_null(df, "name").collect()[0][0] == 3
    assert rel.select_by_position(df, 2, 3).columns == ["name", "flag"]
    assert rel.select_except(df, ["flag"], ["x"]).columns == ["x", "id", "name"]
    s = df.select(F.struct("id", "name", "x").alias("r"))
    assert rel.struct_project(s, "r", ["x", "id"]).schema["r"].dataType.names == ["x", "id"]
    with pytest.raises(ValueError):
        rel.select_by_position(df, 0, 2)


def test_numbering_is_global_and_gap_free(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("v")).repartition(13)
    numbered, n = number_rows(df, ["v"], partitions=7)
    rows = numbered.collect()
    assert n == 5000
    assert sorted(r.rn for r in rows) == list(range(1, 5001))
    assert all(r.rn == r.v + 1 for r in rows)


def test_codes_keep_values_and_nulls(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("B",), ("a",)], "s string")
    got = sorted(map(tuple, attach_codes(df, "s", "code").collect()), key=str)
    assert got == sorted([("b", 3), ("a", 2), (None, None), ("B", 1), ("a", 2)], key=str)


def test_codes_large_dictionary_path(spark, monkeypatch):
    from tablelab.operators import numbering

    monkeypatch.setattr(numbering, "SMALL_DICTIONARY", 2)
    df = spark.createDataFrame([("b",), ("a",), (None,), ("B",), ("a",), ("c",)], "s string")
    got = sorted(map(tuple, attach_codes(df, "s", "code").collect()), key=str)
    assert got == sorted([("b", 3), ("a", 2), (None, None), ("B", 1), ("a", 2), ("c", 4)], key=str)


def test_normal_quantile_array_matches_python():
    from statistics import NormalDist

    import numpy as np

    from tablelab.functions.stats import normal_quantile_array

    ps = np.array([1e-300, 1e-12, 1e-6, 0.001, 0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.975, 0.999999])
    got = normal_quantile_array(ps)
    for p, q in zip(ps, got):
        assert q == pytest.approx(NormalDist().inv_cdf(float(p)), rel=1e-12, abs=1e-12)
