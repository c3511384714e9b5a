"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "surveys", "counties", "childcare_costs", "us_elections", "tornados", "squirrels", "sauces", "chain_draws", "documents",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_equal(spark_rows, duck_rows, digits: int = 6, rel: float = 1e-6):
    """Order-insensitive comparison with a float tolerance."""
    a = sorted((tuple(_norm(v, digits) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=10 ** -digits * 2), (ra, rb)
            else:
                assert x == y, (ra, rb)


def check_against_sql(df, sql: str, root: str, digits: int = 6):
    spark_rows = [tuple(r) for r in df.collect()]
    con = duck(root)
    duck_rows = [tuple(r) for r in con.execute(sql).fetchall()]
    assert list(df.columns) == [d[0] for d in con.execute(sql).description], (df.columns,)
    rows_equal(spark_rows, duck_rows, digits)
    return spark_rows
