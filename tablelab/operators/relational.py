"""Relational helpers with explicit null, NaN and tie semantics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_by_position(df: DataFrame, lo: int, hi: int) -> DataFrame:
    """Columns ``lo`` to ``hi`` (1-based, inclusive) in table order."""
    if lo < 1 or hi < lo or hi > len(df.columns):
        raise ValueError(f"column range {lo}..{hi} outside 1..{len(df.columns)}")
    return df.select(*[F.col(f"`{c}`") for c in df.columns[lo - 1 : hi]])


def select_except(df: DataFrame, drop: list[str], first: list[str] | None = None) -> DataFrame:
    """Drop ``drop`` and move ``first`` to the front; each column appears once."""
    first = first or []
    rest = [c for c in df.columns if c not in drop and c not in first]
    return df.select(*[F.col(f"`{c}`") for c in [*first, *rest]])


def complete_cases(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows with no null in ``cols`` (default all).  NaN is not null and stays."""
    cols = cols or df.columns
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"`{c}`").isNotNull()
    return df.where(cond)


def no_nan(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with no NaN in the floating-point ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~F.isnan(F.col(f"`{c}`"))
    return df.where(cond)


def any_null(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(f"`{c}`").isNull()
    return cond


def any_nan(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.isnan(F.col(f"`{c}`")), F.lit(False))
    return cond


def strict_sum(col: str | Column, where: Column | None = None) -> Column:
    """Sum that is null when any counted value is null, or when no row counts.

    Spark's ``sum`` skips nulls; this one propagates them, as a missing vote
    count makes the total unknown.  Both counts are partial aggregates, so it
    combines map-side like ``sum``.
    """
    c = F.col(col) if isinstance(col, str) else col
    if where is None:
        rows, known, total = F.count(F.lit(1)), F.count(c), F.sum(c)
    else:
        rows = F.count(F.when(where, F.lit(1)))
        known = F.count(F.when(where, c))
        total = F.sum(F.when(where, c))
    return F.when((rows > 0) & (rows == known), total)


def larger_label(a: Column, b: Column, label_a: str, label_b: str) -> Column:
    """``label_a`` when a > b, ``label_b`` when a <= b, null when either is null."""
    return F.when(a > b, F.lit(label_a)).when(a <= b, F.lit(label_b))


def min_frequency(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows whose ``key`` occurs in at least ``n`` rows.

    The per-key count is a partial aggregate (a hot key is combined
    map-side); the qualifying keys are semi-joined back.
    """
    keys = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= n).select(key)
    return df.join(keys, key, "left_semi")


def filter_regex(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose ``col`` contains a match of ``pattern`` (unanchored); null drops."""
    return df.where(F.col(col).rlike(pattern))


def pivot_wide(df: DataFrame, keys: list[str], column: str, value: str, values: list) -> DataFrame:
    """Long to wide with explicit pivot ``values``: absent cells are null, a duplicate cell is an error.

    The pivot is one aggregation keyed by ``keys``; each cell carries its
    row count, and ``raise_error`` fires when a cell holds two rows.
    """
    wide = df.groupBy(*keys).pivot(column, values).agg(F.first(value).alias("v"), F.count(F.lit(1)).alias("c"))
    cells = []
    for v in values:
        name = str(v)
        cells.append(
            F.when(F.col(f"`{name}_c`") > 1, F.raise_error(F.lit(f"duplicate cell for {column} = {name}")).cast(df.schema[value].dataType))
            .otherwise(F.col(f"`{name}_v`")).alias(name)
        )
    return wide.select(*keys, *cells)


def struct_project(df: DataFrame, col: str, fields: list[str], out: str | None = None) -> DataFrame:
    """Keep chosen fields of a struct column, in the given order."""
    return df.withColumn(out or col, F.struct(*[F.col(col)[f].alias(f) for f in fields]))


def bool_to_int(col: str | Column, offset: int = 0) -> Column:
    """Booleans as 0/1 (plus ``offset``); null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("long") + F.lit(offset)


def count_distinct_with_null(df: DataFrame, col: str) -> DataFrame:
    """Exact number of levels of ``col``; a null counts as one level."""
    has_null = F.coalesce(F.max(F.col(col).isNull().cast("long")), F.lit(0))
    return df.agg((F.count_distinct(col) + has_null).alias("levels"))
