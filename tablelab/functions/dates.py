"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(year: Column, month: Column) -> Column:
    """First day of (year, month); null when month is outside 1..12."""
    return F.when(month.between(1, 12) & year.between(1, 9999), F.make_date(year, month, F.lit(1)))


def year_start(year: Column) -> Column:
    """1 January of ``year``; null outside years 1..9999."""
    return F.when(year.between(1, 9999), F.make_date(year, F.lit(1), F.lit(1)))
