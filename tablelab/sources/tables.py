"""Parquet tables stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan one table; filters and projections reach the Parquet reader."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
