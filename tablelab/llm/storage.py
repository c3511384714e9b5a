"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from tablelab.session import scratch_path

# Folders that ``written`` made in this run.
FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written(table: DataFrame, name: str) -> DataFrame:
    """Write a table below the session's checkpoint folder and read it back.

    This cuts the lineage like a checkpoint, but computes the table once and
    keeps it in columns.  Spark deletes the shuffle files behind a table when
    the driver collects its garbage, so this asks for a collection.
    """
    spark = table.sparkSession
    path = scratch_path(spark, name)
    table.write.parquet(path)
    spark.sparkContext._jvm.System.gc()
    stored = spark.read.parquet(path)
    FOLDERS[stored] = path
    return stored


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``written`` returned and that nothing reads any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(FOLDERS.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
