"""Tables that take batches of changes and survive a stop at any moment.

A table is a folder with two parts.  ``data`` holds one folder per merge, with
the key buckets that the merge changed, each as a whole.  ``published`` says
which folder holds the current version of every bucket.  A merge first writes
its buckets to a new folder, which nobody reads yet, and then adds one small
file to ``published``.  A stop before that file appears leaves the table as it
was, and the batch can be merged again.  Replaced versions stay on disk for
readers that still use them; remove folders that ``published`` no longer names
when none does.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISHED = "version long, bucket int, folder string"
Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


def published_buckets(spark: SparkSession, table_path: str) -> tuple[int, dict[int, str]]:
    """The latest version of a table and the folder of each bucket; 0 and none for a new table."""
    try:
        published = spark.read.schema(PUBLISHED).parquet(f"{table_path}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    rows = published.groupBy("bucket").agg(F.max_by("folder", "version"), F.max("version")).collect()
    return max((r[2] for r in rows), default=0), {r[0]: r[1] for r in rows}


def read_buckets(spark: SparkSession, table_path: str) -> DataFrame:
    """The current rows of a table."""
    _, folders = published_buckets(spark, table_path)
    return spark.read.parquet(*(f"{table_path}/data/{folder}" for _, folder in sorted(folders.items())))


def publish(spark: SparkSession, table_path: str, version: int, folders: dict[int, str]) -> None:
    """Make new versions of some buckets current.  One file is added, so all of them change at once."""
    rows = [(version, bucket, folder) for bucket, folder in folders.items()]
    spark.createDataFrame(rows, PUBLISHED).coalesce(1).write.mode("append").parquet(f"{table_path}/published")


def merge_into_buckets(spark: SparkSession, table_path: str, batch: DataFrame, merge: Merge, key: str | list[str] = "record_id", buckets: int = 64, in_buckets: bool = False) -> DataFrame:
    """Merge ``batch`` into the table at ``table_path`` and return the table.

    ``bucket = pmod(xxhash64(key...), buckets)`` (null keys hash too); the
    number of buckets has to be the same in all merges.  Only the buckets that
    the batch touches are read, merged with ``merge(current, batch)``, which
    keeps the batch's keys, and written anew.  One merge at a time may run.

    With ``in_buckets``, ``merge`` gets and returns a column ``bucket``.  Both
    inputs are then shuffled by it beforehand, so a merge that groups by
    ``bucket`` and the key needs no other shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    touched = [r[0] for r in batch.select(bucket.alias("b")).distinct().collect()]
    version, folders = published_buckets(spark, table_path)
    new = uuid.uuid4().hex
    if touched:
        stored = [f"{table_path}/data/{folders[b]}" for b in touched if b in folders]
        # Without a stored bucket the table's columns still come from one of its others.
        any_other = [f"{table_path}/data/{folder}" for folder in list(folders.values())[:1]]
        current = spark.read.parquet(*stored) if stored else spark.read.parquet(*any_other).limit(0) if folders else None
        if in_buckets:
            # Four times as many partitions as buckets, so that few share one.
            current, batch = (None if rows is None else rows.withColumn("bucket", bucket).repartition(4 * buckets, "bucket") for rows in (current, batch))
            merged = merge(current, batch)
        else:
            merged = merge(current, batch).withColumn("bucket", bucket).repartition("bucket")
        merged.write.partitionBy("bucket").parquet(f"{table_path}/data/{new}")
        publish(spark, table_path, version + 1, {b: f"{new}/bucket={b}" for b in touched})
    elif not folders:  # an empty table, so that readers find its columns
        batch.limit(0).write.parquet(f"{table_path}/data/{new}/bucket=0")
        publish(spark, table_path, 1, {0: f"{new}/bucket=0"})
    return read_buckets(spark, table_path)
