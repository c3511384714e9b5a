"""Global row numbers and dictionary codes without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row to one task.  Here
rows are range-partitioned on the order key, sorted inside each partition and
given an in-partition index; the rows are checkpointed so that partition
contents stay fixed, a tiny per-partition count table goes to the driver, and
the cumulative counts turn the index into a global 1-based number.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.session import checkpoint_root

# Dictionaries up to this many entries are broadcast when joined back.
BROADCAST_MAX_ROWS = 2_000_000


def _order_columns(order: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def number_rows(df: DataFrame, order: list[str | Column], name: str = "rn", partitions: int | None = None) -> tuple[DataFrame, int]:
    """Add a 1-based row number in ``order``; return the numbered rows and the row count.

    Ties in the order key are numbered in an unspecified order.  The result is
    checkpointed, so later uses of it see the same numbers.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    cols = _order_columns(order)
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges, which keeps them contiguous and in order.
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    ranged = (
        ranged
        .sortWithinPartitions(*cols)
        .withColumn("_tl_pid", F.spark_partition_id())
        .withColumn("_tl_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted((r[0], r[1]) for r in ranged.groupBy("_tl_pid").count().collect())
    starts = [0, *accumulate(c for _, c in counts)]
    total = starts[-1]
    offsets = spark.createDataFrame(
        [(pid, starts[i]) for i, (pid, _) in enumerate(counts)],
        T.StructType([T.StructField("_tl_pid", T.IntegerType()), T.StructField("_tl_off", T.LongType())]),
    )
    numbered = (
        ranged.join(F.broadcast(offsets), "_tl_pid")
        .withColumn(
            name,
            F.col("_tl_mid") - F.shiftleft(F.col("_tl_pid").cast("long"), 33) + F.col("_tl_off") + F.lit(1),
        )
        .drop("_tl_pid", "_tl_mid", "_tl_off")
    )
    return numbered, total


# Dictionaries up to this many values are numbered on the driver.
SMALL_DICTIONARY = 100_000


def sorted_levels(df: DataFrame, col: str, code: str = "code") -> tuple[DataFrame, int]:
    """Distinct non-null values of ``col`` with gap-free 1-based codes in value order.

    At most ``SMALL_DICTIONARY + 1`` values are fetched first; a dictionary
    that small is sorted and numbered on the driver (Python's order of
    numbers and of strings by code point equals Spark's binary order).  A
    larger one is numbered on the cluster.
    """
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    head = values.limit(SMALL_DICTIONARY + 1).collect()
    if len(head) <= SMALL_DICTIONARY:
        ordered = sorted(r[0] for r in head)
        schema = T.StructType([values.schema[col], T.StructField(code, T.LongType(), False)])
        return df.sparkSession.createDataFrame([(v, i + 1) for i, v in enumerate(ordered)], schema), len(ordered)
    return number_rows(values, [col], name=code)


def attach_codes(df: DataFrame, col: str, code: str) -> DataFrame:
    """Left-join each row to the code of its ``col`` value (null stays null).

    The dictionary is broadcast only when its counted size is below
    ``BROADCAST_MAX_ROWS``; otherwise it is a shuffle join.
    """
    levels, n_levels = sorted_levels(df, col, code)
    if n_levels <= BROADCAST_MAX_ROWS:
        levels = F.broadcast(levels)
    return df.join(levels, on=col, how="left")
