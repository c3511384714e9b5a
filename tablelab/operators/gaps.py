"""Group events that follow each other closely, over one global order of time.

Sorting all events into one window would take one task.  Here time is cut
into buckets as long as the allowed gap: events of one bucket always belong
together, and only neighbouring buckets can be joined.  What has to be put in
order is therefore one row per bucket, however many events there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Buckets numbered within one window partition.
STRETCH = 4096


def runs_of_buckets(buckets: DataFrame, gap: int) -> DataFrame:
    """The run of every bucket: ``bucket``, ``run`` (the first bucket of the run).

    ``buckets`` holds ``bucket = floor(time / gap)`` once each, with the
    ``first`` and ``last`` time in it.  A bucket continues the run of the one
    before it if its first time is at most ``gap`` after that one's last.
    The latest start of a run is looked up within a stretch of buckets; a
    stretch without one takes it from the stretches before, of which there is
    one row each.
    """
    before = buckets.select((F.col("bucket") + 1).alias("bucket"), F.col("last").alias("before"))
    continues = F.coalesce(F.col("first") - F.col("before") <= gap, F.lit(False))
    marked = buckets.join(before, "bucket", "left").select(
        "bucket", F.floor(F.col("bucket") / STRETCH).alias("stretch"), F.when(~continues, F.col("bucket")).alias("start")
    )
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = marked.groupBy("stretch").agg(F.max("start").alias("start")).select("stretch", F.max("start").over(earlier).alias("carried"))
    latest = F.max("start").over(Window.partitionBy("stretch").orderBy("bucket"))
    return marked.join(carried, "stretch").select("bucket", F.coalesce(latest, "carried").alias("run"))
