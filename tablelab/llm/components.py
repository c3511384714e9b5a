"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.llm.storage import discard, written


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of the edges ``(a, b)`` to the least node of its component, as ``(node, root)``.

    Each pass points all neighbours of a node to the least of them, first the
    larger ones, then the smaller ones; the number of passes grows with the
    logarithm of the longest path.  Passes are written to the shared folder, so a lost
    executor repeats one pass at most, and nothing but a count and a checksum
    reaches the driver.  Edges with a null end or from a node to itself are
    ignored.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("differ"))
    pairs = written(pairs.where("differ").select("a", "b").distinct(), "edges")
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        last, pairs = pairs, written(small.union(least.select("a", "m")).distinct(), "edges")
        discard(last)
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
