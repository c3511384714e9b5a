"""SMOTE oversampling (Chawla et al., 2002) as joins and ranked windows.

For each listed class, ``n`` synthetic rows are made.  Row j picks a base row
x of its class by a hashed uniform index (rows numbered by id within the
class), picks y uniformly among the ``k`` rows of the class nearest to x
(Euclidean distance, ties by smaller id, x itself excluded), and returns
``x + u * (y - x)`` with a hashed ``u`` in [0, 1].

Neighbours are searched only for the picked rows.  Rows with the same
feature vector are at the same distance from any x, so at most k + 1 of them
(the smallest ids) can ever be among the k nearest; the class is first cut
to those candidates per distinct vector.  With 0/1 features that bounds the
candidate table by 2^d * (k + 1) rows whatever the class size, and the search
costs picks x candidates distance evaluations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelab.functions.random import uniform
from tablelab.operators.numbering import number_rows
from tablelab.session import spread


def smote_with_parents(df: DataFrame, label: str, id_col: str, features: list[str], classes: list[str], n: int = 1000, k: int = 5, seed: int = 1) -> DataFrame:
    """Synthetic rows with their parents: label, j, x_id, y_id, u and the feature columns."""
    spark = df.sparkSession
    rows = df.where(F.col(label).isin(list(classes))).select(
        F.col(label).alias("_c"), F.col(id_col).alias("_id"), F.array(*[F.col(f).cast("double") for f in features]).alias("_x")
    )
    numbered, _ = number_rows(rows, ["_c", "_id"], name="_rn")
    sizes = {r["_c"]: (r["start"], r["size"]) for r in numbered.groupBy("_c").agg(F.min("_rn").alias("start"), F.count(F.lit(1)).alias("size")).collect()}
    for c in classes:
        if c not in sizes or sizes[c][1] < 2:
            raise ValueError(f"class {c!r} needs at least two rows for neighbour interpolation")
    bounds = spark.createDataFrame([(c, int(sizes[c][0]), int(sizes[c][1]), int(min(k, sizes[c][1] - 1))) for c in classes],
                                   "_c string, _start long, _size long, _k long")
    picks = (
        spark.range(1, n + 1).withColumnRenamed("id", "j").crossJoin(F.broadcast(bounds))
        .withColumn("_rn", F.col("_start") + F.floor(uniform(seed, "smote:base", F.col("_c"), F.col("j")) * F.col("_size")).cast("long"))
    )
    base = numbered.join(picks, ["_c", "_rn"]).select("_c", "j", "_k", F.col("_id").alias("x_id"), F.col("_x").alias("x"))
    per_vector = Window.partitionBy("_c", "_x").orderBy("_id")
    candidates = rows.withColumn("_r", F.row_number().over(per_vector)).where(F.col("_r") <= k + 1).drop("_r")
    dist = F.aggregate(F.zip_with("x", "_x", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)
    pairs = (
        F.broadcast(base).join(spread(candidates), "_c")
        .where(F.col("_id") != F.col("x_id"))
        .withColumn("_d", dist)
    )
    near = Window.partitionBy("_c", "j").orderBy("_d", "_id")
    # The literal limit lets Spark drop farther candidates before the shuffle.
    ranked = pairs.withColumn("_nr", F.row_number().over(near)).where((F.col("_nr") <= k) & (F.col("_nr") <= F.col("_k")))
    choice = (F.floor(uniform(seed, "smote:neighbour", F.col("_c"), F.col("j")) * F.col("_k")) + 1).cast("long")
    chosen = ranked.where(F.col("_nr") == choice)
    u = uniform(seed, "smote:gap", F.col("_c"), F.col("j"))
    out = chosen.select(
        F.col("_c").alias(label), "j", "x_id", F.col("_id").alias("y_id"), u.alias("u"),
        F.zip_with("x", "_x", lambda a, b: a + u * (b - a)).alias("_s"),
    )
    return out.select(label, "j", "x_id", "y_id", "u", *[F.col("_s")[i].alias(f) for i, f in enumerate(features)])


def smote(df: DataFrame, label: str, id_col: str, features: list[str], classes: list[str], n: int = 1000, k: int = 5, seed: int = 1) -> DataFrame:
    """``n`` synthetic rows per class: the label and the interpolated features."""
    return smote_with_parents(df, label, id_col, features, classes, n, k, seed).select(label, *features)
