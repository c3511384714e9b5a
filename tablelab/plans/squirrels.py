"""Park squirrel sightings: colour counts, identifier counts, behaviour rates.

Colours are compared exactly (``Gray``, ``gray`` and ``Gray `` are three
values); a null colour is its own group where the job says so.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.functions.stats import chi_squared_tail
from tablelab.operators.smote import smote
from tablelab.session import checkpoint_root
from tablelab.sources.tables import read_table

# The twelve behaviour flags used as features, in this order.
BEHAVIOURS = [
    "running", "chasing", "eating", "foraging", "kuks", "quaas", "moans", "tail_flags", "tail_twitches",
    "approaches", "indifferent", "runs_from",
]


def squirrel_fur_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "squirrels").groupBy("primary_fur_color").agg(F.count(F.lit(1)).alias("n"))


SQUIRREL_FUR_COUNTS_SQL = "SELECT primary_fur_color, count(*) AS n FROM squirrels GROUP BY primary_fur_color"


def squirrel_hectare_shift_counts_query(spark: SparkSession, root: str) -> DataFrame:
    s = read_table(spark, root, "squirrels")
    return s.groupBy("hectare", "shift").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct("unique_squirrel_id").alias("squirrels"),
        F.count(F.when(F.col("primary_fur_color").isNull(), 1)).alias("unknown_fur"),
    )


SQUIRREL_HECTARE_SHIFT_COUNTS_SQL = """
SELECT hectare, shift, count(*) AS sightings, count(DISTINCT unique_squirrel_id) AS squirrels,
       count(*) FILTER (WHERE primary_fur_color IS NULL) AS unknown_fur
FROM squirrels GROUP BY hectare, shift
"""


def squirrel_id_count_distinct_query(spark: SparkSession, root: str) -> DataFrame:
    """Rows and exact distinct identifiers, a null identifier counting as one value."""
    s = read_table(spark, root, "squirrels")
    has_null = F.max(F.col("unique_squirrel_id").isNull().cast("long"))
    return s.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct("unique_squirrel_id") + F.coalesce(has_null, F.lit(0))).alias("ids"),
    )


SQUIRREL_ID_COUNT_DISTINCT_SQL = """
SELECT count(*) AS rows,
       count(DISTINCT unique_squirrel_id) + CAST(max(CASE WHEN unique_squirrel_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS ids
FROM squirrels
"""


def squirrel_id_distinct_query(spark: SparkSession, root: str) -> DataFrame:
    s = read_table(spark, root, "squirrels")
    return s.groupBy(F.col("unique_squirrel_id").alias("squirrel_id")).agg(F.count(F.lit(1)).alias("sightings"))


SQUIRREL_ID_DISTINCT_SQL = "SELECT unique_squirrel_id AS squirrel_id, count(*) AS sightings FROM squirrels GROUP BY 1"


def squirrel_ids_approx_distinct_query(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct identifiers per hectare plus a whole-table row (hectare null).

    ``rollup`` computes both levels in one aggregation; the sketches merge
    map-side, so the overall row costs no extra pass.
    """
    s = read_table(spark, root, "squirrels")
    return s.rollup("hectare").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("unique_squirrel_id", rsd).alias("approx_ids"),
    )


def squirrel_resightings_query(spark: SparkSession, root: str) -> DataFrame:
    """Squirrels seen more than once: sightings, distinct hectares and shifts, first and last date.

    A null identifier names no particular squirrel and is left out.  The
    distinct counts are partially aggregated per (identifier, hectare) and
    (identifier, shift) before the shuffle, so even an identifier holding a
    large share of the rows sends at most its distinct values per task.
    """
    s = read_table(spark, root, "squirrels").where(F.col("unique_squirrel_id").isNotNull())
    per_id = s.groupBy(F.col("unique_squirrel_id").alias("squirrel_id")).agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct("hectare").alias("hectares"),
        F.count_distinct("shift").alias("shifts"),
        F.min("sighting_date").alias("first_seen"),
        F.max("sighting_date").alias("last_seen"),
    )
    return per_id.where(F.col("sightings") > 1)


SQUIRREL_RESIGHTINGS_SQL = """
SELECT unique_squirrel_id AS squirrel_id, count(*) AS sightings, count(DISTINCT hectare) AS hectares,
       count(DISTINCT shift) AS shifts, min(sighting_date) AS first_seen, max(sighting_date) AS last_seen
FROM squirrels WHERE unique_squirrel_id IS NOT NULL
GROUP BY unique_squirrel_id HAVING count(*) > 1
"""


def fur_behaviour_rates_query(spark: SparkSession, root: str) -> DataFrame:
    """Share of sightings with each behaviour per colour: one aggregate, then unpivot."""
    s = read_table(spark, root, "squirrels").where(F.col("primary_fur_color").isNotNull())
    agg = s.groupBy("primary_fur_color").agg(
        F.count(F.lit(1)).alias("n"), *[F.count(F.when(F.col(b), 1)).alias(b) for b in BEHAVIOURS]
    )
    long = agg.unpivot(["primary_fur_color", "n"], BEHAVIOURS, "behaviour", "k")
    return long.select("primary_fur_color", "behaviour", "n", "k", (F.col("k") / F.col("n")).alias("rate"))


FUR_BEHAVIOUR_RATES_SQL = """
WITH a AS (SELECT primary_fur_color, count(*) AS n, """ + ", ".join(
    f"count(*) FILTER (WHERE {b}) AS {b}" for b in BEHAVIOURS
) + """ FROM squirrels WHERE primary_fur_color IS NOT NULL GROUP BY primary_fur_color),
l AS (UNPIVOT a ON """ + ", ".join(BEHAVIOURS) + """ INTO NAME behaviour VALUE k)
SELECT primary_fur_color, behaviour, n, k, k / n AS rate FROM l
"""


def behaviour_features(squirrels: DataFrame) -> DataFrame:
    """Sightings with a known fur colour and the twelve flags as 0.0 / 1.0."""
    s = squirrels.where(F.col("primary_fur_color").isNotNull())
    return s.select("sighting_id", "primary_fur_color", *[F.col(b).cast("double").alias(b) for b in BEHAVIOURS])


def fur_class_rebalance_query(spark: SparkSession, root: str, classes: tuple[str, ...] = ("Black", "Cinnamon"), n: int = 1000, k: int = 5, seed: int = 1) -> DataFrame:
    """Synthetic behaviour rows for the rarest fur colours by neighbour interpolation."""
    feats = behaviour_features(read_table(spark, root, "squirrels"))
    out = smote(feats, "primary_fur_color", "sighting_id", BEHAVIOURS, list(classes), n, k, seed)
    return out.withColumnRenamed("primary_fur_color", "fur_color")


def colour_name(col: str = "primary_fur_color") -> Column:
    """A fur colour without surrounding spaces and in lower case; null if unknown or blank."""
    return F.when(F.col(col).rlike(r"\S"), F.lower(F.trim(col)))


@F.pandas_udf(T.DoubleType())
def _tail(x: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(a) else chi_squared_tail(a, int(b)) for a, b in zip(x, df, strict=True)], dtype=float)


def fur_behaviour_tests(squirrels: DataFrame, behaviours: list[str] = BEHAVIOURS) -> DataFrame:
    """Pearson's chi-squared test of fur colour against each behaviour, and the strength of the link.

    The sightings are read once and leave a row of counts per colour; all
    tests follow from those.  A flag that is null counts as not shown.
    """
    known = squirrels.withColumn("colour", colour_name()).where("colour is not null")
    counts = known.groupBy("colour").agg(F.count(F.lit(1)).alias("total"), *[F.count_if(F.col(b)).alias(b) for b in behaviours])
    cells = counts.unpivot(["colour", "total"], behaviours, "behaviour", "shown")
    whole = Window.partitionBy("behaviour")
    cells = cells.withColumn("n", F.sum("total").over(whole)).withColumn("share", F.sum("shown").over(whole) / F.col("n"))
    # With shares p and 1 - p, both cells of a colour add up to one term.
    term = F.try_divide((F.col("shown") - F.col("total") * F.col("share")) ** 2, F.col("total") * F.col("share") * (1 - F.col("share")))
    tests = cells.groupBy("behaviour").agg(F.first("n").alias("n"), (F.count(F.lit(1)) - 1).alias("df"), F.sum(term).alias("chi2"))
    tests = tests.withColumn("chi2", F.when(F.col("df") > 0, F.col("chi2")))
    tail = _tail("chi2", "df")
    return tests.withColumn("tail", tail).select(
        "behaviour", "n", "df", "chi2", F.when(F.col("tail") < 1e-9, 0.0).otherwise(F.col("tail")).alias("p_value"), F.sqrt(F.col("chi2") / F.col("n")).alias("strength")
    )


def fur_behaviour_tests_query(spark: SparkSession, root: str) -> DataFrame:
    return fur_behaviour_tests(read_table(spark, root, "squirrels"))


# --------------------------------------------------------------------------
# A classifier of fur colour.

def held_out(col: str = "unique_squirrel_id", folds: int = 5) -> Column:
    """Whether an animal belongs to the fold kept apart; all its sightings do or none."""
    return F.pmod(F.xxhash64(col), F.lit(folds)) == 0


def train_colour_classifier(sightings: DataFrame, n: int = 1000, k: int = 5, seed: int = 1) -> LogisticRegressionModel:
    """Multinomial logistic regression of ``colour`` on the behaviour flags, all colours weighing the same.

    Every colour but the commonest gets ``n`` synthetic sightings between
    neighbours.  As there are few combinations of flags, equal sightings are
    counted first, so the fit reads a table whose size the flags bound.
    Colours seen once only can't be interpolated and get no synthetic rows.
    """
    sizes = {r["colour"]: r["count"] for r in sightings.groupBy("colour").count().collect()}
    if len(sizes) < 2:
        raise ValueError("a classifier needs sightings of at least two colours")
    rare = sorted(c for c in sizes if sizes[c] > 1 and c != max(sizes, key=lambda c: (sizes[c], c)))
    rows = sightings.select("colour", *BEHAVIOURS)
    if rare and n:
        rows = rows.unionByName(smote(sightings, "colour", "sighting_id", BEHAVIOURS, rare, n, k, seed))
    counted = rows.groupBy("colour", *BEHAVIOURS).agg(F.count(F.lit(1)).alias("rows"))
    counted = counted.withColumn("weight", F.col("rows") / F.sum("rows").over(Window.partitionBy("colour")))
    names = sorted(sizes)
    label = F.array_position(F.lit(names), F.col("colour")) - 1
    vectors = VectorAssembler(inputCols=BEHAVIOURS, outputCol="features").transform(counted.withColumn("label", label.cast("double")))
    return LogisticRegression(family="multinomial", weightCol="weight", regParam=1e-4, maxIter=100).fit(vectors.select("label", "features", "weight").checkpoint())


def fur_color_classifier(squirrels: DataFrame, n: int = 1000, seed: int = 1) -> DataFrame:
    """How well behaviour tells fur colour, on sightings of animals that the classifier never saw.

    Per colour: ``trained`` and ``tested`` sightings, how many were
    ``predicted`` to have it, ``hits``, ``recall`` and ``precision``, and
    ``mean_probability``, what the model gave the true colour on average.
    With k colours of equal weight, guessing has a recall of 1 / k.  Synthetic
    sightings take part in training only.  Colours missing from the training
    part can't be predicted; they have no hits.
    """
    rows = squirrels.withColumn("colour", colour_name()).where("colour is not null")
    rows = rows.select("sighting_id", "colour", held_out().alias("apart"), *[F.coalesce(F.col(b).cast("double"), F.lit(0.0)).alias(b) for b in BEHAVIOURS])
    train = rows.where("not apart")
    names = sorted(r["colour"] for r in train.select("colour").distinct().collect())
    model = train_colour_classifier(train, n, seed=seed)
    # Equal flags get equal predictions, so each combination is scored once.
    tested = rows.where("apart").groupBy("colour", *BEHAVIOURS).agg(F.count(F.lit(1)).alias("rows"))
    scored = model.transform(VectorAssembler(inputCols=BEHAVIOURS, outputCol="features").transform(tested))
    true = F.get(vector_to_array("probability"), (F.array_position(F.lit(names), F.col("colour")) - 1).cast("int"))
    guess = F.element_at(F.lit(names), F.col("prediction").cast("int") + 1)
    scored = scored.select("colour", "rows", guess.alias("guess"), F.coalesce(true, F.lit(0.0)).alias("true"))
    sides = F.explode(F.array(
        F.struct("colour", F.col("rows").alias("tested"), F.lit(0).cast("long").alias("predicted"), F.when(F.col("guess") == F.col("colour"), F.col("rows")).otherwise(0).alias("hits"), (F.col("true") * F.col("rows")).alias("true")),
        F.struct(F.col("guess").alias("colour"), F.lit(0).cast("long").alias("tested"), F.col("rows").alias("predicted"), F.lit(0).cast("long").alias("hits"), F.lit(0.0).alias("true")),
    ))
    parts = scored.select(sides.alias("side")).select("side.*", F.lit(0).cast("long").alias("trained"))
    trained = train.groupBy("colour").agg(F.count(F.lit(1)).alias("trained"))
    parts = parts.unionByName(trained, allowMissingColumns=True)
    counts = ["trained", "tested", "predicted", "hits"]
    report = parts.groupBy("colour").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts], F.sum("true").alias("true"))
    return report.select(
        F.col("colour").alias("fur_color"), *counts, F.try_divide("hits", "tested").alias("recall"),
        F.try_divide("hits", "predicted").alias("precision"), F.try_divide("true", "tested").alias("mean_probability"),
    )


def fur_color_classifier_query(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return fur_color_classifier(read_table(spark, root, "squirrels"))
