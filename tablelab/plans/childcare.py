"""Childcare cost indicators joined to county election winners; scaling and PCA.

The base rows of the component analysis are the 2018 rows with no null or
NaN in any column, exact repeats dropped, in county-code order.  Odd
positions train, even positions test.  Scaling statistics come from the train
rows only; components are fitted on the train z-scores, the test rows are
scored and reconstructed, and the components are refitted on all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.operators.logistic import fit_ridge_logistic
from tablelab.operators.numbering import number_rows
from tablelab.operators.pca import PcaModel, fit_pca, reconstruct_long, score_columns, scores_long
from tablelab.operators.relational import any_nan, any_null, complete_cases, no_nan, select_by_position
from tablelab.operators.scaling import apply_moments, fit_moments, varying
from tablelab.plans.elections import county_name_winners, stripped_counties
from tablelab.session import scratch_path
from tablelab.sources.tables import read_table

INDICATORS = [
    "unemp_rate", "unemp_rate_f", "unemp_rate_m", "labor_part", "labor_part_f", "median_hh_income",
    "poverty_rate", "poverty_rate_child", "pct_single_parent", "pct_no_vehicle", "pct_rent_burden",
    "mean_commute_min", "pop_total", "households", "emp_service", "emp_sales", "emp_production",
    "price_center_infant", "price_center_toddler", "price_center_preschool", "price_home_infant",
    "price_home_toddler", "price_home_preschool", "price_school_age",
]


def indicator_columns(childcare: DataFrame) -> list[str]:
    """The indicator columns in table order: everything after the two keys."""
    return [c for c in childcare.columns if c not in ("county_fips_code", "study_year")]


# --------------------------------------------------------------------------
# Quality and simple summaries.

def childcare_columns_by_position_query(spark: SparkSession, root: str, lo: int = 3, hi: int = 26) -> DataFrame:
    return select_by_position(read_table(spark, root, "childcare_costs"), lo, hi)


CHILDCARE_COLUMNS_BY_POSITION_SQL = "SELECT " + ", ".join(INDICATORS) + " FROM childcare_costs"


def childcare_row_quality_query(spark: SparkSession, root: str) -> DataFrame:
    """Per study year: rows, exact repeats, rows with a null or NaN indicator, counties lacking a row."""
    cc = read_table(spark, root, "childcare_costs")
    counties = read_table(spark, root, "counties").select("county_fips_code").distinct()
    ind = indicator_columns(cc)
    per_year = cc.groupBy("study_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(any_null(ind), 1)).alias("with_null"),
        F.count(F.when(any_nan(ind), 1)).alias("with_nan"),
    )
    distinct_rows = cc.distinct().groupBy("study_year").agg(F.count(F.lit(1)).alias("_distinct"))
    present = (
        cc.select("county_fips_code", "study_year").distinct()
        .join(counties, "county_fips_code", "left_semi")
        .groupBy("study_year").agg(F.count(F.lit(1)).alias("_present"))
    )
    n_counties = counties.agg(F.count(F.lit(1)).alias("_counties"))
    return (
        per_year.join(distinct_rows, "study_year").join(present, "study_year", "left")
        .crossJoin(F.broadcast(n_counties))
        .select(
            "study_year", "rows",
            (F.col("rows") - F.col("_distinct")).alias("repeated"),
            "with_null", "with_nan",
            (F.col("_counties") - F.coalesce(F.col("_present"), F.lit(0))).alias("missing_counties"),
        )
    )


_ANY_NULL_SQL = " OR ".join(f"{c} IS NULL" for c in INDICATORS)
_ANY_NAN_SQL = " OR ".join(f"coalesce(isnan({c}), false)" for c in INDICATORS)
CHILDCARE_ROW_QUALITY_SQL = f"""
WITH y AS (SELECT study_year, count(*) AS rows,
                  count(*) FILTER (WHERE {_ANY_NULL_SQL}) AS with_null,
                  count(*) FILTER (WHERE {_ANY_NAN_SQL}) AS with_nan
           FROM childcare_costs GROUP BY study_year),
d AS (SELECT study_year, count(*) AS nd FROM (SELECT DISTINCT * FROM childcare_costs) GROUP BY study_year),
p AS (SELECT study_year, count(*) AS np FROM (SELECT DISTINCT county_fips_code, study_year FROM childcare_costs
      WHERE county_fips_code IN (SELECT county_fips_code FROM counties)) GROUP BY study_year),
c AS (SELECT count(DISTINCT county_fips_code) AS nc FROM counties)
SELECT y.study_year, y.rows, y.rows - d.nd AS repeated, y.with_null, y.with_nan,
       c.nc - coalesce(p.np, 0) AS missing_counties
FROM y JOIN d USING (study_year) LEFT JOIN p USING (study_year) CROSS JOIN c
"""


def childcare_state_price_medians_query(spark: SparkSession, root: str) -> DataFrame:
    """Median centre-based infant price per (state, year) over distinct county rows.

    Groups are (state, year) pairs, each holding at most the counties of one
    state, so the exact median's per-group buffer stays small.
    """
    cc = read_table(spark, root, "childcare_costs").distinct()
    counties = read_table(spark, root, "counties").select("county_fips_code", "state_name")
    price = F.col("price_center_infant")
    known = F.when(price.isNotNull() & ~F.isnan(price), price)
    return (
        cc.join(counties, "county_fips_code")
        .groupBy("state_name", "study_year")
        .agg(F.count(known).alias("priced"), F.median(known).alias("median_price"))
    )


CHILDCARE_STATE_PRICE_MEDIANS_SQL = """
WITH j AS (SELECT c.state_name, d.study_year,
                  CASE WHEN NOT isnan(d.price_center_infant) THEN d.price_center_infant END AS p
           FROM (SELECT DISTINCT * FROM childcare_costs) d JOIN counties c USING (county_fips_code))
SELECT state_name, study_year, count(p) AS priced, quantile_cont(p, 0.5) AS median_price
FROM j GROUP BY state_name, study_year
"""


# --------------------------------------------------------------------------
# Winner features.

def winner_feature_rows(childcare: DataFrame, counties: DataFrame, elections: DataFrame, year: int = 2018) -> DataFrame:
    """2018 complete childcare rows with their county's two-party winner.

    The feature side keeps rows with no null (NaN stays); county names lose a
    final " County"; votes pool by county name across states, so same-named
    counties share one winner and fan out.
    """
    features = complete_cases(childcare.where(F.col("study_year") == year))
    features = features.join(stripped_counties(counties), "county_fips_code")
    votes = county_name_winners(elections)
    joined = features.join(votes, features["short_name"] == votes["county"])
    return joined.select("state_name", "county", "winner", *indicator_columns(childcare))


def county_winner_features_query(spark: SparkSession, root: str) -> DataFrame:
    rows = winner_feature_rows(
        read_table(spark, root, "childcare_costs"), read_table(spark, root, "counties"), read_table(spark, root, "us_elections")
    )
    path = scratch_path(spark, "county_winner_features")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


COUNTY_WINNER_FEATURES_SQL = f"""
WITH f AS (SELECT c.state_name, regexp_replace(c.county_name, '\\s+County$', '') AS short_name, cc.*
           FROM childcare_costs cc JOIN counties c USING (county_fips_code)
           WHERE cc.study_year = 2018 AND NOT ({_ANY_NULL_SQL}) AND cc.county_fips_code IS NOT NULL),
l AS (SELECT * FROM us_elections WHERE (party LIKE '%DEM%' OR party LIKE '%REP%') AND county IS NOT NULL),
v AS (SELECT county,
         CASE WHEN count(*) FILTER (WHERE party = 'DEM') > 0
               AND count(*) FILTER (WHERE party = 'DEM') = count(votes) FILTER (WHERE party = 'DEM')
              THEN sum(votes) FILTER (WHERE party = 'DEM') END AS dem,
         CASE WHEN count(*) FILTER (WHERE party = 'REP') > 0
               AND count(*) FILTER (WHERE party = 'REP') = count(votes) FILTER (WHERE party = 'REP')
              THEN sum(votes) FILTER (WHERE party = 'REP') END AS rep
      FROM l GROUP BY county)
SELECT f.state_name, v.county,
       CASE WHEN v.dem > v.rep THEN 'DEM' WHEN v.dem <= v.rep THEN 'REP' END AS winner,
       {", ".join("f." + c for c in INDICATORS)}
FROM f JOIN v ON f.short_name = v.county
"""


# --------------------------------------------------------------------------
# Base rows, split, z-scores, components.

def base_rows(childcare: DataFrame, year: int = 2018) -> DataFrame:
    """Rows of ``year`` with no null or NaN anywhere, exact repeats dropped."""
    ind = indicator_columns(childcare)
    rows = complete_cases(childcare.where(F.col("study_year") == year))
    return no_nan(rows, ind).distinct()


def alternating_split(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number rows in ``order`` (1-based ``position``); odd positions train, even test."""
    numbered, _ = number_rows(rows, order, name="position")
    return numbered.withColumn("part", F.when(F.col("position") % 2 == 1, "train").otherwise("test"))


@dataclass
class ComponentAnalysis:
    """Everything the childcare component jobs share."""
    split: DataFrame          # base rows with position, part
    z: DataFrame              # county_fips_code, part and z-scored indicators (wide)
    features: list[str]       # indicators that vary among train rows; constant ones can't be scaled
    model: PcaModel           # fitted on train z-scores


def component_analysis(spark: SparkSession, root: str, max_k: int = 8, variance_ratio: float = 0.99) -> ComponentAnalysis:
    cc = read_table(spark, root, "childcare_costs")
    ind = indicator_columns(cc)
    split = alternating_split(base_rows(cc), ["county_fips_code"])
    train = split.where(F.col("part") == "train")
    moments = fit_moments(train, ind)
    z = apply_moments(split.select("county_fips_code", "part", *ind), moments)
    features = varying(moments)
    model = fit_pca(z.where(F.col("part") == "train"), features, max_k, variance_ratio)
    return ComponentAnalysis(split, z, features, model)


def childcare_alternating_split_query(spark: SparkSession, root: str) -> DataFrame:
    split = alternating_split(base_rows(read_table(spark, root, "childcare_costs")), ["county_fips_code"])
    return split.select("county_fips_code", "position", "part")


_BASE_SQL = f"""
base AS (SELECT DISTINCT * FROM childcare_costs
         WHERE study_year = 2018 AND county_fips_code IS NOT NULL
           AND NOT ({_ANY_NULL_SQL}) AND NOT ({_ANY_NAN_SQL})),
split AS (SELECT *, row_number() OVER (ORDER BY county_fips_code) AS position FROM base)
"""
CHILDCARE_ALTERNATING_SPLIT_SQL = f"""
WITH {_BASE_SQL}
SELECT county_fips_code, position, CASE WHEN position % 2 = 1 THEN 'train' ELSE 'test' END AS part FROM split
"""


def childcare_feature_vectors_query(spark: SparkSession, root: str) -> DataFrame:
    cc = read_table(spark, root, "childcare_costs")
    ind = indicator_columns(cc)
    return base_rows(cc).select("county_fips_code", F.array(*[F.col(c).cast("double") for c in ind]).alias("features"))


CHILDCARE_FEATURE_VECTORS_SQL = f"""
WITH {_BASE_SQL}
SELECT county_fips_code, [{", ".join(INDICATORS)}] AS features FROM base
"""


def _long(df: DataFrame, keys: list[str], cols: list[str], name: str = "feature", value: str = "z") -> DataFrame:
    return df.unpivot(keys, cols, name, value)


def childcare_zscore_query(spark: SparkSession, root: str) -> DataFrame:
    cc = read_table(spark, root, "childcare_costs")
    ind = indicator_columns(cc)
    split = alternating_split(base_rows(cc), ["county_fips_code"])
    moments = fit_moments(split.where(F.col("part") == "train"), ind)
    z = apply_moments(split.select("county_fips_code", "part", *ind), moments)
    return _long(z, ["county_fips_code", "part"], ind).select("county_fips_code", "part", "feature", "z")


_TRAIN_STATS_SQL = ",\n".join(
    f"avg({c}) FILTER (WHERE position % 2 = 1) AS m_{c}, stddev_samp({c}) FILTER (WHERE position % 2 = 1) AS s_{c}"
    for c in INDICATORS
)
CHILDCARE_ZSCORE_SQL = f"""
WITH {_BASE_SQL},
st AS (SELECT {_TRAIN_STATS_SQL} FROM split),
z AS (SELECT county_fips_code, CASE WHEN position % 2 = 1 THEN 'train' ELSE 'test' END AS part,
             {", ".join(f"CASE WHEN s_{c} <> 0 THEN ({c} - m_{c}) / s_{c} END AS {c}" for c in INDICATORS)}
      FROM split CROSS JOIN st)
UNPIVOT z ON {", ".join(INDICATORS)} INTO NAME feature VALUE z
"""


def childcare_components_query(spark: SparkSession, root: str) -> DataFrame:
    return component_analysis(spark, root).model.table(spark)


def winner_labels(spark: SparkSession, root: str) -> DataFrame:
    """Winner label per county code: its stripped name's pooled winner.

    Null when the name matches no vote total, when the winner is unknown, or
    when a code would carry several differing winners.
    """
    counties = stripped_counties(read_table(spark, root, "counties")).select("county_fips_code", "short_name")
    votes = county_name_winners(read_table(spark, root, "us_elections"))
    joined = counties.join(votes, counties["short_name"] == votes["county"], "left")
    return joined.groupBy("county_fips_code").agg(
        F.when(F.count_distinct("winner") == 1, F.first("winner", ignorenulls=True)).alias("label")
    )


def childcare_component_scores_query(spark: SparkSession, root: str) -> DataFrame:
    ca = component_analysis(spark, root)
    test = ca.z.where(F.col("part") == "test")
    scores = scores_long(test, ca.model, ["county_fips_code"])
    labels = winner_labels(spark, root)
    return scores.join(labels, "county_fips_code", "left").select("county_fips_code", "label", "component", "score")


def childcare_reconstruction_query(spark: SparkSession, root: str) -> DataFrame:
    ca = component_analysis(spark, root)
    scores = scores_long(ca.z.where(F.col("part") == "test"), ca.model, ["county_fips_code"])
    return reconstruct_long(scores, ca.model, ["county_fips_code"]).select("county_fips_code", "feature", "value")


def reversed_component_scores(ca: ComponentAnalysis, max_k: int = 8, variance_ratio: float = 0.99) -> DataFrame:
    """Refit on all base rows' z-scores and standardise each component's scores with reversed sign."""
    model = fit_pca(ca.z, ca.features, max_k, variance_ratio)
    scores = scores_long(ca.z, model, ["county_fips_code"])
    stats = scores.groupBy("component").agg(F.avg("score").alias("_m"), F.stddev_samp("score").alias("_s"))
    return scores.join(F.broadcast(stats), "component").select(
        "county_fips_code", "component", F.try_divide(F.col("_m") - F.col("score"), F.col("_s")).alias("s")
    )


def component_scores_reversed_query(spark: SparkSession, root: str) -> DataFrame:
    return reversed_component_scores(component_analysis(spark, root))


def winner_classifier_query(spark: SparkSession, root: str, components: int = 8) -> DataFrame:
    """Posterior-mode logistic weights of REP (1) vs DEM (0) on the eight reversed scores."""
    ca = component_analysis(spark, root)
    rev = reversed_component_scores(ca)
    wide = rev.groupBy("county_fips_code").pivot("component", list(range(1, components + 1))).agg(F.first("s"))
    pcs = [f"pc{j}" for j in range(1, components + 1)]
    wide = wide.select("county_fips_code", *[F.coalesce(F.col(str(j)), F.lit(0.0)).alias(f"pc{j}") for j in range(1, components + 1)])
    labels = winner_labels(spark, root).where(F.col("label").isNotNull())
    rows = wide.join(labels, "county_fips_code").withColumn("y", F.when(F.col("label") == "REP", 1.0).otherwise(0.0))
    w, _ = fit_ridge_logistic(rows, pcs, "y", lam=1.0)
    return spark.createDataFrame([(j + 1, float(w[j])) for j in range(components)], "j long, w double")


def winner_holdout_predictions(ca: ComponentAnalysis, labels: DataFrame) -> DataFrame:
    """Probability that a test county voted REP, from components and weights learned on train counties.

    Scores of all rows are divided by their spread among train rows.  A
    component without spread, as in a tiny table, tells nothing and is left out.
    """
    scores = ca.z.select("county_fips_code", "part", *[e.alias(n) for n, e in score_columns(ca.model).items()])
    spread = fit_moments(scores.where("part = 'train'"), list(score_columns(ca.model)))
    parts = varying(spread)
    scaled = scores.select("county_fips_code", "part", *[(F.col(c) / spread[c][1]).alias(c) for c in parts])
    rows = scaled.join(labels.where("label is not null"), "county_fips_code").checkpoint()
    train = rows.where("part = 'train'").withColumn("rep", (F.col("label") == "REP").cast("double"))
    weights, _ = fit_ridge_logistic(train, parts, "rep", lam=1.0)
    total = F.lit(0.0)
    for c, w in zip(parts, weights, strict=True):
        total = total + F.lit(float(w)) * F.col(c)
    tested = rows.where("part = 'test'").select("county_fips_code", "label", (1 / (1 + F.exp(-total))).alias("p_rep"))
    return tested.withColumn("predicted", F.when(F.col("p_rep") >= 0.5, "REP").otherwise("DEM"))


def winner_holdout_predictions_query(spark: SparkSession, root: str) -> DataFrame:
    return winner_holdout_predictions(component_analysis(spark, root), winner_labels(spark, root))


def childcare_pca_scores_query(spark: SparkSession, root: str, max_k: int = 8, variance_ratio: float = 0.99) -> DataFrame:
    """The whole chain on the winner-feature rows.

    Rows (NaN-free) are numbered in full-row order and split alternately;
    train statistics scale all rows; components fitted on train score the test
    rows; a refit on all rows gives reversed standardised scores.  One row per
    (position, component): the row's state, county, winner, part, its test
    score under the train fit (null for train rows) and ``s``.
    """
    cc = read_table(spark, root, "childcare_costs")
    ind = indicator_columns(cc)
    rows = winner_feature_rows(cc, read_table(spark, root, "counties"), read_table(spark, root, "us_elections"))
    rows = no_nan(rows, ind)
    split = alternating_split(rows, ["state_name", "county", "winner", *ind])
    moments = fit_moments(split.where(F.col("part") == "train"), ind)
    z = apply_moments(split, moments)
    features = varying(moments)
    train_fit = fit_pca(z.where(F.col("part") == "train"), features, max_k, variance_ratio)
    test_scores = scores_long(z.where(F.col("part") == "test"), train_fit, ["position"])
    refit = fit_pca(z, features, max_k, variance_ratio)
    all_scores = scores_long(z, refit, ["position"])
    stats = all_scores.groupBy("component").agg(F.avg("score").alias("_m"), F.stddev_samp("score").alias("_s"))
    s = all_scores.join(F.broadcast(stats), "component").select(
        "position", "component", F.try_divide(F.col("_m") - F.col("score"), F.col("_s")).alias("s")
    )
    meta = split.select("position", "state_name", "county", "winner", "part")
    return (
        s.join(meta, "position")
        .join(test_scores.withColumnRenamed("score", "test_score"), ["position", "component"], "left")
        .select("position", "state_name", "county", "winner", "part", "component", "test_score", "s")
    )


def childcare_price_trend_query(spark: SparkSession, root: str) -> DataFrame:
    """Per state and year: the median centre-based infant price and its change from the state's previous year with a price.

    The window is partitioned by state, so each task holds one state's
    handful of years.
    """
    med = childcare_state_price_medians_query(spark, root).where(F.col("median_price").isNotNull())
    w = Window.partitionBy("state_name").orderBy("study_year")
    return med.select(
        "state_name", "study_year", "median_price",
        (F.col("median_price") - F.lag("median_price").over(w)).alias("change"),
    )


CHILDCARE_PRICE_TREND_SQL = f"""
WITH m AS ({CHILDCARE_STATE_PRICE_MEDIANS_SQL})
SELECT state_name, study_year, median_price,
       median_price - lag(median_price) OVER (PARTITION BY state_name ORDER BY study_year) AS change
FROM m WHERE median_price IS NOT NULL
"""
