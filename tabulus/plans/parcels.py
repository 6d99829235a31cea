"""Jobs over the raw parcel records: profiles, cleaning steps, per-county
fits and their errors, transforms and the exploration tables.

Every job reads the whole ``parcels`` table (repeats and late rows included)
with its declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulus.functions.columns import amount_per_year, clean_double, log10_positive, nan_to_null, safe_divide
from tabulus.operators import explore as ex
from tabulus.operators import profile as pr
from tabulus.operators.correlation import corr_matrix, corr_t_stats
from tabulus.operators.fences import iqr_fence
from tabulus.operators.impute import impute_mode
from tabulus.operators.metrics import better_than_baseline, line_scores
from tabulus.operators.quantiles import _null_safe_join, approx_quantiles, exact_quantiles
from tabulus.operators.regression import line_fit
from tabulus.operators.scaling import power_transform
from tabulus.operators.selection import f_scores
from tabulus.operators.splits import exact_split, hash_split
from tabulus.session import materialize_small
from tabulus.sources.tables import read_table

KEYS = ["parcel_id", "recorded_at"]
VALUE = "taxvaluedollarcnt"
AREA = "calculatedfinishedsquarefeet"
# Measures compared pairwise, in this order.
MEASURES = [
    "bedroomcnt",
    "bathroomcnt",
    "calculatedfinishedsquarefeet",
    "taxvaluedollarcnt",
    "yearbuilt",
    "taxamount",
    "lotsizesquarefeet",
]
HIST_COLUMNS = MEASURES[:6]
GRID_COLUMNS = ["calculatedfinishedsquarefeet", "taxvaluedollarcnt", "taxamount", "lotsizesquarefeet"]
FENCE_COLUMNS = ["calculatedfinishedsquarefeet", "taxvaluedollarcnt", "lotsizesquarefeet"]


def parcels(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "parcels")


def table_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, position and non-missing count of every parcel column, with the table's shape."""
    return pr.table_info(parcels(spark, source_dir))


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values (NULL or NaN) per parcel column."""
    return pr.null_counts(parcels(spark, source_dir))


def distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct non-missing values per parcel column."""
    return pr.distinct_counts(parcels(spark, source_dir))


def approx_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct values per parcel column from HyperLogLog sketches, in one pass."""
    return pr.distinct_counts(parcels(spark, source_dir), approx=True)


def describe_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles, max and range per numeric parcel column."""
    return pr.describe_range(parcels(spark, source_dir))


def profile_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape, types, missing counts, value counts and numeric summary."""
    return pr.profile_long(parcels(spark, source_dir))


def column_drift(spark: SparkSession, source_dir: str, since: str = "2017-01-01 00:00:00") -> DataFrame:
    """How far every parcel column moved at the turn of the year, to tell whether an old model still fits."""
    df = parcels(spark, source_dir)
    return pr.value_drift(df, F.col("recorded_at") >= F.lit(since).cast(df.schema["recorded_at"].dataType))


def column_quantiles(spark: SparkSession, source_dir: str, probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """Exact quartiles of value and area per county."""
    q = exact_quantiles(parcels(spark, source_dir), [VALUE, AREA], list(probs), by=["fips"])
    return q.select("fips", "column_name", "prob", "value")


def approx_column_quantiles(spark: SparkSession, source_dir: str, probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """Sketch quartiles of value and area per county, one bounded-memory pass."""
    q = approx_quantiles(parcels(spark, source_dir), [VALUE, AREA], list(probs), by=["fips"])
    return q.select("fips", "column_name", "prob", "value")


def fence_outliers(spark: SparkSession, source_dir: str, cols=FENCE_COLUMNS, k: float = 1.5) -> DataFrame:
    """Parcel records inside strict 1.5 IQR fences on area, value and lot size, applied in turn."""
    return iqr_fence(parcels(spark, source_dir), list(cols), k=k)


def yearly_tax(spark: SparkSession, source_dir: str, as_of_year: int | None = 2024) -> DataFrame:
    """Assessed value per year of building age for every record, halves to even."""
    df = parcels(spark, source_dir)
    return df.select(*KEYS, amount_per_year(F.col(VALUE), F.col("yearbuilt"), as_of_year).alias("yearly_tax"))


def impute_build_year_bedrooms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build year and bedrooms with missing values filled by each column's mode."""
    df = parcels(spark, source_dir).select(*KEYS, "yearbuilt", "bedroomcnt")
    return impute_mode(df, ["yearbuilt", "bedroomcnt"])


def log10_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base-10 logarithms of value and lot size, NULL where not positive."""
    df = parcels(spark, source_dir)
    return df.select(*KEYS, log10_positive(F.col(VALUE)).alias("log_value"), log10_positive(F.col("lotsizesquarefeet")).alias("log_lot"))


def value_f_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Univariate F-score and rank of each measure against assessed value."""
    feats = ["bedroomcnt", "bathroomcnt", AREA, "yearbuilt", "taxamount", "lotsizesquarefeet"]
    return f_scores(parcels(spark, source_dir), feats, VALUE).select("feature", "n", "r", "f_score", "perfect", "rank")


def measure_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every ordered pair of measures."""
    return corr_matrix(parcels(spark, source_dir), MEASURES)


def measure_t_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation t statistic of every unordered pair of measures."""
    return corr_t_stats(parcels(spark, source_dir), MEASURES)


def measure_histograms(spark: SparkSession, source_dir: str, bins: int = 5) -> DataFrame:
    """Five-bin histograms of the measures, each over its own range."""
    return ex.histogram(parcels(spark, source_dir), HIST_COLUMNS, bins=bins)


def measure_boxes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot statistics of the measures: quartiles, whiskers and counts beyond them."""
    return ex.box_stats(parcels(spark, source_dir), HIST_COLUMNS)


def measure_pair_grid(spark: SparkSession, source_dir: str, bins: int = 10) -> DataFrame:
    """Ten-bin pair counts for the lower triangle of the measures."""
    return ex.pair_grid(parcels(spark, source_dir), GRID_COLUMNS, bins=bins)


def _county_scores(df: DataFrame) -> DataFrame:
    """Per county: least-squares line of value on area, scored in sample."""
    return line_scores(line_fit(df, AREA, VALUE, by=["fips"]), by=["fips"])


def regression_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per county: in-sample error sums of the value-on-area line."""
    s = _county_scores(parcels(spark, source_dir))
    return s.select("fips", "n", "sse", "ess", "tss", "mse", "rmse")


def baseline_mean_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per county: errors of predicting the mean assessed value."""
    df = parcels(spark, source_dir)
    y = clean_double(df, VALUE)
    agg = df.select("fips", y.alias("y")).where(F.col("y").isNotNull()).groupBy("fips").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"), F.var_pop("y").alias("_v")
    )
    return agg.select(
        "fips", "n", "mean", (F.col("n") * F.col("_v")).alias("sse"), F.col("_v").alias("mse"), F.sqrt("_v").alias("rmse")
    )


def county_better_than_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per county: whether the value-on-area line beats the mean, as a label and a flag."""
    return better_than_baseline(_county_scores(parcels(spark, source_dir)), by=["fips"])


def explained_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per county: explained-variance score of the value-on-area line."""
    return _county_scores(parcels(spark, source_dir)).select("fips", "n", "explained_variance")


def value_power_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yeo-Johnson transform of assessed value at its best lambda, standardised."""
    df = parcels(spark, source_dir).select(*KEYS, VALUE)
    out, lam = power_transform(df, VALUE)
    return out.select(*KEYS, F.lit(lam).alias("lambda"), "transformed")


def latest_parcel_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest record of each parcel, so revised values replace older ones.

    The newest time per parcel is a fixed-width hash aggregate (one partial
    maximum per parcel and task before the shuffle); a semi join keeps the
    records at that time, and ``distinct`` drops their copies (records equal
    in parcel and time are equal in every column), combining map-side so a
    large group of copies collapses before it moves.  No window sorts a
    parcel's whole history in one task.
    """
    df = parcels(spark, source_dir)
    newest = df.groupBy("parcel_id").agg(F.max("recorded_at").alias("recorded_at"))
    return df.join(newest, ["parcel_id", "recorded_at"], "left_semi").select(*df.columns).distinct()


def zip_value_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zip area: records with a value, mean and exact quartiles of the
    assessed value.  One zip area holds a large share of all records; the
    grouped aggregates combine map-side and the quantile plan is chosen from
    each area's distinct-value count."""
    df = parcels(spark, source_dir)
    v = clean_double(df, VALUE)
    moments = df.groupBy("regionidzip").agg(F.count(v).alias("n"), F.avg(v).alias("mean"))
    q = exact_quantiles(df, [VALUE], [0.25, 0.5, 0.75], by=["regionidzip"])
    wide = q.groupBy("regionidzip").agg(
        *[F.first(F.when(F.col("prob") == p, F.col("value")), ignorenulls=True).alias(n) for p, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    )
    joined = moments.alias("m").join(wide.alias("w"), F.col("m.regionidzip").eqNullSafe(F.col("w.regionidzip")), "left")
    return joined.select(F.col("m.regionidzip").alias("regionidzip"), "n", "mean", "p25", "p50", "p75")


def approx_split(spark: SparkSession, source_dir: str, seed: int = 123) -> DataFrame:
    """Shuffle-free train / validate / test labels from a seeded hash, approximate sizes."""
    df = parcels(spark, source_dir).select(*KEYS)
    return hash_split(df, KEYS, (("test", 0.20), ("validate", 0.24), ("train", 0.56)), seed=seed)


def _plane(m: dict[str, Column]) -> tuple[Column, Column]:
    """Least-squares slopes of ``y`` on two features from their moments.

    Features that move together get the smallest slopes that fit; a constant
    one gets 0.
    """
    det = m["v11"] * m["v22"] - m["v12"] * m["v12"]
    free = det > 1e-12 * m["v11"] * m["v22"]
    spread = m["v11"] + m["v22"]

    def slope(alone: Column, together: Column) -> Column:
        return F.when(free, safe_divide(alone, det)).otherwise(F.coalesce(safe_divide(together, spread * spread), m["c1"] * 0))

    return (
        slope(m["c1"] * m["v22"] - m["c2"] * m["v12"], m["v11"] * m["c1"] + m["v12"] * m["c2"]),
        slope(m["c2"] * m["v11"] - m["c1"] * m["v12"], m["v12"] * m["c1"] + m["v22"] * m["c2"]),
    )


def lot_value_model(spark: SparkSession, source_dir: str, seed: int = 123) -> DataFrame:
    """Does lot size help to explain assessed value, county by county?

    Outliers in area, lot size and value are fenced within each county, a
    fifth of the rest is held out, and value is fitted on area and lot size.
    Rows are read into one set of moments per county and split; fits and
    errors come from those.  ``n_missing_lot`` tells how many of the county's
    records had no lot size to use.
    """
    lot = "lotsizesquarefeet"
    df = parcels(spark, source_dir).select(*KEYS, *[nan_to_null(F.col(c)).alias(c) for c in ("fips", AREA, lot, VALUE)])
    split = exact_split(iqr_fence(df, [AREA, lot, VALUE], by=["fips"]), KEYS, (0.2,), ("test", "train"), seed=seed, by=["fips"])
    x1, x2, y = F.col(AREA), F.col(lot), F.col(VALUE)
    moments = split.groupBy("fips", "split").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(a) for c, a in ((x1, "m1"), (x2, "m2"), (y, "my"))],
        *[
            F.covar_pop(a, b).alias(name)
            for a, b, name in ((x1, x1, "v11"), (x1, x2, "v12"), (x2, x2, "v22"), (x1, y, "c1"), (x2, y, "c2"), (y, y, "vyy"))
        ],
    )
    moments = materialize_small(moments)
    w1, w2 = _plane({c: F.col(c) for c in ("v11", "v12", "v22", "c1", "c2")})
    fits = (
        moments.where("split = 'train'")
        .select("fips", w1.alias("area_slope"), w2.alias("lot_slope"), "m1", "m2", "my")
        .withColumn("intercept", F.expr("my - area_slope * m1 - lot_slope * m2"))
        .drop("m1", "m2", "my")
    )
    # Mean squared error: the spread that the plane leaves, plus its squared bias.
    left = F.expr(
        "vyy - 2 * (area_slope * c1 + lot_slope * c2) + area_slope * area_slope * v11 + 2 * area_slope * lot_slope * v12"
        " + lot_slope * lot_slope * v22 + power(my - intercept - area_slope * m1 - lot_slope * m2, 2)"
    )
    explained = F.greatest(F.expr("area_slope * c1 + lot_slope * c2"), F.lit(0.0))
    mse = F.when(F.col("split") == "train", F.col("vyy") - explained).otherwise(left)
    fits = _null_safe_join(moments, fits, ["fips"], "left").withColumns(
        {"rmse": F.when(mse.isNotNull(), F.sqrt(F.greatest(mse, F.lit(0.0)))), "baseline_rmse": F.sqrt("vyy")}
    )
    missing = df.groupBy("fips").agg(F.count_if(F.col(lot).isNull()).alias("n_missing_lot"))
    return _null_safe_join(fits, missing, ["fips"]).select(
        "fips", "split", "n", "n_missing_lot", "intercept", "area_slope", "lot_slope", "rmse", "baseline_rmse",
        (F.col("rmse") < F.col("baseline_rmse")).alias("better"),
    )
