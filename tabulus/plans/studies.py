"""Closer looks at the models: tested formulas, honest bands, the order in which
features enter, samples for plots, and the rows that cleaning leaves out."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulus.operators.bootstrap import line_band
from tabulus.operators.estimators import eliminate_with
from tabulus.operators.fences import dropped_by_fences
from tabulus.operators.formulas import fit_formula
from tabulus.operators.impute import fit_mode_imputer
from tabulus.operators.metrics import score
from tabulus.operators.regression import lasso_path, moments
from tabulus.operators.splits import sample_levels
from tabulus.operators.summaries import summaries_to_date, summarise_months
from tabulus.plans import meals, parcels, properties
from tabulus.session import literal_table
from tabulus.sources.cache import cached_extract, extended_summary, latest_complete
from tabulus.sources.tables import SCHEMAS, table_path

PATH_FEATURES = ["bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet", "yearbuilt"]


def formula_models(
    spark: SparkSession,
    source_dir: str,
    value_formula: str = "tax_value ~ area * C(fips)",
    tip_formula: str = "tip ~ total_bill * time + day",
) -> DataFrame:
    """Coefficients of a value model and a tip model with errors, p-values and intervals."""
    value = fit_formula(properties.prepare_properties(spark, source_dir), value_formula)
    return value.table(spark).union(fit_formula(meals.checks(spark, source_dir), tip_formula).table(spark))


def tip_line_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tip-on-bill line with a 95 % band that allows for larger bills varying more."""
    return line_band(meals.checks(spark, source_dir), meals.X, meals.Y, ["check_id"])


def value_lasso_path(spark: SparkSession, source_dir: str) -> DataFrame:
    """In which order property measures enter a lasso model of assessed value."""
    m = moments(parcels.fence_outliers(spark, source_dir), PATH_FEATURES, parcels.VALUE)
    rows = [
        (step, alpha, feature, float(b), m.n)
        for step, (alpha, w) in enumerate(lasso_path(m.standardized()) if m.n else [])
        for feature, b in zip(PATH_FEATURES, w)
    ]
    return literal_table(spark, rows, "step int, alpha double, feature string, coefficient double, n bigint")


def level_points(spark: SparkSession, source_dir: str, size: int = 1000, seed: int = 123) -> DataFrame:
    """Up to ``size`` random property records for every number of bedrooms and of bathrooms."""
    df = properties.prepare_properties(spark, source_dir)
    shown = ["parcel_id", "recorded_at", "area", "tax_value", "yearly_tax"]
    parts = [
        sample_levels(df.select(c, *[x for x in shown]), c, properties.KEYS, size, seed).select(F.lit(c).alias("category"), "level", *shown)
        for c in ("bedrooms", "bathrooms")
    ]
    return parts[0].union(parts[1])


def dropped_property_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every extract row that cleaning drops, with the column, bounds and reason.

    Saved as a table of its own for each build of the extract.
    """
    extract = properties.acquire_properties(spark, source_dir)
    build = latest_complete(spark, properties.saved_extract_path(spark, source_dir))
    columns = ["step", "column_name", "value", "lower", "upper", "reason"]
    return cached_extract(
        spark,
        properties.extract_path(spark, source_dir, "dropped", build),
        lambda: dropped_by_fences(extract, properties.MEASURES).select(*properties.KEYS, *columns),
    )


def monthly_value_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, missing, distinct and most frequent values of every parcel column, month by month to date.

    Files that have arrived since the last run are the only ones read; their
    summaries join the saved ones.
    """
    schema = SCHEMAS["parcels"]

    def summarise(files: list[str]) -> DataFrame:
        rows = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
        return summarise_months(rows, "recorded_at")

    saved = properties.extract_path(spark, source_dir, "monthly")
    return summaries_to_date(extended_summary(spark, saved, table_path(source_dir, "parcels"), summarise))


def tree_value_model(spark: SparkSession, source_dir: str, estimator: Estimator | None = None, keep: int = 3) -> DataFrame:
    """Assessed value from the ``keep`` features that an estimator needs most, scored on every split.

    ``estimator`` is any regressor with importances or coefficients, by default
    a decision tree.  It sees train rows only; missing features get the most
    frequent train value.
    """
    features = ["bedrooms", "bathrooms", "area", "year_built", "fips"]
    rows = properties.wrangle_split_first(spark, source_dir).select(
        "split", properties.TARGET, *[F.col(f).cast("double").alias(f) for f in features]
    )
    rows = rows.checkpoint()
    train = F.col("split") == "train"
    rows = fit_mode_imputer(rows.where(train), features).transform(rows)
    model = eliminate_with(estimator or DecisionTreeRegressor(maxDepth=7, seed=123), rows.where(train), features, properties.TARGET, keep)
    mean = rows.where(train).agg(F.avg(properties.TARGET)).first()[0]
    scored = score(model.predict(rows, "yhat"), properties.TARGET, "yhat", by=["split"], baseline=mean)
    kept = F.array(*[F.lit(f) for f in model.features])
    return scored.select("split", "n", kept.alias("features"), "rmse", "baseline_rmse")
