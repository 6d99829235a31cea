"""The single-family property workflow: acquire, prepare, split, model.

The extract joins raw parcel records to the land-use lookup, keeps the two
single-family labels, renames the columns and is saved once as a cached
table.  Preparation fences outliers, drops the column that leaks the target,
fills missing build years and adds value per year of age.  Splits are exact
and repeatable, and the modelling jobs fit on train only.
"""

from __future__ import annotations

import datetime
import hashlib

import tabulus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulus.functions.columns import amount_per_year, nan_to_null
from tabulus.operators import explore as ex
from tabulus.operators.correlation import pair_stats, subset_correlations
from tabulus.operators.fences import iqr_fence
from tabulus.operators.impute import fit_mode_imputer, mode_values
from tabulus.operators.metrics import score
from tabulus.operators.profile import classify_features
from tabulus.operators.regression import (
    complete_rows,
    fit_ols,
    fit_tweedie,
    lasso_from_moments,
    line_fit,
    linear_model,
    moments,
    ols_from_moments,
    ridge_from_moments,
)
from tabulus.operators.scaling import scale_splits
from tabulus.operators.selection import f_scores, kbest_table, rfe_ranking
from tabulus.operators import tables as table_ops
from tabulus.operators.splits import exact_split, take_sample
from tabulus.operators.tables import mark_categorical
from tabulus.session import literal_table, materialize_small, scratch_path, shared_dir
from tabulus.sources.cache import cached_extract, latest_complete, source_version
from tabulus.sources.csv import read_csv, write_csv
from tabulus.sources.tables import read_table

# Land-use labels that make up the single-family extract, compared as stored.
SINGLE_FAMILY_LABELS = ["Single Family Residential", "Inferred Single Family Residential"]

# Source column -> analysis name.
RENAMES = {
    "bedroomcnt": "bedrooms",
    "bathroomcnt": "bathrooms",
    "calculatedfinishedsquarefeet": "area",
    "taxvaluedollarcnt": "tax_value",
    "yearbuilt": "year_built",
    "taxamount": "taxamount",
    "fips": "fips",
}

KEYS = ["parcel_id", "recorded_at"]
MEASURES = ["bedrooms", "bathrooms", "area", "tax_value", "year_built", "taxamount", "fips"]
CODES = ["fips", "year_built"]
LEAK = "taxamount"
TARGET = "tax_value"
FEATURES = ["bedrooms", "bathrooms", "area", "yearly_tax"]
SEED = 123
AS_OF_YEAR = 2024

EXTRACT_SCHEMA = T.StructType(
    [T.StructField("parcel_id", T.LongType()), T.StructField("recorded_at", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in RENAMES.values()]
)


def build_extract(parcels: DataFrame, landuse: DataFrame, labels=SINGLE_FAMILY_LABELS) -> DataFrame:
    """Parcels whose land-use code has one of ``labels``, renamed, NaN as NULL.

    A left join to the lookup followed by the label filter is an inner join,
    and only membership matters, so it is planned as a semi join against the
    matching codes (the lookup is tiny and broadcast by size).  Repeated rows
    are kept.
    """
    codes = landuse.where(F.col("landuse_desc").isin(list(labels))).select("landuse_type_id")
    kept = parcels.join(codes, "landuse_type_id", "left_semi")
    return kept.select(
        "parcel_id", "recorded_at", *[nan_to_null(F.col(src)).alias(dst) for src, dst in RENAMES.items()]
    )


def extract_path(spark: SparkSession, source_dir: str, stage: str = "properties", *params) -> str:
    """Where a saved stage of the workflow lives for one source and parameters."""
    key = "|".join([tabulus.__version__, source_dir.rstrip("/"), *[str(p) for p in params]])
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/extracts/{stage}-{digest}"


def saved_extract_path(spark: SparkSession, source_dir: str) -> str:
    """Where the extract of the source files as they are now is saved."""
    tables = [f"{source_dir.rstrip('/')}/{t}.parquet" for t in ("parcels", "landuse_types")]
    return extract_path(spark, source_dir, "properties", source_version(spark, *tables))


def acquire_properties(spark: SparkSession, source_dir: str, path: str | None = None, refresh: bool = False) -> DataFrame:
    """The single-family extract, saved once and reused while its source files stay the same."""
    target = path or saved_extract_path(spark, source_dir)

    def build() -> DataFrame:
        return build_extract(read_table(spark, source_dir, "parcels"), read_table(spark, source_dir, "landuse_types"))

    return cached_extract(spark, target, build, refresh=refresh)


def feature_columns(df: DataFrame, target: str, exclude=()) -> list[str]:
    """Numeric columns that are neither the target, a key, nor marked categorical."""
    return table_ops.feature_columns(df, target, KEYS, exclude)


def prepare(extract: DataFrame, as_of_year: int | None = AS_OF_YEAR, fence_cols=MEASURES, k: float = 1.5) -> DataFrame:
    """Fence every measure in order, drop the leak, mark codes, fill missing
    build years with the mode and add ``yearly_tax``."""
    fenced = iqr_fence(extract, list(fence_cols), k=k).drop(LEAK)
    marked = mark_categorical(fenced, CODES)
    filled = fit_mode_imputer(marked, ["year_built"]).transform(marked)
    return filled.withColumn("yearly_tax", amount_per_year(F.col("tax_value"), F.col("year_built"), as_of_year))


def prepared_path(spark: SparkSession, source_dir: str, as_of_year: int, refresh: bool = False) -> tuple[DataFrame, str]:
    """The extract and where its prepared table lives.

    The extract's own build is part of the path, so a renewed extract never
    meets a table prepared from an older one.
    """
    extract = acquire_properties(spark, source_dir, refresh=refresh)
    return extract, extract_path(spark, source_dir, "prepared", as_of_year, latest_complete(spark, saved_extract_path(spark, source_dir)))


def prepare_properties(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF_YEAR, refresh: bool = False) -> DataFrame:
    """The prepared table, saved once per extract and year and then reused.

    Preparation runs one quantile job per fenced column in sequence; saving
    its result lets every later job start from a committed table instead of
    repeating the chain.
    """
    extract, path = prepared_path(spark, source_dir, as_of_year, refresh)
    return cached_extract(spark, path, lambda: prepare(extract, as_of_year))


def wrangle_properties(
    spark: SparkSession, source_dir: str, seed: int = SEED, as_of_year: int = AS_OF_YEAR, refresh: bool = False
) -> DataFrame:
    """Prepared rows split 56/24/20 with exact sizes, saved once per prepared table and seed.

    ``refresh`` renews the extract and with it every later stage.
    """
    prepared = prepare_properties(spark, source_dir, as_of_year, refresh)
    _, source = prepared_path(spark, source_dir, as_of_year)
    path = extract_path(spark, source_dir, "wrangled", seed, latest_complete(spark, source))
    return cached_extract(spark, path, lambda: exact_split(prepared, KEYS, (0.2, 0.3), seed=seed))


def stage_summary(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF_YEAR, seed: int = SEED) -> DataFrame:
    """Rows, total value and newest record of the saved extract, prepared and split tables.

    Stages whose source has changed are renewed first, each from the one before;
    the others are reused.  A build stopped midway is never taken for a stage.
    """
    stages = {
        "extract": acquire_properties(spark, source_dir),
        "prepared": prepare_properties(spark, source_dir, as_of_year),
        "split": wrangle_properties(spark, source_dir, seed, as_of_year),
    }
    out = None
    for name, df in stages.items():
        row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(TARGET).alias("value"), F.max("recorded_at").alias("newest"))
        row = row.select(F.lit(name).alias("stage"), "n", "value", "newest")
        out = row if out is None else out.union(row)
    return out


def features_target(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Keys, numeric non-code features, the target and the split column."""
    feats = feature_columns(df, target, exclude=["split"])
    return df.select(*KEYS, *feats, target, "split")


def wrangle_features_target(spark: SparkSession, source_dir: str, seed: int = SEED, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Split prepared rows reduced to keys, numeric non-code features, the value target and the split."""
    return features_target(wrangle_properties(spark, source_dir, seed, as_of_year))


def wrangle_split_first(spark: SparkSession, source_dir: str, seed: int = SEED) -> DataFrame:
    """Fence the measures only, drop the leak, split, then fill missing build
    years with the train mode in every split."""
    fenced = iqr_fence(acquire_properties(spark, source_dir), ["bedrooms", "bathrooms", "area", "tax_value", "taxamount"]).drop(LEAK)
    split = exact_split(mark_categorical(fenced, CODES), KEYS, (0.2, 0.3), seed=seed)
    model = fit_mode_imputer(split.where(F.col("split") == "train"), ["year_built"])
    return model.transform(split).select(*KEYS, "bedrooms", "bathrooms", "area", "tax_value", "year_built", "fips", "split")


def impute_from_train(spark: SparkSession, source_dir: str, seed: int = SEED) -> DataFrame:
    """Extract split three ways; missing build years filled with the train mode."""
    split = exact_split(acquire_properties(spark, source_dir), KEYS, (0.2, 0.3), seed=seed)
    model = fit_mode_imputer(split.where(F.col("split") == "train"), ["year_built"])
    return model.transform(split)


def take_train_sample(spark: SparkSession, source_dir: str, n: int = 5000, salt: int = 20240607) -> DataFrame:
    """A repeatable plotting sample of the prepared train rows."""
    train = wrangle_properties(spark, source_dir).where(F.col("split") == "train")
    return take_sample(train, KEYS, n, salt=salt)


def classify_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categorical (at most 8 distinct values) or quantitative, per numeric column of the extract."""
    return classify_features(acquire_properties(spark, source_dir), MEASURES)


def extract_csv_roundtrip(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write the extract as a headed CSV folder and read it back with its schema.

    Without ``path`` each run writes to a new folder below the shared folder;
    an existing ``path`` is never overwritten.
    """
    extract = acquire_properties(spark, source_dir)
    target = path or scratch_path(spark, "csv/properties")
    write_csv(extract, target)
    return read_csv(spark, target, EXTRACT_SCHEMA)


def scale_property_features(spark: SparkSession, source_dir: str, scaler: str = "standard"):
    """Features scaled with numbers fitted on train; returns the frame and the
    fitted scaler (its ``params`` give each feature's centre and scale)."""
    df = wrangle_features_target(spark, source_dir)
    return scale_splits(df, FEATURES, kind=scaler)


def scale_property_splits(spark: SparkSession, source_dir: str, scaler: str = "standard") -> DataFrame:
    """The split feature table with train-fitted scaling applied to every split."""
    return scale_property_features(spark, source_dir, scaler)[0]


# ---------------------------------------------------------------- models


def property_value_slice(spark: SparkSession, source_dir: str, seed: int = SEED) -> DataFrame:
    """Does finished area predict assessed value better than the mean?

    Fence area then value, split, fit the line on train and report each
    split's RMSE against its own mean.
    """
    fenced = iqr_fence(acquire_properties(spark, source_dir), ["area", "tax_value"])
    split = exact_split(fenced, KEYS, (0.2, 0.3), seed=seed)
    fit = line_fit(split.where(F.col("split") == "train"), "area", "tax_value").first()
    slope, intercept = fit["slope"], fit["intercept"]
    pred = split.withColumn("yhat", F.lit(intercept) + F.lit(slope) * F.col("area"))
    s = score(pred, "tax_value", "yhat", by=["split"])
    sizes = split.groupBy("split").agg(F.count(F.lit(1)).alias("_rows"))
    return sizes.join(s, "split", "left").select(
        "split",
        F.col("_rows").alias("n"),
        F.lit(slope).cast("double").alias("slope"),
        F.lit(intercept).cast("double").alias("intercept"),
        "rmse",
        "baseline_rmse",
        (F.col("rmse") < F.col("baseline_rmse")).alias("better"),
    )


def county_models(spark: SparkSession, source_dir: str, seed: int = SEED) -> DataFrame:
    """Per county: fence, split, fit value on area on train, score every split."""
    by = ["fips"]
    fenced = iqr_fence(acquire_properties(spark, source_dir), ["area", "tax_value"], by=by)
    split = exact_split(fenced, KEYS, (0.2, 0.3), seed=seed, by=by)
    fits = materialize_small(
        line_fit(split.where(F.col("split") == "train"), "area", "tax_value", by=by).select("fips", "slope", "intercept")
    )
    joined = split.alias("s").join(fits.alias("f"), F.col("s.fips").eqNullSafe(F.col("f.fips")), "left").select(
        "s.*", "f.slope", "f.intercept"
    )
    pred = joined.withColumn("yhat", F.col("intercept") + F.col("slope") * F.col("area"))
    s = score(pred, "tax_value", "yhat", by=["fips", "split"])
    counts = split.groupBy("fips", "split").agg(F.count(F.lit(1)).alias("_rows"))
    out = counts.alias("c").join(
        s.alias("s"), F.col("c.fips").eqNullSafe(F.col("s.fips")) & (F.col("c.split") == F.col("s.split")), "left"
    ).join(fits.alias("f"), F.col("c.fips").eqNullSafe(F.col("f.fips")), "left")
    return out.select(
        F.col("c.fips").alias("fips"),
        F.col("c.split").alias("split"),
        F.col("c._rows").alias("n"),
        F.col("f.slope").alias("slope"),
        F.col("f.intercept").alias("intercept"),
        F.col("s.rmse").alias("rmse"),
        F.col("s.baseline_rmse").alias("baseline_rmse"),
        (F.col("s.rmse") < F.col("s.baseline_rmse")).alias("better"),
    )


def estimator_comparison(spark: SparkSession, source_dir: str, seed: int = SEED) -> DataFrame:
    """Least squares, lasso (alpha 1) and Tweedie power 0 (ridge, alpha 1)
    fitted on train and scored on every split."""
    df = complete_rows(wrangle_features_target(spark, source_dir, seed), FEATURES)
    m = moments(df.where(F.col("split") == "train"), FEATURES, TARGET)
    models = {
        "ols": linear_model(m, ols_from_moments),
        "lasso": linear_model(m, lambda m: lasso_from_moments(m, alpha=1.0)),
        "tweedie": linear_model(m, lambda m: ridge_from_moments(m, alpha=1.0)),
    }
    parts = []
    for name, m in models.items():
        scored = score(df.withColumn("yhat", m.predict_expr(df)), TARGET, "yhat", by=["split"])
        parts.append(scored.select(F.lit(name).alias("estimator"), "split", "n", "sse", "mse", "rmse", "baseline_rmse"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("better", F.col("rmse") < F.col("baseline_rmse"))


def property_value_model(spark: SparkSession, source_dir: str, seed: int = SEED) -> DataFrame:
    """Least squares on the property features, fitted on train; every split is
    scored against the train mean."""
    df = wrangle_features_target(spark, source_dir, seed)
    train = complete_rows(df.where(F.col("split") == "train"), [*FEATURES, TARGET])
    model = fit_ols(train, FEATURES, TARGET)
    train_mean = train.agg(F.avg(TARGET)).first()[0]
    scored = score(df.withColumn("yhat", model.predict_expr(df)), TARGET, "yhat", by=["split"], baseline=train_mean)
    sizes = df.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    return sizes.join(scored, "split", "left").select(
        "split", F.col("n_rows").alias("n"), "rmse", "baseline_rmse"
    )


def kbest_properties(spark: SparkSession, source_dir: str, k: int = 2) -> DataFrame:
    """F-scores of the property features on the train split, with the two best marked."""
    train = wrangle_features_target(spark, source_dir).where(F.col("split") == "train")
    return kbest_table(f_scores(train, FEATURES, TARGET), k)


def rfe_properties(spark: SparkSession, source_dir: str, keep: int = 2) -> DataFrame:
    """Recursive elimination on standardised train features, keeping two for assessed value."""
    train = complete_rows(wrangle_features_target(spark, source_dir).where(F.col("split") == "train"), [*FEATURES, TARGET])
    return rfe_ranking(train, FEATURES, TARGET, keep=keep)


def skewed_value_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gamma and inverse-Gaussian regressions of assessed value.

    Value is positive and has a long right tail, so its spread grows with its
    mean; both families allow for that, the second more strongly.
    ``yearly_tax`` is left out because it is made from the value itself.
    """
    features = ["bedrooms", "bathrooms", "area"]
    df = complete_rows(prepare_properties(spark, source_dir), [*features, TARGET]).where(F.col(TARGET) > 0)
    out = None
    for power in (2.0, 3.0):
        m = fit_tweedie(df, features, TARGET, power=power, alpha=0.0)
        scored = score(df.withColumn("yhat", m.predict_expr(df)), TARGET, "yhat").select(
            F.lit(power).alias("power"),
            "n",
            F.lit(m.intercept).alias("intercept"),
            *[F.lit(b).alias(f"b_{f}") for f, b in zip(m.features, m.coef)],
            F.lit(m.deviance).cast("double").alias("deviance"),
            "rmse",
            "baseline_rmse",
            (F.col("rmse") < F.col("baseline_rmse")).alias("better"),
        )
        out = scored if out is None else out.unionByName(scored)
    return out


def fit_roll_model(old: DataFrame, features) -> DataFrame:
    """What a value model learns from a closed roll, as a table to be saved:
    ``(term, coefficient, fill)``, ``fill`` standing in for a missing feature.
    """
    kept = iqr_fence(old, [*features, TARGET])
    fill = mode_values(kept, features)
    m = fit_ols(kept, features, TARGET)
    rows = [("intercept", m.intercept, None), *[(f, b, fill[f]) for f, b in zip(m.features, m.coef)]]
    rows = rows if m.n else [(term, None, None) for term, _, _ in rows]
    return literal_table(old.sparkSession, rows, "term string, coefficient double, fill double")


def predict_new_roll(
    spark: SparkSession, source_dir: str, start: datetime.datetime = datetime.datetime(2017, 1, 1)
) -> DataFrame:
    """Values of the records from ``start`` on, predicted from the older ones.

    The model is saved once per extract and day, and predictions only read
    the saved numbers: new records never change what was learned, and none is
    left out for missing or extreme measures.
    """
    features = ["bedrooms", "bathrooms", "area"]
    extract = acquire_properties(spark, source_dir)
    # As text, the limit has no time zone to be shifted by.
    is_new = F.col("recorded_at") >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    build = latest_complete(spark, saved_extract_path(spark, source_dir))
    path = extract_path(spark, source_dir, "roll-model", start.isoformat(), build)
    saved = cached_extract(spark, path, lambda: fit_roll_model(extract.where(~is_new), features), partitions=1)
    model = {r["term"]: r for r in saved.collect()}
    yhat = F.lit(model["intercept"]["coefficient"]).cast("double")
    for f in features:
        yhat = yhat + F.lit(model[f]["coefficient"]).cast("double") * F.coalesce(F.col(f), F.lit(model[f]["fill"]).cast("double"))
    return extract.where(is_new).select(*KEYS, TARGET, yhat.alias("yhat")).withColumn("residual", F.col("yhat") - F.col(TARGET))


# ---------------------------------------------------------------- exploration


def explore_tables(df: DataFrame, features, bins: int = 10) -> dict[str, DataFrame]:
    """Every table behind the exploration figures, from one persisted input,
    one feature classification and one correlation pass."""
    kinds = materialize_small(classify_features(df, features))
    kind_map = {r["feature"]: r["kind"] for r in kinds.collect()}
    pairs = materialize_small(pair_stats(df, features))
    cat = [f for f in features if kind_map[f] == "categorical"]
    quant = [f for f in features if kind_map[f] == "quantitative"]
    cq = [(c, q) for c in cat for q in quant]
    tables = {
        "kinds": kinds,
        "histogram": ex.histogram(df, features, bins=bins),
        "feature_pairs": ex.feature_pairs(kinds, pairs, features),
        "subset_correlations": subset_correlations(df, features, pairs=pairs),
        "pair_grid": ex.pair_grid(df, quant, bins=bins) if quant else None,
    }
    if cq:
        tables["pair_level_stats"] = ex.pair_level_stats(df, cq)
        tables["pair_regressions"] = ex.pair_regressions(df, cq)
        tables["pair_joint"] = ex.pair_joint(df, cq)
    return {k: v for k, v in tables.items() if v is not None}


#: Leading columns that tell the rows of a table apart, where four do not.
KEY_COLUMNS = {"pair_joint": 5}


def to_long(tables: dict[str, DataFrame]) -> DataFrame:
    """Stack named tables as ``(table, row_key, statistic, value)`` text cells."""
    out = None
    for name, t in tables.items():
        cols = t.columns
        key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols[: KEY_COLUMNS.get(name, 4)]])
        cells = F.array(*[F.struct(F.lit(c).alias("statistic"), F.col(c).cast("string").alias("value")) for c in cols])
        part = t.select(F.lit(name).alias("table"), key.alias("row_key"), F.inline(cells))
        out = part if out is None else out.unionByName(part)
    return out


def explore_properties_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All exploration tables over the prepared train rows, as one long table."""
    train = wrangle_properties(spark, source_dir).where(F.col("split") == "train")
    cols = ["bedrooms", "bathrooms", "area", "tax_value", "yearly_tax"]
    train = train.select(*KEYS, *cols)
    return to_long(explore_tables(train, cols))

