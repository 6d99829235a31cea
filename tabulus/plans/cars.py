"""Jobs over car models: mileage fits and their errors, stratified splits,
k-best selection and the feature-pair exploration tables.

The usual model is ``hwy = a + b * displ`` over rows where both are present.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulus.functions.columns import clean_double
from tabulus.operators import explore as ex
from tabulus.operators.correlation import pair_stats
from tabulus.operators.metrics import baseline_comparison as comparison_rows
from tabulus.operators.metrics import score
from tabulus.operators.profile import classify_features
from tabulus.operators.regression import (
    complete_rows,
    fit_line,
    lasso_from_moments,
    line_fit,
    linear_model,
    moments,
    ols_from_moments,
    ridge_from_moments,
)
from tabulus.operators.selection import elimination_order, f_scores, select_k_best
from tabulus.operators.splits import stratified_split
from tabulus.operators.tables import apply_selection
from tabulus.session import literal_table
from tabulus.sources.tables import read_table

X, Y = "displ", "hwy"
MEASURES = ["displ", "year", "cyl", "cty", "hwy"]


def cars(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "car_models")


def ols_simple(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mileage line fitted on complete rows and predicted for every car."""
    df = cars(spark, source_dir)
    m = fit_line(df, X, Y)
    return df.select(
        "vehicle_id",
        clean_double(df, X).alias(X),
        clean_double(df, Y).alias(Y),
        m.predict_expr(df).alias("yhat"),
        F.lit(m.coef[0]).cast("double").alias("slope"),
        F.lit(m.intercept).cast("double").alias("intercept"),
    )


def _scores(df: DataFrame) -> tuple[DataFrame, object]:
    rows = complete_rows(df, [X, Y])
    m = fit_line(rows, X, Y)
    return score(rows.withColumn("yhat", m.predict_expr(rows)), Y, "yhat"), m


def mpg_regression_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error sums of the mileage line against the mean baseline."""
    s, m = _scores(cars(spark, source_dir))
    return s.select(
        "n",
        F.lit(m.coef[0]).cast("double").alias("slope"),
        F.lit(m.intercept).cast("double").alias("intercept"),
        "sse",
        "ess",
        "tss",
        "mse",
        "rmse",
        "baseline_sse",
        "baseline_mse",
        "baseline_rmse",
        (F.col("rmse") < F.col("baseline_rmse")).alias("better"),
    )


def baseline_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """SSE, MSE and RMSE of the mileage line beside the mean baseline's."""
    s, _ = _scores(cars(spark, source_dir))
    return comparison_rows(s)


def r2_by_year(spark: SparkSession, source_dir: str, fit_year: int = 1999) -> DataFrame:
    """Fit on one model year, then score each year on its own rows."""
    df = complete_rows(cars(spark, source_dir), [X, Y])
    m = fit_line(df.where(F.col("year") == fit_year), X, Y)
    s = score(df.withColumn("yhat", m.predict_expr(df)), Y, "yhat", by=["year"])
    return s.select("year", "n", "r2_explained", "r2_standard")


def split_stratified(spark: SparkSession, source_dir: str, seed: int = 123) -> DataFrame:
    """80/20 split keeping each vehicle class's share."""
    df = cars(spark, source_dir).select("vehicle_id", "class")
    return stratified_split(df, ["vehicle_id"], "class", test_size=0.2, seed=seed)


def mileage_k_best(spark: SparkSession, source_dir: str, k: int = 2) -> DataFrame:
    """The two car measures with the highest F-scores against highway mileage."""
    scores = f_scores(cars(spark, source_dir), ["displ", "year", "cyl", "cty"], Y)
    return select_k_best(scores, k).select("feature", "f_score", "position")


def _kinds_pairs(df: DataFrame):
    kinds = classify_features(df, MEASURES)
    pairs = pair_stats(df, MEASURES)
    return kinds, pairs


def car_feature_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ordered pair of car measures with kinds, pair size and correlation."""
    df = cars(spark, source_dir)
    kinds, pairs = _kinds_pairs(df)
    return ex.feature_pairs(kinds, pairs, MEASURES)


def cat_quant_pairs(df: DataFrame) -> list[tuple[str, str]]:
    """(categorical, quantitative) pairs of the measures, in column order."""
    kind = {r["feature"]: r["kind"] for r in classify_features(df, MEASURES).collect()}
    return [(c, q) for c in MEASURES for q in MEASURES if kind[c] == "categorical" and kind[q] == "quantitative"]


def pair_level_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantitative values per level of each categorical car measure."""
    df = cars(spark, source_dir)
    return ex.pair_level_stats(df, cat_quant_pairs(df))


def pair_regressions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line and confidence-band terms for each categorical-by-quantitative car pair."""
    df = cars(spark, source_dir)
    return ex.pair_regressions(df, cat_quant_pairs(df))


def pair_joint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Joint and marginal counts, densities and fit for each categorical-by-quantitative car pair."""
    df = cars(spark, source_dir)
    return ex.pair_joint(df, cat_quant_pairs(df))


def fit_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean actual, fitted and baseline mileage at each displacement."""
    df = complete_rows(cars(spark, source_dir), [X, Y])
    fit = line_fit(df, X, Y).first()
    x, y = clean_double(df, X), clean_double(df, Y)
    return df.groupBy(x.alias(X)).agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean_hwy")).select(
        X,
        "n",
        "mean_hwy",
        (F.lit(fit["intercept"]) + F.lit(fit["slope"]) * F.col(X)).alias("yhat"),
        F.lit(fit["ybar"]).cast("double").alias("yhat_baseline"),
    )


#: Ways to fit mileage; a Tweedie fit of power 0 is a ridge fit.
ESTIMATORS = {
    "ols": ols_from_moments,
    "lasso": partial(lasso_from_moments, alpha=1.0),
    "tweedie": partial(ridge_from_moments, alpha=1.0),
}


def mileage_feature_models(spark: SparkSession, source_dir: str, keep: int = 2, seed: int = 123) -> DataFrame:
    """Does the choice of estimator change which features explain mileage?

    The split keeps each mileage's share in train and test.  Each estimator
    eliminates standardised features on train until ``keep`` are left, is
    fitted again on a table reduced to those, and is scored on both splits.
    One covariance matrix of the train rows serves every fit.
    """
    features = ["displ", "year", "cyl", "cty"]
    rows = complete_rows(cars(spark, source_dir), [*features, Y])
    split = stratified_split(rows, ["vehicle_id"], Y, seed=seed, min_rows=1).select(*features, Y, "split")
    m = moments(split.where(F.col("split") == "train"), features, Y)
    spread = m.spreads()
    out = None
    for name, solve in ESTIMATORS.items():
        chosen = sorted(elimination_order(m.standardized(), solve)[-keep:])
        kept = [features[i] for i in chosen]
        selection = literal_table(spark, [(f, f in kept) for f in features], "feature string, selected boolean")
        reduced = apply_selection(split, selection, keep=[Y, "split"])
        model = linear_model(m.standardized().subset(chosen), solve)
        model.coef = [w / float(spread[i]) for w, i in zip(model.coef, chosen)]
        model.intercept -= sum(w * float(m.mean_x[i]) for w, i in zip(model.coef, chosen))
        scored = score(reduced.withColumn("yhat", model.predict_expr(reduced)), Y, "yhat", by=["split"]).select(
            F.lit(name).alias("estimator"),
            "split",
            "n",
            F.array(*[F.lit(f) for f in kept]).alias("features"),
            "rmse",
            "baseline_rmse",
            (F.col("rmse") < F.col("baseline_rmse")).alias("better"),
        )
        out = scored if out is None else out.unionByName(scored)
    return out
