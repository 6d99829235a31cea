"""Jobs over district indicators: fertility models, splits, scalers,
feature selection and the subset correlation tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulus.functions.columns import polynomial_terms
from tabulus.operators.correlation import subset_correlations
from tabulus.operators.regression import complete_rows, fit_ols, moments, ols_from_moments
from tabulus.operators.scaling import fit_linear_scaler, fit_quantile_scaler
from tabulus.operators.selection import compare_selectors, f_scores, rfe_ranking
from tabulus.operators.splits import exact_split, train_test_split
from tabulus.session import literal_table
from tabulus.sources.tables import read_table

TARGET = "fertility"
INDICATORS = ["agriculture", "examination", "education", "catholic", "infant_mortality"]


def districts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "districts")


def ols_multi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares coefficients of fertility on the five indicators."""
    df = districts(spark, source_dir)
    return fit_ols(df, INDICATORS, TARGET).coefficients(spark)


def split_train_test(spark: SparkSession, source_dir: str, seed: int = 123) -> DataFrame:
    """Exact 80/20 split of the districts."""
    return train_test_split(districts(spark, source_dir).select("district_id"), ["district_id"], 0.2, seed=seed)


def split_three_way(spark: SparkSession, source_dir: str, seed: int = 123) -> DataFrame:
    """Exact 56/24/20 split of the districts."""
    return exact_split(districts(spark, source_dir).select("district_id"), ["district_id"], (0.2, 0.3), seed=seed)


def _train(spark: SparkSession, source_dir: str, seed: int = 123, complete: bool = False) -> DataFrame:
    """Train rows of the 80/20 split of all districts; with ``complete`` only
    those with every indicator and the target present.  Both selectors see
    the same split."""
    split = train_test_split(districts(spark, source_dir), ["district_id"], 0.2, seed=seed)
    train = split.where(F.col("split") == "train")
    return complete_rows(train, [*INDICATORS, TARGET]) if complete else train


def kbest_table(train: DataFrame, k: int = 3) -> DataFrame:
    scores = f_scores(train, INDICATORS, TARGET)
    return scores.select("feature", "f_score", (F.col("rank") <= k).alias("selected"))


def district_kbest(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """F-scores of the indicators on the train split, with the three best marked."""
    return kbest_table(_train(spark, source_dir), k)


def district_rfe(spark: SparkSession, source_dir: str, keep: int = 3) -> DataFrame:
    """Recursive elimination on the train split, keeping three indicators."""
    return rfe_ranking(_train(spark, source_dir, complete=True), INDICATORS, TARGET, keep=keep)


def full_rfe_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full elimination ranking of the indicators on all complete rows."""
    df = complete_rows(districts(spark, source_dir), [*INDICATORS, TARGET])
    return rfe_ranking(df, INDICATORS, TARGET, keep=1)


def district_compare_selectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """K-best and elimination choices side by side, one row per indicator."""
    kb = kbest_table(_train(spark, source_dir), 3)
    rfe = rfe_ranking(_train(spark, source_dir, complete=True), INDICATORS, TARGET, keep=3)
    return compare_selectors(kb, rfe)


def _scaled(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    df = districts(spark, source_dir)
    return fit_linear_scaler(df, INDICATORS, kind).transform(df, INDICATORS).select("district_id", *INDICATORS)


def scale_minmax(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicators min-max scaled to the unit range."""
    return _scaled(spark, source_dir, "minmax")


def scale_standard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicators standardised by mean and population std."""
    return _scaled(spark, source_dir, "standard")


def scale_robust(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicators centred on the median and divided by the IQR."""
    return _scaled(spark, source_dir, "robust")


def _quantile(spark: SparkSession, source_dir: str, output: str) -> DataFrame:
    df = districts(spark, source_dir)
    cols = ["agriculture", "education"]
    return fit_quantile_scaler(df, cols, output=output).transform(df, cols).select("district_id", *cols)


def scale_quantile_uniform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agriculture and education mapped through their own distribution to [0, 1]."""
    return _quantile(spark, source_dir, "uniform")


def scale_quantile_normal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agriculture and education mapped to standard normal scores."""
    return _quantile(spark, source_dir, "normal")


def polynomial_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Degree-2 terms of agriculture, education and infant mortality."""
    df = districts(spark, source_dir)
    terms = polynomial_terms({"a": F.col("agriculture"), "e": F.col("education"), "m": F.col("infant_mortality")})
    return df.select("district_id", *terms)


def district_subset_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation entries for every subset of two or more indicators."""
    return subset_correlations(districts(spark, source_dir), [TARGET, *INDICATORS])


def polynomial_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least squares of fertility on the degree-2 terms of agriculture,
    education and infant mortality, beside the plain linear fit on the same
    complete rows: does the curvature earn its six extra terms?

    One covariance aggregate of all nine terms and the target serves both
    models: the linear fit uses its first three rows and columns, and each
    model's error sum follows from the moments (``SSE = n (var(y) - w.c)``
    at the least-squares solution), so the rows are read once.
    """
    df = districts(spark, source_dir)
    terms = polynomial_terms({"a": F.col("agriculture"), "e": F.col("education"), "m": F.col("infant_mortality")})
    wide = df.select(F.col(TARGET).cast("double").alias(TARGET), *terms)
    degree2 = [c for c in wide.columns if c != TARGET]
    mom = moments(wide, degree2, TARGET)
    results = []
    for name, idx in (("linear", [0, 1, 2]), ("degree2", list(range(len(degree2))))):
        w, _ = ols_from_moments(mom.subset(idx))
        sse = max(mom.n * (mom.var_y - float(w @ mom.cov_xy[idx])), 0.0) if mom.n else None
        rmse = math.sqrt(sse / mom.n) if mom.n else None
        r2 = 1.0 - sse / (mom.n * mom.var_y) if mom.n and mom.var_y > 0 else None
        results.append((name, len(idx), mom.n, sse, rmse, r2))
    return literal_table(
        spark, results, "model string, terms int, n bigint, sse double, rmse double, r2 double"
    )
