"""Feature selection: univariate F-scores, k-best and recursive elimination.

F-scores come from one aggregate of pairwise moments against the target.
Recursive elimination refits least squares on shrinking feature sets; every
refit is a small solve on one covariance matrix computed once on the
cluster, so the number of passes over the data does not grow with the
number of rounds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulus.functions.columns import clean_double
from tabulus.operators.correlation import pearson
from tabulus.operators.regression import Moments, moments, ols_from_moments
from tabulus.session import literal_table

PERFECT_TOLERANCE = 1e-12

#: Coefficients and intercept of a linear fit to given moments.
Solver = Callable[[Moments], tuple[np.ndarray, float]]


def f_scores(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """``(feature, position, n, r, f_score, perfect, rank)`` per feature.

    ``F = r^2 / (1 - r^2) * (n - 2)`` over rows where the feature and the
    target are present.  A constant feature has NULL F and ranks last; a
    perfect predictor (``r^2 = 1``) has NULL F, ``perfect`` true and ranks
    first; at equal scores the later column ranks higher.
    """
    features = list(features)
    y = clean_double(df, target)
    aggs = []
    for i, f in enumerate(features):
        x = clean_double(df, f)
        aggs += [F.regr_count(y, x).alias(f"n{i}"), pearson(x, y).alias(f"r{i}")]
    entries = [
        F.struct(F.lit(f).alias("feature"), F.lit(i + 1).alias("position"), F.col(f"n{i}").alias("n"), F.col(f"r{i}").alias("r"))
        for i, f in enumerate(features)
    ]
    base = df.agg(*aggs).select(F.inline(F.array(*entries)))
    r2 = F.col("r") * F.col("r")
    perfect = F.coalesce(r2 >= F.lit(1.0 - PERFECT_TOLERANCE), F.lit(False))
    scored = base.withColumn("perfect", perfect).withColumn(
        "f_score",
        F.when(~F.col("perfect"), r2 / (F.lit(1.0) - r2) * (F.col("n") - 2).cast("double")),
    )
    # One row per feature: this window orders a table of feature summaries.
    order = Window.orderBy(
        F.col("perfect").desc(), F.col("f_score").desc_nulls_last(), F.col("position").desc()
    )
    return scored.withColumn("rank", F.row_number().over(order).cast("int"))


def select_k_best(scores: DataFrame, k: int) -> DataFrame:
    """The ``k`` best-ranked features, listed in input column order."""
    return scores.where(F.col("rank") <= k).orderBy("position")


def kbest_table(scores: DataFrame, k: int) -> DataFrame:
    """Every feature with its score and whether it is among the ``k`` best,
    sorted by score descending then name."""
    return scores.select("feature", "f_score", (F.col("rank") <= k).alias("selected")).orderBy(
        F.col("f_score").desc_nulls_last(), F.col("feature")
    )


def elimination_order(m: Moments, solve: Solver = ols_from_moments) -> list[int]:
    """Positions of the features in elimination order, last survivor last.

    Each round fits the remaining features with ``solve`` and removes the one
    with the smallest absolute coefficient (the earlier column on a tie).
    """
    remaining = list(range(len(m.features)))
    order: list[int] = []
    while remaining:
        w, _ = solve(m.subset(remaining))
        order.append(remaining.pop(int(np.argmin(np.abs(w)))))
    return order


def rfe_order(
    df: DataFrame, features: Sequence[str], target: str, standardize: bool = True, solve: Solver = ols_from_moments
) -> list[str]:
    """Features in elimination order, last survivor last.

    ``solve`` is the estimator that judges them: least squares, or a lasso or
    ridge fit of given strength.  With ``standardize`` the features are first
    scaled by their population deviation, which is what ranks features
    measured in different units fairly.
    """
    m = moments(df, features, target)
    return [m.features[i] for i in elimination_order(m.standardized() if standardize else m, solve)]


def rfe_ranking(df: DataFrame, features: Sequence[str], target: str, keep: int = 1, standardize: bool = True) -> DataFrame:
    """``(feature, rank, selected)``: rank 1 for the ``keep`` survivors, then
    2 for the last removed up to the highest for the first removed."""
    order = rfe_order(df, features, target, standardize)
    p = len(order)
    ranks = {}
    for pos, f in enumerate(order):
        from_end = p - pos  # 1 for the last survivor
        ranks[f] = 1 if from_end <= keep else from_end - keep + 1
    rows = [(f, int(ranks[f]), ranks[f] == 1) for f in features]
    return literal_table(df.sparkSession, rows, "feature string, rank int, selected boolean")


def compare_selectors(kbest: DataFrame, rfe: DataFrame) -> DataFrame:
    """Side by side: k-best score and choice, elimination rank and choice."""
    return kbest.select("feature", "f_score", F.col("selected").alias("kbest_selected")).join(
        rfe.select("feature", F.col("rank").alias("rfe_rank"), F.col("selected").alias("rfe_selected")), "feature"
    ).withColumn("agree", F.col("kbest_selected") == F.col("rfe_selected"))
