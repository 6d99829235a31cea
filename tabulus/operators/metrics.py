"""Regression errors against a mean baseline, all from one aggregate.

``y`` is the actual value, ``yhat`` the prediction and ``ybar`` the mean of
``y`` over the scored rows (rows where both are present).  Every metric of
every report below comes from the single aggregate in :func:`score`; the
reports only reshape its one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulus.functions.columns import nan_to_null, ref
from tabulus.operators.regression import complete_rows, fit_lasso, fit_line, fit_tweedie

SAME_TOLERANCE = 1e-12


def residual(y: Column, yhat: Column, sign: str = "yhat-y") -> Column:
    """``yhat - y`` by default; ``sign='y-yhat'`` for the plotting convention."""
    return (yhat - y) if sign == "yhat-y" else (y - yhat)


def score(
    df: DataFrame,
    y: str | Column,
    yhat: str | Column,
    by: Sequence[str] = (),
    baseline: float | Column | None = None,
) -> DataFrame:
    """Per group: ``n, sse, ess, tss, mse, rmse, r2_explained, r2_standard,
    explained_variance`` and the baseline's ``baseline_sse, baseline_mse,
    baseline_rmse``.

    The baseline predicts ``ybar`` of the scored rows unless ``baseline``
    gives another value (for example the train mean when scoring test rows).
    Undefined ratios are NULL.
    """
    yv = nan_to_null(ref(y) if isinstance(y, str) else y).cast("double")
    hv = nan_to_null(ref(yhat) if isinstance(yhat, str) else yhat).cast("double")
    rows = df.select(*[ref(b) for b in by], yv.alias("_y"), hv.alias("_yhat")).where(
        F.col("_y").isNotNull() & F.col("_yhat").isNotNull()
    )
    y_, h_ = F.col("_y"), F.col("_yhat")
    e = h_ - y_
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("sse"),
        F.avg(y_).alias("ybar"),
        F.var_pop(y_).alias("_vy"),
        F.var_pop(h_).alias("_vh"),
        F.avg(h_).alias("_mh"),
        F.var_pop(y_ - h_).alias("_ve"),
    ]
    if baseline is not None:
        b = F.lit(float(baseline)) if not isinstance(baseline, Column) else baseline
        aggs.append(F.sum((y_ - b) * (y_ - b)).alias("_sseb"))
    agg = rows.groupBy(*by).agg(*aggs)
    n = F.col("n").cast("double")
    tss = n * F.col("_vy")
    ess = n * (F.col("_vh") + (F.col("_mh") - F.col("ybar")) * (F.col("_mh") - F.col("ybar")))
    sse_b = F.col("_sseb") if baseline is not None else tss
    out = agg.select(
        *by,
        "n",
        F.col("sse"),
        ess.alias("ess"),
        tss.alias("tss"),
        F.try_divide(F.col("sse"), n).alias("mse"),
        F.sqrt(F.try_divide(F.col("sse"), n)).alias("rmse"),
        F.try_divide(ess, F.when(tss != 0, tss)).alias("r2_explained"),
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.when(tss != 0, tss))).alias("r2_standard"),
        (F.lit(1.0) - F.try_divide(F.col("_ve"), F.when(F.col("_vy") != 0, F.col("_vy")))).alias("explained_variance"),
        sse_b.alias("baseline_sse"),
        F.try_divide(sse_b, n).alias("baseline_mse"),
        F.sqrt(F.try_divide(sse_b, n)).alias("baseline_rmse"),
        F.col("ybar"),
    )
    return out


def line_scores(fits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """In-sample :func:`score` of lines, from their own moments.

    ``fits`` comes from ``line_fit``; the rows behind it are not read again.
    """
    n = F.col("n").cast("double")
    left = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    share = F.try_divide(left, F.when(F.col("syy") != 0, F.col("syy")))
    ess = F.col("slope") * F.col("slope") * F.col("sxx")
    return fits.where("n > 0").select(
        *by,
        "n",
        left.alias("sse"),
        ess.alias("ess"),
        F.col("syy").alias("tss"),
        (left / n).alias("mse"),
        F.sqrt(left / n).alias("rmse"),
        F.try_divide(ess, F.when(F.col("syy") != 0, F.col("syy"))).alias("r2_explained"),
        (1 - share).alias("r2_standard"),
        (1 - share).alias("explained_variance"),
        F.col("syy").alias("baseline_sse"),
        (F.col("syy") / n).alias("baseline_mse"),
        F.sqrt(F.col("syy") / n).alias("baseline_rmse"),
        "ybar",
    )


def verdict(model_error: Column, baseline_error: Column) -> Column:
    """'Better than baseline', 'Same as baseline' (equal within a relative
    1e-12, since distributed sums differ in their last bits) or 'Worse than
    baseline'."""
    same = F.abs(model_error - baseline_error) <= F.lit(SAME_TOLERANCE) * F.greatest(
        F.abs(model_error), F.abs(baseline_error)
    )
    return (
        F.when(same, F.lit("Same as baseline"))
        .when(model_error < baseline_error, F.lit("Better than baseline"))
        .otherwise(F.lit("Worse than baseline"))
    )


def better_than_baseline(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: rmse, baseline_rmse, the verdict label and the boolean."""
    v = verdict(F.col("rmse"), F.col("baseline_rmse"))
    return scores.select(
        *by, "rmse", "baseline_rmse", v.alias("verdict"), (v == F.lit("Better than baseline")).alias("better")
    )


def _long_report(scores: DataFrame, entries: list[tuple[str, Column, Column | None]], value: str, delta: str | None) -> DataFrame:
    structs = []
    for name, v, d in entries:
        fields = [F.lit(name).alias("metric"), v.cast("double").alias(value)]
        if delta is not None:
            fields.append((d if d is not None else F.lit(None)).cast("double").alias(delta))
        structs.append(F.struct(*fields))
    return scores.select(F.inline(F.array(*structs)))


def error_report(scores: DataFrame) -> DataFrame:
    """Six rows: SSE, MSE, RMSE and their ``_baseline`` twins.

    ``model_error`` holds every value; ``error_delta`` is model minus
    baseline on the model rows and NULL on the baseline rows.
    """
    c = F.col
    entries = [
        ("SSE", c("sse"), c("sse") - c("baseline_sse")),
        ("MSE", c("mse"), c("mse") - c("baseline_mse")),
        ("RMSE", c("rmse"), c("rmse") - c("baseline_rmse")),
        ("SSE_baseline", c("baseline_sse"), None),
        ("MSE_baseline", c("baseline_mse"), None),
        ("RMSE_baseline", c("baseline_rmse"), None),
    ]
    return _long_report(scores, entries, "model_error", "error_delta")


def significance_report(scores: DataFrame) -> DataFrame:
    """Six rows: ESS, TSS, R^2 (explained share) and their baseline twins.

    The baseline predicts the mean, so its ESS is 0, its TSS is ESS + SSE and
    its R^2 is 0 (NULL when TSS is 0).
    """
    c = F.col
    tss_b = F.lit(0.0) + c("baseline_sse")
    entries = [
        ("ESS", c("ess"), None),
        ("TSS", c("tss"), None),
        ("R^2", c("r2_explained"), None),
        ("ESS_baseline", F.lit(0.0), None),
        ("TSS_baseline", tss_b, None),
        ("R^2_baseline", F.try_divide(F.lit(0.0), F.when(tss_b != 0, tss_b)), None),
    ]
    return _long_report(scores, entries, "model_significance", None)


def baseline_comparison(scores: DataFrame) -> DataFrame:
    """Three rows (SSE, MSE, RMSE): model error, baseline error and whether
    the model is strictly lower."""
    c = F.col
    structs = [
        F.struct(
            F.lit(name).alias("metric"),
            c(m).alias("model_error"),
            c(b).alias("baseline_error"),
            (c(m) < c(b)).alias("better_than_baseline"),
        )
        for name, m, b in (("SSE", "sse", "baseline_sse"), ("MSE", "mse", "baseline_mse"), ("RMSE", "rmse", "baseline_rmse"))
    ]
    return scores.select(F.inline(F.array(*structs)))


def with_predictions(df: DataFrame, y: str, yhat_expr: Column, baseline: Column) -> DataFrame:
    """Add ``yhat``, ``yhat_baseline``, both residuals (``yhat - y``) and their squares."""
    yv = nan_to_null(ref(y)).cast("double")
    out = df.withColumns({"yhat": yhat_expr, "yhat_baseline": baseline})
    out = out.withColumns(
        {"residual": F.col("yhat") - yv, "residual_baseline": F.col("yhat_baseline") - yv}
    )
    return out.withColumns(
        {
            "residual_sq": F.col("residual") * F.col("residual"),
            "residual_baseline_sq": F.col("residual_baseline") * F.col("residual_baseline"),
        }
    )


def error_report_wide(scores: DataFrame) -> DataFrame:
    """The error report with baseline values in their own column: model rows
    carry ``model_error``, baseline rows ``baseline_error``, stacked by name."""
    c = F.col
    model = scores.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("metric"), c(m).alias("model_error"), (c(m) - c(b)).alias("error_delta"))
                    for n, m, b in (("SSE", "sse", "baseline_sse"), ("MSE", "mse", "baseline_mse"), ("RMSE", "rmse", "baseline_rmse"))
                ]
            )
        )
    )
    base = scores.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(f"{n}_baseline").alias("metric"), c(b).alias("baseline_error")) for n, b in (("SSE", "baseline_sse"), ("MSE", "baseline_mse"), ("RMSE", "baseline_rmse"))]
            )
        )
    )
    return model.unionByName(base, allowMissingColumns=True)


def fit_and_report(df: DataFrame, x: str, y: str, estimator: str = "ols", alpha: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Fit ``y`` on ``x`` with the chosen estimator on the same rows and return
    the error report and the significance report.

    ``estimator`` is 'ols', 'lasso' or 'tweedie' (power 0, penalty ``alpha``).
    Rows with either value missing are left out of the fit and the scores.
    """
    rows = complete_rows(df, [x, y])
    if estimator == "ols":
        model = fit_line(rows, x, y)
    elif estimator == "lasso":
        model = fit_lasso(rows, [x], y, alpha=alpha)
    elif estimator == "tweedie":
        model = fit_tweedie(rows, [x], y, power=0.0, alpha=alpha)
    else:
        raise ValueError(f"unknown estimator {estimator!r}")
    scores = score(rows.withColumn("_yhat", model.predict_expr(rows)), y, "_yhat")
    return error_report(scores), significance_report(scores)
