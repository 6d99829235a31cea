"""Jobs over restaurant checks: tip models, their error and significance
reports, derived features, scaling and the distribution tables.

The usual model is ``tip = a + b * total_bill`` over checks where both are
present; repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulus.functions.columns import clean_double, indicator, ratio
from tabulus.operators import explore as ex
from tabulus.operators.metrics import error_report, score, significance_report, with_predictions
from tabulus.operators.profile import value_counts
from tabulus.operators.regression import complete_rows, fit_lasso, fit_line, fit_tweedie
from tabulus.operators.quantiles import quantile_table
from tabulus.operators.scaling import (
    LinearScalerModel,
    QuantileScalerModel,
    fit_linear_scaler,
    scale_splits,
)
from tabulus.operators.splits import exact_split
from tabulus.session import literal_table
from tabulus.sources.tables import read_table

X, Y = "total_bill", "tip"


def checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "meal_checks")


def check_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency and rank of every value of every check column, missing included."""
    return value_counts(checks(spark, source_dir))


def tip_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tip share of the bill and bill per person, two places, halves to even."""
    df = checks(spark, source_dir)
    return df.select("check_id", ratio(F.col(Y), F.col(X), 2).alias("tip_pct"), ratio(F.col(X), F.col("size"), 2).alias("price_per_person"))


def label_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """0/1 indicators for smoker, dinner and female payer from exact labels."""
    df = checks(spark, source_dir)
    return df.select(
        "check_id",
        indicator(F.col("smoker"), "Yes").alias("is_smoker"),
        indicator(F.col("time"), "Dinner").alias("is_dinner"),
        indicator(F.col("sex"), "Female").alias("is_female"),
    )


def _pairs(df: DataFrame) -> DataFrame:
    return complete_rows(df, [X, Y])


def tip_predictions(df: DataFrame) -> DataFrame:
    """Each complete check with prediction, mean baseline, residuals and squares."""
    rows = _pairs(df)
    model = fit_line(rows, X, Y)
    ybar = rows.agg(F.avg(clean_double(rows, Y))).first()[0]
    return with_predictions(rows, Y, model.predict_expr(rows), F.lit(ybar).cast("double"))


def prediction_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every complete check with the tip line's prediction, mean baseline and residuals."""
    out = tip_predictions(checks(spark, source_dir))
    return out.select(
        "check_id", X, Y, "yhat", "yhat_baseline", "residual", "residual_sq", "residual_baseline", "residual_baseline_sq"
    )


def _tip_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = _pairs(checks(spark, source_dir))
    model = fit_line(rows, X, Y)
    return score(rows.withColumn("yhat", model.predict_expr(rows)), Y, "yhat")


def tip_error_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """SSE, MSE and RMSE of the tip line and of the mean baseline."""
    return error_report(_tip_scores(spark, source_dir))


def tip_significance_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """ESS, TSS and explained-share R-squared of the tip line and of the mean baseline."""
    return significance_report(_tip_scores(spark, source_dir))


def lasso_fit(spark: SparkSession, source_dir: str, alpha: float = 1.0) -> DataFrame:
    """L1-penalised line of tip on bill."""
    m = fit_lasso(checks(spark, source_dir), [X], Y, alpha=alpha)
    return literal_table(spark, [(float(alpha), m.coef[0], m.intercept, m.n)], "alpha double, slope double, intercept double, n bigint")


def tweedie_fit(spark: SparkSession, source_dir: str, powers=(0.0, 1.5), alpha: float = 1.0) -> DataFrame:
    """Tweedie fits of tip on bill: identity link at power 0, log link above."""
    df = checks(spark, source_dir)
    rows = []
    for p in powers:
        m = fit_tweedie(df, [X], Y, power=float(p), alpha=alpha)
        rows.append((float(p), float(alpha), m.coef[0], m.intercept, m.n))
    return literal_table(spark, rows, "power double, alpha double, slope double, intercept double, n bigint")


def tip_residual_profile(spark: SparkSession, source_dir: str, bins: int = 20) -> DataFrame:
    """Residuals ``tip - yhat`` per bin of the actual tip."""
    rows = tip_predictions(checks(spark, source_dir))
    return ex.residual_profile(rows, Y, -F.col("residual"), bins=bins)


def bill_density(spark: SparkSession, source_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of the check total on a 200-point grid."""
    return ex.kde_grid(checks(spark, source_dir), X, points=points)


def bill_tip_histograms(spark: SparkSession, source_dir: str, bins: int = 25) -> DataFrame:
    """25-bin histograms of bill and tip on shared edges."""
    return ex.histogram(checks(spark, source_dir), [X, Y], bins=bins, shared=True)


def inverse_scale_roundtrip(spark: SparkSession, source_dir: str, scaler: str = "minmax") -> DataFrame:
    """Scale bill and tip, then return them to original units with the fit."""
    df = checks(spark, source_dir)
    model = fit_linear_scaler(df, [X, Y], scaler)
    scaled = model.transform(df, [X, Y], suffix="_scaled")
    back = model.inverse_columns(scaled, {f"{X}_back": (f"{X}_scaled", X), f"{Y}_back": (f"{Y}_scaled", Y)})
    return back.select("check_id", f"{X}_scaled", f"{Y}_scaled", f"{X}_back", f"{Y}_back")


def add_scaled_tip_columns(spark: SparkSession, source_dir: str, scaler: str = "minmax", seed: int = 123) -> DataFrame:
    """Checks split 76/12/12, scaled copies of bill and tip from train numbers."""
    df = checks(spark, source_dir)
    split = exact_split(df, ["check_id"], (0.12, 0.12), seed=seed)
    out, _ = scale_splits(split, [X, Y], kind=scaler, suffix="_scaled")
    return out


def _fit_scalers(rows: DataFrame, names) -> dict:
    """Every requested scaler of ``total_bill``, fitted from at most two jobs:
    one aggregate for the linear scalers' numbers and one quantile job for
    the median, quartiles and the quantile map's reference points."""
    x = clean_double(rows, X)
    st = rows.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.avg(x).alias("m"), F.stddev_pop(x).alias("s"), F.count(x).alias("n")).first()
    needs_q = [n for n in names if n == "robust" or n.startswith("quantile")]
    q: dict[float, float] = {}
    ref_probs: list[float] = []
    if needs_q and st["n"]:
        m = min(1000, st["n"])
        ref_probs = [0.5] if m == 1 else [j / (m - 1) for j in range(m)]
        probs = sorted(set(ref_probs) | {0.25, 0.5, 0.75})
        q = dict(zip(probs, quantile_table(rows, [X], probs)[X]))
    models = {}
    for name in names:
        if name == "minmax":
            models[name] = LinearScalerModel(name, {X: st["lo"]}, {X: _unit(None if st["lo"] is None else st["hi"] - st["lo"])})
        elif name == "standard":
            models[name] = LinearScalerModel(name, {X: st["m"]}, {X: _unit(st["s"])})
        elif name == "robust":
            models[name] = LinearScalerModel(name, {X: q.get(0.5)}, {X: _unit(None if not q else q[0.75] - q[0.25])})
        elif name in ("quantile_uniform", "quantile_normal"):
            models[name] = QuantileScalerModel({X: [float(q[p]) for p in ref_probs]}, output=name.split("_")[1])
        else:
            raise ValueError(f"unknown scaler {name!r}")
    return models


def _unit(spread):
    """The divisor of a linear scaler: 1 for a zero spread."""
    return None if spread is None else (1.0 if spread == 0 else float(spread))


def _with_scaled(df: DataFrame, model) -> DataFrame:
    """Add ``total_bill_scaled`` beside the original column."""
    copy = df.withColumn(f"{X}_scaled", F.col(X))
    if hasattr(model, "references"):
        model.references[f"{X}_scaled"] = model.references[X]
    else:
        model.centre[f"{X}_scaled"], model.scale[f"{X}_scaled"] = model.centre[X], model.scale[X]
    return model.transform(copy, [f"{X}_scaled"])


def _scaled_ends(spark: SparkSession, model, lo: float, hi: float) -> tuple[float, float]:
    """Image of the original minimum and maximum under a monotone scaler.

    Linear maps are evaluated with the same double arithmetic the projection
    uses; the uniform quantile map sends the ends to 0 and 1; other maps are
    applied to a two-row table by the same expression as the rows.
    """
    if isinstance(model, LinearScalerModel):
        c, k = model.centre[X], model.scale[X]
        return (lo - c) / k, (hi - c) / k
    if model.output == "uniform":
        return 0.0, 1.0
    ends = spark.range(2).select(F.when(F.col("id") == 0, F.lit(lo)).otherwise(F.lit(hi)).cast("double").alias(X))
    vals = [r[0] for r in _with_scaled(ends, model).select(f"{X}_scaled").collect()]
    return min(vals), max(vals)


def scaling_effect(spark: SparkSession, source_dir: str, scalers=("minmax", "standard", "robust", "quantile_uniform"), bins: int = 25) -> DataFrame:
    """For each scaler: bill histograms before and after scaling, and the
    mean scaled value in each original bin."""
    df = checks(spark, source_dir).select(X)
    rows = df.where(clean_double(df, X).isNotNull())
    models = _fit_scalers(rows, list(scalers))
    o_lo, o_hi = ex._raw_ranges(rows, [X])[X]
    parts = []
    for name in scalers:
        model = models[name]
        s_lo, s_hi = _scaled_ends(spark, model, o_lo, o_hi)
        parts.append(_scaling_bins(_with_scaled(rows, model), name, (o_lo, o_hi), (s_lo, s_hi), bins))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _scaling_bins(scaled: DataFrame, name: str, o_range, s_range, bins: int) -> DataFrame:
    """Original and scaled histograms and the mean scaled value per original
    bin, in one pass over the rows."""
    spark = scaled.sparkSession
    o_span = ex.bin_range(*o_range)
    s_span = ex.bin_range(*s_range)
    s = F.col(f"{X}_scaled")
    both = F.array(
        F.struct(F.lit("orig").alias("axis"), ex.bin_index(F.col(X), *o_span, bins).alias("bin"), s.alias("s")),
        F.struct(F.lit("scaled").alias("axis"), ex.bin_index(s, *s_span, bins).alias("bin"), s.alias("s")),
    )
    counted = (
        scaled.select(F.explode(both).alias("_b"))
        .select("_b.*")
        .groupBy("bin")
        .agg(
            F.count_if(F.col("axis") == "orig").alias("orig_count"),
            F.count_if(F.col("axis") == "scaled").alias("scaled_count"),
            F.avg(F.when(F.col("axis") == "orig", F.col("s"))).alias("mean_scaled"),
        )
    )
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counted, "bin", "left").select(
        F.lit(name).alias("scaler"),
        "bin",
        F.coalesce("orig_count", F.lit(0)).cast("long").alias("orig_count"),
        F.coalesce("scaled_count", F.lit(0)).cast("long").alias("scaled_count"),
        "mean_scaled",
    )
