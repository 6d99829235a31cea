"""Interquartile outlier fences applied column by column."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulus.functions.columns import clean_double, ref
from tabulus.session import materialize_small
from tabulus.operators.quantiles import PROB, VALUE, _null_safe_join, exact_quantiles, quantile_values


def fence_bounds(df: DataFrame, col: str, k: float = 1.5) -> tuple[float | None, float | None]:
    """The two bounds of one column over the whole table, or None without values."""
    q1, q3 = quantile_values(df, col, [0.25, 0.75])
    if q1 is None:
        return None, None
    if q1 == q3:
        warnings.warn(f"column {col!r} has zero IQR; the fence drops every row", stacklevel=3)
    return q1 - k * (q3 - q1), q3 + k * (q3 - q1)


def dropped_by_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """The rows that ``iqr_fence`` would drop, each with the fence that dropped it.

    Adds ``step`` (from 1), ``column_name``, ``value``, ``lower``, ``upper`` and
    ``reason``: ``missing``, ``low`` or ``high``.  The bounds are found one after the
    other; then one pass sorts out all rows.
    """
    kept, steps = df, []
    for step, c in enumerate(cols, 1):
        lo, hi = fence_bounds(kept, c, k)
        x = clean_double(df, c)
        lower, upper = F.lit(lo).cast("double"), F.lit(hi).cast("double")
        fails = x.isNull() | F.lit(lo is None) | ~((x > lower) & (x < upper))
        reason = F.when(x.isNull(), "missing").when(x <= lower, "low").otherwise("high")
        names = ("step", "column_name", "value", "lower", "upper", "reason")
        about = F.struct(*[v.alias(n) for n, v in zip(names, (F.lit(step), F.lit(c), x, lower, upper, reason))])
        steps.append(F.when(fails, about))
        kept = kept.where(F.lit(False)) if lo is None else kept.where((ref(c) > F.lit(lo)) & (ref(c) < F.lit(hi)))
    return df.withColumn("_fence", F.coalesce(*steps)).where("_fence is not null").select(*[ref(c) for c in df.columns], "_fence.*")


def iqr_fence(
    df: DataFrame,
    cols: Sequence[str],
    k: float = 1.5,
    by: Sequence[str] = (),
) -> DataFrame:
    """Keep rows with ``q1 - k*iqr < x < q3 + k*iqr`` for each column in turn.

    The quartiles of each column are taken over the rows that the earlier
    columns kept, so the order of ``cols`` matters and the passes cannot be
    merged.  Bounds are strict, a NULL or NaN in a fenced column drops the
    row, and a zero IQR drops every row of the group (a warning says so).

    With ``by`` the quartiles and bounds are computed per group and attached
    to each row by a join on the group key; without it the two bounds come
    back to the driver and the filter is a literal predicate that the scan
    can push down.
    """
    out = df
    by = list(by)
    for c in cols:
        x = clean_double(out, c)
        if not by:
            lo, hi = fence_bounds(out, c, k)
            if lo is None:
                out = out.where(F.lit(False))
                continue
            # Compare the raw column so the scan can skip row groups by their
            # statistics.  Spark orders NaN above every number, so with finite
            # bounds ``x < hi`` already rejects NaN, and NULL fails both tests.
            raw = ref(c)
            out = out.where((raw > F.lit(lo)) & (raw < F.lit(hi)))
        else:
            q = exact_quantiles(out, [c], [0.25, 0.75], by=by)
            bounds = q.groupBy(*by).agg(
                F.first(F.when(F.col(PROB) == 0.25, F.col(VALUE)), ignorenulls=True).alias("_q1"),
                F.first(F.when(F.col(PROB) == 0.75, F.col(VALUE)), ignorenulls=True).alias("_q3"),
            ).select(
                *by,
                (F.col("_q1") - F.lit(k) * (F.col("_q3") - F.col("_q1"))).alias("_lo"),
                (F.col("_q3") + F.lit(k) * (F.col("_q3") - F.col("_q1"))).alias("_hi"),
            )
            bounds = materialize_small(bounds)
            cols_before = out.columns
            joined = _null_safe_join(out, bounds, by)
            out = joined.where((x > F.col("_lo")) & (x < F.col("_hi"))).select(*cols_before)
    return out


__all__ = ["dropped_by_fences", "fence_bounds", "iqr_fence"]
