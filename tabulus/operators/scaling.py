"""Feature scaling fitted on one set of rows and applied to any other.

A fitted scaler is a few numbers per column that come back from one aggregate;
applying it is a projection, so it works the same on a batch or a streaming
DataFrame.  Linear scalers pass NULL through, never clip, and divide by 1
when a column's spread is zero.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.ml.feature import Bucketizer
from pyspark.sql import functions as F

from tabulus.functions.columns import clean_double, nan_to_null, ref, with_normal_scores
from tabulus.operators.quantiles import quantile_table
from tabulus.session import literal_table

LINEAR_KINDS = ("minmax", "standard", "robust")


@dataclass
class LinearScalerModel:
    """``scaled = (x - centre) / scale`` per column."""

    kind: str
    centre: dict[str, float | None]
    scale: dict[str, float | None]
    suffix: str = ""

    def expr(self, df: DataFrame, c: str) -> Column:
        centre, scale = self.centre[c], self.scale[c]
        if centre is None or scale is None:
            return F.lit(None).cast("double")
        return (clean_double(df, c) - F.lit(centre)) / F.lit(scale)

    def transform(self, df: DataFrame, cols: Sequence[str] | None = None, suffix: str | None = None) -> DataFrame:
        """Replace each column by its scaled value, or add ``<col><suffix>`` beside it."""
        cols = list(cols or self.centre)
        sfx = self.suffix if suffix is None else suffix
        return df.withColumns({f"{c}{sfx}": self.expr(df, c) for c in cols})

    def inverse_expr(self, x: Column, c: str) -> Column:
        centre, scale = self.centre[c], self.scale[c]
        if centre is None or scale is None:
            return F.lit(None).cast("double")
        return nan_to_null(x) * F.lit(scale) + F.lit(centre)

    def inverse_columns(self, df: DataFrame, spec: dict[str, tuple[str, str]]) -> DataFrame:
        """``{output: (scaled column, fitted column)}`` back to original units."""
        return df.withColumns({out: self.inverse_expr(ref(src), fit) for out, (src, fit) in spec.items()})

    def params(self, spark) -> DataFrame:
        """The fitted numbers as a table ``(feature, centre, scale)``."""
        rows = [(c, self.centre[c], self.scale[c]) for c in self.centre]
        return literal_table(spark, rows, "feature string, centre double, scale double")


def _nonzero(v: float | None) -> float | None:
    if v is None:
        return None
    return 1.0 if v == 0 or math.isnan(v) else float(v)


def fit_linear_scaler(df: DataFrame, cols: Sequence[str], kind: str = "standard") -> LinearScalerModel:
    """Fit a min-max, standard (population std) or robust (median / IQR) scaler."""
    cols = list(cols)
    if kind == "minmax":
        aggs = []
        for i, c in enumerate(cols):
            v = clean_double(df, c)
            aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
        r = df.agg(*aggs).first()
        centre = {c: r[f"lo{i}"] for i, c in enumerate(cols)}
        scale = {
            c: _nonzero(None if r[f"lo{i}"] is None else r[f"hi{i}"] - r[f"lo{i}"]) for i, c in enumerate(cols)
        }
    elif kind == "standard":
        aggs = []
        for i, c in enumerate(cols):
            v = clean_double(df, c)
            aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
        r = df.agg(*aggs).first()
        centre = {c: r[f"m{i}"] for i, c in enumerate(cols)}
        scale = {c: _nonzero(r[f"s{i}"]) for i, c in enumerate(cols)}
    elif kind == "robust":
        q = quantile_table(df, cols, [0.25, 0.5, 0.75])
        centre = {c: q[c][1] for c in cols}
        scale = {c: _nonzero(None if q[c][0] is None else q[c][2] - q[c][0]) for c in cols}
    else:
        raise ValueError(f"unknown scaler {kind!r}; expected one of {LINEAR_KINDS}")
    return LinearScalerModel(kind, centre, scale)


def scale_columns(df: DataFrame, cols: Sequence[str], kind: str = "standard") -> DataFrame:
    """Fit on all rows of ``df`` and replace ``cols`` by their scaled values."""
    return fit_linear_scaler(df, cols, kind).transform(df, cols)


def scale_splits(
    df: DataFrame, cols: Sequence[str], kind: str = "standard", split_col: str = "split", fit_on: str = "train",
    suffix: str = "",
) -> tuple[DataFrame, LinearScalerModel]:
    """Fit on the ``fit_on`` split only and scale every split with those numbers.

    With an empty ``suffix`` the features are replaced; otherwise scaled
    copies named ``<col><suffix>`` are appended beside the originals.
    """
    model = fit_linear_scaler(df.where(F.col(split_col) == fit_on), cols, kind)
    return model.transform(df, cols, suffix=suffix), model


# ---------------------------------------------------------------- quantile maps


@dataclass
class QuantileScalerModel:
    """Maps values through the fitted empirical distribution.

    ``references[c]`` holds ``m`` quantiles at levels ``i / (m - 1)``.  A value
    between two distinct reference points is interpolated linearly; a value
    equal to a run of repeated points gets the midpoint of the run's levels;
    values at or beyond the ends get 0 or 1.  With ``output='normal'`` the
    level is clipped to ``[1e-7, 1 - 1e-7]`` and sent through the inverse
    standard normal CDF.
    """

    references: dict[str, list[float]]
    output: str = "uniform"
    clip: float = 1e-7
    extra: dict = field(default_factory=dict)

    def transform(self, df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
        """Replace each column by its level (or normal score).

        The distinct reference points become ``Bucketizer`` splits, so each
        row finds its interval by a binary search in the JVM; small literal
        arrays then give the interval's end points and the first and last
        level of each run of repeated points.
        """
        cols = [c for c in (cols or self.references)]
        names = {c: (f"__x{i}", f"__b{i}") for i, c in enumerate(cols)}
        out = df.withColumns({names[c][0]: clean_double(df, c) for c in cols})
        active = [c for c in cols if self.references[c]]
        if active:
            splits = [[float("-inf"), *sorted(set(self.references[c])), float("inf")] for c in active]
            out = Bucketizer(
                splitsArray=splits,
                inputCols=[names[c][0] for c in active],
                outputCols=[names[c][1] for c in active],
                handleInvalid="keep",
            ).transform(out)
        levels = {}
        for c in cols:
            x = F.col(names[c][0])
            levels[c] = self._level(x, F.col(names[c][1]), self.references[c]) if self.references[c] else F.lit(None).cast("double")
        temps = [n for c in cols for n in names[c] if n in out.columns]
        out = out.withColumns(levels).drop(*temps)
        if self.output != "normal":
            return out
        clipped = {
            c: F.when(F.col(c).isNotNull(), F.least(F.greatest(F.col(c), F.lit(self.clip)), F.lit(1.0 - self.clip)))
            for c in cols
        }
        return with_normal_scores(out, clipped)

    @staticmethod
    def _level(x: Column, bucket: Column, refs: list[float]) -> Column:
        q = [float(v) for v in refs]
        m = len(q)
        uniq = sorted(set(q))
        first = {v: q.index(v) for v in uniq}
        last = {v: m - 1 - q[::-1].index(v) for v in uniq}
        u = F.array(*[F.lit(v) for v in uniq])
        runs_first = F.array(*[F.lit(first[v]) for v in uniq])
        runs_last = F.array(*[F.lit(last[v]) for v in uniq])
        j = bucket.cast("int")
        # Bucket j holds [u(j-1), u(j)); the value sits on u(j-1) or after it.
        below = F.get(u, j - 1)
        above = F.get(u, j)
        denom = F.lit(float(max(m - 1, 1)))
        on_point = (F.get(runs_first, j - 1) + F.get(runs_last, j - 1)).cast("double") / F.lit(2.0) / denom
        between = (F.get(runs_last, j - 1).cast("double") + (x - below) / (above - below)) / denom
        return (
            F.when(x.isNull(), F.lit(None).cast("double"))
            .when(x <= F.lit(q[0]), F.lit(0.0))
            .when(x >= F.lit(q[-1]), F.lit(1.0))
            .when(x == below, on_point)
            .otherwise(between)
        )


def settle_run_ends(values: list[float], n: int) -> list[float]:
    """Undo rounding where a reference point falls on a whole position.

    Quantiles of ``n`` values are read at position ``p * (n - 1)``.  Rounding
    can put a whole position a hair below or above, which mixes in a trace of
    the next value and would cut the end off a run of equal reference points.
    """
    out, last = list(values), len(values) - 1
    for j in range(1, last):
        whole, rest = divmod(j * (n - 1), last)
        beside = j + (1 if j / last * (n - 1) < whole else -1)
        if not rest and j / last * (n - 1) != whole and math.isclose(values[j], values[beside], rel_tol=1e-12):
            out[j] = values[beside]
    return out


def fit_quantile_scaler(
    df: DataFrame, cols: Sequence[str], n_quantiles: int = 1000, output: str = "uniform"
) -> QuantileScalerModel:
    """Fit ``min(n_quantiles, n)`` reference quantiles per column over all rows."""
    cols = list(cols)
    counts = df.agg(*[F.count(clean_double(df, c)).alias(f"n{i}") for i, c in enumerate(cols)]).first()
    refs: dict[str, list[float]] = {}
    by_n: dict[int, list[str]] = {}
    for i, c in enumerate(cols):
        if counts[f"n{i}"]:
            by_n.setdefault(counts[f"n{i}"], []).append(c)
        else:
            refs[c] = []
    # Columns with the same number of values share one quantile job.
    for n, group in by_n.items():
        m = min(n_quantiles, n)
        probs = [0.5] if m == 1 else [j / (m - 1) for j in range(m)]
        table = quantile_table(df, group, probs)
        for c in group:
            refs[c] = settle_run_ends([float(v) for v in table[c]], n)
    return QuantileScalerModel(refs, output=output)


# ---------------------------------------------------------------- power transform


def _yeo_johnson(x: Column, lam: float) -> Column:
    """Yeo-Johnson transform; powers are taken as ``exp(l * log1p(|x|))``,
    which is several times cheaper than a general ``pow``."""
    pos = x >= 0
    lp = F.log1p(F.abs(x))
    if abs(lam) < 1e-12:
        p = lp
    else:
        p = (F.exp(F.lit(lam) * lp) - 1.0) / F.lit(lam)
    if abs(lam - 2.0) < 1e-12:
        n = -lp
    else:
        n = -(F.exp(F.lit(2.0 - lam) * lp) - 1.0) / F.lit(2.0 - lam)
    return F.when(pos, p).otherwise(n)


def yeo_johnson_lambda(df: DataFrame, col: str, lo: float = -2.0, hi: float = 2.0, tol: float = 1e-3) -> float:
    """Lambda maximising the Yeo-Johnson profile log-likelihood of a normal fit.

    ``llf(l) = -n/2 log(var_pop(T_l(x))) + (l - 1) sum(sign(x) log1p(|x|))``.
    Each pass evaluates a grid of 21 lambdas in one aggregate (few enough
    buffer fields to stay in generated code) around the best point of the
    previous pass; a parabola through the last three best points refines the
    answer well below ``tol`` without another pass.
    """
    x = clean_double(df, col)
    base = df.agg(
        F.count(x).alias("n"), F.sum(F.signum(x) * F.log1p(F.abs(x))).alias("s")
    ).first()
    n, s = base["n"], base["s"]
    if not n:
        return float("nan")

    def scores(grid: list[float]) -> list[tuple[float, float]]:
        r = df.agg(*[F.var_pop(_yeo_johnson(x, lam)).alias(f"v{i}") for i, lam in enumerate(grid)]).first()
        out = []
        for i, lam in enumerate(grid):
            v = r[f"v{i}"]
            if v is None or v <= 0 or math.isnan(v) or math.isinf(v):
                continue
            out.append((lam, -n / 2.0 * math.log(v) + (lam - 1.0) * s))
        return out

    step = (hi - lo) / 20.0
    grid = [lo + i * step for i in range(21)]
    while True:
        found = scores(grid)
        if not found:
            return float("nan")
        best_i = max(range(len(found)), key=lambda i: found[i][1])
        best = found[best_i][0]
        if step <= 10 * tol:
            if 0 < best_i < len(found) - 1:
                (l0, f0), (l1, f1), (l2, f2) = found[best_i - 1 : best_i + 2]
                denom = (l0 - l1) * (l0 - l2) * (l1 - l2)
                a = (l2 * (f1 - f0) + l1 * (f0 - f2) + l0 * (f2 - f1)) / denom
                b = (l2 * l2 * (f0 - f1) + l1 * l1 * (f2 - f0) + l0 * l0 * (f1 - f2)) / denom
                if a < 0:
                    best = min(max(-b / (2 * a), l0), l2)
            return min(max(best, lo), hi)
        new_step = step / 10.0
        start = max(lo, best - step)
        grid = [start + i * new_step for i in range(21) if start + i * new_step <= min(hi, best + step) + 1e-12]
        step = new_step


def power_transform(df: DataFrame, col: str, out_col: str = "transformed") -> tuple[DataFrame, float]:
    """Yeo-Johnson transform at the fitted lambda, standardised (mean, population std).

    Rows with a missing value are dropped.
    """
    lam = yeo_johnson_lambda(df, col)
    x = clean_double(df, col)
    rows = df.where(x.isNotNull())
    t = _yeo_johnson(clean_double(rows, col), lam)
    st = rows.agg(F.avg(t).alias("m"), F.stddev_pop(t).alias("s")).first()
    scale = _nonzero(st["s"]) or 1.0
    return rows.withColumn(out_col, (t - F.lit(st["m"])) / F.lit(scale)), lam
