"""Least-squares, lasso, ridge and Tweedie fits from distributed aggregates.

Every fit reads the rows through Spark aggregates; only a summary whose size
depends on the number of features (means, a covariance matrix, a gradient and
Hessian) reaches the driver, where a small dense solve finishes the job.

* Least squares and ridge need one pass: the centred covariance matrix.
* Lasso solves the same covariance problem by coordinate descent.
* Tweedie fits with a log link run Newton steps, one aggregate per step.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulus.functions.columns import clean_double, ref
from tabulus.session import literal_table


@dataclass
class LinearModel:
    """``yhat = intercept + sum(coef[f] * f)``, with the row count used to fit."""

    features: list[str]
    coef: list[float]
    intercept: float
    n: int

    def predict_expr(self, df: DataFrame) -> Column:
        expr = F.lit(self.intercept).cast("double")
        for f, b in zip(self.features, self.coef):
            expr = expr + F.lit(b).cast("double") * clean_double(df, f)
        return expr

    def transform(self, df: DataFrame, out_col: str = "yhat") -> DataFrame:
        return df.withColumn(out_col, self.predict_expr(df))

    def coefficients(self, spark) -> DataFrame:
        rows = [(f, b, int(self.n)) for f, b in [("intercept", self.intercept), *zip(self.features, self.coef)]]
        return literal_table(spark, rows, "term string, coefficient double, n bigint")


# ---------------------------------------------------------------- one predictor


def line_fit(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` over complete rows, per group.

    Returns ``(by..., n, slope, intercept, xbar, ybar, sxx, syy, sxy)``.  A
    constant ``x`` explains nothing: the line is then level at the mean of
    ``y``.  Without complete rows slope and intercept are NULL.
    """
    xv, yv = clean_double(df, x), clean_double(df, y)
    return df.groupBy(*[ref(b) for b in by]).agg(
        F.regr_count(yv, xv).alias("n"),
        F.coalesce(F.regr_slope(yv, xv), F.regr_avgy(yv, xv) * 0).alias("slope"),
        F.coalesce(F.regr_intercept(yv, xv), F.regr_avgy(yv, xv)).alias("intercept"),
        F.regr_avgx(yv, xv).alias("xbar"),
        F.regr_avgy(yv, xv).alias("ybar"),
        F.regr_sxx(yv, xv).alias("sxx"),
        F.regr_syy(yv, xv).alias("syy"),
        F.regr_sxy(yv, xv).alias("sxy"),
    )


def fit_line(df: DataFrame, x: str, y: str) -> LinearModel:
    r = line_fit(df, x, y).first()
    return LinearModel([x], [r["slope"]], r["intercept"], int(r["n"] or 0))


# ---------------------------------------------------------------- moments


@dataclass
class Moments:
    """Population moments of features and target over complete rows."""

    features: list[str]
    n: int
    mean_x: np.ndarray
    mean_y: float
    cov_xx: np.ndarray
    cov_xy: np.ndarray
    var_y: float

    def subset(self, idx: Sequence[int]) -> Moments:
        """The moments of some of the features, in the order of ``idx``."""
        idx = list(idx)
        return replace(
            self,
            features=[self.features[i] for i in idx],
            mean_x=self.mean_x[idx],
            cov_xx=self.cov_xx[np.ix_(idx, idx)],
            cov_xy=self.cov_xy[idx],
        )

    def spreads(self) -> np.ndarray:
        """Population standard deviation per feature; 1 for a constant one."""
        spread = np.sqrt(np.clip(np.diag(self.cov_xx), 0.0, None))
        return np.where(spread > 0, spread, 1.0)

    def standardized(self) -> Moments:
        """The moments after scaling every feature to mean 0 and deviation 1."""
        s = self.spreads()
        return replace(
            self, mean_x=np.zeros(len(s)), cov_xx=self.cov_xx / np.outer(s, s), cov_xy=self.cov_xy / s
        )


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & clean_double(df, c).isNotNull()
    return df.where(cond)


def moments(df: DataFrame, features: Sequence[str], target: str) -> Moments:
    """One aggregate of means and centred (co)variances over complete rows.

    ``covar_pop`` merges partial results with the numerically stable
    co-moment update, so large offsets do not cancel as raw sums would.
    """
    features = list(features)
    rows = complete_rows(df, [*features, target])
    cols = [clean_double(rows, f) for f in features] + [clean_double(rows, target)]
    p = len(features)
    # Stack one row per pair of columns (target last) and aggregate by pair:
    # a few buffer fields per group, so it stays in generated code for any p.
    stacked = [
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), cols[i].alias("a"), cols[j].alias("b"))
        for i in range(p + 1)
        for j in range(i, p + 1)
    ]
    got = (
        rows.select(F.explode(F.array(*stacked)).alias("_p"))
        .select("_p.*")
        .groupBy("i", "j")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("a").alias("ma"), F.covar_pop("a", "b").alias("c"))
        .collect()
    )
    cov = np.zeros((p + 1, p + 1))
    mean = np.zeros(p + 1)
    n = 0
    for r in got:
        i, j = r["i"], r["j"]
        cov[i, j] = cov[j, i] = r["c"] or 0.0
        if i == j:
            mean[i] = r["ma"] or 0.0
        n = int(r["n"])
    return Moments(features, n, mean[:p], float(mean[p]), cov[:p, :p], cov[:p, p].copy(), float(cov[p, p]))


def linear_model(m: Moments, solve: Callable[[Moments], tuple[np.ndarray, float]]) -> LinearModel:
    """The fit that ``solve`` makes of moments already at hand."""
    w, b = solve(m)
    return LinearModel(list(m.features), [float(v) for v in w], float(b), m.n)


def ols_from_moments(m: Moments) -> tuple[np.ndarray, float]:
    """Least squares with an intercept; minimum-norm solution when the
    features are collinear.

    Collinearity is judged on the correlation matrix, so a feature's unit of
    measure never decides whether it takes part.
    """
    if not m.features:
        return np.zeros(0), float(m.mean_y)
    spread = m.spreads()
    sizes, axes = np.linalg.eigh(m.cov_xx / np.outer(spread, spread))
    used = sizes > 1e-12 * max(1.0, sizes[-1])
    w = axes[:, used] @ ((axes[:, used].T @ (m.cov_xy / spread)) / sizes[used]) / spread
    if not used.all():
        # Moving along these directions changes no prediction: take the part of
        # the solution that is at right angles to them.
        idle, _ = np.linalg.qr(axes[:, ~used] / spread[:, None])
        w = w - idle @ (idle.T @ w)
    return w, float(m.mean_y - m.mean_x @ w)


def fit_ols(df: DataFrame, features: Sequence[str], target: str) -> LinearModel:
    return linear_model(moments(df, features, target), ols_from_moments)


def ridge_from_moments(m: Moments, alpha: float) -> tuple[np.ndarray, float]:
    """Minimise ``SSE / 2n + alpha / 2 * |w|^2`` with an unpenalised intercept."""
    p = len(m.features)
    w = np.linalg.solve(m.cov_xx + alpha * np.eye(p), m.cov_xy) if p else np.zeros(0)
    return w, float(m.mean_y - m.mean_x @ w)


def lasso_from_moments(m: Moments, alpha: float, tol: float = 1e-12, max_iter: int = 100000) -> tuple[np.ndarray, float]:
    """Minimise ``SSE / 2n + alpha * |w|_1`` (intercept unpenalised) by
    coordinate descent on the covariance matrix.  For one feature this is
    ``sign(cov) * max(|cov| - alpha, 0) / var``."""
    p = len(m.features)
    w = np.zeros(p)
    c = m.cov_xx
    for _ in range(max_iter):
        delta = 0.0
        for j in range(p):
            if c[j, j] <= 0:
                continue
            rho = m.cov_xy[j] - c[j] @ w + c[j, j] * w[j]
            new = math.copysign(max(abs(rho) - alpha, 0.0), rho) / c[j, j]
            delta = max(delta, abs(new - w[j]) * math.sqrt(c[j, j]))
            w[j] = new
        if delta <= tol * max(1.0, math.sqrt(max(m.var_y, 0.0))):
            break
    return w, float(m.mean_y - m.mean_x @ w)


def lasso_path(m: Moments) -> list[tuple[float, np.ndarray]]:
    """``(alpha, coefficients)`` wherever the set of non-zero coefficients changes.

    As the penalty falls from the point where all are 0, they move on straight
    lines until a feature outside the set explains as much as those inside, or
    one inside reaches 0.  Features that the set already explains, and constant
    ones, stay out.  The last entry is the least-squares fit, at alpha 0.
    """
    c, xy = m.cov_xx, m.cov_xy
    w, signs = np.zeros(len(xy)), np.zeros(len(xy))
    alpha = float(np.abs(xy).max(initial=0.0))
    path, left = [(alpha, w)], None
    small = 1e-10 * max(alpha, 1e-300)
    while alpha > small:
        inside = signs != 0
        rest = xy - c @ w
        for j in np.flatnonzero(~inside & (np.abs(rest) >= alpha - small)):
            held = np.flatnonzero(signs)
            own = c[j, j] - (c[j, held] @ np.linalg.solve(c[np.ix_(held, held)], c[held, j]) if len(held) else 0.0)
            if j != left and own > 1e-10 * c[j, j]:
                signs[j] = np.sign(rest[j])
        held = np.flatnonzero(signs)
        # Coefficients are start - alpha * turn along this stretch.
        start, turn = np.linalg.solve(c[np.ix_(held, held)], np.column_stack([xy[held], signs[held]])).T
        base, lean = xy - c[:, held] @ start, c[:, held] @ turn
        stops = [(0.0, None)]
        for j in np.flatnonzero(signs == 0):
            free = c[j, j] - c[j, held] @ np.linalg.solve(c[np.ix_(held, held)], c[held, j])
            for side in (1, -1):
                if free > 1e-10 * c[j, j] and abs(side - lean[j]) > 1e-12:
                    stops.append((base[j] / (side - lean[j]), None))
        stops += [(s / t, j) for s, t, j in zip(start, turn, held) if t]
        alpha, left = max(s for s in stops if s[0] < alpha - small)
        alpha = alpha if alpha > small else 0.0
        w = np.zeros(len(xy))
        w[held] = start - alpha * turn
        if left is not None:
            w[left] = signs[left] = 0.0
        path.append((alpha, w))
    return path


def fit_lasso(df: DataFrame, features: Sequence[str], target: str, alpha: float = 1.0) -> LinearModel:
    return linear_model(moments(df, features, target), lambda m: lasso_from_moments(m, alpha))


def fit_ridge(df: DataFrame, features: Sequence[str], target: str, alpha: float = 1.0) -> LinearModel:
    return linear_model(moments(df, features, target), lambda m: ridge_from_moments(m, alpha))


# ---------------------------------------------------------------- Tweedie


@dataclass
class TweedieModel:
    """A fitted mean; ``deviance`` is the mean unit deviance over the fitted rows."""

    features: list[str]
    coef: list[float]
    intercept: float
    n: int
    power: float
    alpha: float
    deviance: float | None = None

    def predict_expr(self, df: DataFrame) -> Column:
        eta = F.lit(float(self.intercept))
        for f, b in zip(self.features, self.coef):
            eta = eta + F.lit(float(b)) * clean_double(df, f)
        return eta if self.power == 0 else F.exp(eta)


def unit_deviance(y: Column, mu: Column, power: float) -> Column:
    """Tweedie unit deviance of positive ``y`` for ``power >= 1``."""
    if power == 1:
        return 2.0 * (y * F.log(y / mu) - y + mu)
    if power == 2:
        return 2.0 * (F.log(mu / y) + y / mu - 1.0)
    return 2.0 * (
        F.pow(y, F.lit(2.0 - power)) / ((1 - power) * (2 - power))
        - y * F.pow(mu, F.lit(1.0 - power)) / (1 - power)
        + F.pow(mu, F.lit(2.0 - power)) / (2 - power)
    )


def _newton_step(gradient: np.ndarray, observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """The Newton step where the surface is convex, else the scoring step.

    Above power 2 the observed Hessian can have negative directions far from
    the optimum; its expectation never has.  Directions without any curvature
    (constant or collinear features) are left alone.
    """
    lowest = np.linalg.eigvalsh(observed)[0]
    h = observed if lowest > -1e-9 * np.abs(observed).max() else expected
    return np.linalg.lstsq(h, gradient, rcond=1e-12)[0]


def fit_tweedie(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    power: float = 0.0,
    alpha: float = 1.0,
    tol: float = 1e-6,
    max_iter: int = 100,
) -> TweedieModel:
    """Minimise ``(1 / 2n) sum d_p(y, mu) + alpha / 2 * |w|^2``.

    Power 0 is the normal family with an identity link: ridge, solved from one
    covariance aggregate.  From power 1 (Poisson) over 2 (gamma) to 3 (inverse
    Gaussian) and beyond the link is log and only rows with ``y > 0`` count.
    That fit runs damped Newton steps, each one aggregate over the rows, on
    standardised features and a target divided by its mean, so that neither
    units nor offsets decide how well it converges.
    """
    features = list(features)
    if power == 0:
        m = moments(df, features, target)
        w, b = ridge_from_moments(m, alpha)
        return TweedieModel(features, [float(v) for v in w], b, m.n, power, alpha)
    if power < 1.0:
        raise ValueError("a Tweedie power is 0 or at least 1")
    rows = complete_rows(df, [*features, target])
    rows = rows.where(clean_double(rows, target) > 0)
    p = len(features)
    raw = [clean_double(rows, f) for f in features]
    base = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(clean_double(rows, target)).alias("my"),
        *[F.avg(x).alias(f"m{i}") for i, x in enumerate(raw)],
        *[F.stddev_pop(x).alias(f"s{i}") for i, x in enumerate(raw)],
    ).first()
    n = int(base["n"])
    if n == 0:
        return TweedieModel(features, [0.0] * p, float("nan"), 0, power, alpha)
    unit = base["my"]
    centre = np.array([base[f"m{i}"] for i in range(p)])
    spread = np.array([base[f"s{i}"] or 1.0 for i in range(p)])
    y = clean_double(rows, target) / F.lit(unit)
    design = [F.lit(1.0)] + [(x - F.lit(float(c))) / F.lit(float(s)) for x, c, s in zip(raw, centre, spread)]
    # The penalty of the stated problem, in the units of the scaled one.
    penalty = np.concatenate([[0.0], alpha * unit ** (power - 2.0) / spread**2])
    pairs = [(i, j) for i in range(p + 1) for j in range(i, p + 1)]

    def measure(b: np.ndarray):
        """Objective, gradient, observed and expected Hessian, deviance."""
        eta = F.lit(float(b[0]))
        for x, c in zip(design[1:], b[1:]):
            eta = eta + F.lit(float(c)) * x
        point = rows.select(y.alias("y"), F.exp(eta).alias("mu"), *[x.alias(f"x{i}") for i, x in enumerate(design)])
        low = F.pow("mu", F.lit(1.0 - power))
        high = low * F.col("mu")
        point = point.select(
            "*",
            unit_deviance(F.col("y"), F.col("mu"), power).alias("dev"),
            (high - low * F.col("y")).alias("slope"),
            ((2.0 - power) * high - (1.0 - power) * F.col("y") * low).alias("observed"),
            high.alias("expected"),
        )
        r = point.agg(
            F.avg("dev").alias("dev"),
            *[F.avg(F.col(f"x{i}") * F.col("slope")).alias(f"g{i}") for i in range(p + 1)],
            *[
                F.avg(F.col(f"x{i}") * F.col(f"x{j}") * F.col(kind)).alias(f"{kind}{i}_{j}")
                for kind in ("observed", "expected")
                for i, j in pairs
            ],
        ).first()
        hessians = []
        for kind in ("observed", "expected"):
            h = np.diag(penalty)
            for i, j in pairs:
                h[i, j] += r[f"{kind}{i}_{j}"]
                h[j, i] = h[i, j]
            hessians.append(h)
        gradient = np.array([r[f"g{i}"] for i in range(p + 1)]) + penalty * b
        return 0.5 * r["dev"] + 0.5 * float(penalty @ b**2), gradient, *hessians, r["dev"]

    beta = np.zeros(p + 1)
    objective, *slopes, deviance = measure(beta)
    for _ in range(max_iter):
        step = _newton_step(*slopes)
        # Each trial point also yields the next derivatives; halve the step
        # until the objective descends, up to the rounding of its sum.
        while True:
            trial = beta - step
            trial_objective, *trial_slopes, trial_deviance = measure(trial)
            moved = float(np.max(np.abs(step)))
            if trial_objective <= objective + 1e-12 * abs(objective) or not moved >= tol:
                break
            step = step / 2.0
        beta, objective, slopes, deviance = trial, trial_objective, trial_slopes, trial_deviance
        if not moved >= tol:
            break
    w = beta[1:] / spread
    intercept = float(beta[0] + math.log(unit) - centre @ w)
    return TweedieModel(features, [float(v) for v in w], intercept, n, power, alpha, deviance * unit ** (2.0 - power))
