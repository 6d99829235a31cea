"""Least squares written as a formula, with text labels and codes as features.

``"tip ~ total_bill * time + day"`` fits a tip on the bill, the meal, their
products and the day.  Rows with the same labels differ only in their numbers,
so one aggregate per combination of labels holds all that the fit needs, and
no wide table of 0/1 columns is ever built.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulus.functions.columns import clean_value, is_numeric, ref
from tabulus.functions.student import t_critical, t_two_sided
from tabulus.operators.regression import Moments, complete_rows, ols_from_moments
from tabulus.session import literal_table

#: Combinations of labels that a fit takes; each costs one row on the driver.
MAX_CELLS = 100_000

COLUMNS = "formula string, term string, n long, coefficient double, std_error double, t double, p double, low double, high double"


@dataclass(frozen=True)
class Term:
    """A product of numeric columns, counted only where labels have given values."""

    numbers: tuple[str, ...]
    labels: tuple[tuple[str, object], ...]

    @property
    def name(self) -> str:
        return ":".join([*self.numbers, *[f"{c}={v}" for c, v in self.labels]])


def read_formula(formula: str, df: DataFrame) -> tuple[str, list[tuple[str, ...]], list[str]]:
    """``(target, products of columns, columns that hold labels)``.

    ``a * b`` stands for both columns and their product, ``a:b`` for the product
    alone.  ``C(x)`` and text columns hold labels.
    """
    target, _, right = (part.strip() for part in formula.partition("~"))
    products, labels = [], set()
    for part in right.split("+"):
        factors = [[f.strip() for f in group.split(":")] for group in part.split("*")]
        for size in range(1, len(factors) + 1):
            for chosen in combinations(factors, size):
                names = []
                for f in sum(chosen, []):
                    name = f[2:-1].strip() if f.startswith("C(") else f
                    if name != f or not is_numeric(df.schema[name].dataType):
                        labels.add(name)
                    names.append(name)
                if tuple(names) not in products:
                    products.append(tuple(names))
    return target, products, sorted(labels)


@dataclass
class FormulaFit:
    """Fitted terms with everything needed to test them and to predict."""

    formula: str
    terms: list[Term]
    levels: dict[str, list]
    n: int
    coefficients: np.ndarray
    errors: np.ndarray

    def table(self, spark) -> DataFrame:
        """One row per term with its error, t, two-sided p and 95 % interval."""
        df, rows = self.n - len(self.terms), []
        bound = t_critical(df) if df > 0 else None
        for term, b, e in zip(self.terms, self.coefficients.tolist(), self.errors.tolist()):
            name = term.name or "Intercept"
            if bound is None or not np.isfinite(e):
                rows.append((self.formula, name, self.n, b if self.n else None, None, None, None, None, None))
                continue
            t = b / e if e else None
            p = None if t is None else t_two_sided(t, df)
            rows.append((self.formula, name, self.n, b, e, t, p, b - bound * e, b + bound * e))
        return literal_table(spark, rows, COLUMNS)

    def predict(self, df: DataFrame) -> Column:
        """Fitted value of other rows; NULL for a label that the fit never met."""
        out = F.lit(0.0)
        for term, b in zip(self.terms, self.coefficients.tolist()):
            value = F.lit(b)
            for c in term.numbers:
                value = value * clean_value(df, c).cast("double")
            for c, v in term.labels:
                value = F.when(clean_value(df, c) == F.lit(v), value).otherwise(0.0)
            out = out + value
        known = F.lit(self.n > 0)
        for c in {c for t in self.terms for c in t.numbers}:
            known = known & clean_value(df, c).isNotNull()
        for c, levels in self.levels.items():
            known = known & clean_value(df, c).isin(levels)
        return F.when(known, out)


def _cell_moments(rows: DataFrame, target: str, numbers: list[tuple[str, ...]], labels: list[str]) -> list:
    """Count, means and covariances of the number products per combination of labels."""
    columns = []
    for names in [*numbers, (target,)]:
        value = F.lit(1.0)
        for c in names:
            value = value * ref(c).cast("double")
        columns.append(value)
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    cells = rows.groupBy(*[ref(c) for c in labels]).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(c) for c in columns]).alias("mean"),
        F.array(*[F.covar_pop(columns[i], columns[j]) for i, j in pairs]).alias("cov"),
    )
    found = cells.limit(MAX_CELLS + 1).collect()
    if len(found) > MAX_CELLS:
        raise ValueError(f"{labels} have more than {MAX_CELLS} combinations of values")
    out = []
    for r in found:
        cov = np.zeros((len(columns), len(columns)))
        for (i, j), c in zip(pairs, r["cov"]):
            cov[i, j] = cov[j, i] = c or 0.0
        out.append((dict(zip(labels, r)), r["n"], np.array([m or 0.0 for m in r["mean"]]), cov))
    return [cell for cell in out if cell[1]]


def fit_formula(df: DataFrame, formula: str) -> FormulaFit:
    """Fit by least squares with an intercept over the rows that miss no named column.

    A column of labels gives one 0/1 term for each value but the smallest.
    Collinear terms share the smallest coefficients that fit.
    """
    target, products, labels = read_formula(formula, df)
    named = sorted({target, *labels, *[c for p in products for c in p]})
    rows = df.select(*[clean_value(df, c).alias(c) for c in named])
    rows = complete_rows(rows.where(" and ".join(f"`{c}` is not null" for c in labels) or "true"), [c for c in named if c not in labels])
    numbers = list(dict.fromkeys(tuple(c for c in p if c not in labels) for p in products))
    cells = _cell_moments(rows, target, numbers, labels)
    levels = {c: sorted({cell[0][c] for cell in cells}) for c in labels}

    terms = [Term((), ())]
    for p in products:
        kinds = [c for c in p if c in labels]
        terms += [Term(tuple(c for c in p if c not in labels), tuple(zip(kinds, v))) for v in product(*[levels[c][1:] for c in kinds])]

    at = np.array([numbers.index(t.numbers) for t in terms[1:]] + [len(numbers)])
    n = sum(cell[1] for cell in cells)
    seen = [np.array([all(values[c] == v for c, v in t.labels) for t in terms[1:]] + [True]) for values, *_ in cells]
    means = [on * mean[at] for on, (_, _, mean, _) in zip(seen, cells)]
    mean = sum((cell[1] / n * m for cell, m in zip(cells, means)), np.zeros(len(at)))
    cov = np.zeros((len(at), len(at)))
    for on, m, (_, k, _, inside) in zip(seen, means, cells):
        cov += k / n * (np.outer(on, on) * inside[np.ix_(at, at)] + np.outer(m - mean, m - mean))
    m = Moments([t.name for t in terms[1:]], n, mean[:-1], float(mean[-1]), cov[:-1, :-1], cov[:-1, -1], float(cov[-1, -1]))
    w, b = ols_from_moments(m)

    left, df_left = max(m.var_y - float(w @ m.cov_xy), 0.0) * n, n - len(terms)
    errors = np.full(len(terms), np.nan)
    if df_left > 0:
        s = m.spreads()
        inverse = np.linalg.pinv(m.cov_xx / np.outer(s, s), rcond=1e-12, hermitian=True) / np.outer(s, s)
        spread = np.concatenate([[1 + m.mean_x @ inverse @ m.mean_x], np.diag(inverse)])
        errors = np.sqrt(left / df_left * spread / n)
    return FormulaFit(formula, terms, levels, n, np.concatenate([[b], w]), errors)
