"""Column expressions shared by the operators.

Everything here builds a ``Column`` from built-in functions, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote(name: str) -> str:
    """Back-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def ref(name: str) -> Column:
    """Reference a column by its exact name, even one containing a dot."""
    return F.col(quote(name))


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the numeric columns of ``df`` in table order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in skip]


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL, so that aggregates and comparisons skip it."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def clean_value(df: DataFrame, name: str) -> Column:
    """The column as a value with NaN read as missing (floating columns only)."""
    c = ref(name)
    return nan_to_null(c) if is_floating(df.schema[name].dataType) else c


def clean_double(df: DataFrame, name: str) -> Column:
    """The column cast to double with NaN read as missing."""
    return nan_to_null(ref(name).cast("double")) if is_numeric(df.schema[name].dataType) else ref(name)


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for a floating column."""
    c = ref(name)
    if is_floating(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def round_half_even(c: ColumnOrName, digits: int = 0) -> Column:
    """Round to ``digits`` places, halves to even on the binary value.

    ``F.round`` rounds halves up and ``F.bround`` rounds the decimal
    expansion, so 1.015 would become 1.02; scaling, ``rint`` and scaling back
    gives 1.01 like the usual numeric libraries.
    """
    c = _col(c)
    if digits == 0:
        return F.rint(c)
    factor = float(10**digits)
    return F.rint(c * F.lit(factor)) / F.lit(factor)


def safe_divide(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a / b`` that is NULL, not an error, when ``b`` is zero or missing."""
    return F.try_divide(_col(a), _col(b))


def ratio(a: ColumnOrName, b: ColumnOrName, digits: int = 2) -> Column:
    """One column over another, rounded half to even."""
    return round_half_even(safe_divide(nan_to_null(_col(a)), nan_to_null(_col(b))), digits)


def indicator(c: ColumnOrName, label) -> Column:
    """1 where the column equals ``label`` exactly, otherwise 0 (NULL gives 0)."""
    return F.coalesce((_col(c) == F.lit(label)).cast("int"), F.lit(0))


def log10_positive(c: ColumnOrName) -> Column:
    """Base-10 logarithm; NULL for NULL, NaN, zero and negative input."""
    v = nan_to_null(_col(c))
    return F.when(v > 0, F.log10(v))


def amount_per_year(amount: ColumnOrName, start_year: ColumnOrName, as_of_year: int | None = None) -> Column:
    """``amount / (as_of_year - start_year)`` rounded half to even to whole units.

    NULL when either input is missing or the age is zero; ``as_of_year``
    defaults to the current year.
    """
    year = F.year(F.current_date()) if as_of_year is None else F.lit(int(as_of_year))
    age = year.cast("double") - nan_to_null(_col(start_year))
    return round_half_even(safe_divide(nan_to_null(_col(amount)), age), 0)


def polynomial_terms(names: dict[str, ColumnOrName]) -> list[Column]:
    """Degree-2 expansion: each input, its square and each pairwise product.

    ``names`` maps a short output name to an input column; outputs are the
    inputs, then ``<n>_sq``, then ``<a>_<b>`` for each pair in input order.
    A missing input makes every term that uses it missing.
    """
    keys = list(names)
    vals = {k: nan_to_null(_col(v).cast("double")) for k, v in names.items()}
    out = [vals[k].alias(k) for k in keys]
    out += [(vals[k] * vals[k]).alias(f"{k}_sq") for k in keys]
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            out.append((vals[a] * vals[b]).alias(f"{a}_{b}"))
    return out


# Coefficients of Wichura's algorithm AS 241 (PPND16, Applied Statistics 37,
# 1988) for the inverse standard normal CDF, highest power first.  Central
# region |p - 0.5| <= 0.425, then the two tail regions r <= 5 and r > 5.
_AS241_CENTRAL_NUM = [
    2509.0809287301226727, 33430.575583588128105, 67265.770927008700853, 45921.953931549871457,
    13731.693765509461125, 1971.5909503065514427, 133.14166789178437745, 3.387132872796366608,
]
_AS241_CENTRAL_DEN = [
    5226.495278852854561, 28729.085735721942674, 39307.89580009271061, 21213.794301586595867,
    5394.1960214247511077, 687.1870074920579083, 42.313330701600911252, 1.0,
]
_AS241_NEAR_NUM = [
    7.7454501427834140764e-4, 0.0227238449892691845833, 0.24178072517745061177, 1.27045825245236838258,
    3.64784832476320460504, 5.7694972214606914055, 4.6303378461565452959, 1.42343711074968357734,
]
_AS241_NEAR_DEN = [
    1.05075007164441684324e-9, 5.475938084995344946e-4, 0.0151986665636164571966, 0.14810397642748007459,
    0.68976733498510000455, 1.6763848301838038494, 2.05319162663775882187, 1.0,
]
_AS241_FAR_NUM = [
    2.01033439929228813265e-7, 2.71155556874348757815e-5, 0.0012426609473880784386, 0.026532189526576123093,
    0.29656057182850489123, 1.7848265399172913358, 5.4637849111641143699, 6.6579046435011037772,
]
_AS241_FAR_DEN = [
    2.04426310338993978564e-15, 1.4215117583164458887e-7, 1.8463183175100546818e-5, 7.868691311456132591e-4,
    0.0148753612908506148525, 0.13692988092273580531, 0.59983220655588793769, 1.0,
]


def _horner(coefs: list[float], x: Column) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def inverse_normal_cdf(p: ColumnOrName) -> Column:
    """Standard normal quantile of probability ``p`` (0 < p < 1) as a column.

    ``p`` is referenced many times; pass a column reference rather than a
    large expression, or use :func:`with_normal_scores`, which materialises
    the intermediate terms as their own columns.
    """
    p = _col(p)
    q = p - F.lit(0.5)
    r = F.sqrt(-F.log(F.when(q <= 0, p).otherwise(F.lit(1.0) - p)))
    return _as241(q, F.lit(0.180625) - q * q, r)


def _as241(q: Column, r_c: Column, r: Column) -> Column:
    central = q * _horner(_AS241_CENTRAL_NUM, r_c) / _horner(_AS241_CENTRAL_DEN, r_c)
    near = _horner(_AS241_NEAR_NUM, r - F.lit(1.6)) / _horner(_AS241_NEAR_DEN, r - F.lit(1.6))
    far = _horner(_AS241_FAR_NUM, r - F.lit(5.0)) / _horner(_AS241_FAR_DEN, r - F.lit(5.0))
    tail = F.when(r <= 5.0, near).otherwise(far)
    signed = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= 0.425, central).otherwise(signed)


def with_normal_scores(df: DataFrame, probs: dict[str, Column]) -> DataFrame:
    """Add ``{name: probability}`` columns as standard normal quantiles.

    The probability and the algorithm's two intermediate terms are computed
    in their own projections first, so the polynomial evaluations refer to
    plain columns and the generated code stays small.
    """
    tags = {name: f"__n{i}" for i, name in enumerate(probs)}
    out = df.withColumns({f"{t}_p": probs[name] for name, t in tags.items()})
    out = out.withColumns(
        {
            **{f"{t}_q": F.col(f"{t}_p") - F.lit(0.5) for t in tags.values()},
        }
    )
    out = out.withColumns(
        {
            **{f"{t}_rc": F.lit(0.180625) - F.col(f"{t}_q") * F.col(f"{t}_q") for t in tags.values()},
            **{
                f"{t}_r": F.sqrt(-F.log(F.when(F.col(f"{t}_q") <= 0, F.col(f"{t}_p")).otherwise(F.lit(1.0) - F.col(f"{t}_p"))))
                for t in tags.values()
            },
        }
    )
    final = {
        name: F.when(F.col(f"{t}_p").isNotNull(), _as241(F.col(f"{t}_q"), F.col(f"{t}_rc"), F.col(f"{t}_r")))
        for name, t in tags.items()
    }
    temps = [f"{t}_{s}" for t in tags.values() for s in ("p", "q", "rc", "r")]
    return out.withColumns(final).drop(*temps)
