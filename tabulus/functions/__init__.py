"""Column-level functions: missing values, rounding, ratios, indicators, logs."""

from tabulus.functions.columns import (
    amount_per_year,
    indicator,
    inverse_normal_cdf,
    log10_positive,
    nan_to_null,
    polynomial_terms,
    ratio,
    ref,
    round_half_even,
    safe_divide,
)

__all__ = [
    "amount_per_year",
    "indicator",
    "inverse_normal_cdf",
    "log10_positive",
    "nan_to_null",
    "polynomial_terms",
    "ratio",
    "ref",
    "round_half_even",
    "safe_divide",
]
