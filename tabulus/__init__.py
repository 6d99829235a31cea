"""Regression analysis on large tables, written as Spark DataFrame jobs.

The package loads and profiles tables, fences outliers, fills missing values,
makes exact and repeatable train / validate / test splits, scales and selects
features, fits linear and generalised linear models, scores them against a
mean baseline and computes the summary tables behind exploratory plots.

Every operator takes and returns DataFrames.  Fitted state (scalers, imputers,
models) is a handful of numbers per column that comes back to the driver from
one aggregate and is applied again as plain column expressions.
"""

# Part of the key of every saved stage table: a new version never reuses a
# table written by code that may have computed it differently.
__version__ = "0.1.0"

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
