"""Filling missing values with the most frequent value of a column."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulus.functions.columns import clean_value


def mode_values(df: DataFrame, cols: Sequence[str]) -> dict[str, object]:
    """Most frequent non-missing value per column; the smallest wins a tie.

    Counted as ``(column, value) -> count`` with map-side combining, so a hot
    value costs one partial count per task, and reduced to one winner per
    column by ordering on ``(count desc, value asc)`` inside ``min_by``.
    The driver receives one value per column.
    """
    numeric = {c for c in cols if isinstance(df.schema[c].dataType, T.NumericType)}
    pairs = [
        F.struct(
            F.lit(c).alias("c"),
            clean_value(df, c).cast("string").alias("s"),
            (clean_value(df, c) if c in numeric else F.lit(None)).cast("double").alias("d"),
        )
        for c in cols
    ]
    long = df.select(F.explode(F.array(*pairs)).alias("kv")).select("kv.*").where(F.col("s").isNotNull())
    counts = long.groupBy("c", "d", "s").agg(F.count(F.lit(1)).alias("n"))
    # Highest count first, then the smallest value: numbers by size, text by its code points.
    best = counts.groupBy("c").agg(F.min_by(F.struct("d", "s"), F.struct(-F.col("n"), F.col("d"), F.col("s"))).alias("w"))
    found = {r["c"]: r["w"] for r in best.collect()}
    out: dict[str, object] = {}
    for c in cols:
        w = found.get(c)
        if w is None:
            out[c] = None
            continue
        dtype = df.schema[c].dataType.simpleString()
        out[c] = w["d"] if dtype in ("double", "float") else w["s"]
    return out


@dataclass
class ModeImputerModel:
    """Fill values learned by :func:`fit_mode_imputer`."""

    fill: dict[str, object]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace NULL (and NaN in floating columns) by the learned value.

        Column metadata, such as a categorical mark, is carried over.
        """
        repl = {}
        for c, v in self.fill.items():
            field = df.schema[c]
            filled = F.coalesce(clean_value(df, c), F.lit(v).cast(field.dataType))
            repl[c] = filled.alias(c, metadata=field.metadata)
        return df.withColumns(repl) if repl else df


def fit_mode_imputer(df: DataFrame, cols: Sequence[str]) -> ModeImputerModel:
    """Learn the most frequent value of each column of ``df`` (e.g. train rows)."""
    return ModeImputerModel(mode_values(df, cols))


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill missing values of ``cols`` with each column's own mode."""
    return fit_mode_imputer(df, cols).transform(df)


def impute_from(df: DataFrame, cols: Sequence[str], fit_rows) -> tuple[DataFrame, ModeImputerModel]:
    """Learn the modes on the rows where ``fit_rows`` holds and fill every row."""
    model = fit_mode_imputer(df.where(fit_rows), cols)
    return model.transform(df), model


__all__ = ["ModeImputerModel", "fit_mode_imputer", "impute_from", "impute_mode", "mode_values"]
