"""Column-level table reshaping used throughout the workflows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulus.functions.columns import ref

CATEGORICAL = "categorical"


def mark_categorical(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Mark numeric code columns so feature lists skip them; values are unchanged.

    The mark is column metadata (``role = categorical``); Parquet keeps it.
    """
    out = df
    for c in cols:
        out = out.withMetadata(c, {**df.schema[c].metadata, "role": CATEGORICAL})
    return out


def is_categorical(field: T.StructField) -> bool:
    return field.metadata.get("role") == CATEGORICAL


def select_numeric(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Keep the numeric and boolean columns that are not marked categorical, in order."""
    skip = set(exclude)
    keep = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.NumericType, T.BooleanType)) and not is_categorical(f) and f.name not in skip
    ]
    return df.select(*[ref(c) for c in keep])


def feature_columns(df: DataFrame, target: str, keys: Sequence[str] = (), exclude: Iterable[str] = ()) -> list[str]:
    """Numeric columns other than the target, the keys and marked codes."""
    skip = {target, *keys, *exclude}
    return [c for c in select_numeric(df).columns if c not in skip]


def feature_target(df: DataFrame, target: str, keys: Sequence[str] = (), extra: Sequence[str] = (), exclude: Iterable[str] = ()) -> DataFrame:
    """Keys, features and the target in one frame (``extra`` columns kept at the end)."""
    feats = feature_columns(df, target, keys, [*exclude, *extra])
    return df.select(*[ref(c) for c in [*keys, *feats, target, *extra]])


def apply_selection(df: DataFrame, selection: DataFrame, keys: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Reduce ``df`` to the selected features of a selector's output.

    ``selection`` has one row per feature with a boolean ``selected`` column
    (k-best or recursive elimination); only those few rows reach the driver.
    Features keep their order in ``df``.
    """
    chosen = {r["feature"] for r in selection.where(F.col("selected")).select("feature").collect()}
    feats = [c for c in df.columns if c in chosen]
    return df.select(*[ref(c) for c in [*keys, *feats, *keep]])
