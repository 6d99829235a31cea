"""Table profiles: shape, types, missing and distinct counts, value counts,
numeric summaries and the categorical / quantitative split of features.

Each profile is one or two aggregates over the whole table, however many
columns it has.  NaN in a floating column counts as missing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulus.functions.columns import clean_value, is_floating, is_missing, is_numeric, numeric_columns, ref
from tabulus.operators.quantiles import COLUMN, PROB, VALUE, exact_quantiles, long_values
from tabulus.operators.ranking import row_number_within
from tabulus.session import literal_table

CATEGORICAL_MAX_DISTINCT = 8


def _names_table(df: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
    return literal_table(df.sparkSession, rows, schema)


def table_info(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, type, non-missing count,
    and the table's row and column counts."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~is_missing(df, f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)]
    counts = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*entries)), F.col("_rows").alias("n_rows")).withColumn(
        "n_columns", F.lit(len(fields))
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NULL, or NaN in floating columns)."""
    aggs = [F.count_if(is_missing(df, f.name)).alias(f"_m{i}") for i, f in enumerate(df.schema.fields)]
    entries = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("n_missing"))
        for i, f in enumerate(df.schema.fields)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def _as_text(df: DataFrame, name: str):
    """A column's non-missing values as exact text (doubles normalised so -0.0 is 0.0)."""
    dtype = df.schema[name].dataType
    v = clean_value(df, name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        v = v + F.lit(0.0)
    return v.cast("string")


def _typed_values(df: DataFrame, values: Sequence[Column], *beside: str) -> list[DataFrame]:
    """``(*beside, _pos, value)`` of every value, one frame per data type.

    ``_pos`` is the value's place in ``values``.  Values keep their type, so
    that grouping holds a number in 8 bytes, and each frame reads only its
    own columns.
    """
    named = df.select(*[ref(b) for b in beside], *[v.alias(f"_{i}") for i, v in enumerate(values)])
    by_type: dict[str, list[str]] = {}
    for f in named.schema.fields[len(beside) :]:
        by_type.setdefault(f.dataType.simpleString(), []).append(f.name)
    frames = []
    for group in by_type.values():
        long = named.unpivot([ref(b) for b in beside], [F.col(c) for c in group], "_at", "value")
        frames.append(long.select(*[ref(b) for b in beside], F.substring("_at", 2, 9).cast("int").alias("_pos"), "value"))
    return frames


def _readable(df: DataFrame, name: str, value: Column) -> Column:
    """The value itself if equal texts mean equal values, else its text."""
    dtype = df.schema[name].dataType
    exact = (T.NumericType, T.StringType, T.BooleanType, T.DateType, T.TimestampNTZType)
    return value if isinstance(dtype, exact) else value.cast("string")


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None, approx: bool = False, rsd: float = 0.02) -> DataFrame:
    """Distinct non-missing values per column.

    Exact: the columns of each data type are stacked to ``(column, value)``,
    de-duplicated with map-side combining and counted per column.  Approximate: one pass of
    HyperLogLog++ sketches with relative standard deviation ``rsd``.
    """
    cols = list(cols or df.columns)
    names = _names_table(df, [(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    if approx:
        pairs = [F.struct(F.lit(i).alias("_pos"), _as_text(df, c).alias("v")) for i, c in enumerate(cols)]
        long = df.select(F.inline(F.array(*pairs))).where(F.col("v").isNotNull())
        found = long.groupBy("_pos").agg(F.approx_count_distinct("v", rsd).alias("n_distinct"))
    else:
        values = [v.where("value is not null").distinct() for v in _typed_values(df, [clean_value(df, c) for c in cols])]
        found = reduce(DataFrame.union, [v.groupBy("_pos").agg(F.count("*").alias("n_distinct")) for v in values])
    out = names.join(found, "_pos", "left")
    return out.select("column_name", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"))


def value_counts(df: DataFrame, cols: Sequence[str] | None = None, dropna: bool = False, ranked: bool = True) -> DataFrame:
    """Frequency of every value of every column, NULL included unless ``dropna``.

    Values are rendered as strings.  ``rank_in_column`` is 1 for the most
    frequent value of a column, ties broken by value ascending, NULL last.
    The ranking spreads each column over many tasks, so a column with as many
    values as rows (an id) is numbered in parallel.  Without ``ranked`` there is
    no such column, and the counts need not be sorted.
    """
    cols = list(cols or df.columns)
    name = F.element_at(F.array(*map(F.lit, cols)), F.col("_pos") + 1)
    parts = []
    for long in _typed_values(df, [_readable(df, c, ref(c)) for c in cols]):
        text = F.col("value").cast("string")
        # Grouping takes 0.0 and -0.0 for one value, but they read differently.
        zero = F.when(F.col("value") == 0, text) if is_floating(long.schema["value"].dataType) else F.lit(None).cast("string")
        counts = long.groupBy("_pos", "value", zero.alias("_zero")).agg(F.count(F.lit(1)).alias("count"))
        parts.append(counts.select(name.alias("column_name"), F.coalesce("_zero", text).alias("value"), "count"))
    counted = reduce(DataFrame.union, parts)
    if dropna:
        counted = counted.where(F.col("value").isNotNull())
    if not ranked:
        return counted
    return row_number_within(
        counted,
        ["column_name"],
        [F.col("count").desc(), F.col("value").asc_nulls_last()],
        out_col="rank_in_column",
    )


def describe_range(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: count, mean, sample std, min, quartiles, max, range.

    Columns are stacked and aggregated by name; the exact quartiles are found
    apart and joined to that one row per column.  Statistics of a column without values are NULL.
    """
    cols = list(cols or numeric_columns(df))
    v = F.col(VALUE)
    moments = [
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max")
    ]
    quartiles = exact_quantiles(df, cols, [0.25, 0.5, 0.75]).groupBy(COLUMN).agg(
        *[F.max(F.when(F.col(PROB) == p, F.col(VALUE))).alias(name) for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    )
    out = long_values(df, cols).groupBy(COLUMN).agg(*moments).join(quartiles, COLUMN, "left")
    return out.select(
        COLUMN, "count", "mean", "std", "min", "p25", "p50", "p75", "max", (F.col("max") - F.col("min")).alias("range")
    )


def classify_features(df: DataFrame, cols: Sequence[str] | None = None, max_distinct: int = CATEGORICAL_MAX_DISTINCT) -> DataFrame:
    """``(feature, n_distinct, kind)``: categorical when at most
    ``max_distinct`` distinct non-missing values, else quantitative.

    The reported count is the exact number of distinct values.
    """
    cols = list(cols or numeric_columns(df))
    counts = distinct_counts(df, cols)
    return counts.select(
        F.col("column_name").alias("feature"),
        "n_distinct",
        F.when(F.col("n_distinct") <= max_distinct, F.lit("categorical")).otherwise(F.lit("quantitative")).alias("kind"),
    )


def feature_kinds(df: DataFrame, cols: Sequence[str], max_distinct: int = CATEGORICAL_MAX_DISTINCT) -> dict[str, str]:
    return {r["feature"]: r["kind"] for r in classify_features(df, cols, max_distinct).collect()}


def value_drift(df: DataFrame, new: Column) -> DataFrame:
    """How far each column's values moved between the old rows and the ``new`` ones.

    ``drift`` is half the summed difference of the values' shares, missing
    counted as one more value: 0 for equal distributions, 1 for disjoint ones,
    NULL if either side has no rows.
    """
    values = [_readable(df, c, clean_value(df, c)) for c in df.columns]
    sides = _typed_values(df.withColumn("_new", new), values, "_new")
    rows = df.agg(F.count_if(~new).alias("old"), F.count_if(new).alias("new")).first()
    share = {k: F.col(k) / F.lit(rows[k] or None).cast("double") for k in ("old", "new")}
    known = F.col("value").isNotNull()
    counts = {
        "missing_old": F.sum(F.when(~known, F.col("old"))),
        "missing_new": F.sum(F.when(~known, F.col("new"))),
        "distinct_old": F.count_if(known & (F.col("old") > 0)),
        "distinct_new": F.count_if(known & (F.col("new") > 0)),
        "unseen": F.count_if(known & (F.col("old") == 0)),
    }
    drift = (F.sum(F.abs(share["old"] - share["new"])) / 2).alias("drift")
    moved = [
        long.groupBy("_pos", "value")
        .agg(F.count_if(~F.col("_new")).alias("old"), F.count_if("_new").alias("new"))
        .groupBy("_pos")
        .agg(*[c.alias(name) for name, c in counts.items()], drift)
        for long in sides
    ]
    names = _names_table(df, [(c, i) for i, c in enumerate(df.columns)], "column_name string, _pos int")
    return names.join(reduce(DataFrame.union, moved), "_pos", "left").select(
        "column_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], "drift"
    )


def profile_table(df: DataFrame, value_count_cols: Sequence[str] | None = None, ranked: bool = True) -> dict[str, DataFrame]:
    """Shape and types, missing counts, value counts and the numeric summary.

    Returned as named DataFrames: ``info`` (one row per column with type,
    non-missing and missing counts and the shape), ``value_counts`` (of every
    column unless some are named, with their ranks if ``ranked``) and ``summary``
    (describe_range of the numeric columns).
    """
    info = table_info(df).join(null_counts(df), "column_name")
    vc_cols = df.columns if value_count_cols is None else list(value_count_cols)
    return {
        "info": info,
        "value_counts": value_counts(df, vc_cols, ranked=ranked) if vc_cols else None,
        "summary": describe_range(df),
    }


def profile_long(df: DataFrame) -> DataFrame:
    """The profile as one long table ``(section, column_name, statistic, value)``
    so that it can be stored or compared as a single DataFrame.

    A value's count is the statistic ``count:<value>``; missing values are
    counted as ``missing``, apart from a text that reads NULL."""
    p = profile_table(df, ranked=False)
    info = p["info"]
    info_long = info.select(
        F.lit("info").alias("section"),
        "column_name",
        F.inline(
            F.array(
                F.struct(F.lit("position").alias("statistic"), F.col("position").cast("string").alias("value")),
                F.struct(F.lit("data_type").alias("statistic"), F.col("data_type").alias("value")),
                F.struct(F.lit("non_null").alias("statistic"), F.col("non_null").cast("string").alias("value")),
                F.struct(F.lit("n_missing").alias("statistic"), F.col("n_missing").cast("string").alias("value")),
                F.struct(F.lit("n_rows").alias("statistic"), F.col("n_rows").cast("string").alias("value")),
                F.struct(F.lit("n_columns").alias("statistic"), F.col("n_columns").cast("string").alias("value")),
            )
        ),
    )
    summary = p["summary"]
    stats = ["count", "mean", "std", "min", "p25", "p50", "p75", "max", "range"]
    summary_long = summary.select(
        F.lit("summary").alias("section"),
        "column_name",
        F.inline(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("string").alias("value")) for s in stats])),
    )
    out = info_long.unionByName(summary_long)
    if p["value_counts"] is not None:
        vc = p["value_counts"].select(
            F.lit("value_counts").alias("section"),
            "column_name",
            F.coalesce(F.concat(F.lit("count:"), F.col("value")), F.lit("missing")).alias("statistic"),
            F.col("count").cast("string").alias("value"),
        )
        out = out.unionByName(vc)
    return out


__all__ = [
    "classify_features",
    "describe_range",
    "distinct_counts",
    "null_counts",
    "profile_long",
    "profile_table",
    "table_info",
    "value_counts",
    "value_drift",
]
