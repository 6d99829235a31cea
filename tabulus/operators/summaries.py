"""Column summaries of fixed size that are saved per month and merged later.

Distinct values are counted by HyperLogLog sketches and frequent ones by
frequent-item sketches, both over 64-bit hashes of the values.  Sketches of
two sets of rows merge into that of both, so counts to date come from the
saved summaries and never from old rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulus.functions.columns import clean_value, ref

#: 2 ** 14 registers: a standard error of 0.8 %.
REGISTERS = 14
#: Values kept by a frequent-item sketch: counts are off by at most 0.1 % of the rows.
TRACKED = 2000


def summarise_months(df: DataFrame, time_col: str, cols: Sequence[str] | None = None) -> DataFrame:
    """``(month, column_name, n_rows, n_missing, distinct_sketch, frequent_sketch)``.

    NULL and NaN are missing; 0 and -0 are one value.  Rows without a time
    have no month and are left out.
    """
    cols = list(cols or df.columns)
    month = F.trunc(ref(time_col), "month").cast("timestamp_ntz").alias("month")
    values = [clean_value(df, c) for c in cols]
    hashed = df.select(month, *[F.when(v.isNotNull(), F.xxhash64(v)).alias(f"v{i}") for i, v in enumerate(values)])
    parts = []
    for i in range(len(cols)):
        parts += [
            F.count_if(F.col(f"v{i}").isNull()).alias(f"missing{i}"),
            F.hll_sketch_agg(f"v{i}", REGISTERS).alias(f"distinct{i}"),
            F.expr(f"approx_top_k_accumulate(v{i}, {TRACKED})").alias(f"frequent{i}"),
        ]
    # One wide row per month: one group per month and column would exceed what an
    # aggregation of sketches hashes before it sorts its input.
    wide = hashed.where("month is not null").groupBy("month").agg(F.count(F.lit(1)).alias("n_rows"), *parts)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("n_rows"),
            F.col(f"missing{i}").alias("n_missing"),
            F.col(f"distinct{i}").alias("distinct_sketch"),
            F.col(f"frequent{i}").alias("frequent_sketch"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select("month", F.inline(F.array(*rows)))


def summaries_to_date(summaries: DataFrame) -> DataFrame:
    """``(month, column_name, n_rows, n_missing, n_distinct, top_count)`` up to the end of each month.

    ``summaries`` may hold several summaries of one month, in any order.
    """
    merged = {
        "n_rows": F.sum("n_rows"),
        "n_missing": F.sum("n_missing"),
        "distinct_sketch": F.hll_union_agg("distinct_sketch"),
        "frequent_sketch": F.expr(f"approx_top_k_combine(frequent_sketch, {TRACKED})"),
    }
    months = summaries.groupBy("month", "column_name").agg(*[merge.alias(name) for name, merge in merged.items()])
    # A column has one row a month here, so its window stays small.
    so_far = Window.partitionBy("column_name").orderBy("month")
    to_date = months.select("month", "column_name", *[merge.over(so_far).alias(name) for name, merge in merged.items()])
    # Missing values are an entry of their own among the frequent ones.
    top = F.expr("get(filter(approx_top_k_estimate(frequent_sketch, 2), x -> x.item is not null), 0).count")
    return to_date.select(
        "month",
        "column_name",
        "n_rows",
        "n_missing",
        F.hll_sketch_estimate("distinct_sketch").alias("n_distinct"),
        F.coalesce(top, F.lit(0)).cast("long").alias("top_count"),
    )
