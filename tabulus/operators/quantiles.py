"""Exact and approximate quantiles of many columns, optionally per group.

Exact quantiles interpolate linearly between order statistics: the value at
``p`` is the one at 0-based position ``p * (n - 1)`` of the sorted non-missing
values (quartiles of 1, 2, 3, 4 are 1.75 and 3.25).  NULL and NaN are skipped.

A mergeable sketch first brackets each wanted rank between two values.  A second
pass counts the rows below, above and at each value inside the brackets, and the
rank is picked from those counts.  Each task keeps one count for all rows outside
a bracket, so only the few values inside are shuffled.

A long list of probabilities leaves hardly any value outside.  Then the distinct
values of each group are counted, sorted into slices by range and numbered by
running counts, so that no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulus.functions.columns import clean_double, ref
from tabulus.session import materialize_small, shared_dir

COLUMN = "column_name"
VALUE = "value"
PROB = "prob"
BRACKETS = 16
ACCURACY = 10_000


def long_values(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Stack ``cols`` into ``(by..., column_name, value)`` rows, values as doubles.

    NaN becomes NULL; NULL values are kept so empty groups still appear.
    """
    pairs = [F.struct(F.lit(c).alias(COLUMN), clean_double(df, c).alias(VALUE)) for c in cols]
    return df.select(*[ref(b).alias(b) for b in by], F.explode(F.array(*pairs)).alias("_kv")).select(
        *by, F.col(f"_kv.{COLUMN}").alias(COLUMN), F.col(f"_kv.{VALUE}").alias(VALUE)
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; keeps the left key columns."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _probs_array(probs: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(p)) for p in probs])


def _position(prob: Column, n: Column) -> Column:
    return prob * (n - F.lit(1)).cast("double")


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolated quantiles as ``(by..., column_name, prob, value)``.

    One row per group, column and distinct probability; ``value`` is NULL when
    the group has no non-missing values of that column.
    """
    wanted = sorted({float(p) for p in probs})
    pick = _bracketed if len(wanted) <= BRACKETS else _counted
    return pick(df, list(cols), wanted, list(by))


def _bracketed(df: DataFrame, cols: list[str], probs: list[float], by: list[str]) -> DataFrame:
    """Quantiles from the values that a sketch leaves in doubt."""
    keys = [*by, COLUMN]
    # Ranks of the sketch are off by at most 1 / ACCURACY of the rows.
    around = [min(max(p + side / ACCURACY, 0.0), 1.0) for p in probs for side in (-2, 2)]
    long = long_values(df, cols, by)
    sketch = long.groupBy(*keys).agg(F.percentile_approx(VALUE, _probs_array(around), ACCURACY).alias("_q"))
    if by:
        sketch = materialize_small(sketch)
        rows = _null_safe_join(long, sketch, keys)
    else:
        # Two numbers per column and probability.
        edges = {r[COLUMN]: r["_q"] for r in sketch.collect()}
        edges = {c: edges.get(c) or [None] * len(around) for c in cols}
        stacked = [
            F.struct(F.lit(c).alias(COLUMN), clean_double(df, c).alias(VALUE), F.array(*map(F.lit, e)).cast("array<double>").alias("_q"))
            for c, e in edges.items()
        ]
        rows = df.select(F.inline(F.array(*stacked)))

    value, inside, gap = F.col(VALUE), F.lit(False), F.lit(0)
    for k in range(len(probs)):
        low, high = F.col("_q")[2 * k], F.col("_q")[2 * k + 1]
        inside = inside | ((value >= low) & (value <= high))
        gap = gap + (value > high).cast("int")
    # NULL keeps its row, with a count of 0, so that empty groups still appear.
    counted = rows.groupBy(*keys, gap.alias("_gap"), F.when(inside, value).alias("_v")).agg(
        F.count(VALUE).alias("_m"), F.min(VALUE).alias("_min"), F.max(VALUE).alias("_max")
    )
    group = Window.partitionBy(*keys)
    before = group.orderBy("_min").rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumns({"_n": F.sum("_m").over(group), "_from": F.coalesce(F.sum("_m").over(before), F.lit(0))})
    first, last = F.col("_from"), F.col("_from") + F.col("_m") - 1
    missed = F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double")

    def held(rank: Column) -> Column:
        """The value at ``rank`` if it is here; between brackets only the ends are known."""
        known = F.when((F.col("_min") == F.col("_max")) | (rank == first), F.col("_min")).when(rank == last, F.col("_max"))
        return F.max(F.when((rank >= first) & (rank <= last), known.otherwise(missed)))

    def quantile(k: int, p: float) -> Column:
        at = F.lit(p) * (F.col("_n") - 1)
        low, high = F.col(f"_lo{k}"), F.col(f"_hi{k}")
        between = (F.ceil(at) - at) * low + (at - F.floor(at)) * high
        return F.struct(F.lit(p).alias(PROB), F.when(low == high, low).otherwise(between).alias(VALUE))

    at = [F.lit(p) * (F.col("_n") - 1) for p in probs]
    ends = [end for k, a in enumerate(at) for end in (held(F.floor(a)).alias(f"_lo{k}"), held(F.ceil(a)).alias(f"_hi{k}"))]
    found = placed.groupBy(*keys).agg(F.max("_n").alias("_n"), *ends)
    return found.select(*keys, F.inline(F.array(*[quantile(k, p) for k, p in enumerate(probs)])))


def _counted(df: DataFrame, cols: list[str], probs: list[float], by: list[str]) -> DataFrame:
    """Quantiles from counts of all distinct values.

    The counts are checkpointed, so that a lost executor cannot move the edges
    of the slices.
    """
    spark = df.sparkSession
    keys = [*by, COLUMN]
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    # NULL keeps its row, with a count of 0, so that empty groups still appear.
    counted = long_values(df, cols, by).groupBy(*keys, VALUE).agg(F.count(VALUE).alias("_m"))
    counted = counted.repartitionByRange(slices, *keys, VALUE).withColumn("_slice", F.spark_partition_id()).checkpoint()

    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        counted.groupBy("_slice", *keys)
        .agg(F.sum("_m").alias("_k"))
        .withColumns({"_n": F.sum("_k").over(group), "_from": F.coalesce(F.sum("_k").over(earlier), F.lit(0))})
    )

    def ranks(p: Column) -> Column:
        at = _position(p, F.col("_n"))
        return F.struct(p.alias(PROB), F.floor(at).alias("lo"), F.ceil(at).alias("hi"))

    here = F.filter(
        F.transform(_probs_array(probs), ranks),
        lambda r: (r["hi"] >= F.col("_from")) & (r["lo"] < F.col("_from") + F.col("_k")),
    )
    wanted = sizes.select("_slice", *keys, "_from", here.alias("_wanted")).where(F.size("_wanted") > 0)
    before = Window.partitionBy("_slice", *keys).orderBy(VALUE).rowsBetween(Window.unboundedPreceding, -1)
    placed = _null_safe_join(
        counted.withColumn("_before", F.coalesce(F.sum("_m").over(before), F.lit(0))), wanted, ["_slice", *keys]
    ).withColumn("_start", F.col("_from") + F.col("_before"))

    def held(rank: Column) -> Column:
        return (rank >= F.col("_start")) & (rank < F.col("_start") + F.col("_m"))

    found = placed.select(
        *keys, VALUE, "_start", "_m", F.explode(F.filter("_wanted", lambda r: held(r["lo"]) | held(r["hi"]))).alias("_r")
    ).select(
        *keys,
        F.col("_r")[PROB].alias(PROB),
        F.lit(None).cast("long").alias("_n"),
        F.when(held(F.col("_r.lo")), F.col(VALUE)).alias("_lo"),
        F.when(held(F.col("_r.hi")), F.col(VALUE)).alias("_hi"),
    )
    none = F.lit(None).cast("double")
    every = sizes.where("_from = 0").select(
        *keys, F.explode(_probs_array(probs)).alias(PROB), "_n", none.alias("_lo"), none.alias("_hi")
    )
    ends = found.union(every).groupBy(*keys, PROB).agg(*[F.max(c).alias(c) for c in ("_n", "_lo", "_hi")])
    at = _position(F.col(PROB), F.col("_n"))
    between = (F.ceil(at) - at) * F.col("_lo") + (at - F.floor(at)) * F.col("_hi")
    return ends.select(*keys, PROB, F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(between).alias(VALUE))


def approx_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = 10000,
) -> DataFrame:
    """Quantiles from a mergeable sketch: each value is a member of its group
    whose rank is within ``n / accuracy`` of ``p * n``.  One pass, bounded
    memory per group."""
    by = list(by)
    keys = [*by, COLUMN]
    long = long_values(df, cols, by)
    agg = long.groupBy(*keys).agg(F.percentile_approx(VALUE, _probs_array(probs), accuracy).alias("_q"))
    return agg.select(
        *keys,
        F.posexplode(F.coalesce("_q", F.array_repeat(F.lit(None).cast("double"), len(probs)))).alias("_i", VALUE),
    ).select(*keys, F.element_at(_probs_array(probs), F.col("_i") + 1).alias(PROB), VALUE)


def quantile_values(df: DataFrame, col: str, probs: Sequence[float]) -> list[float | None]:
    """Quantiles of one column over the whole table, returned to the driver."""
    rows = exact_quantiles(df, [col], probs).collect()
    by_prob = {float(r[PROB]): r[VALUE] for r in rows}
    return [by_prob.get(float(p)) for p in probs]


def quantile_table(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list]:
    """Quantiles of several columns over the whole table, as ``{column: [values]}``."""
    rows = exact_quantiles(df, cols, probs).collect()
    out = {c: [None] * len(probs) for c in cols}
    index = {float(p): i for i, p in enumerate(probs)}
    for r in rows:
        out[r[COLUMN]][index[float(r[PROB])]] = r[VALUE]
    return out
