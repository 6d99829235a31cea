"""Row numbers within groups, computed without putting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulus.operators.quantiles import _null_safe_join
from tabulus.session import shared_dir


def row_number_within(
    df: DataFrame,
    part_cols: Sequence[str],
    order: Sequence[Column],
    out_col: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """1-based position of each row within its ``part_cols`` group by ``order``.

    Equivalent to ``row_number() over (partition by part_cols order by order)``
    but a large group is spread over many tasks: rows are range-partitioned on
    ``(part_cols, order)`` into contiguous slices, numbered inside each slice,
    and shifted by the row counts of the earlier slices of the same group (a
    table of one row per slice and group).  The sliced frame is checkpointed
    to the shared folder so both uses see the same slices even after a lost
    executor.  ``order`` should be a total order for a deterministic result.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = [F.col(c) for c in part_cols]
    sliced = df.repartitionByRange(n, *parts, *order).withColumn("_slice", F.spark_partition_id())
    shared_dir(spark)
    sliced = sliced.checkpoint(eager=True)
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice", *parts).orderBy(*order))
    )
    counts = sliced.groupBy("_slice", *parts).agg(F.count(F.lit(1)).alias("_k"))
    earlier = Window.partitionBy(*parts).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_k").over(earlier), F.lit(0))).drop("_k")
    out = _null_safe_join(local, offsets, ["_slice", *part_cols])
    return out.withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("int")).drop("_slice", "_local", "_offset")
