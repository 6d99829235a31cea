import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabulus.sources.cache import cached_extract, dealt, latest_complete
from tabulus.sources.csv import read_csv, write_csv
from tabulus.sources.tables import PARCELS, read_table
from tabulus.streaming.parcels import (
    intake_counts,
    latest_table,
    run_intake_profile,
    run_scoring,
    score_rows,
)


def test_csv_round_trip_keeps_nulls_and_microseconds(spark, small_dir):
    df = read_table(spark, small_dir, "parcels")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv(df, path)
    back = read_csv(spark, path, PARCELS)
    assert back.count() == df.count()
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_cache_is_reused_until_refresh(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="cache-"), "extract")
    calls = []

    def build():
        calls.append(1)
        return spark.range(5).withColumn("v", F.col("id") * 2)

    first = cached_extract(spark, path, build)
    assert latest_complete(spark, path) is not None and first.count() == 5
    cached_extract(spark, path, build)
    assert len(calls) == 1
    builds_before = latest_complete(spark, path)
    cached_extract(spark, path, build, refresh=True)
    assert len(calls) == 2
    # A refresh adds a newer build and leaves the earlier one in place.
    assert latest_complete(spark, path) != builds_before and os.path.isdir(builds_before.replace("file:", ""))


def test_incomplete_extract_is_rebuilt(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="cache-"), "extract")
    # A build folder with parts but no completion marker, as a stopped write leaves.
    stopped = os.path.join(path, "run-99999999999999999999-stopped")
    spark.range(3).write.parquet(stopped)
    os.remove(os.path.join(stopped, "_SUCCESS"))
    assert latest_complete(spark, path) is None
    out = cached_extract(spark, path, lambda: spark.range(7))
    assert out.count() == 7


def test_stream_scoring_equals_batch_and_resumes(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="stream-"), "score")
    sink = run_scoring(spark, small_dir, 150.0, 50000.0, out_dir=out)
    first = spark.read.parquet(sink)
    batch = score_rows(read_table(spark, small_dir, "parcels"), 150.0, 50000.0)
    assert first.count() == batch.count()
    assert first.exceptAll(batch).count() == 0
    # A second run resumes from the checkpoint and writes nothing twice.
    run_scoring(spark, small_dir, 150.0, 50000.0, out_dir=out)
    assert spark.read.parquet(sink).count() == batch.count()


def test_intake_profile_counts_once(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="intake-"), "profile")
    tables = run_intake_profile(spark, small_dir, out_dir=out)
    run_intake_profile(spark, small_dir, out_dir=out)
    got = latest_table(spark, tables)
    want = intake_counts(read_table(spark, small_dir, "parcels"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_saved_rows_are_dealt_without_sorting(spark):
    rows = spark.range(0, 4000, 1, 4).select("id", F.lit(None).cast("double").alias("a.b"))
    plan = dealt(rows, 8)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" in plan and "RoundRobin" not in plan
    sizes = [r["count"] for r in dealt(rows, 8).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and min(sizes) > 350
