"""Fits on awkward columns, renewed stages and streamed folders."""

import datetime
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulus.operators.impute import impute_mode
from tabulus.operators.regression import fit_line, fit_ols
from tabulus.operators.scaling import fit_quantile_scaler
from tabulus.operators.selection import rfe_order
from tabulus.operators.tables import mark_categorical
from tabulus.plans import parcels, properties
from tabulus.sources.tables import read_table
from tabulus.streaming.parcels import stream_intake_profile, stream_score_parcels


def test_features_of_any_scale_are_fitted(spark):
    rng = np.random.default_rng(1)
    small, large = rng.normal(2, 1e-3, 200), rng.normal(3e5, 1e5, 200)
    y = 40 * small + 1e-3 * large + rng.normal(0, 1e-3, 200)
    df = spark.createDataFrame(list(zip(small.tolist(), large.tolist(), y.tolist())), "a double, b double, y double")
    want = np.linalg.lstsq(np.column_stack([small - small.mean(), large - large.mean()]), y - y.mean(), rcond=None)[0]
    assert fit_ols(df, ["a", "b"], "y").coef == pytest.approx(want, rel=1e-6)
    assert rfe_order(df, ["a", "b"], "y") == ["a", "b"]


def test_collinear_features_share_by_smallest_norm(spark):
    df = spark.range(50).select(F.col("id").cast("double").alias("a"), (F.col("id") * 2.0).alias("b"), (F.col("id") * 5.0).alias("y"))
    assert fit_ols(df, ["a", "b"], "y").coef == pytest.approx([1.0, 2.0])


def test_constant_predictor_and_no_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 4.0)], "x double, y double")
    model = fit_line(df, "x", "y")
    assert (model.coef, model.intercept) == ([0.0], 3.0)
    empty = fit_line(df.limit(0), "x", "y")
    assert [r.yhat for r in empty.transform(df).collect()] == [None, None]


def test_most_frequent_text_and_number_fill_the_gaps(spark):
    df = spark.createDataFrame([("b", 10), ("a", 9), (None, None), ("b", 9), ("a", 10)], "t string, n int")
    assert [tuple(r) for r in impute_mode(df, ["t", "n"]).collect()][2] == ("a", 9)
    codes = mark_categorical(df.withColumn("n", F.col("n").cast("double")), ["n"])
    assert [tuple(r) for r in impute_mode(codes, ["t", "n"]).collect()][2] == ("a", 9.0)


def test_county_with_one_area_keeps_its_row(spark, small_dir, tmp_path):
    rows = read_table(spark, small_dir, "parcels")
    same = F.when(F.col("fips") == rows.select(F.max("fips")).first()[0], 1000.0).otherwise(F.col("calculatedfinishedsquarefeet"))
    rows.withColumn("calculatedfinishedsquarefeet", same).write.parquet(f"{tmp_path}/parcels.parquet")
    got = parcels.regression_errors(spark, str(tmp_path)).collect()
    assert len(got) == rows.select("fips").distinct().count()
    assert any(r.sse == r.tss and r.ess == 0 for r in got)


def test_runs_of_equal_reference_points_keep_their_ends(spark):
    rng = np.random.default_rng(3)
    values = np.sort(rng.integers(0, 40, 785) / 7.0)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = fit_quantile_scaler(df, ["v"], n_quantiles=393).references["v"]
    assert [got.count(v) for v in np.unique(values)] == [values[::2].tolist().count(v) for v in np.unique(values)]


def test_later_stages_follow_a_renewed_extract(spark, small_dir, tmp_path):
    table = read_table(spark, small_dir, "parcels")
    cut = F.lit(datetime.datetime(2017, 1, 1)).cast("timestamp_ntz")
    table.where(F.col("recorded_at") < cut).write.parquet(f"{tmp_path}/parcels.parquet")
    read_table(spark, small_dir, "landuse_types").write.parquet(f"{tmp_path}/landuse_types.parquet")
    stages = (properties.acquire_properties, properties.prepare_properties, properties.wrangle_properties)
    before = [s(spark, str(tmp_path)).count() for s in stages]
    table.where(F.col("recorded_at") >= cut).write.mode("append").parquet(f"{tmp_path}/parcels.parquet")
    renewed = [s(spark, str(tmp_path)).count() for s in stages]
    properties.acquire_properties(spark, str(tmp_path), refresh=True)
    after = [s(spark, str(tmp_path)).count() for s in stages]
    assert all(a > b for a, b in zip(after, before)) and renewed == after
    assert after == [s(spark, small_dir).count() for s in stages]


def test_streams_read_a_folder_table_in_any_time_zone(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "parcels").repartition(3).write.parquet(f"{tmp_path}/parcels.parquet")
    os.makedirs(f"{tmp_path}/parcels_old.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Asuncion")
        got = sorted(map(tuple, stream_intake_profile(spark, str(tmp_path)).collect()), key=str)
        assert got == sorted(map(tuple, stream_intake_profile(spark, small_dir).collect()), key=str)
        assert all(r[1].day == 1 and r[1].hour == 0 for r in got)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert stream_score_parcels(spark, str(tmp_path)).count() == stream_score_parcels(spark, small_dir).count()
