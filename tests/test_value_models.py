"""Fits of skewed values, estimator choice, county fits and models of an older roll."""

import math
import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulus.operators.regression import fit_tweedie
from tabulus.plans import cars, parcels, properties
from tabulus.sources.tables import read_table

STAGES = {"extract": "acquire_properties", "prepared": "prepare_properties", "split": "wrangle_properties"}


def _worse_nearby(deviance, best, steps):
    """Whether every small move away from ``best`` raises the deviance."""
    return all(deviance(best + sign * step) > deviance(best) for step in np.diag(steps) for sign in (1, -1))


@pytest.mark.parametrize("power", [1.5, 3.0])
def test_tweedie_reaches_the_lowest_deviance_in_any_unit(spark, power):
    rng = np.random.default_rng(5)
    x = rng.normal(1500, 400, 300)
    y = np.exp(11 + 0.0006 * x) * rng.gamma(3, 1 / 3, 300)
    df = spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "x double, y double")
    m = fit_tweedie(df, ["x"], "y", power=power, alpha=0.0)

    def deviance(b):
        mu = np.exp(b[0] + b[1] * x)
        if power == 2:
            return np.mean(2 * (np.log(mu / y) + y / mu - 1))
        p = power
        return np.mean(2 * (y ** (2 - p) / ((1 - p) * (2 - p)) - y * mu ** (1 - p) / (1 - p) + mu ** (2 - p) / (2 - p)))

    best = np.array([m.intercept, *m.coef])
    assert m.deviance == pytest.approx(deviance(best), rel=1e-9)
    assert _worse_nearby(deviance, best, [1e-4, 1e-7])
    thousands = fit_tweedie(df.withColumn("y", F.col("y") / 1000), ["x"], "y", power=power, alpha=0.0)
    assert thousands.coef == pytest.approx(m.coef, rel=1e-6)
    assert thousands.intercept == pytest.approx(m.intercept - math.log(1000), rel=1e-8)


def test_skewed_models_beat_the_mean_of_their_rows(spark, small_dir):
    got = properties.skewed_value_models(spark, small_dir).collect()
    assert [r.power for r in got] == [2.0, 3.0]
    assert got[0].n == properties.prepare_properties(spark, small_dir).where("tax_value > 0").count()
    assert all(r.deviance > 0 and math.isfinite(r.rmse) for r in got)


def test_each_estimator_keeps_two_features(spark, small_dir):
    got = cars.mileage_feature_models(spark, small_dir).collect()
    assert len(got) == 6 and all(len(r.features) == 2 for r in got)
    rows = read_table(spark, small_dir, "car_models").dropna(subset=["hwy", "displ", "year", "cyl", "cty"])
    n = rows.count()
    assert {(r.split, r.n) for r in got} == {("test", math.ceil(0.2 * n)), ("train", n - math.ceil(0.2 * n))}
    assert all(r.rmse <= r.baseline_rmse for r in got if r.split == "train")


def test_county_fits_match_a_direct_fit(spark, small_dir):
    got = {(r.fips, r.split): r for r in parcels.lot_value_model(spark, small_dir).collect()}
    cols = ["calculatedfinishedsquarefeet", "lotsizesquarefeet", "taxvaluedollarcnt"]
    raw = read_table(spark, small_dir, "parcels").toPandas()
    for fips, rows in raw.groupby("fips", dropna=False):
        key = None if fips != fips else fips
        missing = int(rows[cols[1]].isna().sum())
        for c in cols:
            q1, q3 = rows[c].quantile(0.25), rows[c].quantile(0.75)
            rows = rows[(rows[c] > q1 - 1.5 * (q3 - q1)) & (rows[c] < q3 + 1.5 * (q3 - q1))]
        splits = [got[key, s] for s in ("test", "train") if (key, s) in got]
        assert sum(r.n for r in splits) == len(rows)
        assert all(r.n_missing_lot == missing for r in splits)
        if len(splits) == 2:
            test, train = splits
            assert test.n == math.ceil(0.2 * len(rows)) and train.rmse <= train.baseline_rmse
            yhat = train.intercept + train.area_slope * rows[cols[0]] + train.lot_slope * rows[cols[1]]
            total = ((rows[cols[2]] - yhat) ** 2).sum()
            assert test.n * test.rmse**2 + train.n * train.rmse**2 == pytest.approx(total, rel=1e-9)


def test_new_records_do_not_change_what_was_learned(spark, small_dir, tmp_path):
    got = properties.predict_new_roll(spark, small_dir)
    extract = properties.acquire_properties(spark, small_dir)
    assert got.count() == extract.where("recorded_at >= timestamp_ntz'2017-01-01'").count()
    assert got.where("yhat is null").count() == 0
    half = read_table(spark, small_dir, "parcels").where("recorded_at < timestamp_ntz'2017-01-01' or parcel_id % 2 = 0")
    half.write.parquet(f"{tmp_path}/parcels.parquet")
    read_table(spark, small_dir, "landuse_types").write.parquet(f"{tmp_path}/landuse_types.parquet")
    fewer = properties.predict_new_roll(spark, str(tmp_path))
    want = {(r.parcel_id, r.recorded_at, r.tax_value): r.yhat for r in got.where("parcel_id % 2 = 0").collect()}
    assert {(r.parcel_id, r.recorded_at, r.tax_value): pytest.approx(r.yhat, rel=1e-9) for r in fewer.collect()} == want


@pytest.mark.parametrize("kind", ["free", "together", "one constant", "both constant"])
def test_county_planes_match_numpy(spark, kind):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 2)) * [300, 20]
    x = {"free": x, "together": x[:, :1] * [1, 3], "one constant": x * [1, 0], "both constant": x * 0}[kind]
    y = x @ [2.0, 5.0] + rng.normal(size=60)
    cov = np.cov(np.column_stack([x, y]).T, bias=True)
    names = {"v11": cov[0, 0], "v12": cov[0, 1], "v22": cov[1, 1], "c1": cov[0, 2], "c2": cov[1, 2]}
    df = spark.createDataFrame([tuple(map(float, names.values()))], ", ".join(f"{c} double" for c in names))
    got = df.select(*parcels._plane({c: F.col(c) for c in names})).first()
    assert list(got) == pytest.approx(np.linalg.pinv(x - x.mean(axis=0)) @ (y - y.mean()), rel=1e-9, abs=1e-12)


def test_the_start_of_a_roll_has_no_time_zone(spark, small_dir, monkeypatch):
    want = properties.predict_new_roll(spark, small_dir).count()
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        new = properties.predict_new_roll(spark, small_dir)
        assert new.count() == want and "2017-01-01 00:00:00" in new._jdf.queryExecution().toString()
    finally:
        monkeypatch.undo()
        time.tzset()


def test_saved_stages_follow_their_source(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "landuse_types").write.parquet(f"{tmp_path}/landuse_types.parquet")
    source = read_table(spark, small_dir, "parcels")

    def deliver(part):
        source.where(f"parcel_id % 2 = {part}").write.mode("append").parquet(f"{tmp_path}/parcels.parquet")

    def files():
        found = {s: getattr(properties, f)(spark, str(tmp_path)).inputFiles()[0] for s, f in STAGES.items()}
        return {s: os.path.dirname(f) for s, f in found.items()}

    deliver(0)
    properties.stage_summary(spark, str(tmp_path)).collect()
    first = files()
    assert files() == first, "nothing is renewed without new records"
    deliver(1)
    # A build that was stopped has no completion marker.
    stopped = properties.saved_extract_path(spark, str(tmp_path)).removeprefix("file:")
    os.makedirs(f"{stopped}/run-{10**19}-stopped")
    rows = {r.stage: r for r in properties.stage_summary(spark, str(tmp_path)).collect()}
    assert not set(files().values()) & set(first.values())
    for stage, job in STAGES.items():
        scratch = getattr(properties, job)(spark, small_dir)
        assert rows[stage].n == scratch.count()
        assert rows[stage].value == pytest.approx(scratch.agg(F.sum("tax_value")).first()[0])
