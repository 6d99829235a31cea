"""Monthly summaries against plain counts, and elimination with passed-in estimators."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import functions as F

from tabulus.operators.estimators import eliminate_with, fit_estimator
from tabulus.operators.summaries import summaries_to_date, summarise_months
from tabulus.plans import studies
from tabulus.sources.cache import extended_summary

SCHEMA = "at timestamp_ntz, x double, word string"


def month_rows(seed, n, months=(1, 2, 4)):
    rng = random.Random(seed)
    value = lambda: rng.choice([None, float("nan"), 0.0, -0.0, 1.5, rng.random()])
    word = lambda: rng.choice([None, "NULL", "a", "A", "a ", "é", "é"])
    return [(dt.datetime(2016, rng.choice(months), rng.randrange(1, 28), 5), value(), word()) for _ in range(n)]


def plain_summary(rows):
    out = {}
    for month in {r[0].replace(day=1, hour=0, minute=0) for r in rows}:
        so_far = [r for r in rows if r[0].replace(day=1, hour=0, minute=0) <= month]
        for k, name in ((1, "x"), (2, "word")):
            held = Counter(r[k] for r in so_far if r[k] is not None and r[k] == r[k])
            out[month, name] = (len(so_far), len(so_far) - sum(held.values()), len(held), max(held.values(), default=0))
    return out


def check(summaries, rows):
    got = {(r.month, r.column_name): tuple(r)[2:] for r in summaries_to_date(summaries).collect()}
    want = plain_summary(rows)
    assert got.keys() == want.keys()
    for key, (n, missing, distinct, top) in want.items():
        assert got[key][:2] == (n, missing) and got[key][3] == top
        assert got[key][2] == pytest.approx(distinct, rel=0.05)


def test_new_files_join_the_saved_summaries(spark, tmp_path):
    source, saved, read = str(tmp_path / "rows"), str(tmp_path / "saved"), []

    def summarise(files):
        read.append(len(files))
        return summarise_months(spark.read.schema(SCHEMA).parquet(*files), "at", ["x", "word"])

    first, late = month_rows(1, 400), month_rows(2, 300, months=(1, 5)) + [(dt.datetime(2016, 3, 31, 23, 59), None, None)]
    spark.createDataFrame(first, SCHEMA).coalesce(2).write.parquet(source)
    check(extended_summary(spark, saved, source, summarise), first)
    spark.createDataFrame(late, SCHEMA).coalesce(1).write.mode("append").parquet(source)
    check(extended_summary(spark, saved, source, summarise), first + late)
    check(extended_summary(spark, saved, source, summarise), first + late)
    assert read == [2, 1]


def test_summary_of_missing_values_and_of_nothing(spark):
    rows = [(dt.datetime(2016, 1, 1), None, None)] * 3
    check(summarise_months(spark.createDataFrame(rows, SCHEMA), "at", ["x", "word"]), rows)
    assert summaries_to_date(summarise_months(spark.createDataFrame([], SCHEMA), "at")).count() == 0


@pytest.mark.parametrize("kind, settings", [(DecisionTreeRegressor, {"maxDepth": 4, "seed": 1}), (LinearRegression, {})])
def test_elimination_keeps_what_matters(spark, kind, settings):
    estimator = kind(**settings)
    rng = random.Random(3)
    rows = [(rng.random(), rng.random(), rng.random()) for _ in range(400)]
    df = spark.createDataFrame([(a, b, c, 10 * b + 4 * c + a / 100) for a, b, c in rows] + [(1.0, None, 1.0, 1e9)], "a double, b double, c double, y double")
    fitted = eliminate_with(estimator, df, ["a", "b", "c"], "y", 2)
    assert fitted.features == ["b", "c"]
    errors = fitted.predict(df, "yhat").where("b is not null").select(F.avg(F.abs(F.col("yhat") - F.col("y")))).first()[0]
    assert errors < 1.5
    assert fit_estimator(estimator, df, ["b"], "y").importances().shape == (1,)


def test_tree_finds_area_and_beats_the_mean(spark, small_dir):
    got = {r.split: r for r in studies.tree_value_model(spark, small_dir).collect()}
    assert set(got) == {"train", "validate", "test"} and len({tuple(r.features) for r in got.values()}) == 1
    assert all("area" in r.features and len(r.features) == 3 for r in got.values())
    assert all(got[s].rmse <= 0.9 * got[s].baseline_rmse for s in ("validate", "test"))


def test_monthly_parcel_summaries_count_every_row(spark, small_dir):
    got = studies.monthly_value_summaries(spark, small_dir)
    rows = spark.read.parquet(f"{small_dir}/parcels.parquet")
    last = got.where(F.col("month") == got.agg(F.max("month")).first()[0]).collect()
    assert {r.column_name for r in last} == set(rows.columns) and {r.n_rows for r in last} == {rows.count()}
