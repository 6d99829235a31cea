import math
import warnings

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulus.operators.fences import iqr_fence
from tabulus.operators.impute import impute_mode, mode_values
from tabulus.operators.quantiles import approx_quantiles, exact_quantiles, quantile_values


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    assert quantile_values(df, "x", [0.25, 0.75]) == [1.75, 3.25]


def test_missing_and_nan_are_skipped(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (3.0,)], "x double")
    assert quantile_values(df, "x", [0.5]) == [2.0]


def test_empty_group_gives_null(spark):
    df = spark.createDataFrame([("a", None), ("b", 1.0)], "g string, x double")
    rows = {r["g"]: r["value"] for r in exact_quantiles(df, ["x"], [0.5], by=["g"]).collect()}
    assert rows == {"a": None, "b": 1.0}


@pytest.mark.parametrize("probs", [[0.0, 0.1, 0.25, 0.5, 0.9, 0.999, 1.0], [i / 999 for i in range(1000)]])
def test_grouped_quantiles_match_numpy(spark, probs):
    rng = np.random.default_rng(7)
    vals = rng.integers(0, 5000, 30000).astype(float)
    groups = rng.integers(0, 3, 30000)
    # One group holds most rows, as a hot key would.
    groups[:20000] = 0
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)], "g int, x double")
    got = exact_quantiles(df, ["x"], probs, by=["g"]).collect()
    assert len(got) == 3 * len(probs)
    for r in got:
        want = np.quantile(vals[groups == r["g"]], r["prob"])
        assert r["value"] == pytest.approx(want, rel=1e-12)


def test_approx_quantile_rank_tolerance(spark):
    rng = np.random.default_rng(3)
    vals = rng.normal(size=20000)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    s = np.sort(vals)
    for r in approx_quantiles(df, ["x"], [0.25, 0.5, 0.75]).collect():
        assert r["value"] in set(vals)
        rank = int(np.searchsorted(s, r["value"], side="right"))
        assert abs(rank - math.ceil(r["prob"] * len(vals))) <= 0.001 * len(vals) + 1


def test_fence_is_strict_and_drops_null(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (7.0,), (None,), (float("nan"),)], "a double")
    kept = sorted(r["a"] for r in iqr_fence(df, ["a"]).collect())
    assert kept == [1.0, 2.0, 3.0, 4.0]


def test_zero_iqr_drops_everything(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,), (5.0,), (9.0,)], "a double")
    with warnings.catch_warnings(record=True):
        warnings.simplefilter("always")
        assert iqr_fence(df, ["a"]).count() == 0


def test_fence_order_matters(spark):
    rows = list(zip([1.0, 2.0, 3.0, 4.0, 5.0, 100.0], [1.0, 2.0, 3.0, 4.0, 8.0, 9.0]))
    df = spark.createDataFrame(rows, "a double, b double")
    assert iqr_fence(df, ["a", "b"]).count() == 4
    assert iqr_fence(df, ["b", "a"]).count() == 5


def test_grouped_fence_matches_per_group(spark):
    rows = [("x", float(v)) for v in [1, 2, 3, 4, 50]] + [("y", float(v)) for v in [100, 101, 102, 103, 1]] + [(None, 5.0), (None, 6.0)]
    df = spark.createDataFrame(rows, "g string, a double")
    got = sorted((r["g"] or "", r["a"]) for r in iqr_fence(df, ["a"], by=["g"]).collect())
    want = []
    for g in ["x", "y", None]:
        part = spark.createDataFrame([(r[1],) for r in rows if r[0] == g], "a double")
        want += [(g or "", r["a"]) for r in iqr_fence(part, ["a"]).collect()]
    assert got == sorted(want)


def test_mode_tie_takes_smallest(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (1.0,), (1.0,), (None,), (float("nan"),)], "x double")
    assert mode_values(df, ["x"]) == {"x": 1.0}
    filled = [r["x"] for r in impute_mode(df, ["x"]).collect()]
    assert sorted(filled) == [1.0, 1.0, 1.0, 1.0, 3.0, 3.0]


def test_impute_keeps_metadata(spark):
    df = spark.createDataFrame([(1.0,), (None,)], "x double").withMetadata("x", {"role": "categorical"})
    out = impute_mode(df, ["x"])
    assert out.schema["x"].metadata == {"role": "categorical"}
    assert out.where(F.col("x").isNull()).count() == 0
