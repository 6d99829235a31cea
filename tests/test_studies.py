import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulus.operators.bootstrap import line_band
from tabulus.operators.fences import dropped_by_fences, iqr_fence
from tabulus.operators.regression import Moments, lasso_from_moments, lasso_path
from tabulus.operators.splits import sample_levels
from tabulus.plans import properties, studies


def moments_of(x, y):
    cov = np.cov(np.column_stack([x, y]).T, bias=True)
    return Moments([str(k) for k in range(x.shape[1])], len(y), x.mean(axis=0), y.mean(), cov[:-1, :-1], cov[:-1, -1], cov[-1, -1])


@pytest.mark.parametrize("seed", range(6))
def test_lasso_path_agrees_with_single_fits(seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6))
    x[:, 5] = 3.0
    m = moments_of(x, x[:, :5] @ rng.normal(size=5) + rng.normal(size=200)).standardized()
    path = lasso_path(m)
    alphas = [a for a, _ in path]
    assert alphas == sorted(alphas, reverse=True) and alphas[-1] == 0 and not path[0][1].any()
    for (alpha, w), (below, _) in zip(path, path[1:]):
        assert lasso_from_moments(m, alpha)[0] == pytest.approx(w, abs=1e-6)
        inside = [set(np.flatnonzero(np.abs(lasso_from_moments(m, below + f * (alpha - below))[0]) > 1e-9)) for f in (0.05, 0.5, 0.95)]
        assert inside[0] == inside[1] == inside[2], "the set changes only at a knot"
    assert path[-1][1][:5] == pytest.approx(np.linalg.solve(m.cov_xx[:5, :5], m.cov_xy[:5])) and path[-1][1][5] == 0


def test_lasso_path_with_a_repeated_feature():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(100, 2))
    m = moments_of(np.column_stack([x, x[:, 0]]), x @ [2.0, 1.0] + rng.normal(size=100)).standardized()
    alpha, w = lasso_path(m)[-1]
    assert alpha == 0 and m.cov_xx @ w == pytest.approx(m.cov_xy)
    assert [a for a, _ in lasso_path(moments_of(np.ones((5, 2)), np.arange(5.0)))] == [0.0]


def test_line_band_matches_plain_resampling(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(5, 60, 1500)
    y = 1 + 0.15 * x + rng.normal(size=1500) * x / 15
    rows = [(k, float(a), float(b)) for k, (a, b) in enumerate(zip(x, y))]
    rows += rows[:300]
    df = spark.createDataFrame([*rows, (9, None, 1.0), (9, 1.0, float("nan"))], "id long, x double, y double")
    got = sorted(line_band(df, "x", "y", ["id"]).collect())
    a, b = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    grid = np.linspace(a.min(), a.max(), 100)
    assert [r.x for r in got] == pytest.approx(grid.tolist(), rel=1e-12)
    assert [r.yhat for r in got] == pytest.approx(np.polyval(np.polyfit(a, b, 1), grid).tolist(), rel=1e-9)
    lines = []
    for _ in range(4000):
        k = rng.integers(0, len(a), len(a))
        slope = np.cov(a[k], b[k], bias=True)
        slope = slope[0, 1] / slope[0, 0]
        lines.append(b[k].mean() + slope * (grid - a[k].mean()))
    low, high = np.quantile(lines, [0.025, 0.975], axis=0)
    for r, lo, hi in zip(got, low, high):
        assert abs(r.low - lo) < 0.1 * (hi - lo) and abs(r.high - hi) < 0.1 * (hi - lo)
    flat = line_band(df.withColumn("x", F.lit(2.0)), "x", "y", ["id"]).collect()
    assert len(flat) == 100 and all(r.yhat is None and r.low is None for r in flat)
    assert line_band(df.limit(0), "x", "y", ["id"]).count() == 0


def test_dropped_and_kept_rows_are_the_whole_table(spark):
    rng = np.random.default_rng(2)
    rows = [(k, float(a), float(b)) for k, (a, b) in enumerate(rng.standard_t(2, (500, 2)))]
    rows += [(900, None, 1.0), (901, float("nan"), None), (902, 0.0, None), (902, 0.0, None)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    kept = iqr_fence(df, ["a", "b"])
    dropped = dropped_by_fences(df, ["a", "b"])
    ids = Counter(r.id for r in kept.collect()) + Counter(r.id for r in dropped.collect())
    assert ids == Counter(r[0] for r in rows)
    for r in dropped.collect():
        x = r[r.column_name]
        missing = x is None or math.isnan(x)
        assert r.reason == ("missing" if missing else "low" if x <= r.lower else "high") and r.step == 1 + (r.column_name == "b")
        assert missing or x <= r.lower or x >= r.upper


def test_level_samples_are_even_and_repeatable(spark):
    rows = [(k, 1.0) for k in range(3000)] + [(k, 2.0) for k in range(20)] + [(5, -0.0), (6, 0.0), (7, None)]
    df = spark.createDataFrame(rows, "id long, g double")
    got = sample_levels(df, "g", ["id"], 100).collect()
    assert Counter(r.level for r in got) == {1.0: 100, 2.0: 20, 0.0: 2}
    again = sample_levels(df.orderBy(F.desc("id")).repartition(7), "g", ["id"], 100).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    ids = [r.id for r in got if r.level == 1]
    assert len(set(ids)) == 100 and 1200 < np.mean(ids) < 1800
    plan = sample_levels(df, "g", ["id"], 100)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "_last" in plan.split("WindowGroupLimit", 1)[1], "rows far down the order are left out before sorting"


def test_cleaning_accounts_for_every_record(spark, small_dir):
    dropped = studies.dropped_property_rows(spark, small_dir)
    total = properties.acquire_properties(spark, small_dir).count()
    assert dropped.count() + properties.prepare_properties(spark, small_dir).count() == total
