import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulus.functions.columns import inverse_normal_cdf, round_half_even
from tabulus.operators.scaling import (
    fit_linear_scaler,
    fit_quantile_scaler,
    power_transform,
    scale_splits,
    yeo_johnson_lambda,
)


def _col(df, name):
    return [r[name] for r in df.orderBy("i").collect()]


def _frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (1.015,), (0.575,)], "x double")
    got = df.select(round_half_even(F.col("x"), 0).alias("r0"), round_half_even(F.col("x"), 2).alias("r2")).collect()
    assert [r["r0"] for r in got[:3]] == [0.0, 2.0, 2.0]
    assert [r["r2"] for r in got[3:]] == [1.01, 0.57]


@pytest.mark.parametrize(
    "kind,want",
    [
        ("standard", [-1.3416407865, -0.4472135955, 0.4472135955, 1.3416407865]),
        ("robust", [-1.0, -1 / 3, 1 / 3, 1.0]),
        ("minmax", [0.0, 1 / 3, 2 / 3, 1.0]),
    ],
)
def test_linear_scalers(spark, kind, want):
    df = _frame(spark, [1.0, 2.0, 3.0, 4.0])
    got = _col(fit_linear_scaler(df, ["x"], kind).transform(df, ["x"]), "x")
    assert got == pytest.approx(want, abs=1e-9)


def test_constant_column_divides_by_one_and_null_passes(spark):
    df = _frame(spark, [5.0, 5.0, None, float("nan")])
    for kind in ("minmax", "standard", "robust"):
        got = _col(fit_linear_scaler(df, ["x"], kind).transform(df, ["x"]), "x")
        assert got[:2] == [0.0, 0.0] and got[2] is None and got[3] is None


def test_inverse_round_trip(spark):
    vals = [0.0, 3.5, -2.25, 1e6, None]
    df = _frame(spark, vals)
    for kind in ("minmax", "standard", "robust"):
        m = fit_linear_scaler(df, ["x"], kind)
        scaled = m.transform(df, ["x"], suffix="_s")
        back = _col(m.inverse_columns(scaled, {"x_back": ("x_s", "x")}), "x_back")
        for a, b in zip(vals, back):
            assert (a is None and b is None) or b == pytest.approx(a, rel=1e-9, abs=1e-9)


def test_scale_splits_fits_on_train_only(spark):
    rows = [(i, float(i), "train") for i in range(4)] + [(10, 100.0, "test")]
    df = spark.createDataFrame(rows, "i int, x double, split string")
    out, model = scale_splits(df, ["x"], kind="minmax")
    assert model.centre["x"] == 0.0 and model.scale["x"] == 3.0
    assert _col(out, "x")[-1] == pytest.approx(100 / 3)


def test_quantile_uniform_ties(spark):
    fit = _frame(spark, [1.0, 2.0, 2.0, 2.0, 5.0])
    model = fit_quantile_scaler(fit, ["x"])
    apply = _frame(spark, [0.0, 1.0, 1.5, 2.0, 3.5, 5.0, 9.0, None])
    got = _col(model.transform(apply, ["x"]), "x")
    assert got[:7] == pytest.approx([0, 0, 0.125, 0.5, 0.875, 1, 1])
    assert got[7] is None


def _numpy_quantile_map(train, x, m):
    q = np.quantile(train, np.linspace(0, 1, m))
    refs = np.linspace(0, 1, m)
    fwd = np.interp(x, q, refs)
    bwd = -np.interp(-x, -q[::-1], -refs[::-1])
    return 0.5 * (fwd + bwd)


def test_quantile_uniform_matches_numpy_with_many_points(spark):
    rng = np.random.default_rng(11)
    train = np.round(rng.gamma(2.0, 3.0, 3000), 1)
    df = _frame(spark, [float(v) for v in train])
    model = fit_quantile_scaler(df, ["x"])
    probe = np.concatenate([train[:200], np.linspace(-1, 40, 50)])
    got = np.array(_col(model.transform(_frame(spark, [float(v) for v in probe]), ["x"]), "x"))
    want = np.clip(_numpy_quantile_map(train, probe, 1000), 0, 1)
    assert np.allclose(got, want, atol=1e-9)
    assert np.all(np.diff(got[np.argsort(probe, kind="stable")]) >= -1e-12)


def test_quantile_normal_clips(spark):
    df = _frame(spark, [1.0, 2.0, 3.0, 4.0])
    model = fit_quantile_scaler(df, ["x"], output="normal")
    got = _col(model.transform(_frame(spark, [0.0, 1.0, 2.5, 4.0, None]), ["x"]), "x")
    assert got[4] is None
    assert got[0] == pytest.approx(-5.199337582, abs=1e-6)
    assert got[1] == got[0]
    assert got[2] == pytest.approx(0.0, abs=1e-12)
    assert got[3] == pytest.approx(5.199337582, abs=1e-6)


def test_inverse_normal_cdf_matches_stdlib(spark):
    ps = [1e-12, 1e-7, 0.001, 0.02, 0.0750, 0.3, 0.5, 0.7, 0.93, 0.999, 1 - 1e-7]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(inverse_normal_cdf(F.col("p"))).collect()]
    for p, z in zip(ps, got):
        assert z == pytest.approx(NormalDist().inv_cdf(p), rel=1e-12, abs=1e-12)


def _yj(x, lam):
    out = np.empty_like(x)
    pos = x >= 0
    out[pos] = np.log1p(x[pos]) if abs(lam) < 1e-12 else ((x[pos] + 1) ** lam - 1) / lam
    out[~pos] = -np.log1p(-x[~pos]) if abs(lam - 2) < 1e-12 else -((-x[~pos] + 1) ** (2 - lam) - 1) / (2 - lam)
    return out


def _llf(x, lam):
    t = _yj(x, lam)
    return -len(x) / 2 * math.log(t.var()) + (lam - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))


def test_yeo_johnson_lambda_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.lognormal(3, 0.8, 2000)
    df = _frame(spark, [float(v) for v in x])
    lam = yeo_johnson_lambda(df, "x")
    grid = np.arange(-2, 2.00001, 0.0005)
    best = grid[int(np.argmax([_llf(x, g) for g in grid]))]
    assert abs(lam - best) <= 1.5e-3
    out, lam2 = power_transform(df, "x")
    t = np.array(_col(out, "transformed"))
    assert abs(t.mean()) < 1e-9 and abs(t.std() - 1) < 1e-9
