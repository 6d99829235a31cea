import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulus.functions.student import t_critical, t_two_sided
from tabulus.operators.formulas import fit_formula


def test_student_values():
    assert t_two_sided(1.0, 1) == pytest.approx(0.5, rel=1e-12)
    # With 2 degrees of freedom the tail has a closed form.
    for t in (0.3, 1.5, 4.0, 40.0):
        assert t_two_sided(t, 2) == pytest.approx(1 - t / math.sqrt(2 + t * t), rel=1e-8)
    assert [round(t_critical(df), 6) for df in (1, 5, 10, 30)] == [12.706205, 2.570582, 2.228139, 2.042272]
    assert t_two_sided(1.959963985, 10**7) == pytest.approx(0.05, rel=1e-5)
    assert t_critical(10**6) == pytest.approx(1.9599664, rel=1e-6)


def made_rows():
    rng = np.random.default_rng(6)
    rows = []
    for k in range(400):
        x, g, h = float(rng.normal(50, 9)), ["a", "b ", "c"][k % 3], float(rng.integers(1, 4))
        rows.append((x, g, h, float(2 + 0.5 * x + (g == "b ") * 3 - h + 0.1 * x * (h == 2) + rng.normal())))
    return rows


def design(rows):
    x, y = np.array([r[0] for r in rows]), np.array([r[3] for r in rows])
    named = {"Intercept": np.ones(len(rows)), "x": x}
    named |= {f"h={v}": np.array([float(r[2] == v) for r in rows]) for v in (2.0, 3.0)}
    named |= {f"x:h={v}": x * named[f"h={v}"] for v in (2.0, 3.0)}
    named |= {f"g={v}": np.array([float(r[1] == v) for r in rows]) for v in ("b ", "c")}
    return list(named), np.column_stack(list(named.values())), y


def test_formula_matches_a_direct_fit(spark):
    rows = made_rows()
    odd = [(None, "a", 1.0, 5.0), (1.0, None, 1.0, 5.0), (1.0, "a", float("nan"), 5.0), (1.0, "a", 1.0, None)]
    df = spark.createDataFrame([*rows, *odd], "x double, g string, h double, y double")
    fit = fit_formula(df, "y ~ x * C(h) + g")
    names, matrix, y = design(rows)
    inverse = np.linalg.inv(matrix.T @ matrix)
    want = inverse @ matrix.T @ y
    left = len(y) - len(want)
    errors = np.sqrt(np.diag(inverse) * ((y - matrix @ want) ** 2).sum() / left)
    got = {r.term: r for r in fit.table(spark).collect()}
    assert set(got) == set(names) and all(r.n == len(rows) for r in got.values())
    for name, b, e in zip(names, want, errors):
        r = got[name]
        assert (r.coefficient, r.std_error, r.t) == (pytest.approx(b, rel=1e-7), pytest.approx(e, rel=1e-7), pytest.approx(b / e, rel=1e-7))
        assert r.p == pytest.approx(t_two_sided(b / e, left), rel=1e-5, abs=1e-12)
        assert (r.low + r.high) / 2 == pytest.approx(b, rel=1e-7)
    fitted = df.select(fit.predict(df).alias("yhat")).collect()
    assert [r.yhat for r in fitted[: len(rows)]] == pytest.approx((matrix @ want).tolist())
    unseen = spark.createDataFrame([(1.0, "d", 1.0), (1.0, "a", 9.0), (None, "a", 1.0), (1.0, "a", 1.0)], "x double, g string, h double")
    assert [r[0] is None for r in unseen.select(fit.predict(unseen)).collect()] == [True, True, True, False]


def test_formula_without_rows(spark):
    df = spark.createDataFrame([(1.0, "a", None)], "x double, g string, y double")
    rows = fit_formula(df, "y ~ x + g").table(spark).collect()
    assert {r.term for r in rows} == {"Intercept", "x"} and all(r.n == 0 and r.coefficient is None for r in rows)
