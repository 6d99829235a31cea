import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabulus.operators import explore as ex
from tabulus.operators.profile import (
    classify_features,
    describe_range,
    distinct_counts,
    null_counts,
    profile_long,
    value_drift,
    table_info,
    value_counts,
)
from tabulus.operators.ranking import row_number_within


@pytest.fixture
def odd(spark):
    # Made-up rows with NULL, NaN, repeats, blanks and a dotted column name.
    rows = [
        (1, 1.0, "a", 2.0),
        (1, 1.0, "a", 2.0),
        (2, float("nan"), "A", None),
        (3, None, " a", 4.0),
        (4, -0.0, None, 4.0),
        (5, 0.0, "", 4.0),
    ]
    return spark.createDataFrame(rows, "k long, x double, s string, `y.z` double")


def test_table_info_and_missing(odd):
    info = {r["column_name"]: r for r in table_info(odd).collect()}
    assert info["x"]["non_null"] == 4 and info["x"]["data_type"] == "double"
    assert info["y.z"]["position"] == 4 and info["k"]["n_rows"] == 6 and info["k"]["n_columns"] == 4
    missing = {r["column_name"]: r["n_missing"] for r in null_counts(odd).collect()}
    assert missing == {"k": 0, "x": 2, "s": 1, "y.z": 1}


def test_distinct_counts_exact_and_approx(odd):
    exact = {r["column_name"]: r["n_distinct"] for r in distinct_counts(odd).collect()}
    # -0.0 equals 0.0; case and blanks make strings differ; NaN is missing.
    assert exact == {"k": 5, "x": 2, "s": 4, "y.z": 2}
    approx = {r["column_name"]: r["n_distinct"] for r in distinct_counts(odd, approx=True).collect()}
    assert set(approx) == set(exact)


def test_distinct_values_are_grouped_in_their_own_type(odd):
    plan = distinct_counts(odd)._jdf.queryExecution().executedPlan().toString()
    assert "gid" not in plan, "one narrow row per value, not one row of all columns per column"


def test_counts_without_ranks_are_not_sorted(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (0.0,), (None,), (float("nan"),)], "x double")
    counts = value_counts(df, ranked=False)
    assert {(r["value"], r["count"]) for r in counts.collect()} == {("0.0", 2), ("-0.0", 1), (None, 1), ("NaN", 1)}
    assert "Sort" not in counts._jdf.queryExecution().executedPlan().toString()


def test_value_counts_rank(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,), ("a",), ("c",)], "v string")
    got = {(r["value"], r["count"], r["rank_in_column"]) for r in value_counts(df).collect()}
    assert got == {("a", 2, 1), ("b", 2, 2), ("c", 1, 3), (None, 1, 4)}


def test_row_number_within_matches_window(spark):
    rng = np.random.default_rng(0)
    rows = [(int(g), int(v), int(i)) for i, (g, v) in enumerate(zip(rng.integers(0, 3, 3000), rng.integers(0, 50, 3000)))]
    df = spark.createDataFrame(rows, "g int, v int, i int")
    order = [F.col("v").desc(), F.col("i")]
    got = {(r["i"], r["rn"]) for r in row_number_within(df, ["g"], order, out_col="rn", num_partitions=7).collect()}
    want = {(r["i"], r["rn"]) for r in df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()}
    assert got == want


def test_describe_range(odd):
    rows = {r["column_name"]: r for r in describe_range(odd).collect()}
    assert set(rows) == {"k", "x", "y.z"}
    x = rows["x"]
    assert x["count"] == 4 and x["min"] == -0.0 and x["max"] == 1.0 and x["range"] == 1.0
    assert x["p50"] == pytest.approx(0.5)


def test_classify_threshold(spark):
    df = spark.createDataFrame([(float(i % 8), float(i % 9)) for i in range(40)], "a double, b double")
    kinds = {r["feature"]: r["kind"] for r in classify_features(df).collect()}
    assert kinds == {"a": "categorical", "b": "quantitative"}


def test_profile_long_sections(odd):
    sections = {r["section"] for r in profile_long(odd).collect()}
    assert sections == {"info", "summary", "value_counts"}


def test_profile_long_counts_every_column(spark):
    df = spark.createDataFrame([("NULL", 1.5), (None, 1.5), ("a", None)], "g string, x double")
    counts = {(r["column_name"], r["statistic"]): r["value"] for r in profile_long(df).where("section = 'value_counts'").collect()}
    assert counts == {
        ("g", "count:NULL"): "1", ("g", "missing"): "1", ("g", "count:a"): "1", ("x", "count:1.5"): "2", ("x", "missing"): "1"
    }


def test_value_drift(spark):
    rows = [("NULL", 0.0, False), (None, -0.0, False), ("a", float("nan"), True), ("NULL", 0.0, True)]
    df = spark.createDataFrame(rows, "g string, x double, late boolean")
    got = {r[0]: tuple(r)[1:] for r in value_drift(df, F.col("late")).collect()}
    assert got == {"g": (1, 0, 1, 2, 1, 0.5), "x": (0, 1, 1, 1, 0, 0.5), "late": (0, 0, 1, 1, 1, 1.0)}
    plan = value_drift(df, F.col("late"))._jdf.queryExecution().optimizedPlan().toString()
    assert "as string" not in plan, "numbers are grouped as numbers"
    assert [tuple(r)[1:] for r in value_drift(df.limit(0), F.col("late")).collect()] == [(0, 0, 0, 0, 0, None)] * 3


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in range(11)], "x double")
    assert [r["count"] for r in ex.histogram(df, ["x"], bins=5).orderBy("bin").collect()] == [2, 2, 2, 2, 3]
    const = spark.createDataFrame([(7.0,), (7.0,), (7.0,)], "x double")
    rows = ex.histogram(const, ["x"], bins=5).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [0, 0, 3, 0, 0]
    assert rows[0]["lower"] == 6.5 and rows[-1]["upper"] == 7.5


def test_shared_edges(spark):
    df = spark.createDataFrame([(1.0, 10.0), (5.0, 2.0)], "a double, b double")
    rows = ex.histogram(df, ["a", "b"], bins=3, shared=True).collect()
    edges = {(r["column_name"], r["bin"]): (r["lower"], r["upper"]) for r in rows}
    assert edges[("a", 1)] == edges[("b", 1)] == (1.0, 4.0)


def test_box_whiskers_are_inclusive(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 30.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    r = ex.box_stats(df, ["x"]).first()
    q1, q3 = np.quantile(vals, [0.25, 0.75])
    hi = q3 + 1.5 * (q3 - q1)
    assert r["whisker_high"] == max(v for v in vals if v <= hi)
    assert r["n_high"] == 1 and r["n_low"] == 0 and r["n"] == 9


def test_kde_matches_formula_and_integrates(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(20, 5, 500), 2)
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    rows = ex.kde_grid(df, "x").orderBy("point").collect()
    assert len(rows) == 200
    h = x.std(ddof=1) * len(x) ** -0.2
    g = np.array([r["x"] for r in rows])
    d = np.array([r["density"] for r in rows])
    want = np.exp(-(((g[:, None] - x[None, :]) / h) ** 2) / 2).sum(1) / (len(x) * h * math.sqrt(2 * math.pi))
    assert np.allclose(d, want, rtol=1e-9)
    assert np.trapezoid(d, g) == pytest.approx(1.0, abs=0.01)


def test_pair_grid_diagonal_is_histogram(spark):
    df = spark.createDataFrame([(float(i), float(i * i % 7)) for i in range(30)], "a double, b double")
    grid = ex.pair_grid(df, ["a", "b"], bins=4)
    diag = {r["x_bin"]: r["count"] for r in grid.where("x = 'a' AND y = 'a'").collect()}
    hist = {r["bin"]: r["count"] for r in ex.histogram(df, ["a"], bins=4).collect() if r["count"]}
    assert diag == hist
    assert grid.where("x = 'a' AND y = 'b'").count() == 0


def test_pair_tables(spark):
    rows = [(float(c), float(2 * c + (i // 3) % 3), i) for i, c in enumerate([1, 2, 3] * 10)]
    df = spark.createDataFrame(rows, "c double, q double, i int")
    stats = {r["level"]: r for r in ex.pair_level_stats(df, [("c", "q")]).collect()}
    assert stats[1.0]["n"] == 10 and stats[2.0]["min"] == 4.0
    reg = ex.pair_regressions(df, [("c", "q")]).first()
    assert reg["slope"] == pytest.approx(2.0) and reg["n"] == 30
    joint = ex.pair_joint(df, [("c", "q")])
    sections = {r["section"] for r in joint.collect()}
    assert sections == {"joint", "x_marginal", "y_marginal"}
    assert joint.where("section = 'x_marginal'").agg(F.sum("count")).first()[0] == 30


def test_table_helpers(spark):
    from tabulus.operators.tables import apply_selection, feature_target, mark_categorical, select_numeric

    # Made-up rows: a key, a code, two measures, a label and a target.
    df = spark.createDataFrame([(1, 7.0, 1.0, 2.0, "a", 3.0)], "id long, code double, m1 double, `m.2` double, s string, y double")
    df = mark_categorical(df, ["code"])
    assert select_numeric(df, exclude=["id"]).columns == ["m1", "m.2", "y"]
    assert feature_target(df, "y", keys=["id"]).columns == ["id", "m1", "m.2", "y"]
    sel = spark.createDataFrame([("m1", False), ("m.2", True)], "feature string, selected boolean")
    assert apply_selection(df, sel, keys=["id"], keep=["y"]).columns == ["id", "m.2", "y"]
