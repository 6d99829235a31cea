import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulus.operators.correlation import corr_matrix, corr_t_stats, subset_correlations
from tabulus.operators.metrics import baseline_comparison, error_report, score, significance_report
from tabulus.operators.regression import fit_lasso, fit_line, fit_ols, fit_ridge, fit_tweedie
from tabulus.operators.selection import f_scores, rfe_order, rfe_ranking, select_k_best


def _xy(spark, xs, ys):
    return spark.createDataFrame([(float(x) if x is not None else None, float(y) if y is not None else None) for x, y in zip(xs, ys)], "x double, y double")


def test_small_ols_and_metrics(spark):
    df = _xy(spark, [1, 2, 3, 4, 5], [2, 4, 5, 4, 5])
    m = fit_line(df, "x", "y")
    assert m.coef[0] == pytest.approx(0.6) and m.intercept == pytest.approx(2.2)
    s = score(df.withColumn("yhat", m.predict_expr(df)), "y", "yhat").first()
    assert s["sse"] == pytest.approx(2.4)
    assert s["ess"] == pytest.approx(3.6)
    assert s["tss"] == pytest.approx(6.0)
    assert s["rmse"] == pytest.approx(0.69282, abs=1e-5)
    assert s["baseline_rmse"] == pytest.approx(1.09545, abs=1e-5)
    assert s["r2_explained"] == pytest.approx(0.6) and s["r2_standard"] == pytest.approx(0.6)
    t = corr_t_stats(df, ["x", "y"]).first()
    assert t["t"] == pytest.approx(2.12132, abs=1e-5)
    f = f_scores(df, ["x"], "y").first()
    assert f["f_score"] == pytest.approx(4.5)


def test_two_kinds_of_r2(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 5.0), (4.0, 5.0)], "y double, yhat double")
    s = score(df, "y", "yhat").first()
    assert s["r2_explained"] == pytest.approx(2.6) and s["r2_standard"] == pytest.approx(-0.2)


def test_reports_shapes(spark):
    df = _xy(spark, [1, 2, 3, 4, 5], [2, 4, 5, 4, 5]).withColumn("yhat", F.lit(2.2) + F.lit(0.6) * F.col("x"))
    s = score(df, "y", "yhat")
    er = {r["metric"]: (r["model_error"], r["error_delta"]) for r in error_report(s).collect()}
    assert er["SSE"][0] == pytest.approx(2.4) and er["SSE"][1] == pytest.approx(2.4 - 6.0)
    assert er["SSE_baseline"] == (pytest.approx(6.0), None)
    sr = {r["metric"]: r["model_significance"] for r in significance_report(s).collect()}
    assert sr["TSS_baseline"] == pytest.approx(6.0) and sr["R^2_baseline"] == 0.0 and sr["ESS_baseline"] == 0.0
    bc = {r["metric"]: r["better_than_baseline"] for r in baseline_comparison(s).collect()}
    assert bc == {"SSE": True, "MSE": True, "RMSE": True}


def test_constant_target_gives_null_r2(spark):
    df = spark.createDataFrame([(3.0, 3.0), (3.0, 2.0)], "y double, yhat double")
    s = score(df, "y", "yhat").first()
    assert s["r2_explained"] is None and s["r2_standard"] is None and s["explained_variance"] is None


def test_pairwise_correlation(spark):
    df = _xy(spark, [1, 2, 3, 9, None], [2, 4, 5, None, 7])
    r = {(row["x"], row["y"]): row for row in corr_matrix(df, ["x", "y"]).collect()}
    assert r[("x", "y")]["r"] == pytest.approx(0.98198, abs=1e-5)
    assert r[("x", "y")]["n"] == 3
    const = _xy(spark, [1, 1], [1, 2])
    assert {row["r"] for row in corr_matrix(const, ["x", "y"]).where("x != y").collect()} == {None}


def test_subset_counts(spark):
    df = spark.createDataFrame([(float(i), float(i * i), float(-i)) for i in range(6)], "a double, b double, c double")
    out = subset_correlations(df, ["a", "b", "c"])
    subsets = {r["subset"]: r["size"] for r in out.collect()}
    assert subsets == {"a,b": 2, "a,c": 2, "b,c": 2, "a,b,c": 3}
    assert out.count() == 3 * 4 + 9


def _design(seed=0, n=300, p=4):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, p)) * np.array([1, 10, 0.1, 3])[:p] + 5
    y = X @ np.array([1.5, -0.2, 4.0, 0.05])[:p] + rng.normal(size=n) + 3
    return X, y


def _frame(spark, X, y):
    cols = [f"x{i}" for i in range(X.shape[1])]
    rows = [tuple(float(v) for v in row) + (float(t),) for row, t in zip(X, y)]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols) + ", y double"), cols


def test_multi_ols_matches_lstsq(spark):
    X, y = _design()
    df, cols = _frame(spark, X, y)
    m = fit_ols(df, cols, "y")
    A = np.column_stack([np.ones(len(y)), X])
    beta = np.linalg.lstsq(A, y, rcond=None)[0]
    assert m.intercept == pytest.approx(beta[0], rel=1e-8)
    assert m.coef == pytest.approx(list(beta[1:]), rel=1e-8)


def test_collinear_ols_is_minimum_norm(spark):
    x = np.arange(10.0)
    X = np.column_stack([x, 2 * x])
    y = 3 * x + 1
    df, cols = _frame(spark, X, y)
    m = fit_ols(df, cols, "y")
    assert m.coef == pytest.approx([0.6, 1.2], rel=1e-8)


def test_lasso_one_feature_closed_form(spark):
    X, y = _design(p=1)
    df, cols = _frame(spark, X, y)
    for alpha in (0.1, 1.0, 50.0):
        m = fit_lasso(df, cols, "y", alpha=alpha)
        cov = np.cov(X[:, 0], y, bias=True)[0, 1]
        var = X[:, 0].var()
        want = np.sign(cov) * max(abs(cov) - alpha, 0) / var
        assert m.coef[0] == pytest.approx(want, rel=1e-9, abs=1e-12)


def _lasso_objective(X, y, w, b, alpha):
    r = y - X @ w - b
    return (r @ r) / (2 * len(y)) + alpha * np.abs(w).sum()


def test_lasso_multi_is_optimal(spark):
    X, y = _design()
    df, cols = _frame(spark, X, y)
    m = fit_lasso(df, cols, "y", alpha=0.5)
    w, b = np.array(m.coef), m.intercept
    best = _lasso_objective(X, y, w, b, 0.5)
    rng = np.random.default_rng(1)
    for _ in range(200):
        dw = rng.normal(scale=1e-3, size=w.shape)
        assert _lasso_objective(X, y, w + dw, b + rng.normal(scale=1e-3), 0.5) >= best - 1e-12


def test_ridge_closed_form(spark):
    X, y = _design(p=1)
    df, cols = _frame(spark, X, y)
    m = fit_ridge(df, cols, "y", alpha=1.0)
    cov = np.cov(X[:, 0], y, bias=True)[0, 1]
    assert m.coef[0] == pytest.approx(cov / (X[:, 0].var() + 1.0), rel=1e-9)
    t = fit_tweedie(df, cols, "y", power=0.0, alpha=1.0)
    assert t.coef[0] == pytest.approx(m.coef[0], rel=1e-12)


def _tweedie_grad(x, y, a, b, p, alpha):
    mu = np.exp(a + b * x)
    r = mu ** (1 - p) * (mu - y)
    return np.array([r.mean(), (x * r).mean() + alpha * b])


def test_tweedie_log_link_stationary(spark):
    rng = np.random.default_rng(4)
    x = rng.uniform(5, 50, 2000)
    y = np.exp(0.1 + 0.03 * x) * rng.gamma(5, 0.2, 2000)
    df, cols = _frame(spark, x[:, None], y)
    for alpha in (0.0, 1.0):
        m = fit_tweedie(df, cols, "y", power=1.5, alpha=alpha)
        g = _tweedie_grad(x, y, m.intercept, m.coef[0], 1.5, alpha)
        assert np.max(np.abs(g)) < 1e-8
    assert m.n == 2000


def _rfe_brute(X, y, keep=1):
    Xs = (X - X.mean(0)) / X.std(0)
    remaining = list(range(X.shape[1]))
    order = []
    while len(remaining) > keep:
        A = np.column_stack([np.ones(len(y)), Xs[:, remaining]])
        w = np.linalg.lstsq(A, y, rcond=None)[0][1:]
        k = int(np.argmin(np.abs(w)))
        order.append(remaining.pop(k))
    return order + remaining


def test_rfe_matches_brute_force(spark):
    X, y = _design(seed=2)
    df, cols = _frame(spark, X, y)
    got = rfe_order(df, cols, "y")
    want = [cols[i] for i in _rfe_brute(X, y)]
    assert got == want
    ranks = {r["feature"]: r["rank"] for r in rfe_ranking(df, cols, "y", keep=2).collect()}
    assert sorted(ranks.values()) == [1, 1, 2, 3]
    assert ranks[want[0]] == 3 and ranks[want[1]] == 2


def test_f_score_ranking_rules(spark):
    rows = [(float(i), float(i % 3), 5.0, float(i % 3), 2.0 * i + 1) for i in range(12)]
    df = spark.createDataFrame(rows, "perfect double, weak double, const double, weak2 double, y double")
    scores = {r["feature"]: r for r in f_scores(df, ["perfect", "weak", "const", "weak2"], "y").collect()}
    assert scores["perfect"]["perfect"] and scores["perfect"]["rank"] == 1 and scores["perfect"]["f_score"] is None
    assert scores["const"]["f_score"] is None and scores["const"]["rank"] == 4
    # Equal scores: the later column ranks higher.
    assert scores["weak2"]["rank"] == 2 and scores["weak"]["rank"] == 3
    best = [r["feature"] for r in select_k_best(f_scores(df, ["perfect", "weak", "const", "weak2"], "y"), 2).collect()]
    assert best == ["perfect", "weak2"]


def test_fit_and_report_and_wide_layout(spark):
    from tabulus.operators.metrics import error_report_wide, fit_and_report

    df = _xy(spark, [1, 2, 3, 4, 5, None], [2, 4, 5, 4, 5, 9])
    errors, significance = fit_and_report(df, "x", "y")
    er = {r["metric"]: r["model_error"] for r in errors.collect()}
    assert er["SSE"] == pytest.approx(2.4) and er["SSE_baseline"] == pytest.approx(6.0)
    sig = {r["metric"]: r["model_significance"] for r in significance.collect()}
    assert sig["R^2"] == pytest.approx(0.6)
    lasso_errors, _ = fit_and_report(df, "x", "y", estimator="lasso", alpha=0.1)
    assert {r["metric"]: r["model_error"] for r in lasso_errors.collect()}["SSE"] >= 2.4
    s = score(df.withColumn("yhat", F.lit(2.2) + F.lit(0.6) * F.col("x")), "y", "yhat")
    wide = {r["metric"]: r for r in error_report_wide(s).collect()}
    assert wide["SSE"]["baseline_error"] is None and wide["SSE_baseline"]["baseline_error"] == pytest.approx(6.0)
    assert wide["SSE_baseline"]["model_error"] is None
