"""Jobs whose output is not fixed row for row: check the parts that are
(sizes, invariants, optimality, agreement with a brute-force version)."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulus.operators.splits import split_sizes, stratified_quotas
from tabulus.plans.catalog import JOBS
from tabulus.sources.tables import read_table


@pytest.fixture(scope="module")
def src(data_dir):
    return os.path.join(data_dir, "sf0.001")


def run(spark, src, name):
    return JOBS[name](spark, src)


def _sizes(df, by=()):
    return {tuple(r[c] for c in [*by, "split"]): r["count"] for r in df.groupBy(*by, "split").count().collect()}


def _check_three_way(counts, n, fractions=(0.2, 0.3), prefix=()):
    t, v, r = split_sizes(n, list(fractions))
    assert counts.get((*prefix, "test"), 0) == t
    assert counts.get((*prefix, "validate"), 0) == v
    assert counts.get((*prefix, "train"), 0) == r


def test_wrangle_sizes_and_repeatability(spark, src):
    df = run(spark, src, "wrangle_properties")
    prepared = run(spark, src, "prepare_properties")
    _check_three_way(_sizes(df), prepared.count())
    again = sorted(map(tuple, JOBS["wrangle_properties"](spark, src).collect()))
    assert sorted(map(tuple, df.collect())) == again
    feats = run(spark, src, "wrangle_features_target")
    assert feats.columns == ["parcel_id", "recorded_at", "bedrooms", "bathrooms", "area", "yearly_tax", "tax_value", "split"]
    assert prepared.schema["fips"].metadata.get("role") == "categorical"


def test_split_first_fills_from_train(spark, src):
    df = run(spark, src, "wrangle_split_first")
    assert df.where(F.col("year_built").isNull()).count() == 0
    _check_three_way(_sizes(df), df.count())
    imp = run(spark, src, "impute_from_train")
    extract = run(spark, src, "acquire_properties")
    missing = extract.where(F.col("year_built").isNull()).select("parcel_id", "recorded_at")
    filled = imp.join(missing.distinct(), ["parcel_id", "recorded_at"]).select("year_built").distinct().count()
    assert imp.count() == extract.count() and filled <= 1
    assert imp.where(F.col("year_built").isNull()).count() == 0


def test_take_sample(spark, src):
    sample = run(spark, src, "take_sample")
    train = run(spark, src, "wrangle_properties").where("split = 'train'")
    assert sample.count() == min(5000, train.count())
    assert sample.exceptAll(train).count() == 0


def test_scaled_splits_use_train_numbers(spark, src):
    df = run(spark, src, "scale_property_splits")
    stats = df.where("split = 'train'").agg(F.avg("area").alias("m"), F.stddev_pop("area").alias("s")).first()
    assert abs(stats["m"]) < 1e-9 and abs(stats["s"] - 1) < 1e-9


def test_slice_and_county_models(spark, src):
    s = run(spark, src, "property_value_slice")
    n = {r["split"]: r["n"] for r in s.collect()}
    t, v, r = split_sizes(sum(n.values()), [0.2, 0.3])
    assert (n["test"], n["validate"], n["train"]) == (t, v, r)
    assert len({r["slope"] for r in s.collect()}) == 1
    c = run(spark, src, "county_models").collect()
    per = {}
    for row in c:
        per.setdefault(row["fips"], {})[row["split"]] = row["n"]
    for splits in per.values():
        total = sum(splits.values())
        t, v, r = split_sizes(total, [0.2, 0.3])
        assert (splits.get("test", 0), splits.get("validate", 0), splits.get("train", 0)) == (t, v, r)


def test_models_beat_baseline(spark, src):
    m = {r["split"]: r for r in run(spark, src, "property_value_model").collect()}
    assert m["test"]["rmse"] <= 0.9 * m["test"]["baseline_rmse"]
    e = run(spark, src, "estimator_comparison").collect()
    assert {(r["estimator"], r["split"]) for r in e} == {(a, b) for a in ("ols", "lasso", "tweedie") for b in ("train", "validate", "test")}
    train = {r["estimator"]: r["sse"] for r in e if r["split"] == "train"}
    # Least squares has the smallest training error of the three.
    assert train["ols"] <= min(train.values()) * (1 + 1e-9)


def test_property_selectors(spark, src):
    kb = run(spark, src, "kbest_properties").collect()
    assert len(kb) == 4 and sum(r["selected"] for r in kb) == 2
    rfe = run(spark, src, "rfe_properties").collect()
    assert sorted(r["rank"] for r in rfe) == [1, 1, 2, 3]
    assert run(spark, src, "explore_properties_report").count() > 0


def test_approximate_profiles(spark, src):
    exact = {r["column_name"]: r["n_distinct"] for r in run(spark, src, "distinct_counts").collect()}
    approx = {r["column_name"]: r["n_distinct"] for r in run(spark, src, "approx_distinct_counts").collect()}
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * n + 1
    parcels = read_table(spark, src, "parcels")
    for r in run(spark, src, "approx_quantiles").collect():
        col = F.nanvl(F.col(r["column_name"]), F.lit(None).cast("double"))
        group = parcels.where(F.col("fips").eqNullSafe(F.lit(r["fips"])) & col.isNotNull())
        vals = sorted(x[0] for x in group.select(col).collect())
        if not vals:
            assert r["value"] is None
            continue
        assert r["value"] in vals
        k = math.ceil(r["prob"] * len(vals))
        lo = vals.index(r["value"]) + 1
        hi = len(vals) - vals[::-1].index(r["value"])
        assert lo - 0.001 * len(vals) - 1 <= k <= hi + 0.001 * len(vals) + 1


def test_approx_split_shares(spark, src):
    df = run(spark, src, "approx_split")
    n = df.count()
    counts = {r["split"]: r["count"] for r in df.groupBy("split").count().collect()}
    for name, share in (("train", 0.56), ("validate", 0.24), ("test", 0.20)):
        assert abs(counts[name] - share * n) <= 0.01 * n + 10


def test_power_transform(spark, src):
    df = run(spark, src, "power_transform")
    lam = {r[0] for r in df.select("lambda").distinct().collect()}
    assert len(lam) == 1 and -2 <= lam.pop() <= 2
    s = df.agg(F.avg("transformed").alias("m"), F.stddev_pop("transformed").alias("s")).first()
    assert abs(s["m"]) < 1e-9 and abs(s["s"] - 1) < 1e-9


def test_tweedie_fits(spark, src):
    rows = {r["power"]: r for r in run(spark, src, "tweedie_fit").collect()}
    checks = read_table(spark, src, "meal_checks").where("total_bill IS NOT NULL AND tip IS NOT NULL")
    x, y = map(np.array, zip(*[(r[0], r[1]) for r in checks.select("total_bill", "tip").collect()]))
    cov = np.cov(x, y, bias=True)[0, 1]
    assert rows[0.0]["slope"] == pytest.approx(cov / (x.var() + 1.0), rel=1e-9)
    pos = y > 0
    xp, yp = x[pos], y[pos]
    r = rows[1.5]
    mu = np.exp(r["intercept"] + r["slope"] * xp)
    g = mu ** -0.5 * (mu - yp)
    assert abs(g.mean()) < 1e-7 and abs((xp * g).mean() + r["slope"]) < 1e-7
    assert r["n"] == pos.sum()


def test_meal_scaling_jobs(spark, src):
    df = run(spark, src, "add_scaled_tip_columns")
    n = df.count()
    counts = _sizes(df)
    t, v, r = split_sizes(n, [0.12, 0.12])
    assert (counts[("test",)], counts[("validate",)], counts[("train",)]) == (t, v, r)
    rng = df.where("split = 'train'").agg(F.min("tip_scaled"), F.max("tip_scaled")).first()
    assert rng[0] == 0.0 and rng[1] == 1.0
    eff = run(spark, src, "scaling_effect").collect()
    for row in eff:
        if row["scaler"] in ("minmax", "standard", "robust"):
            assert row["orig_count"] == row["scaled_count"]
    n_bills = read_table(spark, src, "meal_checks").where("total_bill IS NOT NULL").count()
    for scaler in ("minmax", "standard", "robust", "quantile_uniform"):
        rows = [r for r in eff if r["scaler"] == scaler]
        assert len(rows) == 25
        assert sum(r["orig_count"] for r in rows) == n_bills == sum(r["scaled_count"] for r in rows)


def test_car_jobs(spark, src):
    st = run(spark, src, "split_stratified")
    counts = {r["class"]: r["count"] for r in st.groupBy("class").count().collect()}
    quotas = stratified_quotas(counts, math.ceil(0.2 * sum(counts.values())))
    got = {r["class"]: r["count"] for r in st.where("split = 'test'").groupBy("class").count().collect()}
    assert all(got.get(c, 0) == q for c, q in quotas.items())
    assert run(spark, src, "select_k_best").count() == 2
    sections = {r["section"] for r in run(spark, src, "pair_joint").collect()}
    assert {"joint", "x_marginal", "y_marginal"} <= sections


def test_district_fits_and_selection(spark, src):
    d = read_table(spark, src, "districts").dropna(subset=["fertility", "agriculture", "examination", "education", "catholic", "infant_mortality"])
    rows = d.select("fertility", "agriculture", "examination", "education", "catholic", "infant_mortality").collect()
    y = np.array([r[0] for r in rows])
    X = np.array([[float(v) for v in r[1:]] for r in rows])
    beta = np.linalg.lstsq(np.column_stack([np.ones(len(y)), X]), y, rcond=None)[0]
    got = {r["term"]: r["coefficient"] for r in run(spark, src, "ols_multi").collect()}
    assert got["intercept"] == pytest.approx(beta[0], rel=1e-7)
    assert got["education"] == pytest.approx(beta[3], rel=1e-7)
    _check_three_way(_sizes(run(spark, src, "split_three_way")), read_table(spark, src, "districts").count())
    tt = _sizes(run(spark, src, "split_train_test"))
    n = read_table(spark, src, "districts").count()
    assert tt[("test",)] == math.ceil(0.2 * n)
    assert sum(r["selected"] for r in run(spark, src, "district_kbest").collect()) == 3
    assert sum(r["selected"] for r in run(spark, src, "district_rfe").collect()) == 3
    assert sorted(r["rank"] for r in run(spark, src, "rfe_ranking").collect()) == [1, 2, 3, 4, 5]
    cmp = run(spark, src, "compare_selectors").collect()
    assert len(cmp) == 5 and sum(r["kbest_selected"] for r in cmp) == 3 and sum(r["rfe_selected"] for r in cmp) == 3


def test_district_quantile_maps(spark, src):
    u = run(spark, src, "scale_quantile_uniform")
    raw = read_table(spark, src, "districts").select("district_id", F.col("agriculture").alias("raw"))
    pairs = sorted((r["raw"], r["agriculture"]) for r in u.join(raw, "district_id").collect() if r["raw"] is not None)
    levels = [p[1] for p in pairs]
    assert levels == sorted(levels) and min(levels) == 0.0 and max(levels) == 1.0
    nrm = run(spark, src, "scale_quantile_normal").agg(F.min("agriculture"), F.max("agriculture")).first()
    assert nrm[0] == pytest.approx(-5.199337582, abs=1e-6) and nrm[1] == pytest.approx(5.199337582, abs=1e-6)
    assert run(spark, src, "profile_table").count() > 0


def test_selectors_share_one_split(spark, src):
    from tabulus.plans import districts

    everything = districts._train(spark, src)
    complete = districts._train(spark, src, complete=True)
    assert complete.select("district_id").exceptAll(everything.select("district_id")).count() == 0


def test_polynomial_fit_matches_lstsq(spark, src):
    rows = read_table(spark, src, "districts").select("fertility", "agriculture", "education", "infant_mortality").dropna().collect()
    y = np.array([r[0] for r in rows])
    a, e, m = (np.array([float(r[i]) for r in rows]) for i in (1, 2, 3))
    lin = np.column_stack([a, e, m])
    quad = np.column_stack([a, e, m, a * a, e * e, m * m, a * e, a * m, e * m])
    got = {r["model"]: r for r in run(spark, src, "polynomial_fit").collect()}
    for name, X in (("linear", lin), ("degree2", quad)):
        A = np.column_stack([np.ones(len(y)), X])
        resid = y - A @ np.linalg.lstsq(A, y, rcond=None)[0]
        assert got[name]["n"] == len(y) and got[name]["terms"] == X.shape[1]
        assert got[name]["sse"] == pytest.approx(resid @ resid, rel=1e-6)
    assert got["degree2"]["sse"] <= got["linear"]["sse"] * (1 + 1e-9)
