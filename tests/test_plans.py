"""Physical-plan checks: no Python on the row path, no all-pairs joins, and
filters that reach the Parquet scan."""

import os

import pytest

from tabulus.plans.catalog import JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return {name: _plan(job(spark, source)) for name, job in JOBS.items()}
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_no_python_on_the_row_path(plans):
    bad = {n: [k for k in PYTHON_NODES if k in p] for n, p in plans.items()}
    assert not {n: v for n, v in bad.items() if v}


def test_no_all_pairs_joins(plans):
    bad = {n: [k for k in PAIR_JOINS if k in p] for n, p in plans.items()}
    assert not {n: v for n, v in bad.items() if v}


def test_fence_bounds_reach_the_scan(plans):
    plan = plans["fence_outliers"]
    pushed = plan[plan.index("PushedFilters") :].split("]")[0]
    assert "GreaterThan(calculatedfinishedsquarefeet" in pushed
    assert "LessThan(lotsizesquarefeet" in pushed


def test_scans_read_only_needed_columns(plans):
    # The county error report needs area, value and county only.
    plan = plans["regression_errors"]
    for line in plan.splitlines():
        if "FileScan parquet" in line:
            cols = line.split("[", 1)[1].split("]", 1)[0]
            assert "taxamount" not in cols and "propertyzoningdesc" not in cols
