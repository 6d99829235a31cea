"""Each job with reference SQL returns the same rows as that SQL in DuckDB."""

import os

import pytest

from tabulus.plans.catalog import JOBS
from tabulus.plans.sql import names, reference_sql
from tests.compare import diff, duck


@pytest.mark.parametrize("name", names())
def test_job_matches_reference_sql(spark, data_dir, name):
    source = os.path.join(data_dir, "sf0.001")
    df = JOBS[name](spark, source)
    got = [tuple(r) for r in df.collect()]
    con = duck(source)
    res = con.execute(reference_sql(name))
    want = res.fetchall()
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in res.description]
    assert len(got) == len(want)
    problems = diff(got, want)
    assert not problems, "\n".join(problems)
