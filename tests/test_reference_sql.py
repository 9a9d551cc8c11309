"""Every job that has reference SQL returns exactly what that SQL returns, on clean and on odd tables."""

from __future__ import annotations

import os

import pytest

from contentscope.catalog import JOBS

from table_checks import assert_frames_match, data_root, duck

WITH_SQL = sorted(name for name, job in JOBS.items() if job.reference_sql is not None)
SCALES = [s for s in ("sf0.001", "odd") if os.path.isdir(data_root(s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_reference_sql(spark, name, scale):
    root = data_root(scale)
    job = JOBS[name]
    actual = job.run(spark, root).toPandas()
    expected = duck(root).execute(job.reference_sql()).fetchdf()
    assert_frames_match(actual, expected, rel=1e-7, abs_tol=1e-9)
