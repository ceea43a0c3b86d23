"""Tests that every job expressible in SQL matches its reference query."""

import pytest

from lakelearn.catalog import JOBS, get_reference_sql
from tests.support import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(runs, data_dir, name):
    assert_matches_sql(runs.result(JOBS[name], data_dir), JOBS[name], data_dir)


@pytest.mark.parametrize("name", sorted(set(JOBS) - {"robust_scaler_approx"}))
def test_job_handles_empty_tables(runs, empty_dir, name):
    result = runs.result(JOBS[name], empty_dir)
    if name in JOBS_WITH_SQL:
        assert_matches_sql(result, JOBS[name], empty_dir)
    else:
        assert result.collect() == []
