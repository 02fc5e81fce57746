"""Tests that each job's output matches its reference SQL query."""

import pytest

from ludolake.jobs import JOBS
from ludolake.plain_sql import load_job_sql, list_sql_jobs
from tests.support import assert_same_rows, get_column_types, run_sql


@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_sql(data_dir, load_job_sql(job))
    actual = JOBS[job](spark, data_dir).toArrow()

    assert expected.num_rows > 0
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)
