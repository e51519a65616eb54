"""Every job that has result SQL returns the same rows as that SQL.

Runs over sf0.01 and, when present, the ``odd`` tables (nulls, repeated rows
and repeated keys).
"""

import os

import pytest

from firmlake.operators.result_sql import jobs_with_sql, result_sql
from firmlake.plans import jobs
from tests.compare import diff, duckdb_rows
from tests.conftest import data_root


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", jobs_with_sql())
def test_job_matches_result_sql(spark, job, tables):
    source = f"{data_root()}/{tables}"
    if not os.path.isdir(source):
        pytest.skip(f"no {tables} tables")
    df = getattr(jobs, job)(spark, source)
    cols, expected = duckdb_rows(source, result_sql(job))
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    only_spark, only_duck = diff(got, expected)
    assert not only_spark and not only_duck, (len(got), len(expected), only_spark, only_duck)
