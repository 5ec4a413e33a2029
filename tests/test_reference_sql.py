"""Each job with reference SQL returns the same rows as DuckDB at sf0.01."""

import pytest

from compare import diff, duckdb_rows, spark_rows
from postsearch import jobs
from postsearch.sql import reference_sql

CASES = sorted(reference_sql().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_job_matches_reference_sql(spark, data_dir, name, sql):
    base = f"{data_dir}/sf0.01"
    job = getattr(jobs, f"{name}_job")
    assert diff(spark_rows(job(spark, base)), duckdb_rows(base, sql)) == ""
