"""Every job with a DuckDB statement returns the same rows as that statement."""

import os

import pytest

from streamtally.plans import access_log_jobs, blacklist_jobs, counter_jobs, stream_jobs, word_jobs
from streamtally.plans.oracle import check_sql
from tests.compare import diff, duckdb_rows, spark_rows

MODULES = [access_log_jobs, blacklist_jobs, counter_jobs, stream_jobs, word_jobs]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(check_sql()))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_check_sql(spark, name, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    df = job(name)(spark, folder)
    cols, expected = duckdb_rows(check_sql()[name], folder)
    assert df.columns == cols
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
