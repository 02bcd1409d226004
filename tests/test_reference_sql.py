"""Every job that has reference SQL returns exactly the rows that SQL states."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_rows
from lumbung.plans import jobs
from lumbung.plans.reference_sql import oracle_statements
from lumbung.streaming import jobs as stream_jobs

STATEMENTS = oracle_statements()


def _job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, sf001, name):
    df = _job(name)(spark, sf001)
    ref_cols, ref_rows = duckdb_rows(sf001, STATEMENTS[name])
    assert_same_rows(df.columns, df.collect(), ref_cols, ref_rows, name)
