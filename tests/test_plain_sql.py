"""Test that each batch job with a reference SQL query returns the same rows as that query."""

from pathlib import Path

import pytest

import groupmix
from groupmix.catalog import BATCH_JOBS
from groupmix.plain_sql import load_sql
from tests.support.tables import assert_same_rows

JOBS_WITH_SQL = sorted(
    {file.stem for file in Path(groupmix.__path__[0]).rglob("*.sql")} & set(BATCH_JOBS)
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, tables, name):
    assert_same_rows(BATCH_JOBS[name](spark, tables.dir), tables.sql(load_sql(name)))
