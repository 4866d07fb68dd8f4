"""Tests that every job with a reference SQL query returns exactly that query's result."""

import pytest

from tests.support import (
    LARGE_INPUT_CONF,
    REFERENCE_SQL,
    assert_matches_sql,
    running_ahead,
    settings,
)
from warmjoin.catalog import JOBS

SETTINGS_BY_TABLES = {
    "sample_tables": {},
    # The tables include timestamps in this zone's DST gap, the first hour of 26 April 2024.
    "awkward_tables": {
        **LARGE_INPUT_CONF,
        "spark.sql.session.timeZone": "Africa/Cairo",
    },
    "empty_tables": {},
}


@pytest.fixture(scope="module", params=SETTINGS_BY_TABLES)
def comparisons(request, spark):
    tables = request.getfixturevalue(request.param)

    def compare_with_sql(job):
        assert_matches_sql(JOBS[job](spark, tables), tables, job)

    with settings(spark, SETTINGS_BY_TABLES[request.param]), running_ahead(
        request, compare_with_sql
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
