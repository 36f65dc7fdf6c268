"""Tests that every job with an exact result matches its SQL definition."""

import pytest

from skyledger.definitions import has_sql_definition
from skyledger.jobs import all_jobs
from tests.comparison import assert_matches_definition

JOBS = all_jobs()
JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if has_sql_definition(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_matches_sql_on_sample_tables(spark, sample_tables, name):
    assert (
        assert_matches_definition(JOBS[name](spark, sample_tables), name, sample_tables)
        > 0
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_matches_sql_on_edge_cases_with_large_input_plans(cramped, odd_tables, name):
    assert (
        assert_matches_definition(JOBS[name](cramped, odd_tables), name, odd_tables) > 0
    )


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, empty_tables, name):
    result_df = JOBS[name](spark, empty_tables)
    assert result_df.sparkSession is spark
    if name in JOBS_WITH_SQL_DEFINITION:
        assert_matches_definition(result_df, name, empty_tables)
    else:
        assert result_df.collect() == []
