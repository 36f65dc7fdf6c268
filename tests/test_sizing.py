"""Jobs that hold whole records in memory divide them among as many tasks as that takes."""

import pytest

from skyledger.plans.maintenance.appending import append_new_flights
from skyledger.plans.maintenance.deduplication import dedupe_flights
from skyledger.plans.maintenance.flight_merge import merge_flight_updates
from skyledger.session import clone_session
from tests.builders import (
    to_csv_line,
    make_file_lines,
    flight,
    make_message,
    write_tables,
)
from tests.comparison import assert_matches_definition
from tests.costs import most_rows_held

ROWS, FILES, LIMIT = 6000, 12, 500


@pytest.fixture(scope="module")
def session(spark):
    """A session with too few tasks for the tables, as any has once they are large enough."""
    settings = {
        "spark.skyledger.rowsInMemory": LIMIT,
        "spark.sql.files.minPartitionNum": 2,
        "spark.sql.shuffle.partitions": 2,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    }
    return clone_session(spark, settings)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    flights = [flight(n, flight_number=str(n % (ROWS - 100))) for n in range(2 * ROWS)]
    lines = ["header", *(to_csv_line("flights", row) for row in flights[ROWS - 100 :])]
    kinds = ("corrected", "withdrawn")
    return write_tables(
        tmp_path_factory.mktemp("sizing"),
        files=FILES,
        flights=flights[:ROWS],
        flight_lines=make_file_lines(1, lines),
        flight_updates=[make_message(n, 70 * n, kinds[n % 2], 0) for n in range(100)],
    )


def assert_runs_in_small_tasks(job, session, tables):
    def run():
        assert assert_matches_definition(job(session, tables), job.__name__, tables)

    settings = session.conf.getAll
    assert 0 < most_rows_held(session, run) < 3 * LIMIT
    assert session.conf.getAll == settings


def test_a_large_delivery_is_appended_in_small_tasks(session, tables):
    assert_runs_in_small_tasks(append_new_flights, session, tables)


def test_a_large_archive_is_merged_in_small_tasks(session, tables):
    assert_runs_in_small_tasks(merge_flight_updates, session, tables)


def test_a_large_archive_is_deduplicated_in_small_tasks(session, tables):
    assert_runs_in_small_tasks(dedupe_flights, session, tables)
