"""Tests for the read and shuffle volume of jobs that need only part of a table."""

import pytest
from pyspark.sql.functions import col, lit

from skyledger.operators.joins import BROADCAST_BYTES_SETTING, HotKeys
from skyledger.operators.sampling import stratified_sample
from skyledger.plans.maintenance import flight_merge, refreshing
from skyledger.plans.maintenance.appending import unseen_records
from skyledger.plans.maintenance.summaries import FlightSummary
from skyledger.plans.quality.deliveries import contradictions
from skyledger.session import clone_session
from skyledger.sinks.tables import write_table
from tests.builders import to_csv_line, make_file_lines, flight, make_df, make_message
from tests.costs import cost_of

NUM_ROWS = 200_000


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with broadcast joins disabled to simulate a large set of changed keys."""
    settings = {BROADCAST_BYTES_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    return clone_session(spark, settings)


@pytest.fixture(scope="module")
def archive(session, tmp_path_factory):
    columns = {name: lit(value) for name, value in flight().items()} | {
        "flight_id": col("id")
    }
    flights_df = session.range(NUM_ROWS).withColumns(columns).drop("id")
    return write_table(flights_df, str(tmp_path_factory.mktemp("archive")))


def make_corrections_df(session, flight_ids):
    return make_df(
        session,
        "flight_updates",
        [make_message(n, n, "corrected", 0) for n in flight_ids],
    )


def test_detects_hot_keys_without_shuffling_every_key(session):
    skewed_df = session.range(9_000_000).selectExpr("if(id % 3 = 0, 0, id) AS key")
    results = []
    metrics = cost_of(session, lambda: results.append(HotKeys.of(skewed_df, ["key"])))
    assert results[0].total_lanes == 2
    assert metrics["shuffled"] < 1000


def test_small_refresh_avoids_full_scan_and_shuffle(session, archive, tmp_path):
    summary = FlightSummary(archive, refreshing.DELAYS, str(tmp_path))
    summary.build()
    summary.apply(make_corrections_df(session, range(0, NUM_ROWS, 1000)))
    metrics = cost_of(
        session, lambda: summary.apply(make_corrections_df(session, range(50)))
    )
    assert 0 < metrics["read"] < NUM_ROWS / 5 and metrics["shuffled"] < 1000


def test_small_merge_avoids_full_scan_and_shuffle(session, archive, tmp_path):
    table = flight_merge.get_merged_table(session, str(tmp_path))
    flight_merge.initialize_from_archive(table, archive)
    updates_df = make_corrections_df(session, range(50))
    assert (
        cost_of(session, lambda: flight_merge.apply_updates(table, updates_df))["read"]
        < NUM_ROWS / 5
    )
    assert cost_of(session, lambda: table.read().count())["shuffled"] < 1000


@pytest.mark.parametrize("compare", [unseen_records, contradictions])
def test_compares_incoming_records_without_shuffling_the_archive(
    session, archive, compare
):
    csv_lines = [
        to_csv_line("flights", flight(n, distance=7))
        for n in range(NUM_ROWS - 20, NUM_ROWS + 20)
    ]
    lines_df = make_df(
        session, "flight_lines", make_file_lines(1, ["header", *csv_lines])
    )
    metrics = cost_of(session, lambda: compare(lines_df, archive).collect())
    assert metrics["read"] < 1.1 * NUM_ROWS and metrics["shuffled"] < 2000


def test_stratified_sample_does_not_shuffle_the_wide_table(spark):
    wide_df = spark.range(NUM_ROWS).selectExpr(
        "id % 7 AS stratum", "sha2(string(id), 512) AS wide"
    )
    metrics = cost_of(
        spark, lambda: stratified_sample(wide_df, col("stratum"), 10, seed=0).count()
    )
    assert metrics["shuffled_bytes"] < 20 * NUM_ROWS
