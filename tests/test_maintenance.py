"""Tests for idempotency, out-of-order input and failure recovery in table maintenance jobs."""

from functools import partial

import pytest

from skyledger.plans.maintenance import (
    appending,
    flight_merge,
    history,
    refreshing,
    register_merge,
)
from skyledger.plans.maintenance.summaries import FlightSummary
from skyledger.sinks.tables import AppendTable, SnapshotTable, UpsertTable
from skyledger.sources.tables import read_table, read_tables
from tests.builders import (
    to_csv_line,
    make_file_lines,
    flight,
    make_df,
    make_message,
    rows_of,
)
from tests.comparison import assert_matches_definition


@pytest.fixture
def batches(spark, odd_tables):
    """Split the update feed into three batches so that updates arrive out of order."""
    updates_df = read_table(spark, odd_tables, "flight_updates")
    return [
        updates_df.filter(f"update_id % 3 = {remainder}") for remainder in (2, 0, 1)
    ]


def interrupt_before_call(monkeypatch, table_class, method_name, action):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):

        def raise_interrupted(*_):
            raise InterruptedError

        patch.setattr(table_class, method_name, raise_interrupted)
        action()


def test_append_is_idempotent(spark, tmp_path):
    archive = AppendTable(spark, f"{tmp_path}/flights")
    archive.append(make_df(spark, "flights", [flight(1), flight(1)]))
    incoming_rows = [
        flight(1, origin="OLD"),
        flight(2),
        flight(2),
        flight(2, distance="far"),
    ]
    lines = [
        "header",
        *(to_csv_line("flights", row) for row in incoming_rows),
        "3,AA",
        "x" + "," * 11,
    ]
    delivery_df = make_df(spark, "flight_lines", make_file_lines(1, lines))

    appended_df = appending.append_delivery(
        archive, delivery_df, f"{tmp_path}/quarantine"
    )
    rerun_df = appending.append_delivery(archive, delivery_df, f"{tmp_path}/quarantine")

    assert rows_of(appended_df.select("flight_id", "distance")) == [(2, None), (2, 500)]
    assert rerun_df.collect() == []
    assert rows_of(archive.read().select("flight_id")) == [(1,), (1,), (2,), (2,)]
    assert rows_of(spark.read.parquet(f"{tmp_path}/quarantine").select("line_no")) == [
        (6,),
        (7,),
    ]


def test_quarantine_retains_rejected_lines_per_delivery(spark, tmp_path):
    archive = AppendTable(spark, f"{tmp_path}/flights")
    archive.append(make_df(spark, "flights", [flight(1)]))
    for line in ("first", "second", "first"):
        delivery_df = make_df(
            spark, "flight_lines", make_file_lines(1, ["header", line])
        )
        appending.append_delivery(archive, delivery_df, f"{tmp_path}/quarantine")
    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert rows_of(rejected_df.select("line")) == [("first",), ("second",)]


def test_merge_is_idempotent_and_independent_of_batching(
    spark, odd_tables, batches, tmp_path
):
    table = flight_merge.get_merged_table(spark, str(tmp_path))
    flight_merge.initialize_from_archive(
        table, read_table(spark, odd_tables, "flights")
    )
    for batch_df in [*batches, batches[0]]:
        flight_merge.apply_updates(table, batch_df)
        if batch_df is batches[1]:
            table.compact()
    merged_df = flight_merge.read_current_flights(table)
    assert_matches_definition(merged_df, "merge_flight_updates", odd_tables)


def test_merge_writes_only_affected_flights(spark, tmp_path):
    table = flight_merge.get_merged_table(spark, str(tmp_path))
    flight_merge.initialize_from_archive(
        table, make_df(spark, "flights", [flight(n) for n in (1, 1, 2, 3)])
    )
    for update in (
        make_message(1, 1, "corrected", 0),
        make_message(2, 2, "withdrawn", 0),
    ):
        flight_merge.apply_updates(table, make_df(spark, "flight_updates", [update]))

    assert SnapshotTable(spark, f"{tmp_path}/snapshots").versions() == [0]
    assert AppendTable(spark, f"{tmp_path}/changes").read().count() == 2
    merged_df = flight_merge.read_current_flights(table).select(
        "flight_id", "update_id"
    )
    assert rows_of(merged_df) == [(1, 1), (3, None)]


def test_late_arriving_update_revises_existing_validity_periods(spark, tmp_path):
    def apply_and_collect_history(*messages):
        history_df = history.update_history(
            make_df(spark, "flight_updates", messages), str(tmp_path)
        )
        duration_hours_expr = (
            "(unix_seconds(valid_to) - unix_seconds(valid_from)) div 3600"
        )
        return rows_of(
            history_df.selectExpr(
                "flight_id", "version", "tail_number", duration_hours_expr
            )
        )

    on_time_messages = [
        make_message(1, 1, "filed", 0),
        make_message(3, 1, "filed", 5),
        make_message(4, 2, "filed", 0),
    ]
    assert apply_and_collect_history(*on_time_messages) == [
        (1, 1, "N1", None),
        (2, 1, "N1", None),
    ]
    assert apply_and_collect_history(
        make_message(2, 1, "corrected", 2, tail_number="N2")
    ) == [
        (1, 1, "N1", 2),
        (1, 2, "N2", 3),
        (1, 3, "N1", None),
        (2, 1, "N1", None),
    ]


def test_history_recovers_updates_from_interrupted_run(
    odd_tables, batches, tmp_path, monkeypatch
):
    apply_batch = partial(history.update_history, folder=str(tmp_path))
    apply_batch(batches[0])
    interrupt_before_call(
        monkeypatch, UpsertTable, "upsert", lambda: apply_batch(batches[1])
    )
    history_df = apply_batch(batches[2])
    assert_matches_definition(history_df, "flight_record_history", odd_tables)


@pytest.mark.parametrize(
    "job", ["refresh_top_airports", "refresh_average_delay", "refresh_popular_aircraft"]
)
def test_summary_tolerates_replays_and_interruptions(
    spark, odd_tables, batches, tmp_path, monkeypatch, job
):
    flights_df, airlines_df, aircraft_df = read_tables(
        spark, odd_tables, "flights", "airlines", "aircraft"
    )
    aggregation, compare, *lookup_dfs = {
        "refresh_top_airports": (
            refreshing.DEPARTURES,
            refreshing.compare_top_airports,
        ),
        "refresh_average_delay": (
            refreshing.DELAYS,
            refreshing.compare_mean_delays,
            airlines_df,
        ),
        "refresh_popular_aircraft": (
            refreshing.FLIGHTS_PER_TAIL,
            refreshing.compare_leading_types,
            airlines_df,
            aircraft_df,
        ),
    }[job]
    summary = FlightSummary(flights_df, aggregation, str(tmp_path))
    summary.build()
    summary.apply(batches[0])
    interrupt_before_call(
        monkeypatch, SnapshotTable, "publish", lambda: summary.apply(batches[1])
    )

    reopened_summary = FlightSummary(flights_df, aggregation, str(tmp_path))
    reopened_summary.build()
    reopened_summary.apply(batches[2])
    reopened_summary.apply(batches[0])
    assert_matches_definition(compare(reopened_summary, *lookup_dfs), job, odd_tables)


def test_summaries_can_share_an_output_directory(spark, odd_tables, tmp_path):
    for job in (refreshing.refresh_top_airports, refreshing.refresh_average_delay):
        assert_matches_definition(
            job(spark, odd_tables, str(tmp_path)), job.__name__, odd_tables
        )


def test_aircraft_register_merge_is_idempotent(spark, odd_tables, tmp_path):
    first_run_df = register_merge.merge_aircraft_register(
        spark, odd_tables, str(tmp_path)
    )
    second_run_df = register_merge.merge_aircraft_register(
        spark, odd_tables, str(tmp_path)
    )
    assert {row.outcome for row in first_run_df.collect()} == {
        "added",
        "retained",
        "same",
        "changed",
    }
    assert {row.outcome for row in second_run_df.collect()} == {"retained", "same"}
    assert rows_of(second_run_df.drop("outcome")) == rows_of(
        first_run_df.drop("outcome")
    )
