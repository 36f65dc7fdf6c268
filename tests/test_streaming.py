"""Test streaming jobs across micro-batch boundaries, failures and restarts."""

import os
import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from skyledger.session import clone_session
from skyledger.sinks.tables import AppendTable, SnapshotTable
from skyledger.sources.schemas import TABLES
from skyledger.streaming import (
    aircraft_sessions,
    airport_activity,
    flight_board,
    ingestion,
    live_reports,
    movement_matching,
    runner,
)
from skyledger.streaming.following import follow
from skyledger.streaming.runner import await_all
from tests.builders import (
    FEED_START,
    airline,
    to_csv_line,
    flight,
    make_df,
    make_message,
    make_aircraft,
    rows_of,
    write_tables,
)
from tests.comparison import assert_matches_definition


@pytest.fixture(scope="module")
def session(spark):
    return clone_session(spark, {"spark.sql.shuffle.partitions": 2})


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/job"


@pytest.fixture
def deliver(session, tmp_path, folder):
    """Append rows to the landing directory and run a job until all input is processed."""

    def run(table_name, start_job, *rows):
        landing_dir = f"{tmp_path}/landing"
        make_df(session, table_name, rows).write.mode("append").parquet(landing_dir)
        await_all(
            start_job(
                session.readStream.schema(TABLES[table_name]).parquet(landing_dir),
                folder=folder,
            )
        )

    return run


@pytest.fixture(params=["before", "after"])
def crash_around(request, monkeypatch):
    """Run an action, injecting a stream failure just before or just after a batch write."""

    def run(table_class, method_name, action):
        original_write = getattr(table_class, method_name)

        def simulate_crash(*args):
            if request.param == "after":
                original_write(*args)
            raise InterruptedError("simulated crash")

        with monkeypatch.context() as patch:
            patch.setattr(table_class, method_name, simulate_crash)
            with pytest.raises(StreamingQueryException, match="simulated"):
                action()

    return run


def hours_since_feed_start_sql(column):
    return f"(unix_seconds({column}) - {int(FEED_START.timestamp())}) / 3600"


def test_departures_are_counted_exactly_once_after_crash(
    session, folder, deliver, crash_around
):
    send = partial(deliver, "flights", live_reports.start_top_airports)
    ranking_table = live_reports.get_ranking_table(session, folder)

    send(flight(origin="A"), flight(origin="B"))
    assert rows_of(ranking_table.read()) == [(2007, 1, "A", 1), (2007, 2, "B", 1)]
    crash_around(
        SnapshotTable, "publish", lambda: send(flight(origin="B"), flight(origin="B"))
    )
    send(flight(origin="B"), flight(origin=None, flight_date="1999"))
    assert rows_of(ranking_table.read()) == [
        (1999, 1, "", 1),
        (2007, 1, "B", 4),
        (2007, 2, "A", 1),
    ]


@pytest.mark.parametrize(
    "job",
    [flight_board.stream_flight_board, ingestion.stream_flight_files],
    ids=["rows", "files"],
)
def test_interrupted_replay_resumes_from_existing_output(
    session, odd_tables, folder, crash_around, job
):
    crash_around(AppendTable, "append", lambda: job(session, odd_tables, output=folder))
    for _ in range(2):
        assert_matches_definition(
            job(session, odd_tables, output=folder), job.__name__, odd_tables
        )


def test_only_changed_airlines_are_upserted(session, folder, deliver):
    airlines_df = make_df(
        session, "airlines", [airline("AA", "Alpha"), airline("BB", "Beta")]
    )
    start_job = partial(
        live_reports.start_average_delay, airlines=airlines_df, year=2007
    )

    deliver("flights", start_job, flight(), flight(carrier_code="BB"))
    deliver(
        "flights",
        start_job,
        flight(actual_arrival="12:00:01"),
        flight(carrier_code="BB", actual_arrival="n/a"),
    )
    mean_delay_df = live_reports.get_mean_delay_table(session, folder).read()
    assert rows_of(mean_delay_df) == [("Alpha", 2, 500), ("Beta", 1, 0)]
    changes_df = AppendTable(session, f"{folder}/means/changes").read_versions(1)
    assert [row.airline for row in changes_df.collect()] == ["Alpha"]


def test_totals_are_retained_when_airline_lookup_has_no_match(session, folder, deliver):
    def run_with_airlines(*airlines):
        lookup_tables = {
            "airlines": make_df(session, "airlines", airlines),
            "aircraft": make_df(session, "aircraft", [make_aircraft("N1")]),
        }
        deliver(
            "flights",
            partial(live_reports.start_popular_aircraft, **lookup_tables),
            flight(),
        )
        return rows_of(live_reports.get_ranking_table(session, folder).read())

    assert run_with_airlines() == []
    assert run_with_airlines(airline()) == [("Alpha Air", 1, "ACME M1", 2)]


def test_flight_board_ignores_stale_messages(session, folder, deliver, crash_around):
    send = partial(deliver, "flight_updates", flight_board.start_flight_board)

    def collect_board():
        return rows_of(
            flight_board.get_board_table(session, folder)
            .read()
            .select("flight_id", "kind")
        )

    send(
        make_message(1, 1, "filed", 0),
        make_message(2, 2, "arrived", 9),
        make_message(3, 3, "withdrawn", 1),
    )
    assert collect_board() == [(1, "filed"), (2, "arrived")]
    crash_around(
        AppendTable, "append", lambda: send(make_message(4, 1, "withdrawn", 5))
    )
    send(
        make_message(5, 1, "departed", 4),
        make_message(6, 2, "departed", 8),
        make_message(7, 3, "corrected", 1),
    )
    assert collect_board() == [(2, "arrived"), (3, "corrected")]


def test_windows_count_on_time_messages_once(session, folder, deliver):
    send = partial(deliver, "flight_updates", airport_activity.start_airport_windows)
    max_lag_message = make_message(2, 2, "cancelled", 10, lag_hours=6)

    send(
        make_message(1, 1, "departed", 10),
        make_message(9, 9, "departed", 16, origin="ELSEWHERE"),
    )
    send(
        max_lag_message,
        make_message(3, 3, "departed", 10, 6.01),
        make_message(4, 4, "departed", 99, -83),
    )
    send(max_lag_message)

    windows_df = (
        airport_activity.get_windows_table(session, folder)
        .read()
        .filter("origin = 'AAA'")
    )
    assert rows_of(
        windows_df.selectExpr(
            hours_since_feed_start_sql("window_start"), "departed", "cancelled"
        )
    ) == [(start_hour, 1, 1) for start_hour in (9.25, 9.5, 9.75, 10)]
    assert rows_of(session.read.parquet(f"{folder}/set_aside").select("update_id")) == [
        (3,),
        (4,),
    ]


def test_departures_stay_pending_until_matched_or_expired(session, folder, deliver):
    send = partial(deliver, "flight_updates", movement_matching.start_matching)

    def matches(**options):
        return rows_of(movement_matching.read_matches(session, folder, **options))

    send(
        make_message(1, 1, "departed", 0),
        make_message(2, 2, "departed", 0),
        make_message(3, 3, "arrived", 3),
    )
    assert matches(include_waiting=False) == []
    assert matches() == [(1, 1, None, None), (2, 2, None, None)]

    send(
        make_message(4, 3, "departed", 2, lag_hours=5),
        make_message(5, 1, "arrived", 12),
        make_message(6, 2, "arrived", 12.01),
        make_message(7, 4, "arrived", 50),
        make_message(8, 4, "departed", 51),
    )
    finalized_rows = [(1, 1, 5, 43_200), (2, 2, None, None), (3, 4, 3, 3600)]
    assert matches(include_waiting=False) == finalized_rows
    assert matches() == [*finalized_rows, (4, 8, None, None)]


def test_out_of_order_message_merges_two_sessions(session, folder, deliver):
    aircraft_df = make_df(
        session, "aircraft", [make_aircraft("N1"), make_aircraft("N1")]
    )
    start_job = partial(aircraft_sessions.start_sessions, aircraft=aircraft_df)
    send = partial(deliver, "flight_updates", start_job)

    def sessions(**options):
        sessions_df = aircraft_sessions.read_sessions(session, folder, **options)
        boundary_exprs = hours_since_feed_start_sql(
            "first_at"
        ), hours_since_feed_start_sql("last_at")
        return rows_of(
            sessions_df.selectExpr(*boundary_exprs, "messages", "departures")
        )

    send(make_message(1, 1, "departed", 0), make_message(2, 2, "departed", 12))
    assert sessions() == [(0, 0, 1, 1), (12, 12, 1, 1)]
    send(
        make_message(3, 1, "arrived", 6, lag_hours=6),
        make_message(4, 3, "arrived", 40),
        make_message(5, 4, "arrived", 40, tail_number="UNKNOWN"),
    )
    assert sessions(include_open=False) == [(0, 12, 3, 2)]
    assert sessions() == [(0, 12, 3, 2), (40, 40, 1, 0)]


def test_each_file_is_loaded_exactly_once(session, folder, tmp_path, crash_around):
    def write_landing_file(file_id, *lines):
        partition_dir = tmp_path / "landing" / f"file_id={file_id}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "flights.csv").write_text(
            "".join(f"{line}\n" for line in lines)
        )

    def run_ingestion():
        await_all(
            ingestion.start_file_ingestion(session, f"{tmp_path}/landing", folder)
        )

    departed_line = to_csv_line("flights", flight(1))
    cancelled_line = to_csv_line("flights", flight(2, actual_departure=""))
    write_landing_file(1, "", departed_line, "", cancelled_line)
    write_landing_file(2, "header")
    run_ingestion()
    write_landing_file(3, departed_line, departed_line, "3,AA")
    crash_around(AppendTable, "append", run_ingestion)
    run_ingestion()

    load_log_df = ingestion.read_load_log(session, folder)
    assert rows_of(load_log_df) == [(1, 2, 1, 1), (2, 0, 0, 0), (3, 1, 1, 1)]
    loaded_df = AppendTable(session, f"{folder}/flights").read()
    assert rows_of(loaded_df.select("file_id", "flight_id")) == [
        (1, "1"),
        (1, "2"),
        (3, "1"),
    ]
    assert rows_of(AppendTable(session, f"{folder}/quarantine").read()) == [
        (1, ""),
        (3, "3,AA"),
    ]


def backdate_files(folder, days=30):
    for path in Path(folder).rglob("*"):
        os.utime(path, (time.time() - days * 86_400,) * 2)


def test_csv_file_with_old_mtime_is_loaded_once(session, folder, tmp_path):
    for file_id in (1, 2, 3):
        partition_dir = tmp_path / "landing" / f"file_id={file_id}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "flights.csv").write_text(
            f"header\n{to_csv_line('flights', flight())}\n"
        )
        if file_id == 2:
            backdate_files(partition_dir)
        await_all(follow(session, "flight-files", f"{tmp_path}/landing", folder))
    assert rows_of(ingestion.read_load_log(session, folder)) == [
        (n, 1, 0, 1) for n in (1, 2, 3)
    ]


def test_parquet_file_with_old_mtime_is_counted(session, folder, tmp_path):
    for days in (0, 30):
        backdate_files(
            write_tables(tmp_path / "landing" / str(days), flights=[flight()]), days
        )
        await_all(follow(session, "top-airports", f"{tmp_path}/landing", folder))
    assert rows_of(live_reports.get_ranking_table(session, folder).read()) == [
        (2007, 1, "AAA", 2)
    ]


def test_on_time_message_in_late_file_is_quarantined(
    session, folder, deliver, crash_around
):
    send = partial(deliver, "flight_updates", airport_activity.start_airport_windows)
    crash_around(
        AppendTable, "append", lambda: send(make_message(1, 1, "departed", 50))
    )
    send(
        make_message(2, 2, "departed", 43.9),
        *[make_message(3, 3, "departed", 44)] * 500,
    )

    windows_df = airport_activity.get_windows_table(session, folder).read()
    assert rows_of(windows_df.select("departed")) == [(1,)] * 8
    quarantined_df = session.read.parquet(f"{folder}/set_aside")
    assert rows_of(quarantined_df.select("update_id", "reason")) == [(2, "landed_late")]
    assert AppendTable(session, f"{folder}/admitted").read().count() == 2


@pytest.mark.parametrize("deliveries", [1, 3])
def test_replay_writes_all_results_finalized_by_last_batch(
    session, tmp_path, monkeypatch, deliveries
):
    monkeypatch.setattr(runner, "ROWS_PER_STATE_PARTITION", 2)
    updates = [make_message(n, n, "departed", 20 * n) for n in range(6)]
    updates.append(make_message(9, 0, "arrived", 1, tail_number="UNKNOWN"))
    tables_dir = write_tables(
        tmp_path / "tables", flight_updates=updates, aircraft=[make_aircraft("N1")]
    )

    aircraft_sessions.stream_aircraft_sessions(
        session, tables_dir, deliveries, f"{tmp_path}/s"
    )
    assert session.read.parquet(f"{tmp_path}/s/sessions").count() == 5
    assert AppendTable(session, f"{tmp_path}/s/admitted").read().count() == 6
    movement_matching.stream_departure_arrival_match(
        session, tables_dir, deliveries, f"{tmp_path}/m"
    )
    matches_df = session.read.parquet(f"{tmp_path}/m/matches").select(
        "flight_id", "elapsed_s"
    )
    assert rows_of(matches_df) == [
        (0, 3600),
        *[(overdue_id, None) for overdue_id in range(1, 5)],
    ]


def test_skewed_flight_key_is_joined_across_multiple_tasks(spark, tmp_path, folder):
    skewed_updates = [make_message(n, 1, "departed", n / 2000) for n in range(2000)]
    landing_dir = write_tables(
        tmp_path / "in",
        flight_updates=[*skewed_updates, make_message(-1, 1, "arrived", 2)],
    )
    await_all(follow(spark, "movement-matches", landing_dir, folder))
    rows_per_task_df = (
        spark.read.parquet(f"{folder}/matches").groupBy(input_file_name()).count()
    )
    row_counts = [row["count"] for row in rows_per_task_df.collect()]
    assert sum(row_counts) == 2000 and max(row_counts) < 1200


def test_popular_aircraft_state_does_not_grow_with_tail_number_cardinality(
    session, folder, deliver
):
    tail_numbers = [f"N{number}" for number in range(300)]
    start_job = partial(
        live_reports.start_popular_aircraft,
        airlines=make_df(session, "airlines", [airline()]),
        aircraft=make_df(
            session, "aircraft", [make_aircraft(tail) for tail in tail_numbers]
        ),
    )
    deliver(
        "flights",
        start_job,
        *[flight(tail_number=tail) for tail in [*tail_numbers, "UNKNOWN"]],
    )
    assert rows_of(
        SnapshotTable(session, f"{folder}/totals").read().select("flights")
    ) == [(300,)]
