"""Tests for the table and streaming CLI commands. Text report commands are tested with the reports."""

import pytest
from pyspark.errors import AnalysisException

from skyledger.cli import main
from skyledger.session import clone_session
from skyledger.sources.tables import read_table
from skyledger.streaming.following import FILE_INGESTION, STREAMING_JOBS, follow
from skyledger.streaming.ingestion import read_load_log
from skyledger.streaming.live_reports import get_mean_delay_table, get_ranking_table
from skyledger.streaming.runner import await_all
from tests.builders import airline, flight, make_df, rows_of, write_tables
from tests.small_delivery import FLIGHTS, write_input_files


def test_lists_and_runs_jobs(spark, odd_tables, tmp_path, capsys):
    main(["jobs"])
    assert "airport_peak_hour" in capsys.readouterr().out
    output_dir = f"{tmp_path}/saved"
    main(
        [
            "run",
            "filter_year",
            "--tables",
            odd_tables,
            "--year",
            "2010",
            "--save",
            output_dir,
        ]
    )
    assert {row.flight_date for row in spark.read.parquet(output_dir).collect()} == {
        "2010-06-01"
    }
    with pytest.raises(AnalysisException, match="already exists"):
        main(["run", "filter_year", "--tables", odd_tables, "--save", output_dir])


@pytest.mark.parametrize(
    "arguments",
    [
        ["airport_pagerank", "--year", "2010"],
        ["top_k", "--set", "k=many"],
        ["top_k", "--set", "n=2"],
        ["clock_to_millis", "--set", "strict=maybe"],
    ],
)
def test_rejects_invalid_job_parameters(odd_tables, arguments):
    with pytest.raises(SystemExit, match="does not take"):
        main(["run", *arguments, "--tables", odd_tables])


def test_import_creates_tables_for_downstream_jobs(spark, tmp_path):
    size, input_prefix, _ = write_input_files(tmp_path)
    tables_dir = f"{tmp_path}/tables"
    output_dir = f"{tmp_path}/saved"
    command = [
        "import",
        "--size",
        size,
        "--inpath",
        input_prefix,
        "--tables",
        tables_dir,
    ]

    main([*command, "--start-archive"])
    main(["run", "top_k", "--tables", tables_dir, "--set", "k=2", "--save", output_dir])
    assert rows_of(spark.read.parquet(output_dir)) == [(1, "ATL", 4), (2, "ORD", 3)]
    lines = rows_of(read_table(spark, tables_dir, "flight_lines"))
    assert [line for *_, line in lines] == FLIGHTS.splitlines()

    write_input_files(tmp_path, "header\n")
    with pytest.raises(AnalysisException, match="already exists"):
        main([*command, "--start-archive"])
    main(command)
    assert read_table(spark, tables_dir, "flight_lines").count() == 1
    assert read_table(spark, tables_dir, "flights").count() == 19


def test_scheduled_runs_process_new_files_incrementally(spark, tmp_path):
    tables_dir = write_tables(tmp_path / "tables", airlines=[airline()])
    path_args = [
        "--landing",
        f"{tmp_path}/in",
        "--output",
        f"{tmp_path}/out",
        "--tables",
        tables_dir,
    ]
    for arrival in ("12:00:00", "12:00:03"):
        flights_df = make_df(spark, "flights", [flight(actual_arrival=arrival)])
        flights_df.write.mode("append").parquet(f"{tmp_path}/in")
        main(["follow", "average-delay", *path_args, "--year", "2007"])
    assert rows_of(get_mean_delay_table(spark, f"{tmp_path}/out").read()) == [
        ("Alpha Air", 2, 1500)
    ]


def test_running_stream_processes_files_as_they_arrive(spark, tmp_path):
    (tmp_path / "in").mkdir()
    [query] = follow(
        spark, "top-airports", f"{tmp_path}/in", f"{tmp_path}/out", every="1 second"
    )
    try:
        for expected_departures in (1, 2):
            make_df(spark, "flights", [flight()]).write.mode("append").parquet(
                f"{tmp_path}/in"
            )
            query.processAllAvailable()
            ranking_df = get_ranking_table(spark, f"{tmp_path}/out").read()
            assert rows_of(ranking_df) == [(2007, 1, "AAA", expected_departures)]
    finally:
        query.stop()


def test_file_ingestion_starts_with_empty_landing_directory(spark, tmp_path):
    landing_dir = tmp_path / "in"
    output_dir = f"{tmp_path}/out"
    landing_dir.mkdir()
    [query] = follow(
        spark, FILE_INGESTION, str(landing_dir), output_dir, every="1 second"
    )
    try:
        query.processAllAvailable()
        staging_dir = tmp_path / "file_id=7"
        staging_dir.mkdir()
        (staging_dir / "flights.csv").write_text(FLIGHTS)
        staging_dir.rename(landing_dir / staging_dir.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(read_load_log(spark, output_dir)) == [(7, 17, 2, 16)]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_every_streaming_job_reads_its_source(spark, odd_tables, tmp_path, name):
    job = STREAMING_JOBS[name]
    session = clone_session(spark, {"spark.sql.shuffle.partitions": 1})
    landing_dir = f"{odd_tables}/{job.source}.parquet"
    year = 2007 if job.needs_year else None
    queries = follow(session, name, landing_dir, str(tmp_path), odd_tables, year)
    await_all(queries)
    assert all(query.recentProgress[0].numInputRows > 0 for query in queries)


def test_streaming_job_reports_missing_arguments(spark, odd_tables, tmp_path):
    paths = f"{tmp_path}/in", f"{tmp_path}/out"
    with pytest.raises(ValueError, match="airlines and aircraft"):
        follow(spark, "popular-aircraft", *paths)
    with pytest.raises(ValueError, match="needs a year"):
        follow(spark, "average-delay", *paths, odd_tables)
