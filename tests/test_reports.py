"""End-to-end tests for the three standard reports, from CSV input to exact text output."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from skyledger.cli import main
from skyledger.plans.reports import suite
from skyledger.plans.reports.aircraft import (
    compute_popular_types,
    write_popular_aircraft,
)
from skyledger.plans.reports.airports import find_busiest_airports, write_top_airports
from skyledger.plans.reports.delays import compute_mean_delays, write_average_delay
from skyledger.plans.reports.suite import write_report_suite
from tests.builders import (
    airline,
    make_file_lines,
    flight,
    make_df,
    make_aircraft,
    rows_of,
    read_text_output,
    write_tables,
)
from tests.small_delivery import FLIGHTS, write_input_files

# Synthetic malformed record: the scheduled departure is missing its seconds.
UNPARSEABLE_FLIGHT_LINE = "20,AA,,2007-04-01,SEA,,,10:00,12:00:00,10:00:00,12:00:00,x\n"

TOP_AIRPORTS_REPORT = "TopAirports_results_tiny.txt"
AVERAGE_DELAY_REPORT = "AverageDelayUS_results_tiny.txt"
POPULAR_AIRCRAFT_REPORT = "MostPopular_results_tiny.txt"
EXPECTED_REPORTS = {
    TOP_AIRPORTS_REPORT: "ATL\t4\nORD\t3\nDEN\t2\n",
    AVERAGE_DELAY_REPORT: "Alpha Air\t400333\nBeta Air\t-27799666\nGamma Air\t0\n",
    POPULAR_AIRCRAFT_REPORT: (
        "Alpha Air\t[ACME M1,ACME M2,ACME M3,ACME M4,ACME M5]\nBeta Air\t[ACME M1, ]\n"
    ),
}


def read_reports(folder: Path) -> dict[str, str]:
    return {
        report.name: read_text_output(report) for report in folder.glob("*_results_*")
    }


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_reports_match_expected_text(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    paths = write_input_files(tmp_path)
    write_top_airports(spark, 2007, *paths)
    write_average_delay(spark, "2007", *paths)
    write_popular_aircraft(spark, *paths)
    assert read_reports(tmp_path) == EXPECTED_REPORTS


def test_rerun_overwrites_report_even_when_result_is_empty(spark, tmp_path):
    paths = write_input_files(tmp_path)
    write_top_airports(spark, 2007, *paths)
    assert write_top_airports(spark, 1900, *paths).collect() == []
    assert read_reports(tmp_path) == {TOP_AIRPORTS_REPORT: ""}


def test_unparseable_time_fails_before_writing_output(spark, tmp_path):
    write_average_delay(spark, 2007, *write_input_files(tmp_path))
    with pytest.raises(
        PySparkException, match="1 flights of Alpha Air have an unreadable clock"
    ):
        write_average_delay(
            spark, 2007, *write_input_files(tmp_path, FLIGHTS + UNPARSEABLE_FLIGHT_LINE)
        )
    assert read_reports(tmp_path) == {
        AVERAGE_DELAY_REPORT: EXPECTED_REPORTS[AVERAGE_DELAY_REPORT]
    }


def test_write_error_fails_job(spark, tmp_path):
    size, input_prefix, _ = write_input_files(tmp_path)
    (tmp_path / "a_file").write_text("")
    with pytest.raises(Py4JJavaError):
        write_top_airports(spark, 2007, size, input_prefix, f"{tmp_path}/a_file/")


def test_unknown_size_label_fails_job(spark, tmp_path):
    _, input_prefix, output_prefix = write_input_files(tmp_path)
    with pytest.raises(AnalysisException, match="flights_huge"):
        write_top_airports(spark, 2007, "huge", input_prefix, output_prefix)


def test_suite_resumes_only_incomplete_reports(spark, tmp_path, monkeypatch):
    paths = write_input_files(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(suite.delays, "publish", Mock(side_effect=InterruptedError))
        write_report_suite(spark, 2007, *paths)
    completed_files = set((tmp_path / TOP_AIRPORTS_REPORT).iterdir())
    (tmp_path / AVERAGE_DELAY_REPORT).mkdir()
    (tmp_path / AVERAGE_DELAY_REPORT / "part-00000").write_text("half a rep")

    lines = write_report_suite(spark, 2007, *paths)

    assert read_reports(tmp_path) == EXPECTED_REPORTS
    assert set((tmp_path / TOP_AIRPORTS_REPORT).iterdir()) == completed_files
    assert rows_of(lines.filter("report = 'top_airports'").drop("report")) == [
        (1, "ATL\t4"),
        (2, "ORD\t3"),
        (3, "DEN\t2"),
    ]


def test_suite_rewrites_reports_when_resume_is_disabled(spark, tmp_path):
    paths = write_input_files(tmp_path)
    write_report_suite(spark, 2007, *paths)
    first_run_files = set((tmp_path / TOP_AIRPORTS_REPORT).iterdir())
    write_report_suite(spark, 2007, *paths, resume=False)
    assert set((tmp_path / TOP_AIRPORTS_REPORT).iterdir()) != first_run_files


def test_corrected_input_invalidates_completed_reports(spark, tmp_path):
    malformed_csv = FLIGHTS.replace("ATL", "OLD") + UNPARSEABLE_FLIGHT_LINE
    with pytest.raises(PySparkException, match="unreadable clock"):
        write_report_suite(spark, 2007, *write_input_files(tmp_path, malformed_csv))
    write_report_suite(spark, 2007, *write_input_files(tmp_path))
    assert read_reports(tmp_path) == EXPECTED_REPORTS


def test_stored_input_is_exported_to_csv_only_when_changed(
    spark, tmp_path, monkeypatch
):
    tables = write_tables(tmp_path / "tables", airline_lines=[], aircraft_lines=[])

    def run_and_get_first_line():
        return rows_of(suite.report_suite(spark, tables, output=f"{tmp_path}/out"))[0][
            2
        ]

    for top_airport in ("OLD", "ATL"):
        lines = make_file_lines(1, FLIGHTS.replace("ATL", top_airport).splitlines())
        make_df(spark, "flight_lines", lines).write.parquet(
            f"{tables}/flight_lines.parquet", mode="overwrite"
        )
        assert run_and_get_first_line() == f"{top_airport}\t4"
    monkeypatch.setattr("skyledger.sources.deliveries.write_csv_lines", None)
    assert run_and_get_first_line() == "ATL\t4"


def test_suite_does_not_reuse_reports_from_another_year(spark, tmp_path):
    paths = write_input_files(tmp_path)
    write_report_suite(spark, 2006, *paths)
    write_report_suite(spark, 2007, *paths)
    assert read_reports(tmp_path) == EXPECTED_REPORTS

    write_top_airports(spark, 2006, *paths)
    write_report_suite(spark, 2007, *paths)
    assert read_reports(tmp_path) == EXPECTED_REPORTS


def test_cli_writes_reports(spark, tmp_path):
    size, input_prefix, output_prefix = write_input_files(tmp_path)
    path_args = ["--size", size, "--inpath", input_prefix, "--outpath", output_prefix]
    main(["popular-aircraft", *path_args])
    main(["all-reports", "--year", "2007", *path_args])
    assert read_reports(tmp_path) == EXPECTED_REPORTS


@pytest.mark.parametrize(
    ("actual_arrivals", "mean"),
    [
        (["13:00:00"] * 1000, 3_600_000),
        (["999999999:00:00"] * 3000, (999_999_999 - 12) * 3_600_000),
        (["11:59:59", "12:00:00", "12:00:00"], -333),
        (["12:00:01", "12:00:01", "12:00:00"], 666),
    ],
    ids=["beyond 32 bits", "beyond 64 bits", "negative", "positive"],
)
def test_mean_delay_is_exact_and_truncated_toward_zero(spark, actual_arrivals, mean):
    flights = make_df(
        spark, "flights", [flight(actual_arrival=text) for text in actual_arrivals]
    )
    means = compute_mean_delays(flights, make_df(spark, "airlines", [airline()]), 2007)
    assert rows_of(means) == [("Alpha Air", mean)]


def test_duplicate_tails_fan_out_and_types_with_same_label_stay_distinct(spark):
    aircraft = [
        make_aircraft("N1", "A B", "C"),
        make_aircraft("N2", "A", "B C"),
        *[make_aircraft("N3", "Z", "9")] * 2,
    ]
    flights = [flight(tail_number=tail) for tail in ("N1", "N2", "N3")]
    popular_types = compute_popular_types(
        make_df(spark, "flights", flights),
        make_df(spark, "airlines", [airline()]),
        make_df(spark, "aircraft", aircraft),
    )
    assert rows_of(popular_types) == [("Alpha Air", "[Z 9,A B C,A B C]")]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    legs=st.lists(
        st.tuples(st.sampled_from("ABC"), st.integers(0, 7)), min_size=10, max_size=60
    ),
    partitions=st.integers(1, 5),
)
def test_rankings_match_python_reference_for_any_partitioning(spark, legs, partitions):
    rows = [
        flight(carrier_code=code, tail_number=f"N{n}", origin=f"P{n}")
        for code, n in legs
    ]
    flights = make_df(spark, "flights", rows).repartition(partitions)
    airlines = make_df(spark, "airlines", [airline(code, code) for code in "ABC"])
    aircraft = make_df(
        spark, "aircraft", [make_aircraft(f"N{n}", "T", str(n)) for n in range(8)]
    )

    def rank_by_frequency(values: list[int]) -> list[int]:
        return sorted(set(values), key=lambda n: (-values.count(n), n))

    models_by_carrier = {
        code: [n for carrier, n in legs if carrier == code] for code, _ in legs
    }
    assert dict(compute_popular_types(flights, airlines, aircraft).collect()) == {
        code: "[" + ",".join(f"T {n}" for n in rank_by_frequency(models)[:5]) + "]"
        for code, models in models_by_carrier.items()
    }
    assert [row.origin for row in find_busiest_airports(flights, 2007).collect()] == [
        f"P{n}" for n in rank_by_frequency([n for _, n in legs])[:3]
    ]
