"""Test input file validation and record repair. The malformed values and lines are synthetic."""

from skyledger.plans.quality.deliveries import contradictions, summarize_files
from skyledger.plans.quality.repair import apply_repairs, repair_flights
from skyledger.sources.schemas import AIRLINES
from skyledger.sources.tables import read_tables
from tests.builders import (
    airline,
    to_csv_line,
    make_file_lines,
    flight,
    make_df,
    make_aircraft,
    rows_of,
)

REPAIRABLE_CASES = [
    ("flight_date", "2007/01/03", "2007-01-03"),
    ("flight_date", " 2007-1-3", "2007-01-03"),
    ("flight_date", "2008-02-29 00:00:00", "2008-02-29"),
    ("scheduled_arrival", "10:05", "10:05:00"),
    ("actual_departure", "2359", "23:59:00"),
    ("actual_arrival", "10.05.30", "10:05:30"),
    ("origin", "abc ", "ABC"),
    ("carrier_code", " aa", "AA"),
    ("tail_number", "n1", "N1"),
]
UNCHANGED_CASES = [
    *[
        ("flight_date", text)
        for text in ("03-01-2007", "2007/02/30", "2007", "2007-1-333", None)
    ],
    *[("actual_arrival", text) for text in ("1075", "25:00", "7:5:0", "n/a", "")],
    *[("tail_number", text) for text in ("n2", "n3")],
]


def test_only_unambiguous_values_are_repaired(spark):
    cases = [
        *REPAIRABLE_CASES,
        *[(column, text, text) for column, text in UNCHANGED_CASES],
    ]
    flights = [flight(i, **{column: raw}) for i, (column, raw, _) in enumerate(cases)]
    repaired_df = apply_repairs(
        make_df(spark, "flights", flights),
        make_df(spark, "airlines", [airline()]),
        make_df(
            spark,
            "aircraft",
            [make_aircraft("N1"), make_aircraft("N2"), make_aircraft("n2")],
        ),
    )
    assert rows_of(repaired_df) == [
        (
            *flight(i, **{column: expected}).values(),
            [(column, raw, expected)] if raw != expected else [],
        )
        for i, (column, raw, expected) in enumerate(cases)
    ]


def test_repairs_are_reversible_and_idempotent(spark, odd_tables, tmp_path):
    flights, *lookup_dfs = read_tables(
        spark, odd_tables, "flights", "airlines", "aircraft"
    )
    repair_flights(spark, odd_tables, str(tmp_path))
    repaired_df = spark.read.parquet(f"{tmp_path}/repaired")

    reverted_rows = [
        {**row.asDict(), **{repair.column_name: repair.was for repair in row.repairs}}
        for row in repaired_df.collect()
    ]
    assert rows_of(make_df(spark, "flights", reverted_rows)) == rows_of(flights)
    assert (
        apply_repairs(repaired_df.drop("repairs"), *lookup_dfs)
        .filter("size(repairs) > 0")
        .isEmpty()
    )


def test_manifest_detects_missing_headers_shifted_fields_and_duplicate_files(spark):
    header = ",".join(AIRLINES.names)
    malformed_lines = [
        header,
        'AA,"Alpha, Inc.",Nowhere',
        header,
        "BB",
        "",
        "CC,Gamma,Nowhere,more",
    ]
    lines = [
        *make_file_lines(4, malformed_lines),
        *make_file_lines(5, ["AA,Alpha,Nowhere", "BB,Beta,Nowhere"]),
        *make_file_lines(6, ["BB,Beta,Nowhere", "AA,Alpha,Nowhere"]),
        *make_file_lines(9, malformed_lines),
    ]
    assert rows_of(
        summarize_files(make_df(spark, "airline_lines", lines), AIRLINES)
    ) == [
        (4, 6, True, 1, 2, 2, 1, None),
        (5, 2, False, 0, 0, 0, 0, None),
        (6, 2, False, 0, 0, 0, 0, None),
        (9, 6, True, 1, 2, 2, 1, 4),
    ]


def test_duplicate_of_any_archived_record_is_not_a_conflict(spark):
    archive = [
        flight(1),
        flight(1, origin="ZZZ"),
        flight(2, tail_number=None),
        flight(3),
    ]
    incoming = [
        flight(1),
        flight(2, tail_number=""),
        *[flight(3, distance=7)] * 2,
        flight(4),
    ]
    lines = make_file_lines(
        1, ["header", *(to_csv_line("flights", row) for row in incoming)]
    )
    conflicts_df = contradictions(
        make_df(spark, "flight_lines", lines), make_df(spark, "flights", archive)
    )
    assert rows_of(conflicts_df) == [(3, "distance", "500", "7")]


def test_only_values_absent_from_all_archived_versions_are_flagged(spark):
    archive_df = make_df(spark, "flights", [flight(1), flight(1, origin="ZZZ")])
    lines = make_file_lines(
        1, ["header", to_csv_line("flights", flight(1, distance=7))]
    )
    conflicts_df = contradictions(make_df(spark, "flight_lines", lines), archive_df)
    assert rows_of(conflicts_df) == [(1, "distance", "500", "7")]
