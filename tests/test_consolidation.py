"""Tests for publishing the cleaned table together with its reconciliation ledger."""

from datetime import date

import pytest

from skyledger.plans.maintenance import consolidation
from skyledger.plans.maintenance.consolidation import (
    UnbalancedLedgerError,
    consolidate_archive,
)
from skyledger.plans.maintenance.deduplication import latest_filings
from skyledger.sinks.publications import VersionedDataset
from tests.builders import (
    to_csv_line,
    make_file_lines,
    flight,
    make_message,
    rows_of,
    write_tables,
)
from tests.costs import cost_of


def write_input_tables(folder, *extra_flights):
    incoming_lines = [
        to_csv_line("flights", flight(i, flight_number=str(i))) for i in (1, 5, 5, 6)
    ]
    return write_tables(
        folder,
        flights=[flight(1), flight(2), flight(3), flight(4, origin=""), *extra_flights],
        flight_lines=make_file_lines(1, ["header", *incoming_lines, "7,short", "x"]),
        flight_updates=[
            make_message(1, 3, "corrected", 1, carrier_code=None, flight_date="-"),
            make_message(2, 6, "withdrawn", 1),
        ],
    )


def test_publishes_only_when_input_changes_and_ledger_balances(
    spark, tmp_path, monkeypatch
):
    original_dir = write_input_tables(tmp_path / "a")
    changed_dir = write_input_tables(tmp_path / "b", flight(9, flight_number="9"))
    output_dir = str(tmp_path / "out")
    dataset = VersionedDataset(spark, f"{output_dir}/editions")
    expected_ledger = [
        ("", None, 0, 0, 0, 1, 1, 0, 0),
        ("AA", date(2007, 1, 1), 4, 2, 2, 0, 1, 1, 2),
    ]
    assert (
        rows_of(consolidate_archive(spark, original_dir, output_dir)) == expected_ledger
    )
    flights_df, rejected_df, failed_df = dataset.read(
        "flights", "rejected_lines", "failed_records"
    )
    assert rows_of(flights_df.select("flight_id", "copies")) == [(2, 2), (5, 1)]
    assert rows_of(rejected_df) == [
        ("7,short", "too_few_fields"),
        ("x", "no_flight_id"),
    ]
    assert rows_of(failed_df.select("broken_rules")) == [
        ("bad_date,no_carrier",),
        ("bad_route",),
    ]

    paths_before = set(tmp_path.rglob("*"))
    assert (
        rows_of(consolidate_archive(spark, original_dir, output_dir)) == expected_ledger
    )
    assert set(tmp_path.rglob("*")) == paths_before

    monkeypatch.setattr(
        consolidation, "latest_filings", lambda df: latest_filings(df).limit(1)
    )
    with pytest.raises(UnbalancedLedgerError):
        consolidate_archive(spark, changed_dir, output_dir)
    assert [*map(rows_of, dataset.read("ledger", "flights"))] == [
        expected_ledger,
        rows_of(flights_df),
    ]

    monkeypatch.undo()
    assert rows_of(consolidate_archive(spark, changed_dir, output_dir))[1][2:] == (
        5,
        2,
        2,
        0,
        1,
        1,
        3,
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_ledger_groups_rows_by_own_values_with_duplicate_ids_or_missing_keys(
    request, session, tmp_path
):
    # The malformed records are synthetic.
    malformed = [
        flight(3, carrier_code=None),
        flight(8, carrier_code=""),
        {"flight_id": 9},
    ]
    tables_dir = write_input_tables(
        tmp_path / "in", *malformed * 2, flight(2), flight(3)
    )
    ledger_df = consolidate_archive(
        request.getfixturevalue(session), tables_dir, str(tmp_path / "out")
    )
    assert rows_of(ledger_df) == [
        ("", None, 2, 0, 0, 1, 3, 0, 0),
        ("", date(2007, 1, 1), 4, 0, 2, 0, 2, 0, 0),
        ("AA", date(2007, 1, 1), 6, 2, 3, 0, 1, 2, 2),
    ]


@pytest.mark.parametrize(("session", "passes"), [("spark", 6), ("cramped", 8)])
def test_ledger_and_update_feed_add_no_redundant_scans(
    request, session, passes, tmp_path
):
    """Expect one scan each for sizing, IDs, clean records and failed records, plus ledger scans of
    the archive and the new table. Joining a feed too large to broadcast adds two more.
    """
    spark = request.getfixturevalue(session)
    num_rows = 2000
    archive_rows = [flight(i, flight_number=str(i)) for i in range(10, 10 + num_rows)]
    tables_dir = write_input_tables(tmp_path / "in", *archive_rows)
    metrics = cost_of(
        spark, lambda: consolidate_archive(spark, tables_dir, str(tmp_path / "out"))
    )
    assert num_rows < metrics["read"] < (passes + 0.5) * num_rows
