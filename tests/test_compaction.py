"""Tests for table compaction with concurrent reads and appends."""

from datetime import date
from pathlib import Path

import pytest

from skyledger.plans.maintenance.compaction import (
    append_files,
    compact_flight_table,
    get_monthly_table,
)
from skyledger.sinks import compacting_tables
from tests.builders import (
    to_csv_line,
    make_file_lines,
    flight,
    make_df,
    rows_of,
    write_tables,
)


def make_file_with_dates(file_id, *dates):
    lines = [to_csv_line("flights", flight(flight_date=day)) for day in dates]
    return make_file_lines(file_id, ["header", *lines, "too,short"])


def append(table, file_id, *dates):
    append_files(
        table,
        make_df(table.spark, "flight_lines", make_file_with_dates(file_id, *dates)),
    )


def test_compaction_bounds_file_count_and_size_per_month_and_is_idempotent(
    cramped, tmp_path
):
    lines = make_file_with_dates(
        1, *["2007-01-05"] * 40, "2007-02-30"
    ) + make_file_with_dates(-2, "2007-01-31", "")
    tables_dir = write_tables(tmp_path / "in", files=3, flight_lines=lines)
    options = {"rows_per_file": 10, "retention_s": 0, "output": str(tmp_path / "out")}
    undated_stats, january_stats = rows_of(
        compact_flight_table(cramped, tables_dir, **options)
    )
    assert undated_stats == (None, 2, 2, 2, 1, 2)
    assert january_stats[:4] == (date(2007, 1, 1), 41, 2, 2)
    assert 5 <= january_stats[4] <= 10 and january_stats[5] <= 10
    data_files = set((tmp_path / "out").rglob("*.parquet"))
    assert len(data_files) == 1 + january_stats[4]
    assert rows_of(compact_flight_table(cramped, tables_dir, **options)) == [
        undated_stats,
        january_stats,
    ]
    assert set((tmp_path / "out").rglob("*.parquet")) == data_files


def test_compaction_is_atomic_and_preserves_concurrent_appends(
    spark, tmp_path, monkeypatch
):
    table = get_monthly_table(spark, str(tmp_path))
    append(table, 1, "2007-01-01", "2007-02-01")
    files_before = set(table.read().inputFiles())
    commit = compacting_tables.create_text

    def raise_interrupted(*_):
        raise InterruptedError

    def append_then_commit(*args):
        append(get_monthly_table(spark, str(tmp_path)), 1, "2007-02-02")
        commit(*args)

    monkeypatch.setattr(compacting_tables, "create_text", raise_interrupted)
    with pytest.raises(InterruptedError):
        table.compact(10)
    assert set(table.read().inputFiles()) == files_before

    monkeypatch.setattr(compacting_tables, "create_text", append_then_commit)
    table.compact(10)
    after_append_df = table.read()
    monkeypatch.undo()
    table.compact(10)
    assert (
        rows_of(table.read()) == rows_of(after_append_df)
        and after_append_df.count() == 3
    )
    (unchanged_file,) = set(table.read().inputFiles()) & set(
        after_append_df.inputFiles()
    )
    assert "2007-01-01" in unchanged_file and len(table.read().inputFiles()) == 2


def test_removes_only_expired_files_from_the_same_run(spark, tmp_path):
    append(get_monthly_table(spark, str(tmp_path)), 1, "2007-01-01")
    table = get_monthly_table(spark, str(tmp_path))
    append(table, 2, "2007-01-02")
    pre_compaction_df = table.read()
    table.compact(10)
    assert table.remove_superseded(3600) == [] and pre_compaction_df.count() == 2
    (other_run_file,) = table.remove_superseded(0)
    assert (
        Path(other_run_file).name.startswith("part=1-")
        and Path(other_run_file).exists()
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == 2 and table.read().count() == 2
