"""Tests for reading and writing the CSV dialect. The malformed lines are synthetic."""

import gzip

import pytest
from pyspark.sql.functions import desc

from skyledger.session import clone_session
from skyledger.sinks.text_files import read_report, write_csv_lines, write_report
from skyledger.sources import csv_files
from skyledger.sources.deliveries import land_files
from skyledger.sources.schemas import AIRCRAFT, AIRLINES, FLIGHTS
from tests.builders import make_file_lines, make_df, rows_of

EDGE_CASE_LINES = [
    "",
    "  ",
    '"open',
    "a\x01b",
    "a\x00b",
    "in\rside",
    "# note",
    "x" * 20_000,
    "é,\t",
]


def read_sorted_lines(spark, path, **options):
    return sorted(
        row.line for row in csv_files.read_lines(spark, str(path), **options).collect()
    )


def test_skips_first_line_of_each_file_regardless_of_content(spark, tmp_path):
    for i in range(30):
        first_line = ["header", "", "1,AA"][i % 3]
        (tmp_path / f"{i}.csv").write_text(f"{first_line}\nheader\n{i}")
    (tmp_path / "empty.csv").write_text("")
    expected = sorted(["header"] * 30 + [str(i) for i in range(30)])

    single_partition_conf = {
        "spark.sql.files.maxPartitionNum": 1,
        "spark.sql.files.openCostInBytes": 0,
    }
    assert read_sorted_lines(spark, tmp_path) == expected
    assert (
        read_sorted_lines(clone_session(spark, single_partition_conf), tmp_path)
        == expected
    )
    assert len(read_sorted_lines(spark, tmp_path, skip_header=False)) == 90


def test_header_skipping_is_unaffected_by_downstream_transformations(spark, tmp_path):
    for i in range(4):
        (tmp_path / f"{i}.csv").write_text("header\nfirst\nsecond\n")
    lines_df = csv_files.read_lines(spark, str(tmp_path))
    assert lines_df.filter("line = 'first'").count() == 4
    assert lines_df.coalesce(1).count() == 8
    assert lines_df.union(lines_df).count() == 16


def test_skips_header_only_in_first_split_of_large_file(spark, tmp_path):
    data_lines = [f"line {i}" for i in range(2000)]
    (tmp_path / "large.csv").write_text("\n".join(["header", *data_lines]))
    lines_df = csv_files.read_lines(spark, str(tmp_path), split_bytes=1000)
    assert lines_df.rdd.getNumPartitions() > 10
    assert sorted(row.line for row in lines_df.collect()) == sorted(data_lines)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_reads_lines_verbatim_from_plain_and_compressed_files(spark, tmp_path, ending):
    content = "".join(line + ending for line in ["header", *EDGE_CASE_LINES]).encode()
    (tmp_path / "plain.csv").write_bytes(content)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content))
    assert read_sorted_lines(spark, tmp_path) == sorted(EDGE_CASE_LINES * 2)


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_line_numbers_are_consecutive_across_file_splits(request, session, tmp_path):
    lines_by_file = {
        "b.csv": [f"line {i}" for i in range(2000)],
        "a.csv": EDGE_CASE_LINES,
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    spark = request.getfixturevalue(session)
    assert rows_of(
        csv_files.read_numbered_lines(spark, str(tmp_path), split_bytes=1000)
    ) == [
        (file_id, line_no, line)
        for file_id, name in enumerate(sorted(lines_by_file), 1)
        for line_no, line in enumerate(lines_by_file[name], 1)
    ]


def test_written_lines_round_trip(spark, tmp_path):
    data_lines = [*EDGE_CASE_LINES, "ends in\r"] * 3
    session = clone_session(spark, {"spark.sql.files.maxRecordsPerFile": 2})
    lines_df = make_df(
        session, "flight_lines", make_file_lines(1, ["header", *data_lines])
    ).repartition(3)

    write_csv_lines(lines_df.filter("line_no > 1"), FLIGHTS, f"{tmp_path}/written")
    land_files(lines_df, FLIGHTS, f"{tmp_path}/landed", lines_per_part=7)

    assert read_sorted_lines(spark, tmp_path / "written") == sorted(data_lines)
    assert read_sorted_lines(spark, tmp_path / "landed") == sorted(data_lines)
    assert len(list(tmp_path.glob("landed/file_id=1/*/part-*"))) == 5


def test_parse_lines_drops_lines_missing_requested_fields(spark):
    lines_df = make_df(
        spark,
        "airline_lines",
        make_file_lines(1, ["A", "B,", ' C ,"x, y",z', "D,,", ""]),
    )
    assert rows_of(csv_files.parse_lines(lines_df, AIRLINES, AIRLINES.names)) == [
        (" C ", '"x', ' y"'),
        ("D", "", ""),
    ]
    assert csv_files.parse_lines(lines_df, AIRLINES, ["airline"]).count() == 3
    assert csv_files.parse_lines(lines_df, AIRLINES, ["carrier_code"]).count() == 5


def test_masks_select_columns_in_file_order():
    assert csv_files.columns_from_mask(FLIGHTS, "010000100000") == [
        "carrier_code",
        "tail_number",
    ]
    assert csv_files.columns_from_mask(AIRCRAFT, "10101") == list(
        csv_files.AIRCRAFT_TYPE_COLUMNS
    )
    for mask in ("", "000", "1x", "0001"):
        with pytest.raises(ValueError, match="not a mask"):
            csv_files.columns_from_mask(AIRLINES, mask)


def test_report_preserves_order_across_part_files(cramped, tmp_path):
    report_df = (
        cramped.range(500)
        .selectExpr("string(id) AS key", "-id AS value")
        .orderBy(desc("id"))
    )
    write_report(report_df, "key", "value", f"{tmp_path}/report")
    assert len(list(tmp_path.glob("report/part-*"))) > 1
    assert rows_of(read_report(cramped, f"{tmp_path}/report")) == [
        (500 - i, f"{i}\t{-i}") for i in reversed(range(500))
    ]
