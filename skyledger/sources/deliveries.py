"""Parse deliveries archived as line tables and export them back to CSV files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, col, expr, lit, substring_index, when
from pyspark.sql.types import StructType

from skyledger.session import run_concurrently
from skyledger.sinks.text_files import write_csv_lines
from skyledger.sources.csv_files import (
    AIRCRAFT_FILE,
    AIRLINES_FILE,
    FLIGHTS_FILE,
    parse_lines,
    encode_line,
)
from skyledger.sources.schemas import AIRCRAFT, AIRLINES, FLIGHTS
from skyledger.sources.tables import read_table
from skyledger.workspace import scratch_folder

# Size label used in the flights file name when unpacking an archived delivery.
FULL_SIZE = "full"
LINES_PER_PART = 1_000_000

# Maps each line table to its input file name and CSV schema.
INPUTS = {
    "flight_lines": (FLIGHTS_FILE, FLIGHTS),
    "airline_lines": (AIRLINES_FILE, AIRLINES),
    "aircraft_lines": (AIRCRAFT_FILE, AIRCRAFT),
}
LINE_TABLES = tuple(INPUTS)

LEADING_ID_PATTERN = r"^[0-9]{1,18},"
INTEGER_PATTERN = r"^-?[0-9]{1,9}\z"


def drop_header_lines(lines_df: DataFrame) -> DataFrame:
    """Drop the first line of each file from a line table."""
    return lines_df.filter("line_no <> 1")


def extract_flight_ids(lines_df: DataFrame) -> DataFrame:
    """Extract the leading numeric IDs from data lines without splitting them into fields."""
    valid_id_df = drop_header_lines(lines_df).filter(
        col("line").rlike(LEADING_ID_PATTERN)
    )
    flight_id = substring_index("line", ",", 1).try_cast("long")
    return valid_id_df.select(flight_id.alias("flight_id"))


def parse_flight_records(lines_df: DataFrame, keep_short: bool = False) -> DataFrame:
    """Parse data lines with a numeric ID and all twelve fields into the ``FLIGHTS`` schema.

    Invalid distances become null. With ``keep_short``, short lines are kept and padded with nulls.
    """
    valid_id_df = drop_header_lines(lines_df).filter(
        col("line").rlike(LEADING_ID_PATTERN)
    )
    distance = col("distance")
    return parse_lines(valid_id_df, FLIGHTS, FLIGHTS.names, keep_short).withColumns(
        {
            "flight_id": col("flight_id").try_cast("long"),
            "distance": when(distance.rlike(INTEGER_PATTERN), distance.try_cast("int")),
        }
    )


@contextmanager
def unpacked_delivery(
    spark: SparkSession, tables: str, *line_tables: str
) -> Iterator[str]:
    """Export the named line tables as temporary CSV inputs and yield their path prefix.

    Each input is written as a folder of part files, each with a header, so large files do not
    bottleneck on a single task. The files are deleted when the ``with`` block exits.
    """

    def export_table(table_name: str, prefix: str) -> None:
        file_name, schema = INPUTS[table_name]
        lines_df = drop_header_lines(read_table(spark, tables, table_name))
        write_csv_lines(lines_df, schema, prefix + file_name.format(size=FULL_SIZE))

    with scratch_folder(spark, "delivery") as folder:
        run_concurrently(
            spark, *(partial(export_table, name, f"{folder}/") for name in line_tables)
        )
        yield f"{folder}/"


def land_files(
    lines_df: DataFrame,
    schema: StructType,
    folder: str,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write each file in a line table to a landing folder, under ``file_id=<id>``.

    Large files are split into parts, each starting with a header. Writing a part again
    overwrites it.
    """
    parts_df = lines_df.withColumn("part", expr(f"line_no div {lines_per_part}"))
    headers_df = (
        parts_df.select("file_id", "part")
        .distinct()
        .withColumn("line", lit(",".join(schema.names)))
    )
    (
        headers_df.unionByName(drop_header_lines(parts_df), allowMissingColumns=True)
        .repartition("file_id", "part")
        .sortWithinPartitions("file_id", "part", asc_nulls_first("line_no"))
        .select("file_id", "part", encode_line())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", 0)
        .partitionBy("file_id", "part")
        .text(folder)
    )
