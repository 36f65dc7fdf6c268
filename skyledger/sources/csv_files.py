"""Readers and parsers for the CSV files in a delivery.

The dialect is minimal: the first line of each file is always skipped, every comma is a delimiter,
and fields are never unquoted or trimmed. A line is valid if it has enough fields for the requested
columns, so it may be valid for one job and invalid for another.

Spark's CSV reader cannot implement these rules: it does not distinguish missing fields from empty
ones, and it skips blank lines when locating the header. The files are therefore read as text,
which is also about twice as fast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, split
from pyspark.sql.types import StructType

from skyledger.operators.joins import join_lookup
from skyledger.operators.parsing import with_computed
from skyledger.operators.ranking import count_by, number_rows
from skyledger.session import rebind_to_session, clone_session
from skyledger.sources.filesystem import get_size_bytes
from skyledger.sources.schemas import AIRCRAFT, AIRLINES, TIME_COLUMNS, FLIGHTS
from skyledger.workspace import checkpoint

# Input names relative to the delivery prefix. Each may be a single file or a folder of files.
FLIGHTS_FILE = "ontimeperformance_flights_{size}.csv"
AIRLINES_FILE = "ontimeperformance_airlines.csv"
AIRCRAFT_FILE = "ontimeperformance_aircrafts.csv"

REPORT_FLIGHT_COLUMNS = (
    "carrier_code",
    "flight_date",
    "origin",
    "tail_number",
    *TIME_COLUMNS,
)
AIRCRAFT_TYPE_COLUMNS = ("tail_number", "manufacturer", "model")

MIN_SPLIT_BYTES = 2 << 20
MAX_SPLIT_BYTES = 128 << 20


def row_index_in_partition() -> Column:
    """Return the 0-based row index within a partition (the low 33 bits of Spark's row ID)."""
    return monotonically_increasing_id() % (1 << 33)


def decode_line() -> Column:
    """Return the text reader's ``value`` as ``line``, stripping the CR of a CRLF line ending."""
    return expr(
        "if(endswith(value, chr(13)), left(value, length(value) - 1), value) AS line"
    )


def encode_line() -> Column:
    """Encode ``line`` for writing so that it round-trips through :func:`decode_line`."""
    return expr("if(endswith(line, chr(13)), line || chr(13), line) AS value")


def _read_splits(spark: SparkSession, path: str, split_bytes: int | None) -> DataFrame:
    """Read a file or folder as ``(file_path, split_start, row_in_split, line)``.

    Large files are divided into splits of ``split_bytes``. Setting the file open cost to a full
    split stops Spark from packing small files into one task, so each task reads exactly one
    split and can number its lines without a shuffle.
    """
    read_session = clone_session(spark, {"spark.sql.files.maxPartitionNum": 2**31 - 1})
    text_df = read_session.read.text(path, lineSep="\n", recursiveFileLookup=True)
    if split_bytes is None:
        bytes_per_core = (
            get_size_bytes(spark, path) // spark.sparkContext.defaultParallelism
        )
        split_bytes = min(max(bytes_per_core + 1, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES)
    read_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    read_session.conf.set("spark.sql.files.openCostInBytes", split_bytes)

    indexed_df = text_df.select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("split_start"),
        row_index_in_partition().alias("row_in_split"),
        decode_line(),
    )
    return rebind_to_session(indexed_df, spark)


def read_lines(
    spark: SparkSession,
    path: str,
    skip_header: bool = True,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read a file or folder into a ``line`` column in a single pass, without a shuffle."""
    lines_df = _read_splits(spark, path, split_bytes)
    if skip_header:
        lines_df = lines_df.filter("split_start > 0 OR row_in_split > 0")
    return lines_df.select("line")


def read_numbered_lines(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read ``(file_id, line_no, line)``, with file IDs in path order and 1-based line numbers.

    A first pass counts the lines in each split, so no file has to be read by a single task.
    """
    lines_df = _read_splits(spark, path, split_bytes)
    split_key = ["file_path", "split_start"]
    counts_df = checkpoint(count_by(lines_df, split_key, "size"))
    files_df = number_rows(
        counts_df.select("file_path").distinct(), ["file_path"], "file_id"
    )
    running_total = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets_df = counts_df.select(
        *split_key, (running_total - col("size") + 1).alias("first_line_no")
    )
    return join_lookup(
        lines_df, offsets_df.join(files_df, "file_path"), split_key
    ).selectExpr(
        "bigint(file_id) AS file_id", "first_line_no + row_in_split AS line_no", "line"
    )


def count_required_fields(schema: StructType, columns: Sequence[str]) -> int:
    """Return the minimum number of fields a line needs to contain all of ``columns``."""
    return max(schema.names.index(name) for name in columns) + 1


def field_count() -> Column:
    """Count the fields in ``line`` as commas plus one, so an empty line has one field."""
    return expr("octet_length(line) - octet_length(replace(line, ',', '')) + 1")


def with_fields(lines_df: DataFrame, num_fields: int) -> DataFrame:
    """Add a ``fields`` array: the first ``num_fields`` fields, then any unsplit remainder."""
    return with_computed(lines_df, "fields", split("line", ",", num_fields + 1))


def extract_named_fields(schema: StructType, columns: Sequence[str]) -> list[Column]:
    """Extract the named columns from ``fields`` by their positions in ``schema``."""
    return [
        expr(f"get(fields, {schema.names.index(name)}) AS {name}") for name in columns
    ]


def columns_from_mask(schema: StructType, mask: str) -> list[str]:
    """Return the columns selected by a bit mask such as ``0001100001``, in file order."""
    if set(mask) - {"0", "1"} or "1" not in mask or len(mask.rstrip("0")) > len(schema):
        raise ValueError(f"{mask!r} is not a mask over {len(schema)} fields")
    return [name for name, flag in zip(schema.names, mask) if flag == "1"]


def parse_lines(
    lines_df: DataFrame,
    schema: StructType,
    columns: Sequence[str],
    keep_short: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Parse lines into the named string columns, preceded by the passthrough columns in ``carry``.

    Lines with too few fields are dropped, or padded with nulls if ``keep_short`` is set.
    """
    min_fields = count_required_fields(schema, columns)
    fields_df = with_fields(lines_df, min_fields)
    valid_df = (
        fields_df if keep_short else fields_df.filter(F.size("fields") >= min_fields)
    )
    return valid_df.select(*carry, *extract_named_fields(schema, columns))


def read_flights(
    spark: SparkSession,
    prefix: str,
    size: str,
    columns: Sequence[str] = REPORT_FLIGHT_COLUMNS,
    containing: str | None = None,
    keep_short: bool = False,
) -> DataFrame:
    """Read the flights input for the given size label. No ``/`` is appended to the prefix.

    If only rows with a known substring are needed, such as a year, pass it as ``containing`` to
    filter out other lines before parsing.
    """
    lines_df = read_lines(spark, prefix + FLIGHTS_FILE.format(size=size))
    if containing is not None:
        lines_df = lines_df.filter(col("line").contains(containing))
    return parse_lines(lines_df, FLIGHTS, columns, keep_short)


def read_airlines(spark: SparkSession, prefix: str) -> DataFrame:
    """Read the carrier lookup table: code, name and country."""
    return parse_lines(
        read_lines(spark, prefix + AIRLINES_FILE), AIRLINES, AIRLINES.names
    )


def read_aircraft(
    spark: SparkSession, prefix: str, columns: Sequence[str] = AIRCRAFT_TYPE_COLUMNS
) -> DataFrame:
    """Read the aircraft lookup table, selecting the tail number and type columns by default."""
    return parse_lines(read_lines(spark, prefix + AIRCRAFT_FILE), AIRCRAFT, columns)
