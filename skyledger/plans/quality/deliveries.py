"""Checks to run on a delivery before it is loaded or reported on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    nullif,
    xxhash64,
)
from pyspark.sql.types import StructType

from skyledger.operators.joins import salted_join
from skyledger.operators.sieve import BloomFilter
from skyledger.sources.csv_files import field_count
from skyledger.sources.deliveries import (
    INPUTS,
    extract_flight_ids,
    parse_flight_records,
)
from skyledger.sources.schemas import FLIGHTS
from skyledger.sources.tables import read_table, read_tables
from skyledger.workspace import checkpoint

COMPARED_COLUMNS = FLIGHTS.names[1:]


def summarize_files(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per file in a line table, listing issues that make the reports misread it.

    If ``has_header`` is false, the file's first record is dropped. ``long_lines`` have more fields
    than the schema; if they are also ``quoted_lines``, an embedded comma has shifted later fields.
    ``copy_of`` is the first file with the same content, whose records would be double-counted.
    """
    is_data = col("line_no") != 1
    is_header = col("line") == ",".join(schema.names)
    file_stats = (
        lines.withColumn("surplus", field_count() - len(schema))
        .groupBy("file_id")
        .agg(
            count("*").alias("lines"),
            bool_or(is_header & ~is_data).alias("has_header"),
            count_if(is_data & is_header).alias("repeated_headers"),
            count_if(is_data & (col("surplus") < 0)).alias("short_lines"),
            count_if(is_data & (col("surplus") > 0)).alias("long_lines"),
            count_if(is_data & col("line").contains('"')).alias("quoted_lines"),
            bit_xor(xxhash64("line_no", "line")).alias("checksum"),
        )
    )
    file_stats = checkpoint(file_stats)
    originals = file_stats.groupBy("checksum").agg(F.min("file_id").alias("original"))
    return (
        file_stats.join(originals, "checksum")
        .withColumn("copy_of", nullif("original", "file_id"))
        .drop("checksum", "original")
    )


def _unpivot_flights(flights: DataFrame, is_filed: bool) -> DataFrame:
    """Unpivot flights to ``(flight_id, is_filed, column_name, value)``.

    Values are cast to strings and, as in CSV, nulls become empty strings.
    """
    values = [coalesce(col(name).cast("string"), lit("")) for name in COMPARED_COLUMNS]
    unpivoted = inline(arrays_zip(lit(COMPARED_COLUMNS), array(*values)))
    return flights.select(
        "flight_id",
        lit(is_filed).alias("is_filed"),
        unpivoted.alias("column_name", "value"),
    )


def contradictions(lines: DataFrame, archive: DataFrame) -> DataFrame:
    """Find delivered values that conflict with the archived flight of the same id.

    A value conflicts only if no archived record with that id has it. ``archived`` is the maximum
    of the archived values, so heavily duplicated ids do not cause join fan-out.
    """
    join_keys = ["flight_id", "column_name"]
    archive_candidates, _ = BloomFilter.of(
        extract_flight_ids(lines), ["flight_id"]
    ).split(archive)
    archive_candidates = checkpoint(archive_candidates)
    delivery_candidates, _ = BloomFilter.of(archive_candidates, ["flight_id"]).split(
        parse_flight_records(lines)
    )
    values = checkpoint(
        _unpivot_flights(archive_candidates, is_filed=True)
        .union(_unpivot_flights(delivery_candidates, is_filed=False))
        .groupBy(*join_keys, "value")
        .agg(F.max("is_filed").alias("is_filed"))
    )
    archived = (
        values.filter("is_filed")
        .groupBy(join_keys)
        .agg(F.max("value").alias("archived"))
    )
    new_values = values.filter("NOT is_filed")
    return salted_join(new_values, archived, join_keys).selectExpr(
        *join_keys, "archived", "value AS delivered"
    )


def delivery_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """List a delivery's files with their missing headers, malformed lines and duplicates."""

    def build_manifest(name: str, schema: StructType) -> DataFrame:
        file_stats = summarize_files(read_table(spark, tables, name), schema)
        return file_stats.select(lit(name).alias("line_table"), "*")

    manifests = [build_manifest(name, schema) for name, (_, schema) in INPUTS.items()]
    return reduce(DataFrame.unionByName, manifests)


def restated_flights(spark: SparkSession, tables: str) -> DataFrame:
    """List conflicts between a delivery and archived flights that an append would ignore."""
    return contradictions(*read_tables(spark, tables, "flight_lines", "flights"))
