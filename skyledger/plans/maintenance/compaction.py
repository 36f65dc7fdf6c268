"""Compact an incrementally loaded flight table into a few files per month."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    lit,
    md5,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from skyledger.functions.clocks import DAY
from skyledger.functions.dates import month_start
from skyledger.operators.joins import join_lookup
from skyledger.sinks.compacting_tables import CompactingTable
from skyledger.sources.csv_files import REPORT_FLIGHT_COLUMNS, parse_lines
from skyledger.sources.deliveries import drop_header_lines
from skyledger.sources.schemas import FLIGHTS, LINES
from skyledger.sources.tables import read_table
from skyledger.workspace import checkpoint, new_scratch_path

logger = logging.getLogger(__name__)

LOADED = StructType(
    [LINES["file_id"], *(FLIGHTS[name] for name in REPORT_FLIGHT_COLUMNS)]
)


def get_monthly_table(spark: SparkSession, path: str) -> CompactingTable:
    """Return the flight table, compacted by month. Rows without a valid date share one partition."""
    partition_key = coalesce(month_start().cast("string"), lit("undated"))
    return CompactingTable(spark, path, LOADED, partition_key)


def append_files(table: CompactingTable, lines: DataFrame) -> None:
    """Append each source file in ``lines``, skipping any already loaded with the same id and content."""
    digest = md5(F.sum(xxhash64("line_no", "line").cast("decimal(38)")).cast("string"))
    batch_names = lines.groupBy("file_id").agg(
        concat_ws("-", "file_id", digest).alias("name")
    )
    records = parse_lines(
        drop_header_lines(lines), FLIGHTS, REPORT_FLIGHT_COLUMNS, carry=["file_id"]
    )
    table.append_each(
        join_lookup(records, checkpoint(batch_names), ["file_id"]), col("name")
    )


def summarize_monthly_layout(table: CompactingTable) -> DataFrame:
    """Count the stored rows, distinct rows, source files and data files for each month."""
    records = table.read().select("*", month_start(), "_metadata.file_path")
    record_stats = records.groupBy("month_start").agg(
        count_distinct(struct(*REPORT_FLIGHT_COLUMNS)).alias("distinct_records"),
        count_distinct("file_id").alias("deliveries"),
    )
    file_stats = (
        records.groupBy(col("month_start").alias("month"), "file_path")
        .count()
        .groupBy("month")
        .agg(
            F.sum("count").alias("records"),
            count("*").alias("files"),
            F.max("count").alias("largest_file"),
        )
    )
    return record_stats.join(file_stats, expr("month_start <=> month")).select(
        "month_start",
        "records",
        "distinct_records",
        "deliveries",
        "files",
        "largest_file",
    )


def compact_flight_table(
    spark: SparkSession,
    tables: str,
    rows_per_file: int = 1_000_000,
    retention_s: int = 7 * DAY,
    output: str | None = None,
) -> DataFrame:
    """Append each file in the delivery, compact the affected months and summarize the file layout.

    Superseded files are retained for ``retention_s`` so that in-progress reads can finish.
    """
    output = output or new_scratch_path(spark, "compact_flight_table")
    table = get_monthly_table(spark, f"{output}/flights")
    append_files(table, read_table(spark, tables, "flight_lines"))
    table.compact(rows_per_file)
    for expired_path in table.remove_superseded(retention_s):
        logger.warning(
            "%s is from an earlier run, has expired and can be removed", expired_path
        )
    return summarize_monthly_layout(table)
