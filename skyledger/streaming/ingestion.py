"""Exactly-once ingestion of flight CSV files from a landing folder.

Files land under ``<landing>/file_id=<id>/``, whole or as parts that each start with a header.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when
from pyspark.sql.streaming import StreamingQuery

from skyledger.session import temporary_settings
from skyledger.sinks.tables import AppendTable
from skyledger.sources import csv_files
from skyledger.sources.deliveries import land_files
from skyledger.sources.schemas import FLIGHTS
from skyledger.sources.tables import read_table
from skyledger.streaming.runner import (
    AVAILABLE_NOW,
    DEFAULT_NUM_DELIVERIES,
    Trigger,
    build_file_stream_reader,
    replay_files,
)
from skyledger.workspace import new_scratch_path

MAX_FILES_PER_BATCH = 10_000
BATCHES_PER_BUNDLE = 1000
# An open cost equal to the split size gives each task one split, whose first line may be a header.
_ONE_SPLIT_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": csv_files.MAX_SPLIT_BYTES,
    "spark.sql.files.openCostInBytes": csv_files.MAX_SPLIT_BYTES,
    "spark.sql.files.maxPartitionNum": 2**31 - 1,
}
TABLES = ("flights", "quarantine", "log")
LOG_SCHEMA = "file_id long, accepted long, rejected long, departures long"
REQUIRED_FIELD_COUNT = csv_files.count_required_fields(
    FLIGHTS, csv_files.REPORT_FLIGHT_COLUMNS
)


def _load_batch(folder: str, batch: DataFrame, batch_id: int) -> None:
    """Append a batch's accepted records and rejected lines, then log the counts per file.

    The files are read and parsed once and cached for all three writes. Each write is idempotent
    by batch ID, so a retried batch only performs the writes that are still missing.
    """
    spark = batch.sparkSession
    flights, quarantine, log = tables = [
        AppendTable(spark, f"{folder}/{name}") for name in TABLES
    ]
    is_data = (col("file_block_start") > 0) | (csv_files.row_index_in_partition() > 0)
    has_too_few_fields = size("fields") < REQUIRED_FIELD_COUNT
    lines = csv_files.with_fields(
        batch.withColumn("is_data", is_data), len(FLIGHTS)
    ).select(
        "file_id",
        (col("is_data") & ~has_too_few_fields).alias("is_record"),
        when(col("is_data") & has_too_few_fields, col("line")).alias("line"),
        *csv_files.extract_named_fields(FLIGHTS, FLIGHTS.names),
    )
    accepted = lines.filter("is_record").select("file_id", *FLIGHTS.names)
    rejected = lines.filter("line IS NOT NULL").select("file_id", "line")
    line_counts = lines.selectExpr(
        "file_id",
        "int(is_record) AS accepted",
        "int(line IS NOT NULL) AS rejected",
        "int(is_record AND actual_departure <> '') AS departures",
    )
    lines.persist()
    try:
        flights.append(accepted, batch_id)
        quarantine.append(rejected, batch_id)
        log.append(_sum_counts_by_file(line_counts), batch_id)
    finally:
        lines.unpersist()
    if (batch_id + 1) % BATCHES_PER_BUNDLE == 0:
        for table in tables:
            table.bundle()


def _sum_counts_by_file(counts: DataFrame) -> DataFrame:
    count_columns = counts.drop("file_id").columns
    return counts.groupBy("file_id").agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )


def start_file_ingestion(
    spark: SparkSession, landing: str, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Ingest new files into the ``flights``, ``quarantine`` and ``log`` tables in ``folder``."""
    lines = (
        build_file_stream_reader(spark, "value string, file_id long")
        .option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
        .text(landing, lineSep="\n")
        .select("file_id", csv_files.decode_line(), "_metadata.file_block_start")
    )
    writer = lines.writeStream.foreachBatch(partial(_load_batch, folder)).trigger(
        **trigger
    )
    with temporary_settings(spark, _ONE_SPLIT_PER_TASK):
        return [writer.option("checkpointLocation", f"{folder}/checkpoint").start()]


def read_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file_id, accepted, rejected, departures)`` for every file loaded so far."""
    return _sum_counts_by_file(AppendTable(spark, f"{folder}/log", LOG_SCHEMA).read())


def stream_flight_files(
    spark: SparkSession,
    tables: str,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Ingest the flight CSV files as they arrive, each exactly once, and return the load log."""
    folder = output or new_scratch_path(spark, "stream_flight_files")
    replay_files(
        read_table(spark, tables, "flight_lines"),
        "file_id",
        folder,
        land=lambda lines, path: land_files(lines, FLIGHTS, path),
        start=lambda landing: start_file_ingestion(spark, landing, folder),
        deliveries=deliveries,
    )
    return read_load_log(spark, folder)
