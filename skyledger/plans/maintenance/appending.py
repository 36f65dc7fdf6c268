"""Append a delivery's new flights to the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.operators.joins import join_lookup
from skyledger.operators.sieve import BloomFilter
from skyledger.session import rebind_to_session, run_concurrently
from skyledger.sinks.quarantine import extract_rejects
from skyledger.sinks.tables import AppendTable, write_table
from skyledger.sizing import build_sized_session
from skyledger.sources.csv_files import field_count
from skyledger.sources.deliveries import (
    LEADING_ID_PATTERN,
    drop_header_lines,
    extract_flight_ids,
    parse_flight_records,
)
from skyledger.sources.schemas import FLIGHTS
from skyledger.sources.tables import read_tables
from skyledger.workspace import checkpoint, new_scratch_path


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines that have no numeric id or too few fields."""
    has_id = col("line").rlike(LEADING_ID_PATTERN)
    return drop_header_lines(lines).filter(~has_id | (field_count() < len(FLIGHTS)))


def unseen_records(lines: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the distinct records in a raw line table whose ``flight_id`` is not in the archive.

    Only the archive's id column is read, in a single scan. A Bloom filter limits the shuffle to
    ids that may also appear in the delivery.
    """
    join_keys = ["flight_id"]
    candidate_ids, _ = BloomFilter.of(extract_flight_ids(lines), join_keys).split(
        archive.select(join_keys)
    )
    candidate_ids = checkpoint(candidate_ids.distinct())
    return join_lookup(
        parse_flight_records(lines), candidate_ids, join_keys, "left_anti"
    ).distinct()


def append_delivery(
    archive: AppendTable, lines: DataFrame, quarantine_path: str
) -> DataFrame:
    """Append the new records from a raw line table and return them.

    The append is atomic, so a rerun or restart sees either all of the records or none and never
    adds them twice. The quarantine table has one partition per delivery, which is only overwritten
    by a rerun of the same delivery.
    """

    def quarantine_malformed() -> None:
        malformed, delivery_id = extract_rejects(lines, malformed_lines)
        write_table(malformed, f"{quarantine_path}/delivery={delivery_id}")

    version, _ = run_concurrently(
        archive.spark,
        lambda: archive.append(unseen_records(lines, archive.read())),
        quarantine_malformed,
    )
    return archive.read_versions(version)


def append_new_flights(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Idempotently append the delivery's new flight records to a copy of the archive."""
    output = output or new_scratch_path(spark, "append_new_flights")
    sized_session = build_sized_session(spark, tables, "flights", "flight_lines")
    flights, lines = read_tables(sized_session, tables, "flights", "flight_lines")
    archive = AppendTable(sized_session, f"{output}/archive")
    archive.append(flights, version=0)
    return rebind_to_session(
        append_delivery(archive, lines, f"{output}/quarantine"), spark
    )
