"""Upsert a new snapshot of the aircraft or carrier register into the stored register.

Keys missing from the new snapshot are retained because archived flights still reference them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, expr, lit, when

from skyledger.functions.text import or_empty
from skyledger.operators.filters import non_empty
from skyledger.sinks.tables import SnapshotTable
from skyledger.sources.csv_files import AIRCRAFT_TYPE_COLUMNS, parse_lines
from skyledger.sources.deliveries import drop_header_lines
from skyledger.sources.schemas import AIRCRAFT, AIRLINES
from skyledger.sources.tables import read_tables
from skyledger.workspace import new_scratch_path


def merge_register_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return each key's rows from the new snapshot, falling back to the old one if absent.

    ``outcome`` is ``added``, ``retained``, ``same`` or ``changed``. Rows are deduplicated first,
    so each window partition contains only the distinct rows for a key.
    """

    def normalize_and_tag(snapshot: DataFrame, is_new: bool) -> DataFrame:
        normalized = non_empty(snapshot, key).select(*map(or_empty, new.columns))
        return normalized.withColumn("is_new", lit(is_new))

    distinct_rows = (
        normalize_and_tag(old, is_new=False)
        .union(normalize_and_tag(new, is_new=True))
        .groupBy(*new.columns)
        .agg(expr("bool_or(NOT is_new) AS in_old"), expr("bool_or(is_new) AS in_new"))
    )
    key_window = Window.partitionBy(key)
    outcome = (
        when(~bool_or("in_old").over(key_window), "added")
        .when(~bool_or("in_new").over(key_window), "retained")
        .when(expr("bool_and(in_old AND in_new)").over(key_window), "same")
        .otherwise("changed")
    )
    return (
        distinct_rows.withColumn("outcome", outcome)
        .filter("in_new OR outcome = 'retained'")
        .select(*new.columns, "outcome")
    )


def upsert_register_snapshot(
    register: SnapshotTable, snapshot: DataFrame, key: str
) -> DataFrame:
    """Merge a snapshot into the stored register, publish the result and read it back."""
    register.publish(merge_register_snapshots(register.read(), snapshot, key))
    return register.read()


def merge_aircraft_register(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivered aircraft register into a copy of the stored one, marking changes."""
    output = output or new_scratch_path(spark, "merge_aircraft_register")
    aircraft, lines = read_tables(spark, tables, "aircraft", "aircraft_lines")
    register = SnapshotTable(spark, f"{output}/aircraft")
    register.publish(aircraft.select(*AIRCRAFT_TYPE_COLUMNS), version=0)
    snapshot = parse_lines(drop_header_lines(lines), AIRCRAFT, AIRCRAFT_TYPE_COLUMNS)
    return upsert_register_snapshot(register, snapshot, "tail_number")


def merge_airline_register(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivered carrier register into a copy of the stored one, marking changes."""
    output = output or new_scratch_path(spark, "merge_airline_register")
    airlines, lines = read_tables(spark, tables, "airlines", "airline_lines")
    register = SnapshotTable(spark, f"{output}/airlines")
    register.publish(airlines, version=0)
    snapshot = parse_lines(drop_header_lines(lines), AIRLINES, AIRLINES.names)
    return upsert_register_snapshot(register, snapshot, "carrier_code")
