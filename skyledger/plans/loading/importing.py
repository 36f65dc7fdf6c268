"""Ingest a delivery of CSV files into the table directory that all other jobs read."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import run_concurrently
from skyledger.sinks.tables import write_table
from skyledger.sources.csv_files import parse_lines, read_numbered_lines
from skyledger.sources.deliveries import INPUTS, drop_header_lines, parse_flight_records
from skyledger.sources.schemas import AIRCRAFT, AIRLINES
from skyledger.sources.tables import table_path


def import_delivery(
    spark: SparkSession,
    size: str,
    input_prefix: str,
    tables: str,
    start_archive: bool = False,
) -> None:
    """Write every line of a delivery to the raw line tables, overwriting the previous delivery.

    If ``start_archive`` is set, also create the ``flights``, ``airlines`` and ``aircraft`` tables
    from the parsed records, with null for missing fields. This fails if those tables already
    exist, so an archive is never overwritten by accident.
    """

    def ingest_lines(name: str) -> DataFrame:
        file_name, _ = INPUTS[name]
        lines = read_numbered_lines(spark, input_prefix + file_name.format(size=size))
        return write_table(lines, table_path(tables, name))

    raw_tables = dict(
        zip(
            INPUTS,
            run_concurrently(spark, *(partial(ingest_lines, name) for name in INPUTS)),
        )
    )
    if not start_archive:
        return
    airlines = drop_header_lines(raw_tables["airline_lines"])
    aircraft = drop_header_lines(raw_tables["aircraft_lines"])
    archive_tables = {
        "flights": parse_flight_records(raw_tables["flight_lines"], keep_short=True),
        "airlines": parse_lines(airlines, AIRLINES, AIRLINES.names, keep_short=True),
        "aircraft": parse_lines(aircraft, AIRCRAFT, AIRCRAFT.names, keep_short=True),
    }
    for name, df in archive_tables.items():
        df.write.mode("errorifexists").parquet(table_path(tables, name))
