"""Deduplicate flight records by their natural key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, when

from skyledger.functions.text import all_non_empty
from skyledger.session import rebind_to_session
from skyledger.sinks.tables import write_table
from skyledger.sizing import build_sized_session
from skyledger.sources.schemas import FLIGHTS
from skyledger.sources.tables import read_table
from skyledger.workspace import new_scratch_path

FLIGHT_NATURAL_KEY = ("carrier_code", "flight_number", "flight_date", "origin")


def latest_filings(flights: DataFrame) -> DataFrame:
    """Keep the record with the highest id per natural key, with the record count in ``copies``.

    Ties are broken by the remaining columns in schema order. Rows with an incomplete natural
    key are merged only with exact duplicates.
    """
    payload = struct(
        *[name for name in FLIGHTS.names if name not in FLIGHT_NATURAL_KEY]
    )
    return (
        flights.groupBy(
            *FLIGHT_NATURAL_KEY,
            when(~all_non_empty(*FLIGHT_NATURAL_KEY), payload).alias("apart"),
        )
        .agg(F.max(payload).alias("latest"), count("*").alias("copies"))
        .select(*FLIGHT_NATURAL_KEY, "latest.*", "copies")
        .select(*FLIGHTS.names, "copies")
    )


def dedupe_flights(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated table with the latest record for each flight."""
    output = output or new_scratch_path(spark, "dedupe_flights")
    flights = read_table(
        build_sized_session(spark, tables, "flights"), tables, "flights"
    )
    return rebind_to_session(
        write_table(latest_filings(flights), f"{output}/deduped"), spark
    )
