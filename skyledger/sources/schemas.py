"""Schemas of the stored tables. CSV files have the same columns in the same order."""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


SCHEDULED_TIME_COLUMNS = ("scheduled_departure", "scheduled_arrival")
ACTUAL_TIME_COLUMNS = ("actual_departure", "actual_arrival")
DEPARTURE_TIME_COLUMNS = ("scheduled_departure", "actual_departure")
ARRIVAL_TIME_COLUMNS = ("scheduled_arrival", "actual_arrival")
TIME_COLUMNS = SCHEDULED_TIME_COLUMNS + ACTUAL_TIME_COLUMNS

FLIGHT_TEXT_COLUMNS = (
    "carrier_code",
    "flight_number",
    "flight_date",
    "origin",
    "destination",
    "tail_number",
    *TIME_COLUMNS,
)
FLIGHTS = StructType(
    [
        StructField("flight_id", LongType()),
        *_string_fields(*FLIGHT_TEXT_COLUMNS),
        StructField("distance", IntegerType()),
    ]
)
AIRLINES = StructType(_string_fields("carrier_code", "airline", "country"))
AIRCRAFT = StructType(
    _string_fields(
        "tail_number",
        "owner_type",
        "manufacturer",
        "registered_on",
        "model",
        "status",
        "airframe",
        "engine",
        "year_built",
    )
)
FLIGHT_UPDATES = StructType(
    [
        StructField("update_id", LongType()),
        FLIGHTS["flight_id"],
        StructField("kind", StringType()),
        StructField("issued_at", TimestampType()),
        StructField("received_at", TimestampType()),
        *FLIGHTS.fields[1:],
    ]
)
# Raw CSV files stored as a table, one row per line; line_no is 1-based within each file.
LINES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", LongType()),
        *_string_fields("line"),
    ]
)

TABLES = {
    "flights": FLIGHTS,
    "airlines": AIRLINES,
    "aircraft": AIRCRAFT,
    "flight_updates": FLIGHT_UPDATES,
    "flight_lines": LINES,
    "airline_lines": LINES,
    "aircraft_lines": LINES,
}
