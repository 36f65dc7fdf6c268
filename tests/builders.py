"""Builders for small test inputs. All airlines, airports and aircraft in tests are fictional."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.sources.schemas import TABLES

FEED_START = datetime.datetime(2009, 1, 1, tzinfo=datetime.timezone.utc)


def clock(minutes: int) -> str:
    """Format minutes since midnight as ``HH:mm:ss``, wrapping at 24 hours."""
    return f"{minutes // 60 % 24:02d}:{minutes % 60:02d}:00"


def flight(flight_id: int = 1, **changes: object) -> dict:
    """Build an on-time flight record with the given column overrides."""
    return {
        "flight_id": flight_id,
        "carrier_code": "AA",
        "flight_number": "1",
        "flight_date": "2007-01-01",
        "origin": "AAA",
        "destination": "BBB",
        "tail_number": "N1",
        "scheduled_departure": "10:00:00",
        "scheduled_arrival": "12:00:00",
        "actual_departure": "10:00:00",
        "actual_arrival": "12:00:00",
        "distance": 500,
        **changes,
    }


def make_message(
    update_id: int,
    flight_id: int,
    kind: str,
    hour: float,
    lag_hours: float = 0,
    **changes: object,
) -> dict:
    """Build a message issued ``hour`` hours into the feed and received ``lag_hours`` later."""
    issued_at = FEED_START + datetime.timedelta(hours=hour)
    return {
        **flight(flight_id, **changes),
        "update_id": update_id,
        "kind": kind,
        "issued_at": issued_at,
        "received_at": issued_at + datetime.timedelta(hours=lag_hours),
    }


def airline(
    code: str | None = "AA",
    name: str | None = "Alpha Air",
    country: str | None = "United States",
) -> dict:
    return {"carrier_code": code, "airline": name, "country": country}


def make_aircraft(
    tail: str | None,
    manufacturer: str | None = "ACME",
    model: str | None = "M1",
    **columns: object,
) -> dict:
    return {
        "tail_number": tail,
        "manufacturer": manufacturer,
        "model": model,
        **columns,
    }


def make_file_lines(
    file_id: int, lines: Iterable[str], first_line_no: int = 1
) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, first_line_no)
    ]


def to_csv_line(table: str, row: dict) -> str:
    return ",".join(
        "" if row.get(name) is None else str(row[name]) for name in TABLES[table].names
    )


def _to_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table]))


def make_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named table; missing columns are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), TABLES[table])


def write_tables(folder: Path, files: int = 1, **tables: Sequence[dict]) -> str:
    """Write each table to ``folder`` as ``files`` Parquet files and return the folder path."""
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(files):
            path = folder / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(_to_arrow_table(name, rows[part::files]), path)
    return str(folder)


def rows_of(result: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    rows = [tuple(row) for row in result.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_text_output(folder: Path) -> str:
    """Read a text output by concatenating its part files in name order."""
    return b"".join(
        part.read_bytes() for part in sorted(folder.glob("part-*"))
    ).decode()
