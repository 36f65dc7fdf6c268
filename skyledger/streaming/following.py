"""Run any of the streaming jobs against a landing folder that keeps receiving new files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.sources.schemas import TABLES
from skyledger.sources.tables import read_table
from skyledger.streaming import live_reports
from skyledger.streaming.aircraft_sessions import start_sessions
from skyledger.streaming.airport_activity import start_airport_windows
from skyledger.streaming.flight_board import start_flight_board
from skyledger.streaming.ingestion import start_file_ingestion
from skyledger.streaming.movement_matching import start_matching
from skyledger.streaming.runner import (
    AVAILABLE_NOW,
    QueryStarter,
    build_file_stream_reader,
)


@dataclass(frozen=True)
class StreamingJob:
    """A job's start function, Parquet source table, lookup tables and whether it needs a year."""

    start: QueryStarter
    source: str
    registers: Sequence[str] = ()
    needs_year: bool = False


STREAMING_JOBS = {
    "top-airports": StreamingJob(live_reports.start_top_airports, "flights"),
    "average-delay": StreamingJob(
        live_reports.start_average_delay, "flights", ["airlines"], True
    ),
    "popular-aircraft": StreamingJob(
        live_reports.start_popular_aircraft, "flights", ["airlines", "aircraft"]
    ),
    "flight-board": StreamingJob(start_flight_board, "flight_updates"),
    "airport-windows": StreamingJob(start_airport_windows, "flight_updates"),
    "movement-matches": StreamingJob(start_matching, "flight_updates"),
    "aircraft-sessions": StreamingJob(start_sessions, "flight_updates", ["aircraft"]),
}
# The only job whose input files are CSV.
FILE_INGESTION = "flight-files"


def follow(
    spark: SparkSession,
    name: str,
    landing: str,
    output: str,
    tables: str | None = None,
    year: int | str | None = None,
    every: str | None = None,
) -> Sequence[StreamingQuery]:
    """Start a job on the files in ``landing``, reading lookup tables from the ``tables`` folder.

    ``every`` is the trigger interval, such as ``1 minute``. If it is omitted, the job processes
    the files that have arrived since its last run and then stops, which suits scheduled runs.
    """
    trigger = {"processingTime": every} if every else AVAILABLE_NOW
    if name == FILE_INGESTION:
        return start_file_ingestion(spark, landing, output, trigger)

    job = STREAMING_JOBS[name]
    if job.registers and tables is None:
        raise ValueError(
            f"{name} needs a table folder with {' and '.join(job.registers)}"
        )
    if job.needs_year != (year is not None):
        raise ValueError(f"{name} {'needs a' if job.needs_year else 'takes no'} year")
    job_kwargs = {
        table_name: read_table(spark, tables, table_name)
        for table_name in job.registers
    }
    if job.needs_year:
        job_kwargs["year"] = year
    stream_df = build_file_stream_reader(spark, TABLES[job.source]).parquet(
        landing, recursiveFileLookup=True
    )
    return job.start(stream_df, folder=output, trigger=trigger, **job_kwargs)
