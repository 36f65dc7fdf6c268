"""Resumable job that builds all three reports from a single scan of a delivery's flights."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from skyledger.functions.text import all_non_empty, or_empty
from skyledger.operators.filters import is_in_year, non_empty
from skyledger.operators.parsing import with_clocks
from skyledger.plans import DEFAULT_YEAR, reports
from skyledger.plans.reports import aircraft, airports, delays
from skyledger.session import run_concurrently
from skyledger.sinks.text_files import read_report
from skyledger.sources.csv_files import read_aircraft, read_airlines, read_flights
from skyledger.sources.deliveries import (
    FULL_SIZE,
    INPUTS,
    LINE_TABLES,
    unpacked_delivery,
)
from skyledger.sources.filesystem import fingerprint_files, is_finished, mark_finished
from skyledger.sources.schemas import TIME_COLUMNS
from skyledger.sources.tables import table_path
from skyledger.workspace import checkpoint, new_scratch_path

logger = logging.getLogger(__name__)

REPORT_FILES = {
    "top_airports": reports.TOP_AIRPORTS_REPORT,
    "average_delay": reports.AVERAGE_DELAY_REPORT,
    "popular_aircraft": reports.POPULAR_AIRCRAFT_REPORT,
}


def compute_shared_totals(flights: DataFrame, year: int | str) -> DataFrame:
    """Aggregate flights for all reports: one row per origin and one per carrier and tail number.

    A report counts a line only if its last required field is non-empty. Missing fields are null,
    so each report still applies its own rule for truncated lines.
    """
    departed = is_in_year(year) & all_non_empty("actual_departure")
    flagged = (
        flights.withColumns({"origin": or_empty("origin"), "departed": departed})
        .withColumn("completed", col("departed") & all_non_empty("actual_arrival"))
        .withColumns({name: when(col("completed"), col(name)) for name in TIME_COLUMNS})
    )
    return (
        with_clocks(flagged)
        .groupingSets(
            [["origin"], aircraft.FLIGHT_COLUMNS], "origin", *aircraft.FLIGHT_COLUMNS
        )
        .agg(
            count("*").alias("records"),
            count_if("departed").alias("departures"),
            *delays.delay_measures(col("completed")),
        )
    )


def _publish_report(
    report: str, totals: DataFrame, input_prefix: str, path: str
) -> None:
    """Write one report from the :func:`compute_shared_totals` output and the lookup tables."""
    spark = totals.sparkSession
    if report == "top_airports":
        counts = totals.filter("origin IS NOT NULL AND departures > 0")
        airports.publish(airports.rank_top_airports(counts), path)
    elif report == "average_delay":
        per_carrier = (
            totals.filter("carrier_code IS NOT NULL AND flights + unreadable > 0")
            .groupBy("carrier_code")
            .agg(*[F.sum(name).alias(name) for name in delays.MEASURES])
        )
        airlines = read_airlines(spark, input_prefix)
        delays.publish(delays.compute_validated_means(per_carrier, airlines), path)
    else:
        per_tail = non_empty(totals, "tail_number").selectExpr(
            *aircraft.FLIGHT_COLUMNS, "records AS flights"
        )
        lookups = read_airlines(spark, input_prefix), read_aircraft(spark, input_prefix)
        per_type = aircraft.flights_per_type(per_tail, *lookups)
        aircraft.publish(aircraft.format_type_lists(per_type), path)


def _read_reports(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    def read_report_lines(report: str) -> DataFrame:
        return read_report(spark, paths[report]).select(
            lit(report).alias("report"), "*"
        )

    report_dfs = run_concurrently(
        spark, *(partial(read_report_lines, report) for report in paths)
    )
    return reduce(DataFrame.unionByName, report_dfs)


def _write_pending_reports(
    spark: SparkSession,
    year: int | str,
    size: str,
    sources: Sequence[str],
    delivery: AbstractContextManager[str],
    output_prefix: str,
    resume: bool,
) -> DataFrame:
    """Write the reports that have no completion marker for this year and source fingerprint.

    ``delivery`` yields the input prefix. It is entered only if a report has to be written.
    """
    paths = {
        name: output_prefix + file.format(size=size)
        for name, file in REPORT_FILES.items()
    }
    run_hash = hashlib.sha256(
        f"{year} {fingerprint_files(spark, *sources)}".encode()
    ).hexdigest()
    marker = f"_FINISHED_{run_hash[:16]}"
    pending = [
        name
        for name in paths
        if not (resume and is_finished(spark, paths[name], marker))
    ]
    logger.info("reports to produce: %s", ", ".join(pending) or "none")

    def generate_report(report: str) -> None:
        _publish_report(report, totals, input_prefix, paths[report])
        mark_finished(spark, paths[report], marker)

    if pending:
        with delivery as input_prefix:
            flights = read_flights(spark, input_prefix, size, keep_short=True)
            totals = checkpoint(compute_shared_totals(flights, year))
            run_concurrently(
                spark, *(partial(generate_report, report) for report in pending)
            )
    return _read_reports(spark, paths)


def write_report_suite(
    spark: SparkSession,
    year: int | str,
    size: str,
    input_prefix: str,
    output_prefix: str,
    resume: bool = True,
) -> DataFrame:
    """Write the three reports and read them back as ``(report, line_no, line)``.

    Each report gets a completion marker derived from the year and the input files' names, sizes
    and timestamps. A resumed run skips reports with a matching marker and overwrites the rest.
    """
    sources = [input_prefix + file.format(size=size) for file, _ in INPUTS.values()]
    delivery = nullcontext(input_prefix)
    return _write_pending_reports(
        spark, year, size, sources, delivery, output_prefix, resume
    )


def report_suite(
    spark: SparkSession,
    tables: str,
    year: int | str = DEFAULT_YEAR,
    output: str | None = None,
    resume: bool = True,
) -> DataFrame:
    """Generate all three text reports in one run; rerun with the same output path to resume."""
    output = output or new_scratch_path(spark, "report_suite")
    sources = [table_path(tables, name) for name in LINE_TABLES]
    delivery = unpacked_delivery(spark, tables, *LINE_TABLES)
    return _write_pending_reports(
        spark, year, FULL_SIZE, sources, delivery, f"{output}/", resume
    )
