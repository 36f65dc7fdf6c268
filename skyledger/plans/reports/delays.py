"""Each airline's mean delay in a year.

A flight's delay is its departure delay *plus* its arrival delay, in milliseconds, and early
flights count as negative. Times have no date part, and the report does not infer one: a flight
scheduled for 23:50 that departs at 00:10 counts as 23 h 40 min early.
:mod:`skyledger.plans.delays.midnight` measures the impact of this.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    lit,
    raise_error,
    when,
)

from skyledger.functions.aggregates import exact_sum, truncated_mean_millis
from skyledger.functions.timing import report_delay
from skyledger.operators.filters import completed, filter_by_year
from skyledger.operators.parsing import with_clocks
from skyledger.operators.ranking import number_rows
from skyledger.operators.registers import (
    UNITED_STATES,
    airline_names,
    aggregate_by_lookup,
)
from skyledger.plans import DEFAULT_YEAR
from skyledger.plans.reports import AVERAGE_DELAY_REPORT
from skyledger.sinks.text_files import write_report
from skyledger.sources.csv_files import read_airlines, read_flights
from skyledger.sources.deliveries import FULL_SIZE, unpacked_delivery
from skyledger.sources.schemas import TIME_COLUMNS
from skyledger.workspace import new_scratch_path

FLIGHT_COLUMNS = ("carrier_code", "flight_date", *TIME_COLUMNS)
MEASURES = ("flights", "unreadable", "delay_s")


def delay_measures(is_completed: Column) -> list[Column]:
    """Return aggregate expressions for flights whose time columns are already parsed.

    ``flights`` counts those with four parseable times, ``delay_s`` sums their delays and
    ``unreadable`` counts the remaining completed flights.
    """
    delay = report_delay()
    return [
        count(delay).alias("flights"),
        count_if(is_completed & delay.isNull()).alias("unreadable"),
        exact_sum(delay).alias("delay_s"),
    ]


def compute_delay_totals(flights: DataFrame, *keys: str) -> DataFrame:
    """Compute :func:`delay_measures` per key over completed flights, batch or streaming."""
    return (
        with_clocks(completed(flights)).groupBy(*keys).agg(*delay_measures(lit(True)))
    )


def compute_airline_means(totals: DataFrame, names: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_delay_totals` output by airline name and add ``avg_delay_ms``."""
    airline_totals = aggregate_by_lookup(totals, names, "carrier_code", MEASURES)
    mean = truncated_mean_millis("delay_s", "flights")
    return airline_totals.withColumn("avg_delay_ms", mean).drop("delay_s")


def compute_validated_means(
    totals: DataFrame, airlines: DataFrame, country: str = UNITED_STATES
) -> DataFrame:
    """Return a country's ``(airline, avg_delay_ms)`` from per-carrier :func:`compute_delay_totals`.

    An unparseable time on a flight of those airlines fails the job, since the mean would be
    incomplete. Unparseable times on other flights are ignored.
    """
    message = format_string(
        "%d flights of %s have an unreadable clock", "unreadable", "airline"
    )
    valid_mean = when(col("unreadable") == 0, col("avg_delay_ms"))
    return compute_airline_means(totals, airline_names(airlines, country)).select(
        "airline", valid_mean.otherwise(raise_error(message)).alias("avg_delay_ms")
    )


def compute_mean_delays(
    flights: DataFrame,
    airlines: DataFrame,
    year: int | str,
    country: str = UNITED_STATES,
) -> DataFrame:
    """Return :func:`compute_validated_means` for the year's completed flights."""
    return compute_validated_means(
        compute_delay_totals(filter_by_year(flights, year), "carrier_code"),
        airlines,
        country,
    )


def publish(means: DataFrame, path: str) -> DataFrame:
    """Write :func:`compute_validated_means` output to ``path``, sorted by airline; return the rows.

    The means are computed before anything is written, so a failure leaves an existing report
    intact.
    """
    report = number_rows(means, ["airline"]).select("place", "airline", "avg_delay_ms")
    write_report(report, "airline", "avg_delay_ms", path)
    return report


def write_average_delay(
    spark: SparkSession,
    year: int | str,
    size: str,
    input_prefix: str,
    output_prefix: str,
    country: str = UNITED_STATES,
) -> DataFrame:
    """Read a delivery, write ``airline<TAB>avg_delay_ms`` sorted by name and return the rows."""
    flights = read_flights(
        spark, input_prefix, size, FLIGHT_COLUMNS, containing=f",{year}"
    )
    means = compute_mean_delays(
        flights, read_airlines(spark, input_prefix), year, country
    )
    return publish(means, output_prefix + AVERAGE_DELAY_REPORT.format(size=size))


def average_delay(
    spark: SparkSession,
    tables: str,
    year: int | str = DEFAULT_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Report each US airline's mean delay in a year, from CSV files to text."""
    output = output or new_scratch_path(spark, "average_delay")
    with unpacked_delivery(spark, tables, "flight_lines", "airline_lines") as prefix:
        return write_average_delay(spark, year, FULL_SIZE, prefix, f"{output}/")
