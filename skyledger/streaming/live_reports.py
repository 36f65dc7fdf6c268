"""Streaming versions of the three standard reports, updated as flight records arrive.

Late records are always counted, so there is no watermark. The state holds only running totals
per airport, carrier or aircraft type. Airline names are joined to those totals when a batch is
published, using the same functions as the batch reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.text import aircraft_type_label
from skyledger.operators.filters import filter_by_year
from skyledger.operators.ranking import top_n_per_group
from skyledger.operators.registers import (
    UNITED_STATES,
    aircraft_types,
    airline_names,
    aggregate_by_lookup,
)
from skyledger.plans import DEFAULT_YEAR
from skyledger.plans.airports.traffic import yearly_departures
from skyledger.plans.reports import aircraft as aircraft_report
from skyledger.plans.reports import airports as airport_report
from skyledger.plans.reports import delays as delay_report
from skyledger.session import rebind_to_session
from skyledger.sinks.tables import SnapshotTable, UpsertTable
from skyledger.sources.tables import read_table, read_tables
from skyledger.streaming.runner import (
    AVAILABLE_NOW,
    DEFAULT_NUM_DELIVERIES,
    QueryStarter,
    Trigger,
    replay,
    start_foreach_batch,
)
from skyledger.workspace import new_scratch_path


def get_ranking_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Return the output table of :func:`start_top_airports` and :func:`start_popular_aircraft`."""
    return SnapshotTable(spark, f"{folder}/ranking")


def get_mean_delay_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the output table of :func:`start_average_delay`."""
    return UpsertTable(spark, f"{folder}/means", ["airline"])


def start_top_airports(
    flights: DataFrame, folder: str, k: int = 3, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Publish the ``k`` busiest airports per year after each batch."""
    table = get_ranking_table(flights.sparkSession, folder)

    def publish_batch(counts: DataFrame, batch_id: int) -> None:
        top_airports = top_n_per_group(
            counts, ["flight_year"], airport_report.airport_ranking_order(), k
        )
        table.publish(
            top_airports.select("flight_year", "place", "origin", "departures"),
            batch_id,
        )

    counts = yearly_departures(flights)
    return [
        start_foreach_batch(
            counts, "complete", publish_batch, f"{folder}/checkpoint", trigger
        )
    ]


def start_average_delay(
    flights: DataFrame,
    airlines: DataFrame,
    folder: str,
    year: int | str,
    country: str = UNITED_STATES,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Upsert the airline mean delays that changed in each batch, skipping unparsable flights."""
    table = get_mean_delay_table(flights.sparkSession, folder)

    def publish_batch(totals: DataFrame, batch_id: int) -> None:
        means = delay_report.compute_airline_means(
            totals, airline_names(airlines, country)
        )
        current_means = means.filter("flights > 0").select(
            "airline", "flights", "avg_delay_ms"
        )
        table.upsert(
            current_means.subtract(table.read()) if batch_id else current_means,
            batch_id,
        )

    totals = delay_report.compute_delay_totals(
        filter_by_year(flights, year), "carrier_code"
    )
    return [
        start_foreach_batch(
            totals, "complete", publish_batch, f"{folder}/checkpoint", trigger
        )
    ]


def start_popular_aircraft(
    flights: DataFrame,
    airlines: DataFrame,
    aircraft: DataFrame,
    folder: str,
    n: int = 5,
    country: str = UNITED_STATES,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Publish each airline's ``n`` most flown aircraft types after each batch.

    Each batch is pre-aggregated by tail number before the join with the aircraft lookup table. The
    counts are added to a table of running totals per carrier and type, the job's only state.
    """
    ranking_table = get_ranking_table(flights.sparkSession, folder)
    totals_table = SnapshotTable(flights.sparkSession, f"{folder}/totals")

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        per_tail = aircraft_report.flights_per_tail(
            rebind_to_session(batch, flights.sparkSession)
        )
        totals = aggregate_by_lookup(
            per_tail, aircraft_types(aircraft), "tail_number", ["flights"]
        )
        if batch_id:
            totals = (
                totals.unionByName(totals_table.read_versions(batch_id - 1))
                .groupBy("carrier_code", "manufacturer", "model")
                .agg(F.sum("flights").alias("flights"))
            )
        totals_table.publish(totals, batch_id)

        names = airline_names(airlines, country)
        per_type = aggregate_by_lookup(
            totals_table.read(), names, "carrier_code", ["flights"]
        )
        top_types = aircraft_report.get_top_types(per_type, n)
        label = aircraft_type_label().alias("aircraft_type")
        ranking_table.publish(
            top_types.select("airline", "place", label, "flights"), batch_id
        )

    writer = flights.select(*aircraft_report.FLIGHT_COLUMNS).writeStream.foreachBatch(
        publish_batch
    )
    return [
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    ]


def _replay_flights(
    flights: DataFrame,
    columns: Sequence[str],
    folder: str,
    start: QueryStarter,
    deliveries: int,
) -> None:
    replay(
        flights.select("flight_id", *columns), "flight_id", folder, start, deliveries
    )


def stream_top_airports(
    spark: SparkSession,
    tables: str,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Update the three busiest airports per year as flight records arrive."""
    folder = output or new_scratch_path(spark, "stream_top_airports")
    flights = read_table(spark, tables, "flights")
    _replay_flights(
        flights, airport_report.FLIGHT_COLUMNS, folder, start_top_airports, deliveries
    )
    return get_ranking_table(spark, folder).read()


def stream_average_delay(
    spark: SparkSession,
    tables: str,
    year: int | str = DEFAULT_YEAR,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Update each US airline's mean delay for the given year as flight records arrive."""
    folder = output or new_scratch_path(spark, "stream_average_delay")
    flights, airlines = read_tables(spark, tables, "flights", "airlines")
    start = partial(start_average_delay, airlines=airlines, year=year)
    _replay_flights(flights, delay_report.FLIGHT_COLUMNS, folder, start, deliveries)
    return get_mean_delay_table(spark, folder).read()


def stream_popular_aircraft(
    spark: SparkSession,
    tables: str,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Update each US airline's five most flown aircraft types as flight records arrive."""
    folder = output or new_scratch_path(spark, "stream_popular_aircraft")
    flights, airlines, aircraft = read_tables(
        spark, tables, "flights", "airlines", "aircraft"
    )
    start = partial(start_popular_aircraft, airlines=airlines, aircraft=aircraft)
    _replay_flights(flights, aircraft_report.FLIGHT_COLUMNS, folder, start, deliveries)
    return get_ranking_table(spark, folder).read()
