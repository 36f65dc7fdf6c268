"""Route openings and closures by carrier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, greatest, lag, lead

from skyledger.operators.filters import departed, non_empty, filter_valid_routes
from skyledger.operators.parsing import with_valid_year
from skyledger.operators.ranking import count_by
from skyledger.sources.tables import read_table
from skyledger.workspace import checkpoint_and_measure

CARRIER_ROUTE = ("carrier_code", "origin", "destination")


def find_openings_and_closures(flights: DataFrame) -> DataFrame:
    """Find each carrier's directed routes that were flown in only one of two consecutive years.

    ``flight_year`` is the later of the two. Years without any flights are not compared, so dataset
    boundaries and missing years produce no false openings or closures.
    """
    departures = with_valid_year(
        departed(filter_valid_routes(non_empty(flights, "carrier_code")))
    )
    # Years have four digits, so the collected set is bounded.
    yearly_counts, metrics = checkpoint_and_measure(
        count_by(departures, [*CARRIER_ROUTE, "flight_year"], "flights"),
        years="collect_set(flight_year)",
    )
    route_window = Window.partitionBy(*CARRIER_ROUTE).orderBy("flight_year")
    adjacent_years = {
        "before": lag("flight_year").over(route_window),
        "after": lead("flight_year").over(route_window),
    }
    return (
        yearly_counts.withColumns(adjacent_years)
        .selectExpr(
            "*",
            "stack(2, 'opened', flight_year - 1, before, 'closed', flight_year + 1, after)"
            " AS (outcome, compared, nearest_flown)",
        )
        .filter(col("compared").isin(list(metrics["years"])))
        .filter("compared IS DISTINCT FROM nearest_flown")
        .withColumn("flight_year", greatest("flight_year", "compared"))
        .select("flight_year", *CARRIER_ROUTE, "outcome", "flights")
    )


def route_changes(spark: SparkSession, tables: str) -> DataFrame:
    """List the routes that each carrier opened or closed from one year to the next."""
    return find_openings_and_closures(read_table(spark, tables, "flights"))
