"""Decomposition of the year-over-year change in each airline's mean delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit

from skyledger.functions.text import or_empty
from skyledger.operators.joins import join_lookup
from skyledger.operators.parsing import with_valid_year
from skyledger.operators.registers import (
    UNITED_STATES,
    airline_names,
    aggregate_by_lookup,
)
from skyledger.plans.reports.delays import compute_delay_totals
from skyledger.sources.tables import read_tables
from skyledger.workspace import checkpoint

_ROUTE = ("origin", "destination")
_AIRLINE_YEAR = ("airline", "flight_year")


def _join_prior_year_route_totals(
    flights: DataFrame, airline_lookup: DataFrame
) -> DataFrame:
    """Return flight count and total delay per airline, route and year.

    Current-year columns have the suffix ``_now`` and prior-year columns have ``_before``.
    """
    cleaned = with_valid_year(flights).withColumns(
        {name: or_empty(name) for name in _ROUTE}
    )
    totals = compute_delay_totals(
        cleaned, "carrier_code", "flight_year", *_ROUTE
    ).filter("flights > 0")
    measures = ("flights", "delay_s")
    pivot_exprs = [
        expr(
            f"max(if(years_on = {year_offset}, {measure}, NULL)) AS {measure}_{suffix}"
        )
        for year_offset, suffix in enumerate(("now", "before"))
        for measure in measures
    ]
    return (
        aggregate_by_lookup(
            totals.drop("unreadable"), airline_lookup, "carrier_code", measures
        )
        .withColumn("years_on", explode(lit([0, 1])))
        .withColumn("flight_year", expr("flight_year + years_on"))
        .groupBy(*_AIRLINE_YEAR, *_ROUTE)
        .agg(*pivot_exprs)
    )


def decompose_yearly_delay_changes(
    flights: DataFrame, airlines: DataFrame, country: str = UNITED_STATES
) -> DataFrame:
    """Decompose each airline's year-over-year change in reported mean delay into three effects.

    For routes flown in both years, ``performance_ms`` comes from changes in route mean delay and
    ``mix_ms`` from changes in route traffic share, each weighted by the two-year average of the
    other factor. ``network_ms`` is the residual, attributed to routes that were added or dropped.
    """
    routes = checkpoint(
        _join_prior_year_route_totals(flights, airline_names(airlines, country))
    )
    format_mean_sql = "double(sum(delay_s_{0})) * 1000 / sum(flights_{0})".format
    yearly_totals = (
        routes.groupBy(*_AIRLINE_YEAR)
        .agg(
            F.sum("flights_now").alias("all_now"),
            F.sum("flights_before").alias("all_before"),
            expr(
                f"{format_mean_sql('now')} - {format_mean_sql('before')} AS change_ms"
            ),
        )
        .filter("change_ms IS NOT NULL")
    )
    route_metrics = join_lookup(routes, yearly_totals, _AIRLINE_YEAR).selectExpr(
        *_AIRLINE_YEAR,
        "change_ms",
        "flights_now / all_now AS share_now",
        "flights_before / all_before AS share_before",
        "double(delay_s_now) * 1000 / flights_now AS mean_now",
        "double(delay_s_before) * 1000 / flights_before AS mean_before",
    )
    format_effect_sql = (
        "coalesce(sum(({0}_now - {0}_before) * ({1}_now + {1}_before) / 2), 0)".format
    )
    return (
        route_metrics.groupBy(*_AIRLINE_YEAR, "change_ms")
        .agg(
            count("*").alias("routes"),
            expr("count(mean_now, mean_before) AS kept_routes"),
            expr(format_effect_sql("mean", "share")).alias("performance_ms"),
            expr(format_effect_sql("share", "mean")).alias("mix_ms"),
        )
        .selectExpr(
            *_AIRLINE_YEAR,
            "kept_routes",
            "change_ms",
            "performance_ms",
            "mix_ms",
            "if(kept_routes = routes, 0, change_ms - performance_ms - mix_ms) AS network_ms",
        )
    )


def delay_change_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Break down each US airline's yearly change in mean delay by performance, mix and network."""
    return decompose_yearly_delay_changes(
        *read_tables(spark, tables, "flights", "airlines")
    )
