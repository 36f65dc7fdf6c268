"""Top-down forecast of daily departures per airport.

Daily counts per airport are noisy, but the network total is smooth and each airport's share is
stable. The total is therefore forecast from its recent level and its weekly and yearly
seasonality, then allocated to airports by recency-weighted share. If an airport's share over the
last year or quarter shows a statistically significant change, that share is used instead.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    expr,
    greatest,
    lit,
    posexplode,
    sqrt,
    when,
)

from skyledger.operators.filters import departed, non_empty
from skyledger.operators.parsing import with_valid_day
from skyledger.operators.ranking import count_by
from skyledger.sinks.tables import write_table
from skyledger.sources.tables import read_table
from skyledger.workspace import checkpoint, new_scratch_path

DEFAULT_START = datetime.date(2008, 12, 1)
DAYS_PER_WEEK = 7
SEASONAL_PERIOD_DAYS = 52 * DAYS_PER_WEEK
LEVEL_DAYS = 13 * DAYS_PER_WEEK
SEASON_YEARS = 3
SHARE_HALF_LIFE_DAYS = 180
# Significance threshold for a change in counts, in multiples of sqrt(observed + expected).
CHANGE_DEVIATIONS = 5


def _trimmed_mean(totals: Mapping[int, int], days: range) -> float:
    """Return the mean, trimming 10% from each end to drop outliers like storms and bulk filings."""
    values = sorted(totals.get(day, 0) for day in days)
    trim_count = len(values) // 10
    return fmean(values[trim_count : len(values) - trim_count]) if values else 0.0


def forecast_network_totals(totals: Mapping[int, int], horizon: int) -> list[float]:
    """Forecast departures for days 0 to ``horizon - 1`` from totals at negative day offsets."""
    first_day = min(totals, default=0)
    level = _trimmed_mean(totals, range(max(first_day, -LEVEL_DAYS), 0))

    lookback_limit = max(first_day, -SEASONAL_PERIOD_DAYS) - 1
    weekday_means = [
        _trimmed_mean(
            totals, range(day - DAYS_PER_WEEK, lookback_limit, -DAYS_PER_WEEK)
        )
        for day in range(DAYS_PER_WEEK)
    ]
    has_full_week = first_day <= -DAYS_PER_WEEK and any(weekday_means)
    weekday_factors = (
        [value / fmean(weekday_means) for value in weekday_means]
        if has_full_week
        else [1.0] * DAYS_PER_WEEK
    )

    seasonal_offsets = range(
        -SEASONAL_PERIOD_DAYS,
        max(first_day + LEVEL_DAYS, -SEASON_YEARS * SEASONAL_PERIOD_DAYS) - 1,
        -SEASONAL_PERIOD_DAYS,
    )
    level_before = sum(
        _trimmed_mean(totals, range(day - LEVEL_DAYS, day)) for day in seasonal_offsets
    )
    level_after = sum(
        _trimmed_mean(totals, range(day, min(day + horizon, 0)))
        for day in seasonal_offsets
    )
    seasonal_factor = 1.0
    if level_before and level_after:
        # Shrink the seasonal change toward zero when it is small relative to sampling noise.
        change = level_after / level_before - 1
        variance = 1 / (level_after * horizon) + 1 / (level_before * LEVEL_DAYS)
        seasonal_factor += change**3 / (change**2 + variance)
    return [
        level * seasonal_factor * weekday_factors[day % DAYS_PER_WEEK]
        for day in range(horizon)
    ]


def forecast_departures(
    flights: DataFrame, start: datetime.date, horizon: int = 28
) -> DataFrame:
    """Forecast ``horizon`` days from ``start`` for every airport with an earlier departure.

    ``forecast`` uses only data before ``start``. ``departures`` is the actual count, and
    ``baseline`` is a seasonal naive forecast: the same weekday in the week before ``start``.
    """
    day_offset = datediff("flight_day", lit(start)).alias("day")
    departed_flights = with_valid_day(departed(non_empty(flights, "origin")))
    # The lower bound keeps the weights of very old flights from rounding to zero.
    decay_sql = f"greatest(pow(2, day / {SHARE_HALF_LIFE_DAYS}), 1e-9)"
    daily_counts = checkpoint(
        count_by(departed_flights, ["origin", day_offset], "n")
        .filter(f"day < {horizon}")
        .withColumn(
            "weight",
            expr(f"cast(if(day < 0, n, NULL) * {decay_sql} AS DECIMAL(28, 9))"),
        )
    )

    # Group days outside the lookback window together to bound the rows collected to the driver.
    cutoff_day = -SEASON_YEARS * SEASONAL_PERIOD_DAYS - LEVEL_DAYS - 1
    history = (
        daily_counts.filter("day < 0")
        .groupBy(greatest("day", lit(cutoff_day)).alias("day"))
        .agg(F.sum("n").alias("n"), F.sum("weight").alias("weight"))
        .collect()
    )
    network_forecast = forecast_network_totals(
        {row.day: row.n for row in history if row.day > cutoff_day}, horizon
    )
    total_weight = float(sum(row.weight for row in history)) or 1.0

    share = col("weight") / total_weight
    recent_totals = []
    for days in (SEASONAL_PERIOD_DAYS, LEVEL_DAYS):
        recent_totals.append(
            expr(f"sum(if(day BETWEEN -{days} AND -1, n, 0)) AS last_{days}")
        )
        network_total = sum(row.n for row in history if row.day >= -days)
        observed = col(f"last_{days}")
        expected = share * network_total
        has_changed = F.abs(observed - expected) > CHANGE_DEVIATIONS * sqrt(
            observed + expected
        )
        share = when(has_changed, observed / max(network_total, 1)).otherwise(share)

    counts_by_day_sql = f"map_from_entries(collect_list(if(day >= -{DAYS_PER_WEEK}, struct(day, n), NULL)))"
    return (
        daily_counts.groupBy("origin")
        .agg(
            expr("double(sum(weight)) AS weight"),
            expr(f"{counts_by_day_sql} AS counts"),
            *recent_totals,
        )
        .filter("weight IS NOT NULL")
        .select("*", posexplode(lit(network_forecast)).alias("day", "expected"))
        .select(
            "origin",
            date_add(lit(start), "day").alias("flight_day"),
            expr("coalesce(counts[day], 0) AS departures"),
            expr(
                f"coalesce(counts[day % {DAYS_PER_WEEK} - {DAYS_PER_WEEK}], 0) AS baseline"
            ),
            (col("expected") * share).alias("forecast"),
        )
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the sum of squared errors, MAE and bias, one row each for forecast and baseline."""
    errors = forecasts.selectExpr(
        "stack(2, 'forecast', forecast - departures, 'baseline', double(baseline - departures))"
        " AS (method, error)"
    )
    return errors.groupBy("method").agg(
        expr("sum(error * error) AS squared_error"),
        expr("avg(abs(error)) AS mean_absolute_error"),
        expr("avg(error) AS bias"),
    )


def airport_departure_forecast(
    spark: SparkSession,
    tables: str,
    start: datetime.date = DEFAULT_START,
    output: str | None = None,
) -> DataFrame:
    """Forecast each airport's daily departures four weeks ahead and backtest against actuals."""
    output = output or new_scratch_path(spark, "airport_departure_forecast")
    flights = read_table(spark, tables, "flights")
    forecasts = write_table(forecast_departures(flights, start), f"{output}/forecasts")
    write_table(compute_forecast_errors(forecasts), f"{output}/errors")
    return forecasts
