"""Predict the probability of a late arrival from schedule features.

The naive Bayes model adds the prior log-odds to one weight per feature: the difference between
the log-odds for that feature value and the prior. It is trained from counts in a single scan and
stored as a human-readable table. Values not seen in training have zero weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    lit,
    log,
    month,
    struct,
    weekday,
    when,
)

from skyledger.functions.clocks import HOUR, period_index, wrap_to_day
from skyledger.functions.timing import LATE_THRESHOLD_SECONDS, arrival_delay
from skyledger.operators.joins import fits_broadcast, join_lookup
from skyledger.operators.parsing import with_parseable_clocks, with_valid_day
from skyledger.sinks.tables import write_table
from skyledger.sources.schemas import ARRIVAL_TIME_COLUMNS
from skyledger.sources.tables import read_table
from skyledger.workspace import checkpoint_and_measure, new_scratch_path

# Intercept feature shared by all flights. Its weight is the prior log-odds of a late arrival.
BASE_FEATURE = "base"
EVALUATION_BINS = 100_000


def _build_features() -> dict[str, Column]:
    """Build features known before departure. Hour is included as delays accumulate over a day."""
    features = {
        BASE_FEATURE: lit(""),
        "carrier": col("carrier_code"),
        "origin": col("origin"),
        "destination": col("destination"),
        "arrival_hour": period_index(wrap_to_day(col("scheduled_arrival_s")), HOUR),
        "weekday": weekday("flight_day"),
        "month": month("flight_day"),
    }
    return {
        name: coalesce(value.cast("string"), lit(""))
        for name, value in features.items()
    }


def with_late_label(flights: DataFrame) -> DataFrame:
    """Keep flights with a valid date and a known arrival delay, and add the ``late`` label."""
    valid_flights = with_parseable_clocks(with_valid_day(flights), ARRIVAL_TIME_COLUMNS)
    return valid_flights.withColumn("late", arrival_delay() >= LATE_THRESHOLD_SECONDS)


def train(examples: DataFrame, smoothing: float = 200.0) -> DataFrame:
    """Fit ``(feature, value, flights, late, weight)`` on the output of :func:`with_late_label`.

    Each feature value gets a pseudocount of ``smoothing`` flights at the overall late rate, which
    shrinks the weights of rare values toward zero.
    """
    feature_structs = [
        struct(lit(name).alias("feature"), value.alias("value"))
        for name, value in _build_features().items()
    ]
    counts, metrics = checkpoint_and_measure(
        examples.select("late", inline(array(*feature_structs)))
        .groupBy("feature", "value")
        .agg(count("*").alias("flights"), count_if("late").alias("late")),
        share=f"coalesce(max(if(feature = '{BASE_FEATURE}', (late + 1) / (flights + 2), NULL)), 0.5D)",
    )

    def log_odds(probability: Column) -> Column:
        return log(probability / (1 - probability))

    prior_log_odds = log_odds(lit(metrics["share"]))
    smoothed_rate = (col("late") + smoothing * metrics["share"]) / (
        col("flights") + smoothing
    )
    weight = when(col("feature") == BASE_FEATURE, prior_log_odds).otherwise(
        log_odds(smoothed_rate) - prior_log_odds
    )
    return counts.withColumn("weight", weight)


def score(flights: DataFrame, model: DataFrame) -> DataFrame:
    """Add the predicted ``probability``. Requires ``flight_day`` and ``scheduled_arrival_s``."""
    scored = flights.withColumn("log_odds", lit(0.0))
    can_broadcast = fits_broadcast(model)
    for name, value in _build_features().items():
        weights = model.filter(col("feature") == name).select("value", "weight")
        with_join_key = scored.withColumn("value", value)
        if can_broadcast:
            weighted = with_join_key.join(broadcast(weights), "value", "left")
        else:
            weighted = join_lookup(with_join_key, weights, ["value"], "left")
        scored = weighted.selectExpr(
            *flights.columns, "log_odds + coalesce(weight, 0) AS log_odds"
        )
    return scored.select(
        *flights.columns, expr("1 / (1 + exp(-log_odds)) AS probability")
    )


def quality(scores: DataFrame) -> DataFrame:
    """Return one row with the flight count, late rate, mean probability, Brier score and ROC AUC.

    AUC is computed over a fixed number of probability bins to avoid sorting all scores.
    """
    bins = scores.groupBy(floor(col("probability") * EVALUATION_BINS).alias("bin")).agg(
        expr("double(count_if(late)) AS late"),
        expr("double(count_if(NOT late)) AS punctual"),
        expr("sum(probability) AS expected"),
        expr("sum(pow(probability - int(late), 2)) AS squared_error"),
    )
    negatives_below = (
        F.sum("punctual").over(Window.orderBy("bin")) - col("punctual") / 2
    )
    return bins.withColumn("outranked", negatives_below).selectExpr(
        "bigint(coalesce(sum(late + punctual), 0)) AS flights",
        "sum(late) / sum(late + punctual) AS late_share",
        "sum(expected) / sum(late + punctual) AS mean_probability",
        "sum(squared_error) / sum(late + punctual) AS brier_score",
        "try_divide(sum(late * outranked), sum(late) * sum(punctual)) AS roc_area",
    )


def late_arrival_model(
    spark: SparkSession,
    tables: str,
    first_scored_year: int = 2008,
    output: str | None = None,
) -> DataFrame:
    """Train the late arrival model on flights before ``first_scored_year`` and score the rest."""
    output = output or new_scratch_path(spark, "late_arrival_model")
    flights = read_table(spark, tables, "flights")
    # Valid date strings sort chronologically, and comparing them allows Parquet predicate pushdown.
    is_training = col("flight_date") < f"{first_scored_year:04d}"
    model = write_table(
        train(with_late_label(flights.filter(is_training))), f"{output}/model"
    )
    scored = score(with_late_label(flights.filter(~is_training)), model)
    scores = write_table(
        scored.select("flight_id", "late", "probability"), f"{output}/scores"
    )
    write_table(quality(scores), f"{output}/quality")
    return scores
