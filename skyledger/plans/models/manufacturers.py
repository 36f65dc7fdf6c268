"""Impute the manufacturer of aircraft missing from the register.

Carriers buy from few manufacturers, so the prediction is the most common manufacturer among other
aircraft with the same primary carrier, falling back to the most common one overall. Each
aircraft's own register entry is excluded from the vote (leave-one-out), so comparing
``predicted`` with ``registered`` measures accuracy without target leakage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc,
    coalesce,
    col,
    desc,
    expr,
    lit,
    struct,
    transform,
    when,
)

from skyledger.functions.aggregates import most_frequent
from skyledger.operators.filters import non_empty
from skyledger.operators.joins import join_lookup
from skyledger.operators.ranking import count_by, top_n_per_group, collect_ranked_list
from skyledger.plans.reports.aircraft import flights_per_tail
from skyledger.sinks.tables import write_table
from skyledger.sources.tables import read_tables
from skyledger.workspace import checkpoint, new_scratch_path

# Leaving out one vote can only promote the second-ranked candidate, so the top two are enough.
NUM_CANDIDATES = 2


def _summarize_tails(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Return each tail's flight count, primary carrier and registered manufacturer, if unique."""
    registered_manufacturers = (
        non_empty(aircraft, "tail_number", "manufacturer")
        .groupBy("tail_number")
        .agg(
            F.min("manufacturer").alias("registered"),
            F.max("manufacturer").alias("other"),
        )
        .filter("registered = other")
        .drop("other")
    )
    return (
        flights_per_tail(flights)
        .withColumn("carrier_code", expr("nullif(carrier_code, '')"))
        .groupBy("tail_number")
        .agg(
            F.sum("flights").alias("flights"),
            most_frequent("carrier_code", "flights").alias("main"),
        )
        .join(registered_manufacturers, "tail_number", "left")
    )


def _predict_leave_one_out(candidates: Column) -> Column:
    def build_sort_key(candidate: Column) -> Column:
        own_vote = candidate["maker"].eqNullSafe(col("registered")).cast("long")
        negated_votes = own_vote - candidate["votes"]
        return struct(negated_votes.alias("rank"), candidate["maker"].alias("maker"))

    top_candidate = array_min(transform(candidates, build_sort_key))
    return when(top_candidate["rank"] < 0, top_candidate["maker"])


def predict_manufacturers(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Return ``(tail_number, flights, registered, predicted)`` for every tail with flights."""
    tails = checkpoint(_summarize_tails(flights, aircraft))
    registered_tails = tails.filter("registered IS NOT NULL").selectExpr(
        "main", "registered AS maker"
    )
    sort_order = [desc("votes"), asc("maker")]

    vote_counts = count_by(registered_tails, ["main", "maker"], "votes")
    top_per_carrier = top_n_per_group(vote_counts, ["main"], sort_order, NUM_CANDIDATES)
    carrier_candidates = collect_ranked_list(
        top_per_carrier, ["main"], struct("maker", "votes"), "candidates"
    )

    top_overall = (
        count_by(registered_tails, ["maker"], "votes")
        .orderBy(*sort_order)
        .take(NUM_CANDIDATES)
    )
    fallback_candidates = array(
        *[struct(lit(manufacturer), lit(n)) for manufacturer, n in top_overall]
    )
    predicted = coalesce(
        _predict_leave_one_out(col("candidates")),
        _predict_leave_one_out(
            fallback_candidates.cast("array<struct<maker: string, votes: long>>")
        ),
    )
    return join_lookup(tails, checkpoint(carrier_candidates), ["main"], "left").select(
        "tail_number", "flights", "registered", predicted.alias("predicted")
    )


def infer_aircraft_manufacturer(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict manufacturers and write those missing from the register to a separate table."""
    output = output or new_scratch_path(spark, "infer_aircraft_manufacturer")
    predictions = predict_manufacturers(
        *read_tables(spark, tables, "flights", "aircraft")
    )
    write_table(
        predictions.filter("registered IS NULL").drop("registered"),
        f"{output}/inferred",
    )
    return predictions
