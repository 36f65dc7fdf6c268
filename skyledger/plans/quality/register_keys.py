"""Checks for missing and duplicate keys in the lookup tables, both of which distort joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, expr, lit

from skyledger.functions.text import or_empty, normalize_key
from skyledger.operators.filters import non_empty
from skyledger.operators.ranking import count_by
from skyledger.sources.tables import read_tables

KEY = ["register", "key_value"]


def _count_flights_per_key(flights: DataFrame) -> DataFrame:
    keys = flights.selectExpr(
        "stack(2, 'airlines', carrier_code, 'aircraft', tail_number) AS (register, key_value)"
    )
    return count_by(non_empty(keys, "key_value"), KEY, "flights")


def _union_registers(airlines: DataFrame, aircraft: DataFrame) -> DataFrame:
    def to_common_schema(
        lookup: DataFrame, name: str, key: str, *detail_columns: str
    ) -> DataFrame:
        return non_empty(lookup, key).select(
            lit(name).alias("register"),
            col(key).alias("key_value"),
            array(*map(or_empty, detail_columns)).alias("details"),
        )

    carriers = to_common_schema(
        airlines, "airlines", "carrier_code", "airline", "country"
    )
    return carriers.union(
        to_common_schema(aircraft, "aircraft", "tail_number", "manufacturer", "model")
    )


def find_unmatched_keys(
    flights: DataFrame, airlines: DataFrame, aircraft: DataFrame
) -> DataFrame:
    """Find carrier codes and tail numbers that have flights but no row in their lookup table.

    ``near_match`` suggests the smallest lookup key that differs only in case or padding.
    """
    lookup_keys = _union_registers(airlines, aircraft).select(*KEY).distinct()
    suggestions = lookup_keys.groupBy(
        "register", normalize_key("key_value").alias("tidy")
    ).agg(F.min("key_value").alias("near_match"))
    return (
        _count_flights_per_key(flights)
        .join(lookup_keys.withColumn("known", lit(True)), KEY, "left")
        .filter("known IS NULL")
        .withColumn("tidy", normalize_key("key_value"))
        .join(suggestions, ["register", "tidy"], "left")
        .select(*KEY, "flights", "near_match")
    )


def find_repeated_keys(
    flights: DataFrame, airlines: DataFrame, aircraft: DataFrame
) -> DataFrame:
    """Find duplicate lookup keys and the ``surplus_rows`` they add to a join with flights.

    ``variants`` distinguishes exact duplicates (1) from rows with conflicting names or types.
    """
    return (
        _union_registers(airlines, aircraft)
        .groupBy(*KEY)
        .agg(count("*").alias("entries"), count_distinct("details").alias("variants"))
        .filter("entries > 1")
        .join(_count_flights_per_key(flights), KEY, "left")
        .fillna(0, ["flights"])
        .withColumn("surplus_rows", expr("flights * (entries - 1)"))
    )


def unmatched_keys(spark: SparkSession, tables: str) -> DataFrame:
    """List unmatched carrier codes and tail numbers, whose flights are dropped by lookup joins."""
    return find_unmatched_keys(
        *read_tables(spark, tables, "flights", "airlines", "aircraft")
    )


def repeated_register_keys(spark: SparkSession, tables: str) -> DataFrame:
    """List duplicate keys in the lookup tables and the extra rows each adds to a join."""
    return find_repeated_keys(
        *read_tables(spark, tables, "flights", "airlines", "aircraft")
    )
