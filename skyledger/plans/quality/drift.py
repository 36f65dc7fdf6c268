"""Distribution drift between a delivery and the archive, measured before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, lit, try_divide, when

from skyledger.functions.text import all_non_empty, or_empty
from skyledger.operators.parsing import with_valid_year
from skyledger.sources.csv_files import REPORT_FLIGHT_COLUMNS, parse_lines
from skyledger.sources.deliveries import drop_header_lines
from skyledger.sources.schemas import FLIGHTS
from skyledger.sources.tables import read_tables
from skyledger.workspace import checkpoint

CODE_COLUMNS = ("carrier_code", "origin", "tail_number")
_COMPARISON_KEYS = ["feature", "flight_year"]


def _unpivot_features(flights: DataFrame, is_delivered: bool) -> DataFrame:
    status = (
        when(~all_non_empty("actual_departure"), "cancelled")
        .when(~all_non_empty("actual_arrival"), "diverted")
        .otherwise("completed")
    )
    return (
        with_valid_year(flights)
        .select("flight_year", *map(or_empty, CODE_COLUMNS), status.alias("status"))
        .unpivot("flight_year", [*CODE_COLUMNS, "status"], "feature", "value")
        .withColumn("is_delivered", lit(is_delivered))
    )


def drift_by_year(archive: DataFrame, delivery: DataFrame) -> DataFrame:
    """Compare carrier, origin, tail number and status distributions for each year in the delivery.

    ``drift`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones,
    and null for a year missing from the archive. The sum uses integer arithmetic, so both bounds
    are exact. Missing values are treated as their own category.
    """
    counts = checkpoint(
        _unpivot_features(archive, False)
        .union(_unpivot_features(delivery, True))
        .groupBy(*_COMPARISON_KEYS, "value")
        .agg(
            expr("count_if(NOT is_delivered) AS held"),
            count_if("is_delivered").alias("sent"),
        )
    )
    totals = (
        counts.groupBy(*_COMPARISON_KEYS)
        .agg(F.sum("held").alias("archive_rows"), F.sum("sent").alias("delivery_rows"))
        .filter("delivery_rows > 0")
    )
    archive_rows = col("archive_rows").cast("decimal(18)")
    delivery_rows = col("delivery_rows").cast("decimal(18)")
    abs_diff_sum = F.sum(
        F.abs(col("held") * delivery_rows - col("sent") * archive_rows)
    )
    drift = (
        try_divide(
            abs_diff_sum.cast("double"), (archive_rows * delivery_rows).cast("double")
        )
        / 2
    )
    # Safe to broadcast: years have four digits, so totals has at most 40,000 rows.
    return (
        counts.join(broadcast(totals), _COMPARISON_KEYS)
        .groupBy(*totals.columns)
        .agg(
            expr("count_if(held = 0) AS new_values"),
            expr("count_if(sent = 0) AS absent_values"),
            drift.alias("drift"),
        )
    )


def delivery_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure distribution drift between a delivery's flights and the archive, per year."""
    archive, lines = read_tables(spark, tables, "flights", "flight_lines")
    return drift_by_year(
        archive, parse_lines(drop_header_lines(lines), FLIGHTS, REPORT_FLIGHT_COLUMNS)
    )
