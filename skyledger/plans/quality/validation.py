"""Validation rules for flight records. Cancellations and diversions are not violations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, when

from skyledger.functions.clocks import is_parseable_clock
from skyledger.functions.dates import strict_date
from skyledger.functions.text import all_non_empty
from skyledger.operators.parsing import with_computed
from skyledger.session import run_concurrently
from skyledger.sinks.tables import write_table
from skyledger.sources.schemas import SCHEDULED_TIME_COLUMNS
from skyledger.sources.tables import read_table
from skyledger.workspace import new_scratch_path


def rule_violations() -> dict[str, Column]:
    """Map each rule name, in reporting order, to a predicate that is true if it is violated."""

    def is_malformed_time(column: str) -> Column:
        return all_non_empty(column) & ~is_parseable_clock(column)

    return {
        "bad_date": strict_date().isNull(),
        "no_carrier": ~all_non_empty("carrier_code"),
        "bad_route": ~all_non_empty("origin", "destination")
        | expr("origin = destination"),
        "bad_schedule": ~is_parseable_clock(*SCHEDULED_TIME_COLUMNS),
        "bad_actual": is_malformed_time("actual_departure")
        | is_malformed_time("actual_arrival"),
        "arrival_only": all_non_empty("actual_arrival")
        & ~all_non_empty("actual_departure"),
    }


def split_by_validity(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid flights unchanged, and the invalid ones with their ``broken_rules``."""
    violations = [when(violated, rule) for rule, violated in rule_violations().items()]
    checked = with_computed(flights, "broken_rules", concat_ws(",", *violations))
    valid_flights = checked.filter("broken_rules = ''").drop("broken_rules")
    return valid_flights, checked.filter("broken_rules <> ''")


def validate_flights(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Split the archive into clean and quarantine tables, and list the rule violations."""
    output = output or new_scratch_path(spark, "validate_flights")
    valid_flights, invalid_flights = split_by_validity(
        read_table(spark, tables, "flights")
    )
    _, quarantine = run_concurrently(
        spark,
        lambda: write_table(valid_flights, f"{output}/clean"),
        lambda: write_table(invalid_flights, f"{output}/quarantine"),
    )
    return quarantine.select("flight_id", "broken_rules")
