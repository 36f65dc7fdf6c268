"""Repair malformed values where the intended value is unambiguous.

All other values are left unchanged. ``03-01-2007``, for example, could be in January or March.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    lpad,
    regexp_extract,
    struct,
    when,
)

from skyledger.functions.dates import strict_date
from skyledger.functions.text import normalize_key
from skyledger.operators.joins import join_lookup
from skyledger.operators.parsing import with_computed
from skyledger.plans.quality.register_keys import find_unmatched_keys
from skyledger.sinks.tables import write_table
from skyledger.sources.schemas import TIME_COLUMNS
from skyledger.sources.tables import read_tables
from skyledger.workspace import checkpoint, new_scratch_path

# Year, month and day, as in 2007/01/03, 2007-1-3 or 2007-01-03 00:00:00.
LENIENT_DATE_PATTERN = r"^ *([0-9]{4})[-/.]([0-9]{1,2})[-/.]([0-9]{1,2})(?:[ T]|\z)"
# A time of day that the reports cannot parse, as in 10:05, 1005 or 10.05.00.
LENIENT_TIME_PATTERN = r"^ *([01][0-9]|2[0-3])[:.]?([0-5][0-9])(?:\.([0-5][0-9]))? *\z"
REGISTER_BY_COLUMN = {"carrier_code": "airlines", "tail_number": "aircraft"}


def _reformat_with_regex(
    column: str, pattern: str, separator: str, widths: tuple[int, ...]
) -> Column:
    parts = [
        lpad(regexp_extract(column, pattern, group), width, "0")
        for group, width in enumerate(widths, 1)
    ]
    return when(col(column).rlike(pattern), concat_ws(separator, *parts))


def repair_date(column: str = "flight_date") -> Column:
    """Return a malformed date as ``yyyy-MM-dd`` if it is a real, year-first date, else null."""
    formatted = _reformat_with_regex(column, LENIENT_DATE_PATTERN, "-", (4, 2, 2))
    return when(
        strict_date(column).isNull() & formatted.try_cast("date").isNotNull(), formatted
    )


def repair_time(column: str) -> Column:
    """Return a time as ``HH:mm:ss`` if it is missing its seconds or colons, else null."""
    return _reformat_with_regex(column, LENIENT_TIME_PATTERN, ":", (2, 2, 2))


def repair_airport_code(column: str) -> Column:
    """Return the normalized airport code if it is padded or lowercase, else null."""
    return when(col(column).rlike("[ a-z]"), normalize_key(column))


def apply_repairs(
    flights: DataFrame, airlines: DataFrame, aircraft: DataFrame
) -> DataFrame:
    """Repair all flights and record each change in ``repairs`` as ``(column_name, was, now)``.

    A carrier code or tail number changes only if its lookup table has no exact match but has a key
    that differs only in case or padding.
    """
    unmatched = find_unmatched_keys(flights, airlines, aircraft)
    suggestions = checkpoint(unmatched.filter("near_match IS NOT NULL"))
    repair_exprs = {
        "flight_date": repair_date(),
        **{name: repair_airport_code(name) for name in ("origin", "destination")},
        **{name: repair_time(name) for name in TIME_COLUMNS},
    }
    df = flights
    for name, lookup_name in REGISTER_BY_COLUMN.items():
        near_matches = suggestions.filter(col("register") == lookup_name).select(
            "key_value", "near_match"
        )
        df = join_lookup(df, near_matches.toDF(name, f"near_{name}"), [name], "left")
        repair_exprs[name] = col(f"near_{name}")

    for name, expr in repair_exprs.items():
        df = with_computed(df, f"mended_{name}", expr)

    def build_change_struct(name: str) -> Column:
        old_value = col(name).alias("was")
        new_value = col(f"mended_{name}").alias("now")
        return struct(lit(name).alias("column_name"), old_value, new_value)

    changes = F.filter(
        array(*map(build_change_struct, repair_exprs)),
        lambda entry: entry["was"] != entry["now"],
    )
    is_unchanged = coalesce(*[f"mended_{name}" for name in repair_exprs]).isNull()
    return (
        df.withColumn("repairs", when(is_unchanged, array()).otherwise(changes))
        .withColumns({name: coalesce(f"mended_{name}", name) for name in repair_exprs})
        .select(*flights.columns, "repairs")
    )


def repair_flights(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the archive with malformed dates, times and codes repaired, and list every change."""
    output = output or new_scratch_path(spark, "repair_flights")
    repaired = apply_repairs(
        *read_tables(spark, tables, "flights", "airlines", "aircraft")
    )
    return write_table(repaired, f"{output}/repaired").select(
        "flight_id", inline("repairs")
    )
