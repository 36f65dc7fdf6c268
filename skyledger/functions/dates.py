"""Parsers for date strings, ordered from most lenient to strictest."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring_index, trunc


def year_text(column: str = "flight_date") -> Column:
    """Return the substring before the first hyphen, without validating the date."""
    return substring_index(column, "-", 1)


def year_number(column: str = "flight_date") -> Column:
    """Parse the text before the first hyphen as a year; null unless it is four ASCII digits."""
    return expr(
        rf"if(`{column}` RLIKE r'^\d\d\d\d(?:-|\z)', int(left(`{column}`, 4)), NULL)"
    )


def strict_date(column: str = "flight_date") -> Column:
    """Parse a valid date in exact ``yyyy-MM-dd`` format, returning null for anything else."""
    return expr(
        rf"if(`{column}` RLIKE r'^\d\d\d\d-\d\d-\d\d\z', try_cast(`{column}` AS DATE), NULL)"
    )


def month_start(column: str = "flight_date") -> Column:
    """Truncate :func:`strict_date` to the first day of the month, aliased as ``month_start``."""
    return trunc(strict_date(column), "month").alias("month_start")
