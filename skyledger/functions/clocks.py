"""Clock time parsing and time-of-day arithmetic.

Times are represented as whole seconds since midnight, so results are independent of time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    raise_error,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MILLIS_PER_SECOND = 1000

# A time is parseable if it starts with hours:minutes:seconds. Fields are not range-checked and
# may have a minus sign and leading spaces or tabs. Trailing text is ignored.
VALID_CLOCK_PATTERN = r"^[ \t]*(-?[0-9]{1,9}):[ \t]*(-?[0-9]{1,9}):[ \t]*(-?[0-9]{1,9})"
_HH_MM_SS_PATTERN = r"^\d\d:\d\d:\d\d\z"
_FIELD_UNITS = (HOUR, MINUTE, 1)


def is_parseable_clock(*columns: str) -> Column:
    """Return whether all columns contain parseable clock times. The result is never null."""
    conditions = (
        f"(`{name}` RLIKE r'{_HH_MM_SS_PATTERN}' OR `{name}` RLIKE r'{VALID_CLOCK_PATTERN}')"
        for name in columns
    )
    return expr(f"coalesce({' AND '.join(conditions)}, false)")


def clock_seconds(column: str) -> Column:
    """Parse a clock time as seconds since midnight, returning null if it is unparseable.

    ``24:00:00``, ``25:61:00``, ``7:5:0`` and ``10:00:00 PM`` (parsed as 10:00) are all accepted.
    Nearly all values are plain ``HH:mm:ss``, and slicing those by byte offset is several times
    faster than extracting three regex groups.
    """
    substring_expr = " + ".join(
        f"bigint(string(substring(binary(`{column}`), {3 * i + 1}, 2))) * {unit}"
        for i, unit in enumerate(_FIELD_UNITS)
    )
    regex_expr = " + ".join(
        f"bigint(regexp_extract(`{column}`, r'{VALID_CLOCK_PATTERN}', {i + 1})) * {unit}"
        for i, unit in enumerate(_FIELD_UNITS)
    )
    return expr(
        f"CASE WHEN `{column}` RLIKE r'{_HH_MM_SS_PATTERN}' THEN {substring_expr}"
        f" WHEN `{column}` RLIKE r'{VALID_CLOCK_PATTERN}' THEN {regex_expr} END"
    )


def clock_millis(column: str, strict: bool = False) -> Column:
    """Milliseconds since midnight. An unreadable clock is null, or fails the job if ``strict``."""
    millis = clock_seconds(column) * MILLIS_PER_SECOND
    if not strict:
        return millis
    error_message = concat_ws("", lit(f"unreadable clock in {column}: "), column)
    return coalesce(millis, raise_error(error_message))


def wrap_to_half_day(seconds: Column) -> Column:
    """Wrap a time difference into [-12h, 12h), modulo one day."""
    return pmod(seconds + DAY // 2, lit(DAY)) - DAY // 2


def wrap_to_day(seconds: Column) -> Column:
    """Wrap a clock time or duration into [0, 24h), modulo one day."""
    return pmod(seconds, lit(DAY))


def period_index(seconds: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, even before 1970."""
    return floor(seconds / period_seconds)


def utc_day(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(period_index(epoch_seconds, DAY).cast("int"))
