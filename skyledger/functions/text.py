"""String expressions for missing values, labels and report lines.

Comparisons are exact, and whitespace-only strings are not considered empty.
"""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_replace,
    translate,
    trim,
    upper,
)

# Accented uppercase Latin letters and their unaccented equivalents.
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x180))
    if letter.isupper() and unicodedata.normalize("NFD", letter) != letter
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def all_non_empty(*columns: str) -> Column:
    """Return whether all columns are non-null and non-empty. The result is never null."""
    return expr(
        " AND ".join(f"`{name}` IS NOT NULL AND `{name}` <> ''" for name in columns)
    )


def or_empty(column: str) -> Column:
    """Replace nulls with empty strings, preserving the column name."""
    return expr(f"coalesce(`{column}`, '') AS `{column}`")


def normalize_key(column: str) -> Column:
    """Trim spaces from a key and uppercase its ASCII letters, leaving other letters unchanged."""
    return translate(trim(column), string.ascii_lowercase, string.ascii_uppercase)


def tidied(column: str) -> Column:
    """Apply :func:`normalize_key` and fill nulls with empty strings, preserving the column name."""
    return coalesce(normalize_key(column), lit("")).alias(column)


def normalize_name(text: Column) -> Column:
    """Uppercase a name, strip accents and remove non-alphanumeric characters."""
    unaccented = translate(upper(text), _ACCENTED, _UNACCENTED)
    return regexp_replace(unaccented, r"[^\p{L}\p{N}]+", "")


def aircraft_type_label(
    manufacturer_col: str = "manufacturer", model_col: str = "model"
) -> Column:
    """Concatenate manufacturer and model with a space, treating nulls as empty strings."""
    return expr(
        f"concat(coalesce(`{manufacturer_col}`, ''), ' ', coalesce(`{model_col}`, ''))"
    )


def format_list(items: Column | str) -> Column:
    """Format an array as ``[a,b,c]``, without padding or escaping."""
    return concat(lit("["), array_join(items, ","), lit("]"))


def report_line(key_col: str, value_col: str) -> Column:
    """Format a key and value as a tab-separated line. Integers are rendered as plain digits."""
    return concat(or_empty(key_col), lit("\t"), col(value_col).cast("string"))
