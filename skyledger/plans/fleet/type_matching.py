"""Canonicalize aircraft type names so that spelling variants are aggregated together.

Spellings that differ only in case, accents, spacing, punctuation, a manufacturer's legal form or
a model's parenthetical remark are equivalent. Two fuzzy matches also apply, but only when the
target spelling is several times more common in the aircraft registry:

* a manufacturer that differs from another by a single typo, and
* a model that adds a short letter suffix, such as ``ER``, to another of the same manufacturer.

Digits in a model are never corrected: ``737-700`` and ``737-800`` are one edit apart but are
different aircraft.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, regexp_replace

from skyledger.functions.aggregates import most_frequent
from skyledger.functions.text import normalize_name, aircraft_type_label
from skyledger.operators.joins import join_lookup
from skyledger.operators.ranking import count_by
from skyledger.operators.registers import UNITED_STATES, aircraft_types
from skyledger.operators.spelling import correct_typos
from skyledger.plans.reports.aircraft import (
    flights_per_tail,
    flights_per_type,
    get_top_types,
)
from skyledger.sinks.tables import write_table
from skyledger.sources.tables import read_tables
from skyledger.workspace import checkpoint, new_scratch_path

TYPE_COLUMNS = ["manufacturer", "model"]
# Legal forms that may follow a manufacturer's name.
LEGAL_FORMS = (
    "AG|BV|CO|COMPANY|CORP|CORPORATION|GMBH|INC|INCORPORATED|LIMITED|LLC|LTD|PLC|SA|SAS"
)
TRAILING_LEGAL_FORMS = rf"(?i)(?:[\s,.&]++(?:{LEGAL_FORMS})\b){{1,4}}[\s,.]*\z"
BRACKETED_REMARK = r"(?<=\S)\s*+\([^)]*+\)?"
LETTER_SUFFIX = r"(?<=[0-9])[A-Z]{1,2}\z"


def _normalize_key(column: str, strip_pattern: str) -> Column:
    return normalize_name(regexp_replace(column, strip_pattern, ""))


def build_canonical_type_mapping(
    aircraft: DataFrame, min_frequency_ratio: int = 3
) -> DataFrame:
    """Map every ``(manufacturer, model)`` to its ``merged_manufacturer`` and ``merged_model``.

    The canonical name is the most common spelling in its group. A fuzzy match requires the target
    spelling to be at least ``min_frequency_ratio`` times as common as the variant.
    """
    spelling_counts = checkpoint(
        count_by(
            aircraft_types(aircraft).distinct(), TYPE_COLUMNS, "tails"
        ).withColumns(
            {
                "name": _normalize_key("manufacturer", TRAILING_LEGAL_FORMS),
                "series": _normalize_key("model", BRACKETED_REMARK),
            }
        )
    )
    name_counts = (
        spelling_counts.groupBy("name", "manufacturer")
        .agg(F.sum("tails").alias("tails"))
        .groupBy("name")
        .agg(
            F.sum("tails").alias("uses"),
            most_frequent("manufacturer", "tails").alias("label"),
        )
    )
    manufacturers = correct_typos(name_counts, min_frequency_ratio).selectExpr(
        "name", "label AS merged_manufacturer"
    )

    # A family is a base model plus its suffixed variants, so these window partitions are small.
    family_keys = ["merged_manufacturer", "base"]
    base_tail_count = expr("sum(if(series = base, tails, 0))").over(
        Window.partitionBy(*family_keys)
    )
    series_tail_count = F.sum("tails").over(Window.partitionBy(*family_keys, "series"))
    return (
        join_lookup(spelling_counts, manufacturers, ["name"])
        .withColumn("base", regexp_replace("series", LETTER_SUFFIX, ""))
        .withColumn(
            "absorbed", base_tail_count >= min_frequency_ratio * series_tail_count
        )
        .withColumn("series", expr("if(absorbed, base, series)"))
        .withColumn(
            "uses", F.sum("tails").over(Window.partitionBy(*family_keys, "model"))
        )
        .withColumn(
            "merged_model",
            most_frequent(
                "model", "uses", over=Window.partitionBy(*family_keys, "series")
            ),
        )
        .select(*TYPE_COLUMNS, "tails", "merged_manufacturer", "merged_model")
    )


def get_top_merged_types(
    flights: DataFrame,
    airlines: DataFrame,
    aircraft: DataFrame,
    type_mapping: DataFrame,
    n: int = 5,
    country: str = UNITED_STATES,
) -> DataFrame:
    """Return each airline's ``n`` most flown canonical types, with their number of ``spellings``."""
    per_spelling = flights_per_type(
        flights_per_tail(flights), airlines, aircraft, country
    )
    per_type = (
        per_spelling.join(type_mapping, TYPE_COLUMNS)
        .groupBy(
            "airline", *[col(f"merged_{name}").alias(name) for name in TYPE_COLUMNS]
        )
        .agg(F.sum("flights").alias("flights"), count("*").alias("spellings"))
    )
    return get_top_types(per_type, n).select(
        "airline",
        "place",
        *TYPE_COLUMNS,
        aircraft_type_label().alias("aircraft_type"),
        "flights",
        "spellings",
    )


def aircraft_type_matching(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Canonicalize aircraft type names and recompute each US airline's five most flown types."""
    output = output or new_scratch_path(spark, "aircraft_type_matching")
    flights, airlines, aircraft = read_tables(
        spark, tables, "flights", "airlines", "aircraft"
    )
    type_mapping = write_table(
        build_canonical_type_mapping(aircraft), f"{output}/spellings"
    )
    return get_top_merged_types(flights, airlines, aircraft, type_mapping)
