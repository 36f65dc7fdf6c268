"""Build a typed copy of the archive, with date and time strings parsed into timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    left,
    lit,
    struct,
    timestamp_seconds,
    trunc,
    when,
)

from skyledger.functions.clocks import is_parseable_clock
from skyledger.functions.dates import strict_date
from skyledger.functions.timing import actual_in, actual_off, due_in, due_off
from skyledger.operators.parsing import (
    with_clocks,
    with_parseable_clocks,
    with_valid_day,
)
from skyledger.operators.partitioning import repartition_for_write
from skyledger.session import run_concurrently
from skyledger.sinks.quarantine import extract_rejects
from skyledger.sinks.tables import write_table
from skyledger.sources.filesystem import list_folder
from skyledger.sources.schemas import ACTUAL_TIME_COLUMNS, SCHEDULED_TIME_COLUMNS
from skyledger.sources.tables import read_table
from skyledger.workspace import new_scratch_path

MONTH_COLUMNS = ("flight_year", "flight_month")


def with_timestamps(flights: DataFrame) -> DataFrame:
    """Convert scheduled and actual times to UTC timestamps for flights with a valid date and schedule.

    A missing or unparseable actual time produces a null timestamp.
    """
    valid_flights = with_parseable_clocks(
        with_valid_day(flights), SCHEDULED_TIME_COLUMNS
    )
    return with_clocks(valid_flights, ACTUAL_TIME_COLUMNS).select(
        "flight_id",
        "carrier_code",
        "origin",
        "destination",
        "tail_number",
        "flight_day",
        timestamp_seconds(due_off()).alias("due_off"),
        timestamp_seconds(due_in()).alias("due_in"),
        timestamp_seconds(actual_off()).alias("actual_off"),
        timestamp_seconds(actual_in()).alias("actual_in"),
    )


def untimed(flights: DataFrame) -> DataFrame:
    """Return the flights that :func:`with_timestamps` drops, with all columns plus a ``reason``."""
    has_valid_schedule = is_parseable_clock(*SCHEDULED_TIME_COLUMNS)
    reason = when(strict_date().isNull(), "bad_date").when(
        ~has_valid_schedule, "bad_schedule"
    )
    return flights.withColumn("reason", reason).filter("reason IS NOT NULL")


def load_months(flights: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Overwrite only the month partitions present in ``flights`` and return the whole table.

    The quarantine table is also partitioned, and reloading a month overwrites its partition there.
    Rows without a valid date go to a per-load partition, which is only overwritten by a rerun of
    the same load.
    """
    spark = flights.sparkSession
    partition_exprs = dict(
        zip(MONTH_COLUMNS, (F.year("flight_day"), F.month("flight_day")))
    )
    repartitioned = repartition_for_write(flights, trunc(strict_date(), "month"))
    observation = Observation()
    parsed = with_timestamps(repartitioned).withColumns(partition_exprs)
    parsed = parsed.observe(
        observation, collect_set(struct(*MONTH_COLUMNS)).alias("months")
    )
    _, (rejected, load_id) = run_concurrently(
        spark,
        lambda: write_table(
            parsed, table_path, MONTH_COLUMNS, keep_other_partitions=True
        ),
        lambda: extract_rejects(flights, untimed),
    )
    partition_key = when(col("reason") == "bad_date", load_id).otherwise(
        left("flight_date", lit(7))
    )
    write_table(
        rejected.withColumn("part", partition_key),
        quarantine_path,
        ["part"],
        keep_other_partitions=True,
    )

    # If this load wrote a month to only one of the two tables, clear the stale partition in the other.
    parsed_months = set(map(tuple, observation.get["months"]))
    rejected_months = (
        with_valid_day(rejected).select(*partition_exprs.values()).distinct().collect()
    )
    for year, month in parsed_months ^ set(map(tuple, rejected_months)):
        if (year, month) in parsed_months:
            schema_df = rejected
            partition_path = f"{quarantine_path}/part={year:04d}-{month:02d}"
        else:
            schema_df = with_timestamps(flights)
            partition_path = f"{table_path}/flight_year={year}/flight_month={month}"
        if list_folder(spark, partition_path):
            write_table(schema_df.limit(0), partition_path)
    return spark.read.schema(parsed.schema).parquet(table_path)


def timed_flights(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write flights with timestamps, partitioned by month, and quarantine invalid dates or schedules."""
    output = output or new_scratch_path(spark, "timed_flights")
    flights = read_table(spark, tables, "flights")
    return load_months(flights, f"{output}/timed", f"{output}/quarantine").drop(
        *MONTH_COLUMNS
    )
