"""Create a smaller flights input for trial runs using a sample stratified by carrier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr

from skyledger.functions.text import or_empty
from skyledger.operators.sampling import stratified_sample
from skyledger.session import run_concurrently
from skyledger.sinks.tables import write_table
from skyledger.sinks.text_files import write_csv_lines
from skyledger.sources.csv_files import FLIGHTS_FILE
from skyledger.sources.schemas import FLIGHT_TEXT_COLUMNS, FLIGHTS
from skyledger.sources.tables import read_table
from skyledger.workspace import checkpoint, new_scratch_path


def write_flights_input(
    flights: DataFrame, prefix: str, size: str, quarantine_path: str
) -> None:
    """Write flights as the CSV input for the given size label, with nulls as empty fields.

    The CSV dialect has no quoting, so rows with a comma or line break in a value are written to
    ``quarantine_path`` instead.
    """
    contains_delimiter = concat_ws("", *FLIGHT_TEXT_COLUMNS).rlike(r"[,\r\n]")
    fields = [expr(f"coalesce(string({name}), '')") for name in FLIGHTS.names]
    lines = flights.filter(~contains_delimiter).select(
        concat_ws(",", *fields).alias("line")
    )
    run_concurrently(
        flights.sparkSession,
        lambda: write_csv_lines(
            lines, FLIGHTS, prefix + FLIGHTS_FILE.format(size=size)
        ),
        lambda: write_table(flights.filter(contains_delimiter), quarantine_path),
    )


def sample_flight_file(
    spark: SparkSession,
    tables: str,
    size: str = "tenth",
    one_in: int = 10,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Sample each carrier's flights (10% by default) and write them as a separate CSV input."""
    output = output or new_scratch_path(spark, "sample_flight_file")
    flights = read_table(spark, tables, "flights")
    sample = checkpoint(
        stratified_sample(flights, or_empty("carrier_code"), one_in, seed)
    )
    write_flights_input(sample, f"{output}/", size, f"{output}/quarantine_{size}")
    return sample
