"""Text sinks. Each output is a folder of part files, to be concatenated in file name order."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, when
from pyspark.sql.types import StructType

from skyledger.functions.text import report_line
from skyledger.operators.ranking import number_rows
from skyledger.sources.csv_files import row_index_in_partition, encode_line
from skyledger.sources.filesystem import SUCCESS_MARKER_OPTIONS

logger = logging.getLogger(__name__)


def write_report(sorted_df: DataFrame, key_col: str, value_col: str, path: str) -> None:
    """Write ``key<TAB>value`` lines in row order, overwriting any existing report."""
    lines_df = sorted_df.select(report_line(key_col, value_col))
    lines_df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).text(
        path, lineSep="\n"
    )
    logger.info("wrote %s", path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report as ``(line_no, line)``, with 1-based line numbers."""
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "value AS line",
        "_metadata.file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS row_id",
    )
    sort_columns = ["file_name", "file_block_start", "row_id"]
    return number_rows(lines_df, sort_columns, "line_no").select("line_no", "line")


def write_csv_lines(lines_df: DataFrame, schema: StructType, path: str) -> None:
    """Write the ``line`` column as CSV part files, each with a header built from ``schema``."""
    header = when(row_index_in_partition() == 0, ",".join(schema.names) + "\n")
    text_df = lines_df.select(concat_ws("", header, encode_line()))
    text_df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(
        path, lineSep="\n"
    )
