"""Corpus table readers and the text and word definitions shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    max_by,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from skyledger.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(
    spark: SparkSession, tables: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(tables, name))


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def text_digest(column: str = "text") -> Column:
    """Return the text's 32-byte SHA-256 digest, for use as a join or grouping key."""
    return unhex(sha2(text_or_empty(column), 256))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def packed(docs: DataFrame, **keys: Column) -> DataFrame:
    """Add key columns, nesting the original columns in a ``row`` struct to avoid name clashes."""
    return docs.select(
        struct("*").alias("row"), *[key.alias(name) for name, key in keys.items()]
    )


def deduplicate_by_key(packed_df: DataFrame, key: Column | str) -> DataFrame:
    """Keep the ``row`` struct with the largest id for each key, breaking ties by content hash.

    Partial aggregation emits one row per key from each task, so skewed keys are safe.
    """
    ordering = struct("row.doc_id", xxhash64(col("row").cast("string")))
    return (
        packed_df.groupBy(key).agg(max_by("row", ordering).alias("row")).select("row")
    )
