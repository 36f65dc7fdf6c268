"""Exact text deduplication by progressive refinement: length, then prefix, then full content.

Each stage checks only the groups that still have multiple rows. Candidate keys are applied to the
texts through a fixed-size Bloom filter, so no text is shuffled for comparison, and a false
positive only costs an extra hash. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    struct,
    substring,
    when,
    xxhash64,
)

from skyledger.llm.balance import skew_join
from skyledger.llm.corpus import deduplicate_by_key, packed, text_digest, text_or_empty
from skyledger.operators.sieve import BloomFilter
from skyledger.workspace import checkpoint

PREFIX_CHARS = 256


def _build_duplicate_key_filter(df: DataFrame, keys: Sequence[str]) -> BloomFilter:
    return BloomFilter.of(df.groupBy(*keys).count().filter("count > 1"), keys)


def _flag_duplicate_candidates(docs: DataFrame, prefix_chars: int) -> DataFrame:
    """Return packed rows, with ``survives`` false where length or prefix rules out a duplicate."""
    packed_df = packed(
        docs,
        length=octet_length(text_or_empty()),
        prefix=xxhash64(substring(text_or_empty(), 1, prefix_chars)),
    )
    blocking_keys = checkpoint(packed_df.drop("row"))
    same_length, _ = _build_duplicate_key_filter(blocking_keys, ["length"]).split(
        blocking_keys
    )
    return _build_duplicate_key_filter(same_length, ["length", "prefix"]).flag(
        packed_df, "survives"
    )


def exact_duplicates(
    docs: DataFrame,
    carry: Sequence[Column | str] = (),
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, *carry)`` for each row of ``docs``.

    Full texts are compared without normalization, treating null as empty. ``keep_id`` is the
    largest id among rows with the same text (null only if all their ids are), and ``kept`` flags
    the rows with that id. Duplicate rows are each counted and returned. ``carry`` lists extra
    columns to compute from ``docs`` and pass through to the output.
    """
    passthrough = struct(*carry) if carry else lit(0)
    flagged = _flag_duplicate_candidates(
        docs.select("doc_id", "text", passthrough.alias("carried")), prefix_chars
    )
    digest = when(col("survives"), text_digest("row.text"))
    hashed = checkpoint(
        flagged.select("row.doc_id", "row.carried", digest.alias("digest"))
    )

    candidates = hashed.filter("digest IS NOT NULL")
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    unique = hashed.filter("digest IS NULL").selectExpr(
        "*", "doc_id AS keep_id", "1L AS group_size"
    )
    columns = ["doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept"]
    return (
        skew_join(candidates, groups, ["digest"])
        .unionByName(unique)
        .selectExpr([*columns, "carried.*"] if carry else columns)
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Keep exactly one row per distinct text, with all its columns. Null is treated as empty.

    The row with the largest id is kept, with nulls ranked lowest. The other columns break ties.
    """
    flagged = _flag_duplicate_candidates(docs, prefix_chars)
    deduplicated = deduplicate_by_key(
        flagged.filter("survives"), text_digest("row.text")
    )
    return (
        flagged.filter("NOT survives").select("row").union(deduplicated).select("row.*")
    )
