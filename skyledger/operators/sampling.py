"""Exact-size sampling that is independent of input order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    raise_error,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from skyledger.operators.joins import MAX_SALT_BUCKETS, join_lookup
from skyledger.operators.ranking import count_by
from skyledger.operators.sieve import BloomFilter
from skyledger.workspace import checkpoint, checkpoint_and_measure

# Row hashes are counted in 2**12 buckets by their leading bits.
BUCKET_BITS = 12
COPIES_PER_CHUNK = 100_000


def explode_copies(df: DataFrame, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Explode each row into ``_copies`` rows, numbered from 1 in ``_copy``.

    Copies beyond a row's first ``chunk`` are generated by other tasks.
    """
    df, metrics = checkpoint_and_measure(df, most="coalesce(max(_copies), 0)")
    chunks = df.withColumn("_first", lit(1).cast("long"))
    if metrics["most"] > chunk:
        chunk_starts = expr(f"explode(sequence({chunk + 1}, _copies, {chunk}))")
        extra_chunks = df.filter(col("_copies") > chunk).withColumn(
            "_first", chunk_starts
        )
        num_partitions = min(metrics["most"] // chunk, MAX_SALT_BUCKETS)
        chunks = chunks.union(
            extra_chunks.repartition(num_partitions, *extra_chunks.columns)
        )
    copy_index = expr(
        f"explode(sequence(_first, least(_first + {chunk - 1}, _copies)))"
    )
    return chunks.withColumn("_copy", copy_index).drop("_copies", "_first")


def _ticket(columns: Sequence[str], copy_index: Column, seed: int) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [value for name in columns for value in (col(name), isnull(name))]
    return xxhash64(lit(seed), copy_index.cast("long"), *hash_inputs)


def _select_candidates(
    df: DataFrame, stratum: Column, downsample_factor: int, seed: int
) -> DataFrame:
    """Return the sample candidates with their ``_stratum``, ``_quota`` and ``_copy`` index.

    Hashes are uniformly distributed, so a row's hash approximates its rank within its stratum. A
    unique row is pruned if that estimate is ten standard deviations above the quota. Duplicates
    are detected from the hashes alone and are the only rows shuffled in full.
    """
    # Wrap the stratum in a struct to make the join null-safe.
    stratum_key = struct(stratum).alias("_stratum")
    quota = expr(f"(_rows + {downsample_factor - 1}) div {downsample_factor}")
    strata = checkpoint(
        count_by(df, [stratum_key], "_rows").withColumn("_quota", quota)
    )
    hashed_df = df.select(
        "*", stratum_key, _ticket(df.columns, lit(1), seed).alias("_ticket")
    )
    duplicate_filter = BloomFilter.of(
        count_by(hashed_df, ["_ticket"], "_copies").filter("_copies > 1"), ["_ticket"]
    )

    estimated_rank = (col("_ticket") / 2.0**64 + 0.5) * col("_rows")
    is_candidate = estimated_rank <= expr("_quota + 10 * sqrt(_quota) + 100")
    candidates = checkpoint(
        duplicate_filter.flag(
            join_lookup(hashed_df, strata, ["_stratum"]), "_may_repeat"
        )
        .filter(is_candidate | col("_may_repeat"))
        .drop("_rows", "_ticket")
    )
    duplicates = explode_copies(
        count_by(candidates.filter("_may_repeat"), candidates.columns, "_copies")
    )
    return (
        candidates.filter("NOT _may_repeat")
        .withColumn("_copy", lit(1))
        .unionByName(duplicates)
    )


def stratified_sample(
    df: DataFrame, stratum: Column, downsample_factor: int, seed: int
) -> DataFrame:
    """Uniformly sample exactly ``ceil(n / downsample_factor)`` of each stratum's ``n`` rows.

    Each row's content is hashed with the seed, and the rows with the lowest hashes are selected.
    Strata are never fully sorted: row counts per hash bucket determine which buckets are selected
    in full, and only the boundary bucket in which the quota is reached is ranked.
    """
    hashed_df = (
        _select_candidates(df, stratum, downsample_factor, seed)
        .withColumn("_ticket", _ticket(df.columns, col("_copy"), seed))
        .withColumn("_bucket", shiftright("_ticket", 64 - BUCKET_BITS))
    )

    stratum_window = Window.partitionBy("_stratum")
    shortfall_error = raise_error(
        "the shortlist of a stratum fell short; draw with another seed"
    )
    quota = when(
        F.sum("_size").over(stratum_window) < col("_quota"), shortfall_error
    ).otherwise(col("_quota"))
    preceding_count = F.sum("_size").over(stratum_window.orderBy("_bucket")) - col(
        "_size"
    )
    selected_buckets = checkpoint(
        count_by(hashed_df, ["_stratum", "_quota", "_bucket"], "_size")
        .select(
            "_stratum", "_bucket", "_size", (quota - preceding_count).alias("_wanted")
        )
        .filter("_wanted > 0")
    )

    candidates = checkpoint(
        join_lookup(hashed_df, selected_buckets, ["_stratum", "_bucket"])
    )
    bucket_window = Window.partitionBy("_stratum", "_bucket").orderBy(
        "_ticket", *df.columns
    )
    boundary_rows = (
        candidates.filter("_wanted < _size")
        .withColumn("_nth", row_number().over(bucket_window))
        .filter("_nth <= _wanted")
    )
    full_bucket_rows = candidates.filter("_wanted >= _size")
    return full_bucket_rows.select(*df.columns).union(boundary_rows.select(*df.columns))
