"""Pairwise comparison within buckets of any size, using tiles of bounded size.

The members of a bucket are hash-partitioned into blocks, and a *tile* is a pair of blocks. Tiles
are assigned to tasks independently, so a skewed bucket is spread over many tasks, and pairs are
only materialized inside a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from skyledger.llm.balance import skew_join
from skyledger.llm.batches import Batches

TILE_KEYS = ("bucket", "left_block", "right_block")
_BLOCKS_PER_KIND = 1 << 40


def replicate_to_tiles(
    members: DataFrame, kind_pairs: Sequence[tuple[int, int]], block_weight: int
) -> DataFrame:
    """Replicate each member ``(bucket, kind, node, weight, ...)`` to every tile that needs it.

    Two members of a bucket are paired in exactly one tile if their kinds, numbered from 0, are in
    ``kind_pairs``. Each block has a total weight of about ``block_weight``. The result adds the
    ``TILE_KEYS`` columns and ``side``: -1 for left, 1 for right, 0 for a block paired with itself.
    """
    kinds = range(1 + max(map(max, kind_pairs)))
    weights = array(*[expr(f"sum(if(kind = {kind}, weight, 0))") for kind in kinds])
    bucket_weights = members.groupBy("bucket").agg(weights.alias("weights"))

    def count_blocks(kind: Column) -> Column:
        return ceil(get("weights", kind) / block_weight)

    def get_paired_blocks(kind: int) -> Column:
        is_paired = col("kind").isin(
            [sum(pair) - kind for pair in kind_pairs if kind in pair]
        )
        has_others = expr(f"weights[{kind}] > if(kind = {kind}, weight, 0)")
        first_block = lit(kind * _BLOCKS_PER_KIND).cast("long")
        block_ids = sequence(first_block, first_block + count_blocks(lit(kind)) - 1)
        return when(is_paired & has_others, block_ids).otherwise(array())

    own_block = col("kind") * _BLOCKS_PER_KIND + pmod(
        xxhash64("node"), count_blocks(col("kind"))
    )
    return (
        skew_join(members, bucket_weights, ["bucket"])
        .withColumn("own", own_block)
        .withColumn("other", explode(concat(*map(get_paired_blocks, kinds))))
        .selectExpr(
            *members.columns,
            "least(own, other) AS left_block",
            "greatest(own, other) AS right_block",
            "int(sign(own - other)) AS side",
        )
    )


def get_tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices, and a mask that selects each pair once."""
    side = tile["side"].to_numpy()
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    return left, right, (left[:, None] < right) | side.any()


def tile_offsets(tiles: pa.Table) -> np.ndarray:
    """Return the start offset of each consecutive tile, followed by the end offset of the last."""
    keys = np.column_stack([tiles[name].to_numpy() for name in TILE_KEYS])
    boundaries = 1 + np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1))
    return np.concatenate([[0], boundaries, [len(tiles)]])


def get_tile_pairs(tiles: pa.Table) -> np.ndarray:
    """Return the left and right row indices of every pair in a batch from :func:`map_tiles`.

    Each row is paired with a contiguous range of rows at the end of its tile.
    """
    offsets = tile_offsets(tiles)
    side = tiles["side"].to_numpy()
    row_idx = np.arange(len(tiles))
    stops = np.repeat(offsets[1:], np.diff(offsets))
    right_counts = np.repeat(np.add.reduceat(side > 0, offsets[:-1]), np.diff(offsets))
    pair_counts = np.select([side < 0, side == 0], [right_counts, stops - row_idx - 1])
    left = np.repeat(row_idx, pair_counts)
    return np.stack(
        [left, np.arange(len(left)) + (stops - np.cumsum(pair_counts))[left]]
    )


def _iter_complete_tiles(batches: Batches) -> Iterator[pa.Table]:
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        if last_tile_start := tile_offsets(table)[-2]:
            yield table.slice(0, last_tile_start)
        pending = table.slice(last_tile_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def map_tiles(
    members: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, each at most one Arrow batch plus one tile.

    Batching amortizes per-call overhead, which dominates when most tiles have two or three members.
    """

    def process_partition(batches: Batches) -> Batches:
        for tiles in _iter_complete_tiles(batches):
            yield from func(tiles).to_batches()

    return (
        members.repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "side")
        .mapInArrow(process_partition, schema)
    )
