"""Tests for pair generation within buckets, regardless of how tiles span Arrow batches."""

from collections import Counter
from itertools import combinations

import pyarrow as pa

from skyledger.llm.staging import prepare_workers
from skyledger.llm.tiles import replicate_to_tiles, map_tiles, get_tile_pairs
from tests.llm.corpora import collect_multiset


def test_generates_each_candidate_pair_exactly_once(crowded):
    bucket_sizes = [1, 2, 2, 3, 5, 90]
    members = [
        (bucket, int(i % 3 > 0), 100 * bucket + i, 1)
        for bucket, size in enumerate(bucket_sizes)
        for i in range(size)
    ]

    def generate_pairs(tiles: pa.Table) -> pa.Table:
        node_pairs = tiles["node"].to_numpy()[get_tile_pairs(tiles)]
        return pa.table({"a": node_pairs.min(axis=0), "b": node_pairs.max(axis=0)})

    prepare_workers(crowded)
    members_df = crowded.createDataFrame(
        members, "bucket long, kind int, node long, weight long"
    )
    tiles_df = replicate_to_tiles(members_df, [(0, 1), (1, 1)], block_weight=25)
    assert collect_multiset(
        map_tiles(tiles_df, generate_pairs, "a long, b long"), "a", "b"
    ) == Counter(
        (a, b)
        for (bucket, kind, a, _), (other_bucket, other_kind, b, _) in combinations(
            members, 2
        )
        if bucket == other_bucket and kind + other_kind > 0
    )
