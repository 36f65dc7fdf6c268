"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute each text's SetSketch in one pass. Documents with the same shingle set become one *node*.
2. Assign nodes that match on a full band of registers to the same locality-sensitive hashing
   (LSH) *bucket*.
3. Compare each bucket member with the bucket's *pivot*. This connects a near-duplicate cluster of
   any size with a few comparisons per member.
4. Compare bucket members that are still in different components, tile by tile. Pairs within a
   component cannot change the result, so they are safely skipped.

Each comparison starts with a likelihood test on the sketches. Texts are fetched and full shingle
sets intersected only for the pairs that pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh3_128_digest

from skyledger.llm.balance import skew_join, find_skewed_keys
from skyledger.llm.batches import (
    Batches,
    TokenizedTexts,
    sizes_to_offsets,
    byte_lengths,
    split_to_binary_array,
    concat_bytes,
    iter_text_chunks,
)
from skyledger.llm.corpus import deduplicate_by_key, packed, text_digest
from skyledger.llm.groups import label_components, with_component, with_label
from skyledger.llm.set_sketch import REGISTER_DTYPE, SetSketch
from skyledger.llm.staging import Store, prepare_workers, scratch_tables
from skyledger.llm.tiles import (
    TILE_KEYS,
    replicate_to_tiles,
    map_tiles,
    get_tile_pairs,
    tile_offsets,
)
from skyledger.operators.joins import salted_join
from skyledger.operators.sieve import BloomFilter
from skyledger.workspace import checkpoint

# Bytes of text per additional unit of weight when sizing blocks.
_BYTES_PER_WEIGHT = 4096
_PAIRS_PER_STEP = 1024
_ANY_BAND = -1
_CANDIDATE_SCHEMA = (
    "bucket long, left_block long, right_block long, side int, "
    "node long, label long, text_key binary, partners array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s**band_size)**bands``.
    With the defaults, that is 5 in a million at 0.8, and less than 1 in 10^13 at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_size: int = 6
    block_texts: int = 256

    def __post_init__(self) -> None:
        sizes = (self.shingle_words, self.bands, self.band_size, self.block_texts)
        if min(sizes) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"sizes must be positive and the threshold within (0, 1]: {self}"
            )

    @property
    def sketch(self) -> SetSketch:
        return SetSketch(self.bands * self.band_size)


def _sketch_texts(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts.of(pc.ascii_lower(chunk["text"]))
        hashes, _ = words.phrase_hashes(similarity.shingle_words)
        shingle_sets = []
        for text_hashes in np.split(hashes, np.cumsum(words.per_text)[:-1]):
            ordered = np.sort(
                text_hashes[: max(1, len(text_hashes) - similarity.shingle_words + 1)]
            )
            shingle_sets.append(
                np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
            )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        keys = [
            xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ]
        registers = similarity.sketch.summarize(np.concatenate(shingle_sets), sizes)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_key": chunk["text_key"],
                "set_key": pa.array(keys, pa.binary()),
                "n_shingles": sizes,
                "weight": 1 + byte_lengths(chunk["text"]) // _BYTES_PER_WEIGHT,
                "registers": split_to_binary_array(
                    registers, np.arange(len(shingle_sets) + 1) * registers.shape[1]
                ),
            }
        )


def _find_candidate_pairs(similarity: SimilarityConfig, tiles: pa.Table) -> np.ndarray:
    """Return the left and right row indices of cross-component pairs that pass the sketch test.

    A pair that shares several buckets is only compared in the first one.
    """
    labels, sizes, band = (
        tiles[name].to_numpy() for name in ("label", "n_shingles", "band")
    )
    a, b = tile_pairs = get_tile_pairs(tiles)
    size_ratio = np.minimum(sizes[a], sizes[b]) / np.maximum(sizes[a], sizes[b])
    tile_pairs = tile_pairs[
        :, (labels[a] != labels[b]) & (size_ratio > similarity.threshold - 1e-9)
    ]

    registers = concat_bytes(tiles["registers"].combine_chunks()).view(REGISTER_DTYPE)
    band_values = split_to_binary_array(
        registers, np.arange(0, len(registers) + 1, similarity.band_size)
    )
    buckets = band_values.dictionary_encode().indices.to_numpy().reshape(len(tiles), -1)
    is_earlier_band = np.arange(similarity.bands) < band[:, None]
    registers = registers.reshape(len(tiles), -1)
    candidates = []
    for pairs in np.array_split(
        tile_pairs, 1 + tile_pairs.shape[1] // _PAIRS_PER_STEP, axis=1
    ):
        a, b = pairs
        a, b = pairs = pairs[
            :, ~((buckets[a] == buckets[b]) & is_earlier_band[a]).any(axis=1)
        ]
        comparison = similarity.sketch.compare(
            registers[a], registers[b], sizes[a], sizes[b]
        )
        candidates.append(pairs[:, comparison.may_reach(similarity.threshold)])
    return np.concatenate(candidates, axis=1)


def _select_candidates(similarity: SimilarityConfig, tiles: pa.Table) -> pa.Table:
    """Return the tile rows that belong to a candidate pair.

    The left row of each pair lists the right row's node in ``partners``.
    """
    a, b = _find_candidate_pairs(similarity, tiles)
    offsets = sizes_to_offsets(np.bincount(a, minlength=len(tiles)))
    partners = pa.ListArray.from_arrays(offsets, tiles["node"].to_numpy()[b])
    members = tiles.select([*TILE_KEYS, "side", "node", "label", "text_key"])
    return members.append_column("partners", partners).take(np.union1d(a, b))


def _verify_candidates(similarity: SimilarityConfig, tiles: pa.Table) -> pa.Table:
    """Verify candidate pairs by exact Jaccard similarity.

    Only the edges needed to connect the components within each tile are returned.
    """
    numerator, denominator = Fraction(str(similarity.threshold)).as_integer_ratio()
    nodes = tiles["node"].to_pylist()
    partners = tiles["partners"].combine_chunks()
    texts = tiles["text"].combine_chunks()
    labels = tiles["label"].to_numpy().copy()

    @cache
    def get_shingles(row: int) -> set[bytes]:
        words = texts[row].as_buffer().to_pybytes().lower().split()
        shifted = [
            words[offset:]
            for offset in range(min(similarity.shingle_words, len(words)))
        ]
        return set(map(b" ".join, zip(*shifted)))

    def meets_threshold(a: int, b: int) -> bool:
        overlap = len(get_shingles(a) & get_shingles(b))
        return (
            overlap * denominator
            >= (len(get_shingles(a)) + len(get_shingles(b)) - overlap) * numerator
        )

    edges = []
    for start, stop in pairwise(tile_offsets(tiles).tolist()):
        row_by_node = {nodes[row]: row for row in range(start, stop)}
        tile_labels = labels[start:stop]
        for a in range(start, stop):
            for b in map(row_by_node.get, partners[a].values.to_numpy().tolist()):
                if labels[a] != labels[b] and meets_threshold(a, b):
                    tile_labels[tile_labels == labels[b]] = labels[a]
                    edges.append((nodes[a], nodes[b]))
        get_shingles.cache_clear()
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """LSH search that groups sketched nodes into connected components."""

    docs: DataFrame
    nodes: DataFrame
    similarity: SimilarityConfig
    store: Store

    def labels(self) -> DataFrame:
        """Return ``(node, label)`` for every node with at least one edge."""
        members = self._bucket_members()
        pivot_edges = self._links(self._pivot_tiles(members))
        labels = label_components(pivot_edges)
        extra_edges = self._links(
            self._remaining_tiles(self.store(with_label(members, labels)))
        )
        return (
            labels
            if extra_edges.isEmpty()
            else label_components(pivot_edges.union(extra_edges))
        )

    def _bucket_members(self) -> DataFrame:
        """Return ``(bucket, band, node, weight, pivot)`` for every non-pivot bucket member."""
        band_bytes = self.similarity.band_size * REGISTER_DTYPE.itemsize
        buckets = [
            xxhash64(
                lit(band), substring("registers", 1 + band * band_bytes, band_bytes)
            )
            for band in range(self.similarity.bands)
        ]
        exploded_buckets = posexplode(array(buckets)).alias("band", "bucket")
        members = self.nodes.select("node", "weight", exploded_buckets)
        shared_buckets = self.store(
            members.groupBy("bucket")
            .agg(F.min("node").alias("pivot"), count("*").alias("size"))
            .filter("size > 1")
            .drop("size")
        )
        candidate_members, _ = BloomFilter.of(shared_buckets, ["bucket"]).split(members)
        members_with_pivot = skew_join(
            self.store(candidate_members), shared_buckets, ["bucket"]
        )
        return self.store(members_with_pivot.filter("node <> pivot"))

    def _pivot_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles that pair each pivot with every node in its buckets."""
        pivot_groups = members.selectExpr(
            "pivot AS bucket",
            "stack(2, 0, pivot, 1L, 1, node, weight) AS (kind, node, weight)",
        )
        tiles = replicate_to_tiles(
            self.store(pivot_groups.distinct()), [(0, 1)], self.similarity.block_texts
        )
        return tiles.withColumns({"label": col("node"), "band": lit(_ANY_BAND)})

    def _remaining_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles for multi-label buckets, skipping pairs within each one's largest group."""
        multi_label_buckets = (
            members.groupBy("bucket", "label")
            .count()
            .groupBy("bucket")
            .agg(
                expr("max(struct(count, label)).label AS largest"),
                expr("count(*) AS labels"),
            )
            .filter("labels > 1")
        )
        unresolved = skew_join(members, multi_label_buckets, ["bucket"]).selectExpr(
            "bucket", "int(label <> largest) AS kind", "node", "weight", "label", "band"
        )
        return replicate_to_tiles(
            self.store(unresolved), [(0, 1), (1, 1)], self.similarity.block_texts
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Find verified edges ``(a, b)`` within tiles.

        Bloom filters prune unneeded sketches and texts before the joins to avoid shuffling them.
        """
        similarity = self.similarity
        tiles = self.store(tiles)
        sketches = self.nodes.select("node", "text_key", "n_shingles", "registers")
        sketches, _ = BloomFilter.of(tiles, ["node"]).split(sketches)
        with_sketches = tiles.join(sketches, "node")
        candidates = self.store(
            map_tiles(
                with_sketches,
                partial(_select_candidates, similarity),
                _CANDIDATE_SCHEMA,
            )
        )
        texts = self.docs.select(text_digest().alias("text_key"), "text")
        texts, _ = BloomFilter.of(candidates, ["text_key"]).split(texts)
        with_texts = candidates.join(texts.dropDuplicates(["text_key"]), "text_key")
        return self.store(
            map_tiles(
                with_texts, partial(_verify_candidates, similarity), "a long, b long"
            )
        )


def _find_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long"), "text", text_digest().alias("text_key")
    )
    sketches = texts.mapInArrow(
        partial(_sketch_texts, similarity),
        "doc_id long, text_key binary, set_key binary, "
        "n_shingles long, weight long, registers binary",
    )
    with scratch_tables(docs.sparkSession, "near-duplicates") as store:
        sketches = store(sketches)
        nodes = store(
            sketches.filter("n_shingles > 0")
            .groupBy("set_key")
            .agg(
                F.min("doc_id").alias("first_id"),
                count("*").alias("copies"),
                F.min(struct("weight", "text_key", "n_shingles", "registers")).alias(
                    "lightest"
                ),
            )
            .select("set_key", "first_id", "copies", "lightest.*")
            .withColumn("node", monotonically_increasing_id())
        )
        labels = _NearDuplicateSearch(docs, nodes, similarity, store).labels()
        components = with_component(
            nodes.select("set_key", "node", "first_id", "copies"), labels
        )
        rows = sketches.select("doc_id", "text_key", "set_key", "n_shingles")
        return checkpoint(
            skew_join(rows, components, ["set_key"], "left").selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(component_id, doc_id) AS component_id",
                "coalesce(component_id, doc_id) <=> doc_id AS kept",
                "coalesce(component_size, 1) AS component_size",
                "if(component_size > 1, text_key, NULL) AS text_key",
                "label",
            )
        )


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept, component_size)`` for each row of ``docs``.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size
    yields one shingle of all its words; null or blank text has no shingles and never matches.
    ``component_id`` is the smallest ID in the connected component, and ``kept`` flags the rows
    with that ID. Each row is compared on its own full text, even if its ID is duplicated or null.
    ``component_id`` is null only if every ID in the component is null.
    """
    return _find_components(docs, similarity).drop("text_key", "label")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicates` component, preserving all columns.

    The row with the smallest ID is kept, with ties broken by content. Rows with no words are
    always kept.
    """
    duplicates = _find_components(docs, similarity).filter("component_size > 1")
    assignments = duplicates.select("text_key", "label", "component_id").distinct()
    candidates, unique_docs = BloomFilter.of(duplicates, ["text_key"]).split(
        packed(docs, text_key=text_digest())
    )
    skewed_keys = find_skewed_keys(duplicates, ["text_key"])
    labeled = salted_join(candidates, assignments, ["text_key"], "left", skewed_keys)
    labeled = checkpoint(labeled.filter("label IS NULL OR row.doc_id <=> component_id"))
    return (
        unique_docs.select("row")
        .union(labeled.filter("label IS NULL").select("row"))
        .union(deduplicate_by_key(labeled.filter("label IS NOT NULL"), "label"))
        .select("row.*")
    )
