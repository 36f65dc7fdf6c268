"""Near-duplicate detection for embeddings by cosine similarity.

Identical vectors collapse into one *node*. Spherical k-means assigns each node a home cell, and a
node near a boundary is also replicated to the adjacent cell as a *guest*. Within a cell, tiles of
nodes are compared by matrix multiplication. *Core* nodes lie within half the threshold angle of
their centroid, so they are all linked to each other. Those links are counted without comparison,
which keeps the cost of a dense cluster of near duplicates linear in its size.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from skyledger.llm.balance import skew_join
from skyledger.llm.batches import Batches, sizes_to_offsets
from skyledger.llm.cells import fit_cells, to_scaled_matrix, iter_normalized_blocks
from skyledger.llm.groups import label_components, with_component
from skyledger.llm.staging import Store, prepare_workers, scratch_tables
from skyledger.llm.tiles import TILE_KEYS, replicate_to_tiles, get_tile_sides
from skyledger.workspace import checkpoint

MIN_COSINE = 0.95
BOUNDARY_MARGIN = 1.25
BLOCK_VECTORS = 1024

_CORE, _RESIDENT, _GUEST = range(3)
_PAIRINGS = [
    (_CORE, _RESIDENT),
    (_CORE, _GUEST),
    (_RESIDENT, _RESIDENT),
    (_RESIDENT, _GUEST),
]
# array_contains never returns false for an array with nulls, so the NaN check rejects those too.
_IS_VALID_EMBEDDING = """
    NOT array_contains(embedding, float('nan'))
    AND array_min(embedding) > float('-inf') AND array_max(embedding) < float('inf')
    AND (array_min(embedding) < 0 OR array_max(embedding) > 0)
"""


def _assign_cells_in_batches(
    shared: Broadcast[tuple[np.ndarray, ...]],
    min_cosine: float,
    border: float,
    batches: Batches,
) -> Batches:
    centroids, spreads = shared.value
    # A link that crosses a boundary always has an endpoint within half its length of the boundary.
    cell_margins = math.sqrt(2 - 2 * min_cosine) * np.minimum(0.5, border * spreads)
    for block, unit_vectors in iter_normalized_blocks(batches, len(centroids)):
        cosines = unit_vectors @ centroids.T
        home_cells = cosines.argmax(axis=1)
        max_cosines = cosines.max(axis=1)
        centroid_distances = np.sqrt(
            (2 - 2 * centroids[home_cells] @ centroids.T).clip(0)
        )
        margins = np.maximum(cell_margins[home_cells, None], cell_margins)
        is_near = max_cosines[:, None] - cosines <= margins * centroid_distances + 1e-12
        cells = pa.ListArray.from_arrays(
            sizes_to_offsets(is_near.sum(axis=1)), is_near.nonzero()[1]
        )
        is_core = max_cosines > math.sqrt((1 + min_cosine) / 2) + 1e-9
        input_cols = {name: block[name] for name in ("node", "copies")}
        yield pa.record_batch(
            input_cols | {"home": home_cells, "cells": cells, "is_core": is_core}
        )


def _assign_cells(
    nodes: DataFrame, min_cosine: float, border: float, store: Store
) -> DataFrame:
    """Assign nodes to cells and return ``(node, copies, home, cells, is_core)``.

    Only vectors of the most common length are clustered. Every other length gets a single cell.
    """
    length = size("embedding")
    length_counts = (
        nodes.groupBy(length.alias("length")).count().orderBy(desc("count"), "length")
    )
    dimensions, count = length_counts.first() or (0, 0)
    fallback_cell = -length.cast("long")
    fallback_cols = {
        "home": fallback_cell,
        "cells": array(fallback_cell),
        "is_core": lit(False),
    }
    assignments = (
        nodes.filter(length != dimensions)
        .withColumns(fallback_cols)
        .select("node", "copies", *fallback_cols)
    )
    if count:
        nodes_to_cluster = nodes.filter(length == dimensions).select(
            "node", "copies", "embedding"
        )
        cells = fit_cells(nodes_to_cluster, count, dimensions, min_cosine, store)
        broadcast_cells = nodes.sparkSession.sparkContext.broadcast(cells)
        assign_batches = partial(
            _assign_cells_in_batches, broadcast_cells, min_cosine, border
        )
        schema = "node long, copies long, home long, cells array<long>, is_core boolean"
        assignments = assignments.union(
            nodes_to_cluster.mapInArrow(assign_batches, schema)
        )
    return store(assignments)


def _find_roots(num_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots = np.arange(num_rows)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _find_similar_pairs(
    tile: pa.Table, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    left, right, is_pair = get_tile_sides(tile)
    vectors = to_scaled_matrix(tile["embedding"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    rows, columns = np.nonzero(is_pair & (cosines >= min_cosine))
    return left[rows], right[columns]


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return ``(node, partners, root)``: linked row counts and component roots within a tile."""
    src, dst = _find_similar_pairs(tile, min_cosine)

    # Guests are always on the right side. If two nodes are replicated to each other's home cell,
    # count the pair only in the cell with the lower id.
    home_cells = tile["home"].to_numpy()
    cells = tile["cells"].combine_chunks()
    membership_keys = (
        cells.flatten().to_numpy() * len(tile) + cells.value_parent_indices().to_numpy()
    )
    is_redundant = home_cells[dst] < home_cells[src]
    is_redundant[is_redundant] = np.isin(
        (home_cells[dst] * len(tile) + src)[is_redundant], membership_keys
    )
    src, dst = src[~is_redundant], dst[~is_redundant]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    roots = nodes[_find_roots(len(tile), src, dst)]
    link_stats = pa.table(
        {"node": nodes, "partners": degrees.astype(np.int64), "root": roots}
    )
    return link_stats.filter(degrees > 0)


def _compute_links(
    nodes: DataFrame, assignments: DataFrame, min_cosine: float, block_vectors: int
) -> DataFrame:
    """Return partial ``(node, partners, root)`` results that count each link once per endpoint."""
    kind = f"CASE WHEN bucket <> home THEN {_GUEST} WHEN is_core THEN {_CORE} ELSE {_RESIDENT} END"
    members = assignments.withColumn("bucket", explode("cells")).selectExpr(
        "bucket", f"{kind} AS kind", "node", "1 AS weight", "home", "cells"
    )
    schema = "node long, partners long, root long"
    tile_links = (
        replicate_to_tiles(members, _PAIRINGS, block_vectors)
        .join(nodes.select("node", "embedding", "copies"), "node")
        .groupBy(*TILE_KEYS)
        .applyInArrow(lambda tile: _compare_tile(tile, min_cosine), schema)
    )
    core = assignments.filter("is_core").select("node", "home", "copies")
    totals = core.groupBy("home").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    core_links = skew_join(core, totals, ["home"]).selectExpr(
        "node", "total - copies", "root"
    )
    return tile_links.union(core_links)


def embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    border: float = BOUNDARY_MARGIN,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Rows are linked if their double-precision cosine similarity is at least ``min_cosine``.
    ``n_links`` counts a row's direct neighbours, ``component_id`` is the smallest id in its
    connected component, and ``kept`` flags the rows with that id.

    There are no false positives. A link is missed only if it crosses a cell boundary and neither
    endpoint is replicated to the other's cell. ``border`` sets the replication margin, as a
    multiple of how far the longest link typically extends across that boundary. This is estimated
    from the data, so margins widen where the vectors vary in few directions. Use
    :func:`link_recall` to measure the default's recall. ``math.inf`` finds every link at the cost
    of more replication.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links.
    Vectors of different lengths are never linked. Each row is matched on its own vector, even if
    its id is duplicated or null. Identical vectors are detected by a 128-bit hash.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    prepare_workers(vectors.sparkSession)
    hashes = [F.hex(xxhash64(lit(seed), "embedding")) for seed in range(2)]
    key = when(expr(_IS_VALID_EMBEDDING), concat_ws("-", *hashes))
    keyed = vectors.select(col("vec_id").cast("long"), "embedding", key.alias("key"))
    with scratch_tables(vectors.sparkSession, "embedding-duplicates") as store:
        nodes = store(
            keyed.filter(_IS_VALID_EMBEDDING)
            .groupBy("key")
            .agg(
                F.min("vec_id").alias("first_id"),
                F.count("*").alias("copies"),
                any_value("embedding").alias("embedding"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        assignments = _assign_cells(nodes, min_cosine, border, store)
        link_stats = store(
            _compute_links(nodes, assignments, min_cosine, block_vectors)
        )
        labels = label_components(
            link_stats.filter("node <> root").selectExpr("node AS a", "root AS b")
        )
        degrees = link_stats.groupBy("node").agg(F.sum("partners").alias("partners"))
        labelled_nodes = with_component(
            nodes.drop("embedding").join(degrees, "node", "left"), labels
        )
        row_keys = store(keyed.drop("embedding"))
        return checkpoint(
            skew_join(row_keys, labelled_nodes, ["key"], "left").selectExpr(
                "vec_id",
                "coalesce(partners, 0) + coalesce(copies - 1, 0) AS n_links",
                "coalesce(component_id, vec_id) AS component_id",
                "coalesce(component_id, vec_id) <=> vec_id AS kept",
            )
        )


def link_recall(
    vectors: DataFrame,
    results: DataFrame,
    min_cosine: float = MIN_COSINE,
    every: int = 50,
) -> float:
    """Estimate the link recall of the ``results`` of :func:`embedding_duplicates`.

    Rows whose id is divisible by ``every`` are compared with all rows, tile by tile, to get the
    ground truth. Returns 1 if they have no true links.
    """
    prepare_workers(vectors.sparkSession)
    is_query = col("vec_id") % every == 0
    valid_vectors = vectors.select("vec_id", "embedding").filter(_IS_VALID_EMBEDDING)
    members = valid_vectors.select(
        size("embedding").alias("bucket"),
        explode(when(is_query, lit([0, 1])).otherwise(lit([1]))).alias("kind"),
        xxhash64("vec_id", "embedding").alias("node"),
        lit(1).alias("weight"),
        "embedding",
    )

    def count_links(tile: pa.Table) -> pa.Table:
        return pa.table({"links": [len(_find_similar_pairs(tile, min_cosine)[0])]})

    tiles = replicate_to_tiles(members, [(0, 1)], BLOCK_VECTORS).groupBy(*TILE_KEYS)
    (links_including_self,) = (
        tiles.applyInArrow(count_links, "links long").agg(F.sum("links")).first()
    )
    true_links = (links_including_self or 0) - valid_vectors.filter(is_query).count()
    (found_links,) = results.filter(is_query).agg(F.sum("n_links")).first()
    return found_links / true_links if true_links else 1.0
