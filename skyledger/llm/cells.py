"""Spherical k-means for partitioning vectors into Voronoi cells by cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from skyledger.llm.batches import Batches
from skyledger.llm.staging import Store

MAX_CENTROID_BYTES = 64 << 20
SAMPLE_PER_CELL = 32
KMEANS_ITERATIONS = 4
_PRODUCTS_PER_BLOCK = 1 << 20
_SPREAD_SAMPLE_SIZE = 256


def to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix.

    Each row is scaled exactly, by a power of two, to keep products from overflowing or underflowing.
    """
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def iter_normalized_blocks(
    batches: Batches, num_cells: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield ``(block, unit vectors)`` pairs small enough to multiply by the centroid matrix."""
    block_size = max(1, _PRODUCTS_PER_BLOCK // num_cells)
    for batch in batches:
        for start in range(0, len(batch), block_size):
            block = batch.slice(start, block_size)
            yield block, _l2_normalize(to_scaled_matrix(block["embedding"]))


def _deduplicate_centroids(centroids: np.ndarray, max_cosine: float) -> np.ndarray:
    """Drop centroids close to an earlier one, so near-duplicates don't span many cells."""
    keep_masks = []
    for rows in np.array_split(
        range(len(centroids)), 1 + len(centroids) ** 2 // _PRODUCTS_PER_BLOCK
    ):
        is_close = centroids[rows] @ centroids.T >= max_cosine
        keep_masks.append(
            ~(is_close & (np.arange(len(centroids)) < rows[:, None])).any(axis=1)
        )
    return centroids[np.concatenate(keep_masks)]


def _update_centroids(sample_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Update each centroid to the normalized mean of the unit vectors assigned to it."""
    centroids_bc = sample_df.sparkSession.sparkContext.broadcast(centroids)

    def compute_partial_sums(batches: Batches) -> Batches:
        sums = np.zeros_like(centroids_bc.value)
        for _, unit_vectors in iter_normalized_blocks(batches, len(sums)):
            np.add.at(
                sums, (unit_vectors @ centroids_bc.value.T).argmax(axis=1), unit_vectors
            )
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"entry": flat_indices, "total": sums.ravel()[flat_indices]}
        )

    partial_sums_df = sample_df.mapInArrow(
        compute_partial_sums, "entry long, total double"
    )
    flat_indices, totals = (
        partial_sums_df.groupBy("entry").sum("total").toArrow().columns
    )
    centroids_bc.destroy()
    sums = np.zeros(centroids.size)
    sums[flat_indices.to_numpy()] = totals.to_numpy()
    sums = sums.reshape(centroids.shape)
    return _l2_normalize(
        np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 1e-9, sums, centroids)
    )


def _rms_projection(points: np.ndarray, normals: np.ndarray) -> float:
    """Return the RMS projection of centered points onto the normals, divided by their RMS norm."""
    centered = points - points.mean(axis=0)
    total = np.square(centered).sum() * len(normals)
    return math.sqrt(np.square(centered @ normals.T).sum() / total) if total else 0.0


def _estimate_spreads(
    sample_df: DataFrame, centroids: np.ndarray, global_sample: np.ndarray
) -> np.ndarray:
    """Estimate the typical projection of a unit displacement onto each cell's boundary normals.

    Only boundaries with the members' second-nearest cells are used. Near-duplicates may vary like
    the cell's members or like ``global_sample``, so both are measured and the larger value is kept.
    The result is floored at the value for a displacement in a random direction.
    """
    spreads = np.full(len(centroids), 1 / math.sqrt(centroids.shape[1]))
    if len(centroids) == 1:
        return spreads
    arrays_bc = sample_df.sparkSession.sparkContext.broadcast(
        (centroids, global_sample)
    )

    def assign_cells(batches: Batches) -> Batches:
        centroids, _ = arrays_bc.value
        for block, unit_vectors in iter_normalized_blocks(batches, len(centroids)):
            cell_ids, neighbor_ids = np.argpartition(
                -unit_vectors @ centroids.T, 1, axis=1
            )[:, :2].T
            yield pa.record_batch(
                [block[0], cell_ids, neighbor_ids],
                names=["embedding", "home", "beyond"],
            )

    def compute_spread(cell: pa.Table) -> pa.Table:
        centroids, global_sample = arrays_bc.value
        cell_id = cell["home"][0].as_py()
        members = cell["embedding"].combine_chunks()
        normals = _l2_normalize(
            centroids[cell_id] - centroids[np.unique(cell["beyond"])]
        )
        spread = max(
            _rms_projection(_l2_normalize(to_scaled_matrix(members)), normals),
            _rms_projection(global_sample, normals),
        )
        return pa.table({"home": [cell_id], "spread": [spread]})

    schema = StructType([*sample_df.schema]).add("home", "long").add("beyond", "long")
    by_cell = sample_df.mapInArrow(assign_cells, schema).groupBy("home")
    cell_ids, estimates = (
        by_cell.applyInArrow(compute_spread, "home long, spread double")
        .toArrow()
        .columns
    )
    arrays_bc.destroy()
    np.maximum.at(spreads, cell_ids.to_numpy(), estimates.to_numpy())
    return spreads


def fit_cells(
    vectors_df: DataFrame,
    num_vectors: int,
    dimensions: int,
    max_cosine: float,
    store: Store,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit unit centroids and their spreads to ``num_vectors`` distinct ``embedding`` values.

    The centroid count is about ``2 * sqrt(num_vectors)``, which balances assignment and comparison
    costs, and is capped to fit in ``MAX_CENTROID_BYTES``. Training uses a hash-based sample of
    about ``SAMPLE_PER_CELL`` vectors per centroid.
    """
    num_cells = max(
        1, min(2 * math.isqrt(num_vectors), MAX_CENTROID_BYTES // (8 * dimensions))
    )
    bucket = pmod(xxhash64("embedding"), lit(num_vectors))
    sample_df = store(
        vectors_df.filter(bucket < num_cells * SAMPLE_PER_CELL).select("embedding")
    )
    seed_table = (
        sample_df.orderBy(xxhash64("embedding"))
        .limit(num_cells + _SPREAD_SAMPLE_SIZE)
        .toArrow()
    )
    seed_vectors = _l2_normalize(
        to_scaled_matrix(seed_table["embedding"].combine_chunks())
    )
    centroids = _deduplicate_centroids(seed_vectors[:num_cells], max_cosine)
    for _ in range(KMEANS_ITERATIONS):
        centroids = _deduplicate_centroids(
            _update_centroids(sample_df, centroids), max_cosine
        )
    return centroids, _estimate_spreads(
        sample_df, centroids, seed_vectors[-_SPREAD_SAMPLE_SIZE:]
    )
