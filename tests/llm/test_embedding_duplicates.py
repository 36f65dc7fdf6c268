"""Tests for embedding deduplication against a brute-force cosine similarity reference."""

import math
from collections import Counter

import numpy as np
import pytest

from skyledger.llm.embedding_duplicates import embedding_duplicates, link_recall
from tests.llm.corpora import collect_multiset, compute_component_ids

SCHEMA = "vec_id long, embedding array<double>, node string, key string, kept string"


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        [(*row, *["extra"] * 3) for row in rows], SCHEMA
    ).cache()


def brute_force_duplicates(ids, vectors):
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= 0.95
    np.fill_diagonal(adjacency, False)
    records = zip(
        ids,
        adjacency.sum(axis=1).tolist(),
        compute_component_ids(ids, zip(*adjacency.nonzero())),
    )
    return [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, n_links, component_id in records
    ]


def rotate_vectors(rng, vectors, cosine, scales=1):
    """Return random unit vectors at the given cosine to the inputs, with per-axis noise ``scales``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape) * scales
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_recall_is_high_near_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(1500, 64))
    vectors = np.vstack([originals, rotate_vectors(rng, originals, 0.9501)])
    vectors = np.vstack([vectors, rotate_vectors(rng, originals[:500], 0.9499)])
    expected = [
        n_links
        for _, n_links, *_ in brute_force_duplicates(range(len(vectors)), vectors)
    ]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = embedding_duplicates(embeddings_df)
    actual = sorted(result_df.collect())
    assert all(
        row.n_links <= n_links for row, n_links in zip(actual, expected, strict=True)
    )
    recall = sum(row.n_links for row in actual) / sum(expected)
    assert link_recall(embeddings_df, result_df, every=1) == recall >= 0.97


@pytest.mark.parametrize(
    "variances",
    [
        1 / np.arange(1, 385),
        1 / np.arange(1, 769),
        np.arange(64) < 8,
        np.arange(384) < 12,
    ],
    ids=["falling over 384", "falling over 768", "8 of 64", "12 of 384"],
)
def test_recall_is_high_for_anisotropic_embeddings(spark, record_property, variances):
    rng = np.random.default_rng(3)
    scales = np.sqrt(variances, dtype=float)
    originals = rng.normal(size=(1500, len(scales))) * scales
    vectors = np.vstack([originals, rotate_vectors(rng, originals, 0.9501, scales)])
    expected = [
        n_links
        for _, n_links, *_ in brute_force_duplicates(range(len(vectors)), vectors)
    ]
    actual = sorted(
        embedding_duplicates(
            make_embeddings_df(spark, enumerate(vectors.tolist()))
        ).collect()
    )
    assert all(
        row.n_links <= n_links for row, n_links in zip(actual, expected, strict=True)
    )
    recall = sum(row.n_links for row in actual) / sum(expected)
    record_property("recall", recall)
    assert recall >= 0.97


def test_infinite_border_matches_brute_force_on_skewed_and_edge_case_rows(crowded):
    rng = np.random.default_rng(2)
    random_vectors = rng.normal(size=(250, 4))
    dense_cluster = rotate_vectors(rng, np.tile(random_vectors[0], (120, 1)), 0.999)
    vectors = np.vstack(
        [
            random_vectors,
            dense_cluster,
            np.tile(random_vectors[1], (60, 1)),
            random_vectors[2:5] * 7,
        ]
    )
    ids = [*rng.permutation(len(vectors) - 2).tolist(), 3, None]
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [math.nan] * 4,
        [-math.inf] * 4,
    ] * 2
    low_dim_rows = [(-1, [1e200, 1e200]), (-2, [1e-200, 1.1e-200]), (-3, [1.0, 0.0])]
    rows = [
        *zip(ids, vectors.tolist()),
        *enumerate(invalid_vectors, 1000),
        *low_dim_rows,
    ]

    expected = brute_force_duplicates(ids, vectors)
    expected += [
        (vec_id, 0, vec_id, True)
        for vec_id in (-3, *range(1000, 1000 + len(invalid_vectors)))
    ]
    expected += [(-1, 1, -2, False), (-2, 1, -2, True)]
    result_df = embedding_duplicates(
        make_embeddings_df(crowded, rows), border=math.inf, block_vectors=16
    )
    assert collect_multiset(result_df, "*") == Counter(expected)
