"""Tests for SetSketch properties, and near-duplicate groups against brute-force comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from skyledger.llm.jobs import near_duplicate_groups
from skyledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from skyledger.llm.set_sketch import SetSketch
from tests.llm.corpora import (
    collect_multiset,
    documents,
    random_words,
    compute_component_ids,
    read_stored_rows,
    split_words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_duplicates(rows, shingle_size):
    ids, shingle_sets = [row[0] for row in rows], []
    for words in (split_words(row[1]) for row in rows):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)) > 0
        and 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    records = zip(ids, shingle_sets, compute_component_ids(ids, edges))
    return Counter(
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for doc_id, shingles, component_id in records
    )


def random_elements(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def test_union_sketch_equals_elementwise_max_of_sketches():
    elements = random_elements(1, 3000)
    subset_sketches = SetSketch(240).summarize(elements, np.array([1, 0, 40, 2959]))
    (union_sketch,) = SetSketch(240).summarize(elements[::-1], np.array([3000]))
    assert (subset_sketches.max(axis=0) == union_sketch).all()
    assert not subset_sketches[1].any()


@pytest.mark.parametrize(
    "common, left, right", [(4, 0, 1), (80, 10, 10), (300, 600, 100)]
)
def test_joint_estimate_approximates_jaccard_similarity(common, left, right):
    sketch = SetSketch(240)
    union_size = common + left + right
    num_trials = 200
    elements = random_elements(2, num_trials * union_size).reshape(
        num_trials, union_size
    )
    sizes = np.full(num_trials, common + left), np.full(num_trials, common + right)
    comparison = sketch.compare(
        sketch.summarize(elements[:, : common + left].ravel(), sizes[0]),
        sketch.summarize(elements[:, left:].ravel(), sizes[1]),
        *sizes,
    )
    assert comparison.estimate().mean() == pytest.approx(common / union_size, abs=0.01)
    assert comparison.estimate().std() < 0.035
    assert set(comparison.may_reach(0.8)) == {common / union_size >= 0.8}


def test_sample_document_groups_match_brute_force(spark, sample_tables):
    expected = brute_force_duplicates(
        read_stored_rows(sample_tables, "documents", "doc_id", "text"), 2
    )
    assert (
        collect_multiset(near_duplicate_groups(spark, sample_tables), *COLUMNS)
        == expected
    )


def test_groups_match_brute_force_on_skewed_and_edge_case_rows(crowded):
    rng = random.Random(3)
    passage, chain_words, long_doc = (
        random_words(rng, count) for count in (200, 400, 150_000)
    )
    texts = [None, "", " \t\n", "One", "oNE ", "É", "é", "a\u00a0b", "a b"]
    texts += ["a b c d e", "a b c d e f"]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[9000:]),
        " ".join(long_doc[:90_000] + long_doc[:90_000:-1]),
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 340, 5)]
    texts += ["the same old text"] * 70
    # These pairs all share a passage, so they fill LSH buckets but miss the similarity threshold.
    for _ in range(40):
        words = passage + random_words(rng, 27)
        texts += [" ".join(words), " ".join(words[:-22] + random_words(rng, 26))]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (1, "another text"),
        (None, "one"),
        (None, "no id"),
    ]

    result_df = near_duplicates(
        documents(crowded, rows), SimilarityConfig(shingle_words=2, block_texts=16)
    )
    assert collect_multiset(result_df, *COLUMNS) == brute_force_duplicates(rows, 2)


def test_keeps_one_row_per_duplicate_group(crowded):
    words = random_words(random.Random(4), 100)
    original = " ".join(words)
    edited = " ".join([*words, "more"])
    reordered = " ".join(words[i ^ 4] for i in range(96))
    expected = [
        (1, edited),
        (2, None),
        (3, None),
        (7, reordered),
        (None, "no id"),
        (5, "by itself"),
    ]
    rows = [
        *expected,
        (1, edited),
        (None, original),
        *[(doc_id, original) for doc_id in range(5, 60)],
    ]
    docs_df = documents(crowded, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(expected)


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
