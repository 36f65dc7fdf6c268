"""Tests for HMM forward-backward against path enumeration, and scores against unigram counts."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from skyledger.llm import hmm
from skyledger.llm.jobs import language_model_scores
from skyledger.llm.language_model import score_texts
from skyledger.llm.staging import prepare_workers
from tests.costs import cost_of
from tests.llm.corpora import documents, random_words, read_stored_rows, split_words

RNG = np.random.default_rng(1)
MODEL = hmm.HiddenMarkovModel(
    RNG.dirichlet([1] * 3), RNG.dirichlet([1] * 3, 3), RNG.dirichlet([1] * 4, 3).T
)


def packed(sequences):
    return pa.array(
        [np.array(symbols, hmm.SYMBOL_DTYPE).tobytes() for symbols in sequences]
    )


def assert_matches_reference_counts(actual, rows, is_held_out):
    tokenized_docs = [(doc_id, [*split_words(text), ""]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for t in tokens
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]
    actual = sorted((row[:6] for row in actual), key=str)
    for actual_row, expected_row in zip(actual, sorted(expected, key=str), strict=True):
        assert actual_row[:5] == expected_row[:5] and actual_row[5] == pytest.approx(
            expected_row[5], rel=1e-9, abs=1e-9
        )


@pytest.mark.parametrize("slab_symbols", [2, 9, 1000])
def test_likelihoods_and_counts_equal_sums_over_all_paths(monkeypatch, slab_symbols):
    monkeypatch.setattr(hmm, "SLAB_SYMBOLS", slab_symbols)
    sequences = [[2], [0, 1, 3, 3, 2, 0], [1, 1], [3, 0, 2, 1], [0, 0]]
    likelihoods, counts = [], np.zeros((1 + 3 + 4, 3))
    for symbols in sequences:
        path_probabilities = {
            path: MODEL.initial[path[0]]
            * math.prod(MODEL.transitions[transition] for transition in pairwise(path))
            * MODEL.emissions[symbols, path].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probabilities.values()))
        for path, probability in path_probabilities.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(counts, (row_indices, path * 2), probability / likelihoods[-1])
    assert MODEL.log10_likelihoods(packed(sequences)) == pytest.approx(
        np.log10(likelihoods)
    )
    assert MODEL.expected_counts(packed(sequences)) == pytest.approx(counts)


def test_shuffle_size_does_not_grow_with_partition_count(spark):
    vocab_size = 500
    num_cores = spark.sparkContext.defaultParallelism
    models = []
    sequence = lit(np.arange(vocab_size, dtype=hmm.SYMBOL_DTYPE).tobytes()).alias(
        "symbols"
    )

    def fit(num_partitions):
        sequences_df = spark.range(6 * num_cores, numPartitions=num_partitions).select(
            sequence
        )
        models.append(
            hmm.baum_welch(
                sequences_df, np.full(vocab_size, 1 / vocab_size), 2, passes=1
            )
        )

    prepare_workers(spark)
    assert (
        cost_of(spark, lambda: fit(6 * num_cores))["shuffled"]
        < 1.1 * num_cores * vocab_size
    )
    fit(1)
    assert models[0].emissions == pytest.approx(models[1].emissions)


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_tables):
    actual = language_model_scores(spark, sample_tables).collect()
    rows = read_stored_rows(sample_tables, "documents", "doc_id", "text")
    assert_matches_reference_counts(
        actual, rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1
    )
    assert all(-math.inf < row.score < 0 for row in actual)
    assert np.mean([row.score > row.base_score for row in actual if row.held_out]) > 0.9


def test_join_based_scoring_reflects_word_order_and_handles_edge_cases(crowded):
    rng = random.Random(2)
    rows = [(doc_id, "Tick tick tick tock TOCK tock " * 9) for doc_id in range(40)]
    rows += [(doc_id, " ".join(random_words(rng, 5) * 2)) for doc_id in range(40, 60)]
    rows += [(60, None), (61, ""), (None, "É é"), *[(62, "twice")] * 2]
    rows += [
        (-1, "tick " * 30 + "tock " * 30),
        (-2, "tick tock " * 30),
        (-3, "unseen " * 400_000),
    ]
    docs_df = documents(crowded, rows)
    actual = score_texts(
        docs_df, col("doc_id") < 0, states=4, passes=4, broadcast_tokens=4
    ).collect()
    assert_matches_reference_counts(actual, rows, lambda doc_id: (doc_id or 0) < 0)
    scores = {row.doc_id: row.score for row in actual}
    assert 0 > scores[-1] > scores[-2] > scores[-3] > -math.inf


def test_frequent_words_have_distinct_emission_probabilities(spark):
    # The synthetic vocabulary is too large for 16-bit IDs. All words have the same suffix and
    # frequency, so any that shared a symbol would get the same score.
    words = [f"w{i}ing" for i in range(70_000)]
    texts = [
        " ".join(words[start : start + 100]) for start in range(0, len(words), 100)
    ] * 20
    docs_df = documents(spark, [*enumerate(words, -len(words)), *enumerate(texts)])
    scores_df = score_texts(
        docs_df, col("doc_id") < 0, states=2, passes=1, broadcast_tokens=4
    )
    assert scores_df.filter("held_out").select("score").distinct().count() == len(words)


def test_scores_texts_with_empty_training_set(spark):
    (row,) = score_texts(
        documents(spark, [(1, "two words")]), held_out=True, passes=1
    ).collect()
    assert row == (
        1,
        True,
        3,
        0,
        0,
        pytest.approx(0),
        pytest.approx(-3 * math.log10(4096)),
    )
