"""Tests for the quality classifier on held-out labels and against brute-force cosine k-NN."""

import random
import zlib

import numpy as np
import pytest

from skyledger.llm.jobs import quality_scores
from skyledger.llm.quality import (
    SHARPNESS,
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpora import documents, random_words, read_stored_rows

LABELS_SCHEMA = "doc_id long, quality int"


def prose(seed, count=60):
    return " ".join(random_words(random.Random(seed), count)).capitalize() + "."


def spam(seed, count=60):
    """Generate synthetic low-quality text."""
    return "!!! ".join(random_words(random.Random(seed), 3) * (count // 3)).upper()


def test_predicts_held_out_labels(spark, sample_tables):
    labels = dict(read_stored_rows(sample_tables, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, sample_tables).collect()
    assert len(rows) == len(read_stored_rows(sample_tables, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_votes_match_brute_force_cosine_knn():
    rng = np.random.default_rng(1)
    examples = rng.normal(size=(3000, 8))
    queries = rng.normal(size=(900, 8))
    examples /= np.linalg.norm(examples, axis=1, keepdims=True)
    labels = rng.integers(0, 2, 3000).astype(float)
    expected = []
    for similarities in queries @ examples.T:
        nearest = np.argsort(-similarities)[:7]
        expected.append(
            np.average(labels[nearest], weights=similarities[nearest] ** SHARPNESS)
        )
    assert QualityModel(np.eye(8), examples, labels, 7).vote(queries) == pytest.approx(
        expected
    )


def test_vote_includes_all_tied_neighbours():
    model = QualityModel(
        np.eye(1), np.ones((4, 1)), np.array([0.0, 1, 1, 1]), neighbours=1
    )
    assert model.vote(np.ones((1, 1))) == 0.75


def test_handles_edge_case_rows_and_labels(crowded):
    training_rows = [(i, (spam, prose)[i % 2](i)) for i in range(80)]
    label_rows = [(i, i % 2) for i in range(80)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (90, 1),
        (99, 0),
    ]
    training_df = documents(
        crowded, [*training_rows, training_rows[3], (90, None), (None, prose(1))]
    )
    model = fit_quality_model(
        training_df, crowded.createDataFrame(label_rows, LABELS_SCHEMA), max_examples=50
    )
    assert 49 <= len(model.labels) <= 50

    mostly_spam = f"{prose(200)} {spam(201, 900_000)}"
    rows = [
        (1, None),
        (2, " "),
        (3, mostly_spam),
        *[(4, prose(202))] * 2,
        (None, prose(203)),
    ]
    docs_df = documents(crowded, rows)
    scores = score_quality(docs_df, model).orderBy("doc_id").collect()
    assert [row.score for row in scores] == [1, 0, 0, 0, 1, 1]
    filtered_df = drop_low_quality(docs_df, model)
    assert (filtered_df.dtypes, filtered_df.count()) == (docs_df.dtypes, 3)


def test_without_labels_only_blank_texts_are_rejected(spark):
    docs_df = documents(spark, [(1, spam(1)), (2, "")])
    model = fit_quality_model(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert sorted(score_quality(docs_df, model).collect()) == [(1, 1, 1), (2, 0, 0)]
