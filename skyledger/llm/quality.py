"""Text quality scoring with a weighted k-nearest-neighbours (k-NN) model.

Latent semantic analysis (LSA) of a bounded sample of labelled texts defines a low-dimensional
embedding space. The training examples are broadcast as unit vectors. Each task computes cosine
similarities against all of them in blocks, so the search is exact and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from skyledger.llm.batches import (
    Batches,
    split_to_binary_array,
    concat_bytes,
    iter_text_chunks,
    text_chunk_slices,
)
from skyledger.llm.staging import prepare_workers
from skyledger.llm.text_terms import TERMS, term_vectors

MIN_SCORE = 0.7
MAX_EXAMPLES = 8192
DIMENSIONS = 48
NEIGHBOURS = 15
# Votes are weighted by cosine similarity to this power, so a few close examples outweigh many
# distant ones.
SHARPNESS = 8

_PRODUCTS_PER_BLOCK = 1 << 20
_EPSILON = 1e-9


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > _EPSILON)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model: the LSA projection, example embeddings, labels and number of neighbours."""

    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def vote(self, features: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's neighbours, including ties."""
        if not len(self.labels):
            return features.any(axis=1).astype(float)
        kth = -min(self.neighbours, len(self.labels))
        num_blocks = 1 + len(features) * len(self.labels) // _PRODUCTS_PER_BLOCK
        scores = []
        for block in np.array_split(_l2_normalize(features @ self.axes), num_blocks):
            similarities = block @ self.examples.T
            cutoff = np.partition(similarities, kth, axis=1)[:, kth, None]
            text_idx, neighbour_idx = np.nonzero(
                similarities > np.maximum(cutoff - _EPSILON, 0)
            )
            weights = similarities[text_idx, neighbour_idx] ** SHARPNESS
            label_sums = np.bincount(
                text_idx, weights * self.labels[neighbour_idx], len(block)
            )
            scores.append(
                label_sums
                / np.maximum(np.bincount(text_idx, weights, len(block)), 1e-300)
            )
        return np.concatenate(scores).round(9).clip(0, 1)

    def score(self, spark: SparkSession, text_col: Column | str = "text") -> Column:
        """Return a column with the quality score of ``text_col``, from 0 to 1."""
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            scores = [
                broadcast_model.value.vote(term_vectors(texts[span]))
                for span in text_chunk_slices(texts)
            ]
            return pa.array(np.concatenate([np.zeros(0), *scores]))

        return quality_score(text_col)


def _extract_features(batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        features = term_vectors(chunk["text"]).astype(np.float32)
        packed = split_to_binary_array(features, np.arange(len(features) + 1) * TERMS)
        yield chunk.drop_columns("text").append_column("terms", packed).filter(
            features.any(axis=1)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
    neighbours: int = NEIGHBOURS,
) -> QualityModel:
    """Fit a model on the full text of at most ``max_examples`` labelled documents.

    ``labels`` has columns ``(doc_id, quality)``. Examples are sampled by a hash of their ids.
    ``max_examples`` bounds the data collected to the driver, at 3.5 kB per example, and a ninth of
    that is broadcast. Null ids, null labels and texts without words are skipped. For duplicate
    ids, the labels are averaged and the lexicographically greatest text is used.
    """
    doc_labels = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(avg("quality").alias("label"))
    sampled_labels = (
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    prepare_workers(docs.sparkSession)
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(col("doc_id").cast("long"), "label")
        .agg(F.max("text").alias("text"))
        .mapInArrow(_extract_features, "doc_id long, label double, terms binary")
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        concat_bytes(sample["terms"].combine_chunks())
        .view(np.float32)
        .reshape(-1, TERMS)
    )
    blocks = np.array_split(features, 1 + features.size // _PRODUCTS_PER_BLOCK)
    gram = sum(np.matmul(block.T, block, dtype=float) for block in blocks)
    axes = (
        np.linalg.eigh(gram)
        .eigenvectors[:, ::-1][:, : min(dimensions, len(features))]
        .copy()
    )
    embeddings = np.vstack([_l2_normalize(block @ axes) for block in blocks])
    return QualityModel(axes, embeddings, sample["label"].to_numpy(), neighbours)


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` per row; ``predicted`` is 1 if ``score >= min_score``.

    The score depends only on the full text, so ids may be null or duplicated. Null or blank text
    scores 0. A model with no training examples scores all other text as 1.
    """
    scored = docs.select("doc_id", model.score(docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows for which :func:`score_quality` predicts 1, with all their columns."""
    return docs.filter(model.score(docs.sparkSession) >= min_score)
