"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage takes the previous stage's output and the table directory. Every stage except the last
preserves the input schema. See the underlying operators for how nulls, ties and duplicate rows
are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.bpe import encode_texts
from skyledger.llm.corpus import read_corpus_table
from skyledger.llm.exact_duplicates import drop_exact_duplicates
from skyledger.llm.jobs import STANDARD_MIX, fit_standard_quality_model
from skyledger.llm.mixing import mix_sources
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.quality import drop_low_quality
from skyledger.workspace import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return drop_low_quality(docs, fit_standard_quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% overlap in five-word shingles), keeping the smallest id."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return mix_sources(docs, STANDARD_MIX)


def encode_to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token count, token ids and the SHA-256 of the decoded text."""
    return encode_texts(docs, decode=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_to_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage writes Parquet to ``<output>/<name>``, which must not already exist, and the next
    stage reads from that path. ``output`` defaults to a new directory in shared storage.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
