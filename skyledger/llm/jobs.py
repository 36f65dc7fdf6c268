"""Jobs that run each corpus operator with standard settings on the full tables in a directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from skyledger.llm.bpe import encode_texts
from skyledger.llm.corpus import in_fold, read_corpus_table, text_or_empty
from skyledger.llm.embedding_duplicates import embedding_duplicates
from skyledger.llm.exact_duplicates import exact_duplicates
from skyledger.llm.language_model import score_texts
from skyledger.llm.licenses import scan_licenses
from skyledger.llm.mixing import MixConfig, plan_mix
from skyledger.llm.near_duplicates import SimilarityConfig, near_duplicates
from skyledger.llm.pseudonyms import pseudonymize
from skyledger.llm.quality import QualityModel, fit_quality_model, score_quality
from skyledger.llm.repeated_lines import remove_repeated_lines

logger = logging.getLogger(__name__)

STANDARD_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_repeats=2)
SECRET_SETTING = "spark.skyledger.pseudonymSecret"
DEMO_SECRET = "for trials only"
# (held-out fold, number of folds) for each model.
_QUALITY_TEST_FOLD = (2, 4)
_LANGUAGE_TEST_FOLD = (1, 5)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents that share at least 80% of their word bigrams."""
    return near_duplicates(
        read_corpus_table(spark, tables), SimilarityConfig(shingle_words=2)
    )


def exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents with identical text and include each text's SHA-256 digest."""
    digest = sha2(text_or_empty(), 256).alias("text_sha256")
    return exact_duplicates(read_corpus_table(spark, tables), carry=[digest])


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the number of words that the standard mix takes from each document."""
    return plan_mix(read_corpus_table(spark, tables), STANDARD_MIX)


def license_matches(spark: SparkSession, tables: str) -> DataFrame:
    """List the license notices in each document, with their coverage and position."""
    return scan_licenses(read_corpus_table(spark, tables))


def texts_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document."""
    return remove_repeated_lines(read_corpus_table(spark, tables))


def fit_standard_quality_model(spark: SparkSession, tables: str) -> QualityModel:
    """Train the quality model on the labelled documents, holding out 25% of them."""
    labels = read_corpus_table(spark, tables, "labels").filter(
        ~in_fold(*_QUALITY_TEST_FOLD)
    )
    return fit_quality_model(read_corpus_table(spark, tables), labels)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out."""
    scored = score_quality(
        read_corpus_table(spark, tables), fit_standard_quality_model(spark, tables)
    )
    held_out = in_fold(*_QUALITY_TEST_FOLD).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode each document, returning checksums of the token ids and decoded text."""
    return encode_texts(read_corpus_table(spark, tables), decode=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document with a language model trained on 80% of the documents."""
    return score_texts(read_corpus_table(spark, tables), in_fold(*_LANGUAGE_TEST_FOLD))


def pseudonymized_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the secret from the session config."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        logger.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_SETTING
        )
    return pseudonymize(read_corpus_table(spark, tables), secret or DEMO_SECRET)


def embedding_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95."""
    return embedding_duplicates(read_corpus_table(spark, tables, "embeddings"))
