"""Tests for the end-to-end pipeline, empty input tables and JVM-only query plans."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from skyledger.llm import jobs
from skyledger.llm.bpe import decode_tokens
from tests.llm.corpora import collect_multiset, read_stored_rows
from tests.llm.test_near_duplicates import brute_force_duplicates

JVM_JOBS = [
    jobs.exact_duplicate_groups,
    jobs.source_mix,
    jobs.texts_without_repeats,
    jobs.pseudonymized_texts,
]
OTHER_JOBS = [
    jobs.near_duplicate_groups,
    jobs.license_matches,
    jobs.quality_scores,
    jobs.token_digests,
    jobs.language_model_scores,
    jobs.embedding_duplicate_groups,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, sample_tables):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_tables}/{name}").empty_table(), corpus_dir / name
        )
    return str(corpus_dir)


def test_each_stage_consumes_previous_stage_output(spark, sample_tables, tmp_path):
    encoded_df = corpus_pipeline.run(spark, sample_tables, str(tmp_path))
    raw = pq.read_table(f"{sample_tables}/documents.parquet")
    stage_outputs = [
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.schema.equals(raw.schema) for table in stage_outputs)
    raw, filtered, exact_deduped, near_deduped, mixed = (
        Counter(tuple(row.values()) for row in table.to_pylist())
        for table in [raw, *stage_outputs]
    )
    assert raw > filtered > exact_deduped > near_deduped

    filtered_ids = {row[0] for row in filtered}
    labels = read_stored_rows(sample_tables, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in filtered_ids) == quality for doc_id, quality in labels
    ) > 0.97 * len(labels)
    assert set(exact_deduped) == set({row[1]: row for row in sorted(filtered)}.values())
    assert {row[0] for row in near_deduped} == {
        row[2] for row in brute_force_duplicates(list(exact_deduped), 5)
    }
    assert set(mixed) <= set(near_deduped) and set(mixed.values()) == {1, 2}
    assert collect_multiset(decode_tokens(encoded_df), "*") == Counter(
        row[:2] for row in mixed.elements()
    )


@pytest.mark.parametrize("job", JVM_JOBS + OTHER_JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, empty_corpus, job):
    result_df = job(spark, empty_corpus)
    assert result_df.sparkSession is spark
    assert result_df.collect() == []
    if job in JVM_JOBS:
        plan = result_df._jdf.queryExecution().optimizedPlan().toString()
        assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
