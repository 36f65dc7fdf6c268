"""Tests for source mixing against targets computed by hand and with exact rational arithmetic."""

import math
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from skyledger.llm.jobs import STANDARD_MIX, source_mix
from skyledger.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpora import collect_multiset, documents, read_stored_rows, split_words


def compute_reference_targets(rows):
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(word_counts, key=lambda name: (name is None, name)), cycle((5, 2, 1))
        )
    )
    targets = {}
    while True:
        budget_per_weight = (
            Fraction(3, 2) * word_counts.total() - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            name
            for name, weight in weights.items()
            if weight * budget_per_weight > 2 * word_counts[name]
        ]
        if not capped_sources:
            return targets | {
                name: float(weight * budget_per_weight)
                for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 2 * word_counts[name]
            del weights[name]


def assert_matches_reference_mix(plan, rows):
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in plan)
    for source, target in compute_reference_targets(rows).items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        max_stddev = math.sqrt(sum(row.size**2 for row in source_rows)) / 2
        assert abs(sum(row.taken for row in source_rows) - target) <= 4 * max_stddev


def test_sample_document_mix_matches_reference_targets(spark, sample_tables):
    rows = read_stored_rows(sample_tables, "documents", "doc_id", "text", "source")
    assert_matches_reference_mix(source_mix(spark, sample_tables).collect(), rows)


def test_edge_case_mix_matches_plan_regardless_of_partitioning(crowded):
    rows = [(doc_id, "one two\tthree", "hot") for doc_id in range(3000)]
    rows += [
        (doc_id, "a\u00a0b c", [None, "", "Z", "é"][doc_id % 4])
        for doc_id in range(3000, 5000)
    ]
    rows += [(None, None, "silent"), (1, " ", "silent")]
    rows += [(7, "x " * 2000, "a"), (8, "y", "a"), (8, "y", "a")]
    plan = plan_mix(documents(crowded, rows), STANDARD_MIX).collect()
    assert_matches_reference_mix(plan, rows)

    docs_df = documents(crowded, rows[::-1], partitions=2)
    mixed_df = mix_sources(docs_df, STANDARD_MIX)
    assert mixed_df.dtypes == docs_df.dtypes
    expected = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert collect_multiset(mixed_df, "doc_id", "source") == expected


def test_named_weights_redistribute_budget_from_capped_source(spark):
    rows = [
        (1, "w " * 10, "small"),
        (2, "w " * 40, "large"),
        (3, "w " * 50, "unwanted"),
    ]
    config = MixConfig({"small": 9, "large": 1, "absent": 5}, budget=1.1, max_repeats=3)
    assert collect_multiset(
        plan_mix(documents(spark, rows), config), "doc_id", "taken"
    ) == Counter([(1, 30), (2, 80), (3, 0)])


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig([1, -1])
