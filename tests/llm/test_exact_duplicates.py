"""Tests for exact deduplication against reference SQL and hand-computed results."""

from collections import Counter

import duckdb

from skyledger.definitions import load_sql_definition
from skyledger.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from skyledger.llm.jobs import exact_duplicate_groups
from tests.llm.corpora import collect_multiset, documents

LONG_TEXT = "word " * 400_000
ROWS = [
    (1, None),
    (2, ""),
    (3, LONG_TEXT + "a"),
    (4, LONG_TEXT + "b"),
    (5, LONG_TEXT + "a"),
    (6, "Case"),
    (7, "case"),
    (8, "case "),
    (9, "twice"),
    (9, "twice"),
    (None, "twice"),
    (None, "without any id"),
    (9, "another text under a used id"),
    *[(doc_id, "a crowd") for doc_id in range(100, 200)],
]


def test_sample_document_groups_match_reference_sql(spark, sample_tables):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_tables}/documents.parquet'"
        )
        expected = connection.execute(
            load_sql_definition("exact_duplicate_groups")
        ).fetchall()
    assert collect_multiset(
        exact_duplicate_groups(spark, sample_tables), "*"
    ) == Counter(expected)


def test_groups_only_identical_texts(crowded):
    assert collect_multiset(exact_duplicates(documents(crowded, ROWS)), "*") == Counter(
        [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 5, 2, False),
            (5, 5, 2, True),
            *[(doc_id, doc_id, 1, True) for doc_id in (4, 6, 7, 8, 9, None)],
            *[(9, 9, 3, True)] * 2,
            (None, 9, 3, False),
            *[(doc_id, 199, 100, doc_id == 199) for doc_id in range(100, 200)],
        ]
    )


def test_keeps_one_row_per_distinct_text(crowded):
    docs_df = documents(crowded, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        zip([2, 4, 5, 6, 7, 8, 9, 9, None, 199])
    )
