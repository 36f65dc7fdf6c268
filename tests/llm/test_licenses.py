"""Tests for winnowing, alignment against brute force, and license detection on known notices."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm.alignment import GAP, MATCH, MISMATCH, align
from skyledger.llm.jobs import license_matches
from skyledger.llm.license_templates import TEMPLATES
from skyledger.llm.licenses import (
    BAND_WORDS,
    MIN_COVERAGE,
    LicenseIndex,
    scan_licenses,
    winnow,
)
from tests.llm.corpora import documents, random_words, read_stored_rows

INDEX = LicenseIndex(TEMPLATES, MIN_COVERAGE, BAND_WORDS)
FILLER = " ".join(random_words(random.Random(1), 80))
LETTERS = st.lists(st.sampled_from("abc"), max_size=12)


def plain(template):
    return template.replace("{", "").replace("}", "")


def licenses_in(text):
    return [match.license for match in INDEX.scan([text])[0]]


@given(st.binary(min_size=15, max_size=15), st.binary(), st.binary())
def test_common_substring_produces_shared_fingerprint(substring, prefix, suffix):
    assert set(winnow(substring)[1]) & set(winnow(prefix + substring + suffix)[1])


@given(LETTERS, LETTERS)
def test_wide_band_finds_optimal_local_alignment(pattern, words):
    scores = [[0] * (len(words) + 1) for _ in range(len(pattern) + 1)]
    for row, pattern_word in enumerate(pattern):
        for column, word in enumerate(words):
            diagonal_score = scores[row][column] + (
                MATCH if pattern_word == word else MISMATCH
            )
            gap_score = max(scores[row][column + 1], scores[row + 1][column]) + GAP
            scores[row + 1][column + 1] = max(0, diagonal_score, gap_score)
    score, matched_positions = align(pattern, words, -12, 12)
    assert score == max(map(max, scores))
    assert all(pattern[row] == words[column] for row, column in matched_positions)


def test_each_template_matches_only_its_own_license():
    texts = [f"é {FILLER} {plain(template)} {FILLER}" for _, template in TEMPLATES]
    for (license_id, template), text, (match,) in zip(
        TEMPLATES, texts, INDEX.scan(texts)
    ):
        assert (match.license, match.coverage) == (license_id, 1)
        assert text[match.start : match.stop] == plain(template).rstrip("./")


def test_edited_license_in_comment_matches_with_partial_coverage():
    words = plain(dict(TEMPLATES)["MIT"]).upper().split()
    words[20:24] = []
    words[40:40] = ["by", "the", "example", "company"]
    ((match,),) = INDEX.scan([FILLER + "\n * " + "\n * ".join(words)])
    assert match.license == "MIT"
    assert 0.9 < match.coverage < 1


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Released under the Example License.", []),
        ("Licensed under the Apache License, Version 1.1", []),
        ("all rights were reserved for small rights reserved", []),
        ("All rights reserved. " * 3, ["LicenseRef-All-Rights-Reserved"] * 3),
        (
            "Distributed under the MIT license; licensed under CC BY 4.0",
            ["MIT", "CC-BY-4.0"],
        ),
    ],
)
def test_detects_notices_without_false_positives(text, expected):
    assert licenses_in(text) == expected


def test_matches_do_not_span_documents():
    assert INDEX.scan(["All rights", "reserved."]) == [[], []]


def test_detects_expected_licenses_in_sample_documents(spark, sample_tables):
    license_by_phrase = {
        "Apache License": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "GNU General Public License": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    expected = {
        doc_id: [
            license_id
            for phrase, license_id in license_by_phrase.items()
            if phrase in text
        ]
        for doc_id, text in read_stored_rows(
            sample_tables, "documents", "doc_id", "text"
        )
    }
    actual = license_matches(spark, sample_tables).collect()
    assert any(expected.values())
    assert {row.doc_id: row.licenses for row in actual} == expected


def test_returns_one_result_per_edge_case_row(crowded):
    long_prefix = f"{FILLER}\n" * 3000
    rows = [
        (1, None),
        (2, ""),
        *[(None, long_prefix + "Released under the MIT License.")] * 2,
    ]
    actual = scan_licenses(documents(crowded, rows)).orderBy("doc_id").collect()
    expected_match = ("MIT", 1, len(long_prefix), len(long_prefix) + 30)
    assert [row.matches for row in actual] == [
        [expected_match],
        [expected_match],
        [],
        [],
    ]
