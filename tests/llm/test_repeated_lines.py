"""Tests for suffix array construction and repeated line removal against brute-force references."""

import os
import random
from collections import Counter, defaultdict

import pytest

from skyledger.llm.jobs import texts_without_repeats
from skyledger.llm.repeated_lines import remove_repeated_lines
from skyledger.llm.staging import scratch_tables
from skyledger.llm.suffix_array import Suffixes
from tests.llm.corpora import collect_multiset, documents, read_stored_rows

COLUMNS = ("doc_id", "text", "n_lines", "n_removed_lines")


def brute_force_remove_repeated_lines(rows, min_chars, min_lines):
    occurrences, results = defaultdict(list), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed_indices = (text or "").split("\n"), set()
        for start, line in enumerate(lines):
            for prev_lines, prev_start in occurrences[line]:
                run = os.path.commonprefix([lines[start:], prev_lines[prev_start:]])
                if min_chars is None:
                    has_enough_text = any(line.encode().strip() for line in run)
                else:
                    has_enough_text = len(run) + sum(map(len, run)) >= min_chars
                if len(run) >= min_lines and has_enough_text:
                    removed_indices.update(range(start, start + len(run)))
            occurrences[line].append((lines, start))
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            text and cleaned_text,
            len(lines),
            len(removed_indices),
        )
    return Counter(results[row] for row in rows)


def test_suffix_and_lcp_arrays_match_brute_force(crowded):
    rng = random.Random(1)
    sequences = [
        rng.choices([0, 1, 2], [8, 2, 1], k=rng.randint(1, 16)) for _ in range(40)
    ]
    positions = [
        (doc, pos) for doc, ranks in enumerate(sequences) for pos in range(len(ranks))
    ]
    first_occurrences = {
        tuple(sequences[doc][pos:]): (doc, pos) for doc, pos in reversed(positions)
    }
    sorted_suffixes = sorted(first_occurrences)
    expected = [
        (*first_occurrences[suffix], len(os.path.commonprefix([prev_suffix, suffix])))
        for prev_suffix, suffix in zip([(), *sorted_suffixes], sorted_suffixes)
    ]
    symbols_df = crowded.createDataFrame(
        [
            (doc, pos, len(sequences[doc]) - pos, sequences[doc][pos])
            for doc, pos in positions
        ],
        "doc long, pos int, rest int, rank long",
    )
    with scratch_tables(crowded, "test") as store:
        suffix_array = (
            Suffixes.ranked(symbols_df, store).array().orderBy("place").collect()
        )
    assert [(row.doc, row.pos, row.lcp) for row in suffix_array] == expected


def test_line_removal_matches_brute_force_on_sample_documents(spark, sample_tables):
    expected = brute_force_remove_repeated_lines(
        read_stored_rows(sample_tables, "documents", "doc_id", "text"), None, 1
    )
    assert (
        collect_multiset(texts_without_repeats(spark, sample_tables), *COLUMNS)
        == expected
    )


def test_keeps_short_footer_only_in_first_document(spark, tmp_path):
    # Synthetic pages that share a 30-character footer.
    footer = "Thank you for reading our page"
    bodies = [f"title {i}\n\nstart {i}\n \r\n\nend {i}" for i in range(300)]
    docs_df = documents(spark, enumerate(f"{body}\n{footer}" for body in bodies))
    docs_df.select("doc_id", "text", "source").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    first_row, *remaining_rows = sorted(
        texts_without_repeats(spark, str(tmp_path)).collect()
    )
    assert (first_row.text, first_row.removed) == (f"{bodies[0]}\n{footer}", [])
    assert [(row.text, row.removed) for row in remaining_rows] == [
        (body, [(6, 7)]) for body in bodies[1:]
    ]


def test_removes_blank_lines_only_as_part_of_repeated_text(crowded):
    rng = random.Random(3)
    lines = ["", "", " \t", "\r", "a", "bb"]
    texts = ["\n".join(rng.choices([*lines, f"own {i}"], k=7)) for i in range(150)]
    rows = list(enumerate([*texts, None, "", "\n\n", "\n\n"]))
    cleaned_df = remove_repeated_lines(documents(crowded, rows))
    assert collect_multiset(cleaned_df, *COLUMNS) == brute_force_remove_repeated_lines(
        rows, None, 1
    )


@pytest.mark.parametrize("min_chars, min_lines", [(12, 1), (1, 3)])
def test_line_removal_matches_brute_force_on_overlaps_and_edge_cases(
    crowded, min_chars, min_lines
):
    rng = random.Random(min_chars)
    lines = ["", "a", "bb", "é😀\r", "cccc", "a line that is long enough by itself"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 8))) for _ in range(120)]
    texts += [None, "", "\n", "a\n" * 7, *["a header that is everywhere\na\nbb"] * 60]
    texts += ["".join(f"line {i}\n" for i in range(20_000)) + texts[-1]]
    rows = [
        *enumerate(texts),
        (5, texts[5]),
        (6, "a text under a used id"),
        (None, texts[7]),
    ]
    cleaned_df = remove_repeated_lines(
        documents(crowded, rows), min_chars, min_lines
    ).cache()
    assert collect_multiset(cleaned_df, *COLUMNS) == brute_force_remove_repeated_lines(
        rows, min_chars, min_lines
    )
    assert cleaned_df.filter("n_lines > 20000").first().removed == [(20_000, 20_003)]
