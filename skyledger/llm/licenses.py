"""Detect license notices using winnowing fingerprints and banded alignment.

Texts and templates are normalized to lowercase ASCII letters and digits, so line wrapping,
punctuation and comment markers are ignored. Winnowing (Schleimer, Wilkerson and Aiken) keeps the
minimum hash of each window, so any common substring of 15 characters yields a common fingerprint.
An inverted index of template fingerprints locates candidate regions, and word alignment runs only
on those regions. Each task scans its own rows, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.llm.alignment import align
from skyledger.llm.batches import Batches, sizes_to_offsets, iter_text_chunks
from skyledger.llm.license_templates import TEMPLATES
from skyledger.llm.staging import prepare_workers

MIN_COVERAGE = 0.75
BAND_WORDS = 12

_NGRAM_CHARS = 12
_WINDOW_NGRAMS = 4
# Fraction of a template's fingerprints that a candidate region must contain. Lower than the
# coverage threshold because edits invalidate more fingerprints than words.
_MIN_SEED_FRACTION = 0.15
_CHARS_PER_WORD = 5
# Every character gets a 64-bit hash, so keep chunks small enough to fit in the CPU cache.
_CHUNK_BYTES = 256 << 10
_WORD_PATTERN = re.compile("[0-9A-Za-z]+")
_NON_ALPHANUMERIC_BYTES = bytes(
    code for code in range(256) if not _WORD_PATTERN.match(chr(code))
)
_MATCHES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: long, stop: long>>"
)
_MATCH_FIELDS = {
    "license": "string",
    "coverage": "double",
    "start": "int64",
    "stop": "int64",
}


class Match(NamedTuple):
    license: str
    coverage: float
    start: int
    stop: int


def _normalize_text(text: str) -> bytes:
    return text.encode().translate(None, _NON_ALPHANUMERIC_BYTES).lower()


def winnow(normalized: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of n-grams with the minimum hash in at least one window."""
    num_ngrams = len(normalized) - _NGRAM_CHARS + 1
    num_windows = num_ngrams - _WINDOW_NGRAMS + 1
    if num_windows < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    blocks = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))
    hashes = (
        blocks[:num_ngrams] * 0x9E3779B97F4A7C15
        + blocks[-num_ngrams:] * 0xBF58476D1CE4E5B9
    )
    shifts = [slice(shift, shift + num_windows) for shift in range(_WINDOW_NGRAMS)]
    min_hashes = reduce(np.minimum, [hashes[shift] for shift in shifts])
    is_selected = np.zeros(num_ngrams, bool)
    for shift in shifts:
        is_selected[shift] |= hashes[shift] == min_hashes
    positions = np.flatnonzero(is_selected)
    return positions, hashes[positions]


@dataclass(frozen=True)
class _Template:
    license: str
    words: list[str]
    required: frozenset[int]
    word_ends: np.ndarray
    fingerprints: int

    @classmethod
    def of(cls, license_id: str, text: str) -> _Template:
        tagged_words = [
            (word.lower(), i % 2)
            for i, part in enumerate(re.split("[{}]", text))
            for word in _WORD_PATTERN.findall(part)
        ]
        words = [word for word, _ in tagged_words]
        required = frozenset(
            pos for pos, (_, in_braces) in enumerate(tagged_words) if in_braces
        )
        num_fingerprints = len(winnow(_normalize_text(text))[0])
        if not num_fingerprints:
            raise ValueError(f"the template {text!r} is too short to be found")
        return cls(
            license_id,
            words,
            required,
            np.cumsum(list(map(len, words))),
            num_fingerprints,
        )


class LicenseIndex:
    """Inverted index from each fingerprint to the templates and positions where it occurs."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], min_coverage: float, band: int
    ):
        self.templates = [_Template.of(*template) for template in templates]
        self.min_coverage, self.band = min_coverage, band
        self.postings = defaultdict(list)
        for template_idx, (_, text) in enumerate(templates):
            for pos, fingerprint in zip(*winnow(_normalize_text(text))):
                self.postings[int(fingerprint)].append((template_idx, int(pos)))

    def scan(self, texts: Sequence[str]) -> list[list[Match]]:
        """Return the license matches for each text, ordered by start offset."""
        normalized = [_normalize_text(text) for text in texts]
        offsets = sizes_to_offsets(list(map(len, normalized)))
        positions, hashes = winnow(b"".join(normalized))
        is_indexed_prefix = np.zeros(1 << 22, bool)
        is_indexed_prefix[np.fromiter(self.postings, np.uint64) >> 42] = True
        hits = is_indexed_prefix[hashes >> 42]
        text_indices = np.searchsorted(offsets, positions[hits], "right") - 1

        seeds = [defaultdict(list) for _ in texts]
        for i, pos, fingerprint in zip(
            text_indices, positions[hits], hashes[hits].tolist()
        ):
            for template_idx, template_pos in self.postings.get(fingerprint, ()):
                seeds[i][template_idx].append(
                    (pos - offsets[i] - template_pos, template_pos)
                )
        return [
            self._matches(text, text_seeds) for text, text_seeds in zip(texts, seeds)
        ]

    def _candidates(
        self, seeds: dict[int, list]
    ) -> Iterator[tuple[_Template, np.ndarray]]:
        """Group ``(diagonal, template position)`` seeds into candidate occurrences."""
        for template_idx, template_seeds in seeds.items():
            groups, prev_diagonal = [], -np.inf
            for diagonal, pos in sorted(template_seeds):
                if (
                    diagonal - prev_diagonal > self.band * _CHARS_PER_WORD
                    or pos in groups[-1]
                ):
                    groups.append({})
                groups[-1][pos], prev_diagonal = diagonal + pos, diagonal
            template = self.templates[template_idx]
            for group in groups:
                if len(group) >= _MIN_SEED_FRACTION * template.fingerprints:
                    yield template, np.array(list(group.items())).T

    def _matches(self, text: str, seeds: dict[int, list]) -> list[Match]:
        """Align each candidate and resolve overlaps by keeping the highest-scoring match."""
        candidates = list(self._candidates(seeds))
        if not candidates:
            return []
        spans = [word_match.span() for word_match in _WORD_PATTERN.finditer(text)]
        words = [text[start:stop].lower() for start, stop in spans]
        word_ends = np.cumsum(list(map(len, words)))

        scored = []
        for template, (template_positions, text_positions) in candidates:
            diagonals = np.searchsorted(word_ends, text_positions, "right")
            diagonals -= np.searchsorted(
                template.word_ends, template_positions, "right"
            )
            band = min(self.band, len(template.words) // 2)
            min_diagonal = int(diagonals.min()) - band
            max_diagonal = int(diagonals.max()) + band
            score, matched = align(template.words, words, min_diagonal, max_diagonal)
            coverage = len(matched) / len(template.words)
            if (
                coverage >= self.min_coverage
                and template.required <= dict(matched).keys()
            ):
                start, stop = spans[matched[0][1]][0], spans[matched[-1][1]][1]
                scored.append(
                    (-score, -coverage, Match(template.license, coverage, start, stop))
                )

        matches = []
        is_covered = np.zeros(len(text), bool)
        for *_, match in sorted(scored):
            if not is_covered[match.start : match.stop].any():
                is_covered[match.start : match.stop] = True
                matches.append(match)
        return sorted(matches, key=lambda match: match.start)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
    band_words: int = BAND_WORDS,
) -> DataFrame:
    """Detect license notices and return ``(doc_id, licenses, matches)`` for each row of ``docs``.

    ``templates`` holds ``(license ID, template text)`` pairs. Each match has the ``license``, its
    ``coverage`` (the fraction of template words matched), and zero-based character offsets
    ``start`` (inclusive) and ``stop`` (exclusive). Matches never overlap; ties are broken by
    ascending license ID. Texts are scanned in full. Null or empty text yields two empty arrays.
    Rows are processed independently, so IDs may be null or duplicated.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must lie within (0, 1]")
    index = LicenseIndex(templates, min_coverage, band_words)

    def scan_batches(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            matches_per_text = index.scan(chunk["text"].fill_null("").to_pylist())
            matches = pa.array(matches_per_text, pa.list_(pa.struct(_MATCH_FIELDS)))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "matches": matches})

    prepare_workers(docs.sparkSession)
    return (
        docs.select(col("doc_id").cast("long"), "text")
        .mapInArrow(scan_batches, f"doc_id long, matches {_MATCHES_SCHEMA}")
        .selectExpr(
            "doc_id",
            "array_sort(array_distinct(matches.license)) AS licenses",
            "matches",
        )
    )
