"""Banded Smith-Waterman local sequence alignment."""

from __future__ import annotations

from collections.abc import Sequence

MATCH, MISMATCH, GAP = 3, -1, -1


def align(
    pattern: Sequence[str], words: Sequence[str], min_offset: int, max_offset: int
) -> tuple[int, list[tuple[int, int]]]:
    """Return the best alignment score and its matched ``(pattern index, word index)`` pairs.

    Only pairs with ``min_offset <= word index - pattern index <= max_offset`` are considered, so
    the cost is O(pattern length * band width) regardless of the number of words.
    """
    empty_cell = (0, None)
    best, prev_row = empty_cell, {}
    for i, token in enumerate(pattern):
        curr_row = {}
        for j in range(max(i + min_offset, 0), min(i + max_offset + 1, len(words))):
            score, path = prev_row.get(j - 1, empty_cell)
            if token == words[j]:
                cell = (score + MATCH, (i, j, path))
            else:
                cell = (score + MISMATCH, path)
            for score, path in (
                prev_row.get(j, empty_cell),
                curr_row.get(j - 1, empty_cell),
            ):
                if score + GAP > cell[0]:
                    cell = (score + GAP, path)
            if cell[0] > 0:
                curr_row[j] = cell
                best = cell if cell[0] > best[0] else best
        prev_row = curr_row

    score, path = best
    matches = []
    while path:
        i, j, path = path
        matches.append((i, j))
    return score, matches[::-1]
