"""Hashed term-frequency features for text in any whitespace-delimited language.

Every word contributes one term to each of five feature groups: the word itself, its shape, its
length, and the distances to the previous occurrence of the word and of the n-gram it starts. Each
group is L2-normalized, so form is weighted alongside content and text length has little effect.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    byte_lengths,
    hash_strings,
    concat_bytes,
    splitmix64,
)

# Number of features for words, shapes, lengths, word distances and n-gram distances.
_VIEW_SIZES = (512, 256, 32, 32, 32)
TERMS = sum(_VIEW_SIZES)
_PHRASE_WORDS = 3
# Character classes. Other ASCII characters are symbols; non-ASCII characters count as lowercase.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()-",
)


def _hash_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's first and last character classes and the set of classes it contains."""
    class_bits = np.where(np.arange(256) < 128, 1 << len(_CHAR_CLASSES), 1).astype(
        np.uint8
    )
    for bit, chars in enumerate(_CHAR_CLASSES):
        class_bits[list(chars.encode())] = 1 << bit
    classes = class_bits[concat_bytes(vocabulary)]
    offsets = sizes_to_offsets(byte_lengths(vocabulary))
    class_masks = np.bitwise_or.reduceat(classes, offsets[:-1]).astype(np.uint64)
    return splitmix64(
        (class_masks << 8 | classes[offsets[:-1]]) << 8 | classes[offsets[1:] - 1]
    )


def _repeat_distance_terms(keys: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return the bit length of the distance to each 32-bit key's previous occurrence in its text.

    First occurrences get 0.
    """
    sorted_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    positions = (sorted_keys & 0xFFFFFFFF).astype(np.int64)
    is_repeat = (np.diff(sorted_keys >> 32) == 0) & (np.diff(text_ids[positions]) == 0)
    terms = np.zeros(len(keys), np.int64)
    terms[positions[1:][is_repeat]] = np.frexp(np.diff(positions)[is_repeat])[1]
    return terms


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative term frequencies per feature group.

    A text without words gets a zero vector.
    """
    tokens = TokenizedTexts.of(texts)
    feature_groups = (
        hash_strings(pc.ascii_lower(tokens.vocabulary))[tokens.codes],
        _hash_word_shapes(tokens.vocabulary)[tokens.codes],
        byte_lengths(tokens.vocabulary).clip(max=_VIEW_SIZES[2] - 1)[tokens.codes],
        _repeat_distance_terms(tokens.codes, tokens.owners),
        _repeat_distance_terms(
            tokens.phrase_hashes(_PHRASE_WORDS)[0] >> 32, tokens.owners
        ),
    )
    counts = []
    for terms, size in zip(feature_groups, _VIEW_SIZES):
        flat_indices = tokens.owners * size + (terms % size).astype(np.int64)
        counts.append(
            np.bincount(flat_indices, minlength=len(texts) * size).reshape(-1, size)
        )
    return np.sqrt(np.hstack(counts) / np.maximum(tokens.per_text, 1)[:, None])
