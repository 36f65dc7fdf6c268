"""NumPy helpers for processing a task's Arrow batches in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 3 << 20
# Per-row overhead added to each text's size, to bound the row count when texts are very short.
_BYTES_PER_ROW = 2048


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices, each within ``limit`` excluding its last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for nulls."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def text_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes`` bytes, never splitting an individual text."""
    yield from chunk_slices(byte_lengths(texts) + _BYTES_PER_ROW, chunk_bytes)
    pa.default_memory_pool().release_unused()


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` bytes of ``text`` each."""
    return (
        batch[span]
        for batch in batches
        for span in text_chunk_slices(batch["text"], chunk_bytes)
    )


def concat_bytes(values: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[1]]


def split_to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array by slicing ``data`` between consecutive indices in ``bounds``."""
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words from a batch of texts, in their original order.

    For each word, ``codes`` holds its index in ``vocabulary`` and ``owners`` holds the index of
    its source text. ``per_text`` holds each text's word count.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace. Null texts produce no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = byte_lengths(tokens.flatten()) > 0
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
        word_counts = np.bincount(text_indices, minlength=len(texts))
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), text_indices, word_counts
        )

    def phrase_hashes(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and length of the n-gram starting at each word.

        N-grams are truncated at the end of their text.
        """
        word_hashes = np.pad(hash_strings(self.vocabulary)[self.codes], (0, ngram_size))
        remaining = np.cumsum(self.per_text)[self.owners] - np.arange(len(self.codes))
        ngram_hashes = np.zeros(len(self.codes), np.uint64)
        for offset in range(ngram_size):
            extended = splitmix64(
                ngram_hashes + word_hashes[offset : offset + len(ngram_hashes)]
            )
            ngram_hashes = np.where(remaining > offset, extended, ngram_hashes)
        return ngram_hashes, np.minimum(remaining, ngram_size)
