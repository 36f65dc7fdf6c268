"""Byte-level BPE tokenizer wrapper for batch encoding and decoding within a task."""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from skyledger.llm.batches import (
    sizes_to_offsets,
    byte_lengths,
    split_to_binary_array,
    concat_bytes,
)

_MAX_CACHE_BYTES = 48 << 20
_BYTES_PER_ENTRY = 160
_PIECES_PER_TEXT = 64
_TEXTS_PER_CALL = 64


def validate_tokenizer_definition(definition: str) -> None:
    """Reject tokenizers whose tokens do not reproduce the input exactly or can span a space."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError("only plain byte-level BPE without normalization is supported")


def _spellings(tokenizer: Tokenizer) -> list[bytes]:
    """Return the raw bytes for each token id.

    The vocabulary represents unprintable bytes as code points starting at U+0100.
    """
    printable = [
        code for code in range(256) if chr(code).isprintable() and code != ord(" ")
    ]
    unprintable = sorted(set(range(256)) - set(printable))
    byte_decoder = {256 + i: code for i, code in enumerate(unprintable)}
    added_tokens = tokenizer.get_added_tokens_decoder()
    tokens = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return [
        (
            token.encode()
            if i in added_tokens
            else token.translate(byte_decoder).encode("latin-1")
        )
        for i, token in enumerate(tokens)
    ]


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets between a visible character and a space, which no token can span."""
    is_boundary = np.zeros(len(data) + 1, bool)
    after_ascii = (data[1:-1] > 0x20) & (data[1:-1] < 0x7F)
    after_two_byte_letter = (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_boundary[2:-1] = (data[2:] == 0x20) & (after_ascii | after_two_byte_letter)
    return is_boundary


class ByteCodec:
    """Tokenizer wrapper that caches the encodings of text pieces without changing the output."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        token_bytes = _spellings(self._tokenizer)
        self._spellings = pa.array(token_bytes, pa.binary())
        self._lengths = byte_lengths(self._spellings)
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        self.starts_character = np.array(
            [not b"\x80" <= token < b"\xc0" for token in token_bytes]
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self.longest_added_token = max(
            [0, *(len(token_bytes[i]) for i in added_tokens)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. ``texts`` must not contain nulls."""
        data = concat_bytes(texts)
        text_bounds = sizes_to_offsets(byte_lengths(texts))
        is_split = _find_token_boundaries(data)
        is_split[text_bounds] = True
        splits = np.flatnonzero(is_split)
        pieces = split_to_binary_array(data, splits).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()

        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        self._learn([piece for piece in distinct if piece not in self._known])
        encoded = pa.array(map(self._known.get, distinct), pa.large_binary()).take(
            pieces.indices
        )
        offsets = sizes_to_offsets(byte_lengths(encoded) // 4)[
            np.searchsorted(splits, text_bounds)
        ]
        ids = concat_bytes(encoded).view(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode and cache new pieces, concatenating them where no token can span the boundary."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        bounds = sizes_to_offsets([*map(len, pieces)])
        is_split = ~_find_token_boundaries(data)[bounds]
        is_split[::_PIECES_PER_TEXT] = True
        texts = (
            split_to_binary_array(data, bounds[is_split]).cast(pa.string()).to_pylist()
        )
        id_lists = (
            encoding.ids
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
        )
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        encoded = split_to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self._lengths[ids]), bounds)
        )
        self._known.update(zip(pieces, encoded.to_numpy(zero_copy_only=False)))
        self._known_bytes += _BYTES_PER_ENTRY * len(pieces) + data.nbytes + ids.nbytes

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        ids = sequences.flatten().to_numpy()
        if ((ids < 0) | (ids >= len(self._lengths))).any():
            raise ValueError("an id lies outside the vocabulary")
        offsets = sizes_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        data = concat_bytes(self._spellings.take(ids))
        byte_strings = split_to_binary_array(
            data, sizes_to_offsets(self._lengths[ids])[offsets]
        ).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def recode(self, ids: np.ndarray) -> np.ndarray:
        """Decode the token ids and re-encode the resulting text."""
        text = concat_bytes(self._spellings.take(ids)).tobytes().decode()
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )


@lru_cache(maxsize=1)
def codec_for(definition: str) -> ByteCodec:
    """Return a codec cached per worker process, so its tasks share one encoding cache."""
    return ByteCodec(definition)
