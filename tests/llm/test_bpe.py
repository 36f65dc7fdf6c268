"""Test BPE encoding and decoding against the tokenizers library's output for unsplit texts."""

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm.bpe import (
    DEFAULT_TOKENIZER,
    merge_leaf_encodings,
    decode_tokens,
    encode_texts,
    split_into_leaves,
)
from skyledger.llm.byte_codec import validate_tokenizer_definition, codec_for
from skyledger.llm.jobs import token_digests
from tests.llm.corpora import collect_multiset, documents, read_stored_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_JSON = (TOKENIZER_DIR / DEFAULT_TOKENIZER).read_text(encoding="utf-8")
REFERENCE_TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
FRAGMENTS = [
    *" \n\t\r\x00\x1c\x7f\x85\u00a0\u2003\u3000aeé'.-10語😀\u0301\ufffd",
    *["the", " of", "'re", "'ll", "<|endoftext|>", "<|endof", "text|>"],
]
REPEATED_FRAGMENTS = st.builds(
    str.__mul__, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 301])
)
TEXTS = st.lists(REPEATED_FRAGMENTS, max_size=60).map("".join)


def ids_of(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, max_size=4))
def test_codec_matches_reference_tokenizer(texts):
    encoded = codec_for(TOKENIZER_JSON).encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(map(ids_of, texts))
    assert codec_for(TOKENIZER_JSON).decode(encoded).to_pylist() == texts


@settings(deadline=None, max_examples=300)
@given(TEXTS, st.integers(5, 400))
def test_merged_leaf_encodings_match_full_text_encoding(text, leaf_bytes):
    codec = codec_for(TOKENIZER_JSON)
    leaf_encodings = [
        ids.values.to_numpy()
        for ids in codec.encode(pa.array(split_into_leaves(text, leaf_bytes)))
    ]
    assert merge_leaf_encodings(codec, leaf_encodings).tolist() == ids_of(text)


def test_sample_document_digests_match_reference_tokenizer(spark, sample_tables):
    expected = Counter()
    for doc_id, text in read_stored_rows(sample_tables, "documents", "doc_id", "text"):
        ids = ids_of(text)
        decoded = REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
        expected[
            doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(decoded)
        ] += 1
    assert collect_multiset(token_digests(spark, sample_tables), "*") == expected


def test_long_and_edge_case_rows_round_trip_exactly(crowded):
    mixed = "".join(random.Random(1).choices(FRAGMENTS, k=100_000))
    rows = [
        (1, None),
        (2, ""),
        (3, mixed),
        (3, mixed),
        (3, "a" * 50_001),
        (None, "語" * 9000),
    ]
    encoded = encode_texts(documents(crowded, rows), leaf_bytes=5000).cache()
    assert Counter(
        (row.doc_id, *row.token_ids) for row in encoded.collect()
    ) == Counter((doc_id, *ids_of(text)) for doc_id, text in rows)
    assert collect_multiset(decode_tokens(encoded), "*") == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_invalid_utf8_decoding_matches_reference_tokenizer(spark):
    truncated_ids = ids_of("語😀")[1:-1]
    rows = [(1, truncated_ids), (2, None), (3, [None, *ids_of("a")])]
    decoded = decode_tokens(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    )
    assert sorted(decoded.collect()) == [
        (1, REFERENCE_TOKENIZER.decode(truncated_ids)),
        (2, ""),
        (3, "a"),
    ]


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError):
        validate_tokenizer_definition(
            (TOKENIZER_DIR / "word_bpe_49k.json").read_text(encoding="utf-8")
        )
