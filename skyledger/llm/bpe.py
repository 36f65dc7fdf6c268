"""Byte-pair encoding (BPE) and decoding, with long texts encoded in parallel across tasks.

Long texts are recursively split in half, ignoring word boundaries, and the leaves of the tree are
encoded in parallel. The results are merged bottom-up by re-encoding a window around each split
point, expanding it until it matches the existing tokens on both sides. Texts that fit in a single
leaf are encoded without a shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    col,
    monotonically_increasing_id,
    octet_length,
)

from skyledger.llm.batches import CHUNK_BYTES, Batches, chunk_slices, iter_text_chunks
from skyledger.llm.byte_codec import ByteCodec, validate_tokenizer_definition, codec_for
from skyledger.llm.corpus import text_or_empty
from skyledger.llm.staging import prepare_workers
from skyledger.workspace import checkpoint

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
LEAF_BYTES = 32_768
# A split only affects pre-tokenization within this many bytes, e.g. when it falls inside "'re".
_SPLIT_SEARCH_RADIUS = 8


def _broadcast_tokenizer_definition(
    spark: SparkSession, path: str | None
) -> Broadcast[str]:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = Path(path).read_text(encoding="utf-8")
    validate_tokenizer_definition(definition)
    prepare_workers(spark)
    return spark.sparkContext.broadcast(definition)


def split_into_leaves(text: str, leaf_bytes: int) -> Iterator[str]:
    """Recursively halve a text to fit ``leaf_bytes``, yielding the leaves in order."""
    if len(text) < 2 or len(text.encode()) <= leaf_bytes:
        yield text
    else:
        yield from split_into_leaves(text[: len(text) // 2], leaf_bytes)
        yield from split_into_leaves(text[len(text) // 2 :], leaf_bytes)


def merge_leaf_encodings(codec: ByteCodec, leaves: Sequence[np.ndarray]) -> np.ndarray:
    """Merge per-leaf token ids into the encoding of the full text.

    A token sequence is the encoding of its text if and only if this holds for every adjacent pair.
    A re-encoded window can therefore be spliced in once both ends match the old ids beyond the
    range a split there could affect. In the worst case, the window expands to the full text.
    """
    if len(leaves) == 1:
        return leaves[0]
    left_ids = merge_leaf_encodings(codec, leaves[: len(leaves) // 2])
    ids = np.concatenate(
        [left_ids, merge_leaf_encodings(codec, leaves[len(leaves) // 2 :])]
    )
    overlap = _SPLIT_SEARCH_RADIUS + codec.longest_added_token
    radius = 2 * overlap
    while True:
        start = max(len(left_ids) - radius, 0)
        stop = min(len(left_ids) + radius, len(ids))
        while not codec.starts_character[ids[start]]:
            start -= 1
        while stop < len(ids) and not codec.starts_character[ids[stop]]:
            stop += 1
        old_ids = ids[start:stop]
        new_ids = codec.recode(ids[start:stop])
        left_matches = start == 0 or np.array_equal(
            old_ids[:overlap], new_ids[:overlap]
        )
        right_matches = stop == len(ids) or np.array_equal(
            old_ids[-overlap:], new_ids[-overlap:]
        )
        if left_matches and right_matches:
            return np.concatenate([ids[:start], new_ids, ids[stop:]])
        radius *= 2


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    decode: bool = False,
    leaf_bytes: int = LEAF_BYTES,
) -> DataFrame:
    """Encode each row as ``(doc_id, token_ids)``, adding a ``decoded`` column if ``decode`` is set.

    ``tokenizer_path`` is a local byte-level BPE file in the ``tokenizers`` library's format and
    defaults to the one in ``$TOKENIZER_DIR``. The ids match that library's encoding of the full
    text. Special tokens are not added, but are recognized if they appear in the text. Null text is
    treated as empty. Rows are encoded independently, so ``doc_id`` may be null or duplicated.
    """
    definition_bc = _broadcast_tokenizer_definition(docs.sparkSession, tokenizer_path)
    schema = "doc_id long, token_ids array<int>" + ", decoded string" * decode

    def build_output(doc_ids: pa.Array, ids: pa.ListArray) -> dict[str, pa.Array]:
        columns = {"doc_id": doc_ids, "token_ids": ids}
        return (
            columns | {"decoded": codec_for(definition_bc.value).decode(ids)}
            if decode
            else columns
        )

    def encode_short_texts(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            ids = codec_for(definition_bc.value).encode(chunk["text"])
            yield pa.record_batch(build_output(chunk["doc_id"], ids))

    def split_long_texts(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            leaves = [
                row | {"text": text, "leaf": leaf_index}
                for row in chunk.to_pylist()
                for leaf_index, text in enumerate(
                    split_into_leaves(row["text"], leaf_bytes)
                )
            ]
            yield pa.RecordBatch.from_pylist(
                leaves, chunk.schema.append(pa.field("leaf", "int32"))
            )

    def encode_leaves(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            ids = codec_for(definition_bc.value).encode(chunk["text"])
            yield chunk.drop_columns("text").append_column("token_ids", ids)

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        leaf_encodings = [
            ids.values.to_numpy() for ids in leaves.sort_by("leaf")["token_ids"]
        ]
        ids = merge_leaf_encodings(codec_for(definition_bc.value), leaf_encodings)
        return pa.table(
            build_output(
                leaves["doc_id"][:1], pa.ListArray.from_arrays([0, len(ids)], ids)
            )
        )

    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    is_long = octet_length("text") > leaf_bytes
    # Checkpoint to keep the generated row ids stable across task retries.
    indexed_df = checkpoint(
        texts_df.filter(is_long).withColumn("row", monotonically_increasing_id())
    )
    encoded_long_df = (
        indexed_df.mapInArrow(
            split_long_texts, "doc_id long, text string, row long, leaf int"
        )
        .repartition("row", "leaf")
        .mapInArrow(
            encode_leaves, "doc_id long, row long, leaf int, token_ids array<int>"
        )
        .groupBy("row")
        .applyInArrow(merge_leaves, schema)
    )
    return (
        texts_df.filter(~is_long)
        .mapInArrow(encode_short_texts, schema)
        .union(encoded_long_df)
    )


def decode_tokens(
    encoded_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode each ``(doc_id, token_ids)`` row to ``(doc_id, text)``, keeping special tokens.

    A null array decodes to an empty string, and null elements are skipped. An out-of-vocabulary
    id fails the job, since it means the ids came from a different tokenizer.
    """
    definition_bc = _broadcast_tokenizer_definition(
        encoded_df.sparkSession, tokenizer_path
    )

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            token_counts = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            for span in chunk_slices(token_counts, CHUNK_BYTES // 4):
                texts = codec_for(definition_bc.value).decode(batch["token_ids"][span])
                yield pa.record_batch({"doc_id": batch["doc_id"][span], "text": texts})

    ids = array_compact("token_ids").alias("token_ids")
    tokens_df = encoded_df.select(col("doc_id").cast("long"), ids)
    return tokens_df.mapInArrow(decode_batches, "doc_id long, text string")
