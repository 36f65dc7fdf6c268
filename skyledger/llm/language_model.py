"""Text scoring with a hidden Markov language model trained on the corpus itself.

A hidden state emits a *symbol*, which in turn emits a token. Each sufficiently frequent token has
a dedicated symbol, so the model grows with the vocabulary. Rarer tokens with the same suffix share
a symbol, weighted by their corpus counts. Token counts are kept in a table. Counts for tokens with
a dedicated symbol, plus a bounded number of rarer ones, are also broadcast. The rest are joined to
the documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    log10,
    monotonically_increasing_id,
)

from skyledger.llm.batches import (
    Batches,
    TokenizedTexts,
    sizes_to_offsets,
    split_to_binary_array,
    hash_strings,
    iter_text_chunks,
)
from skyledger.llm.hmm import SYMBOL_DTYPE, HiddenMarkovModel, baum_welch
from skyledger.llm.staging import prepare_workers, scratch_tables
from skyledger.operators.joins import salted_join
from skyledger.workspace import checkpoint

NUM_STATES = 16
NUM_ITERATIONS = 5
MAX_BROADCAST_TOKENS = 1 << 20

# Additive smoothing pseudocount, also used as the count of an out-of-vocabulary token.
_SMOOTHING = 0.5
_SUFFIX_SYMBOLS = 4096
_SUFFIX_CHARS = 3
_MIN_OWN_COUNT = 20


@dataclass(frozen=True)
class _Tokens:
    """Dictionary-encoded token sequences, with a hash and suffix symbol per distinct token."""

    hashes: np.ndarray
    endings: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Tokens:
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        # Words are never empty, so the empty string serves as the end-of-text token.
        tokens = pa.concat_arrays(
            [words.vocabulary, pa.array([""], words.vocabulary.type)]
        )
        codes = np.insert(words.codes, np.cumsum(words.per_text), len(tokens) - 1)
        suffixes = pc.utf8_slice_codeunits(tokens, -_SUFFIX_CHARS).dictionary_encode()
        symbols = (hash_strings(suffixes.dictionary) % _SUFFIX_SYMBOLS).astype(np.int32)
        hashes = hash_strings(tokens).view(np.int64)
        return cls(
            hashes,
            symbols[suffixes.indices],
            codes,
            sizes_to_offsets(words.per_text + 1),
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, indexed by token code, over the tokens of each text."""
        return np.add.reduceat(values[self.codes], self.bounds[:-1])


@dataclass(frozen=True)
class _Vocabulary:
    """Tokens occurring at least ``min_count`` times, sorted by hash, and totals over all tokens."""

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    min_count: int
    symbol_mass: np.ndarray
    tokens: int
    distinct: int

    @classmethod
    def of(
        cls, counts: DataFrame, max_dedicated_symbols: int | None, broadcast_tokens: int
    ) -> _Vocabulary:
        # Safe to collect: N tokens have fewer than sqrt(2 N) distinct counts.
        histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
        frequencies, num_types = (column.to_numpy() for column in histogram.columns)
        min_count = (
            int(frequencies[np.cumsum(num_types) > broadcast_tokens].max(initial=0)) + 1
        )
        if max_dedicated_symbols is None:
            min_count = min(min_count, _MIN_OWN_COUNT)
        frequent = counts.filter(col("n") >= min_count).toArrow().sort_by("token")
        hashes, suffixes, token_counts = (
            frequent[name].to_numpy() for name in ("token", "ending", "n")
        )

        dedicated = np.argsort(-token_counts, kind="stable")[:max_dedicated_symbols]
        dedicated = dedicated[token_counts[dedicated] >= _MIN_OWN_COUNT]
        symbols = suffixes.astype(SYMBOL_DTYPE)
        symbols[dedicated] = _SUFFIX_SYMBOLS + np.arange(len(dedicated))
        mass = (
            np.concatenate([np.zeros(_SUFFIX_SYMBOLS), token_counts[dedicated]])
            + _SMOOTHING
        )
        for suffix, total in (
            counts.groupBy("ending").agg(F.sum(col("n") + _SMOOTHING)).collect()
        ):
            mass[suffix] += total
        np.subtract.at(mass, suffixes[dedicated], token_counts[dedicated] + _SMOOTHING)
        return cls(
            hashes,
            token_counts,
            symbols,
            min_count,
            mass,
            int(frequencies @ num_types),
            int(num_types.sum()),
        )


def _count_tokens(batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        tokens = _Tokens.of(chunk["text"])
        counts = np.bincount(tokens.codes)
        yield pa.record_batch(
            {"token": tokens.hashes, "ending": tokens.endings, "n": counts}
        )


def _encode(shared: Broadcast[_Vocabulary], batches: Batches) -> Batches:
    """Yield each text's symbols, its log-count and log-mass sums, and its non-broadcast tokens."""
    vocabulary = shared.value
    for chunk in iter_text_chunks(batches):
        tokens = _Tokens.of(chunk["text"])
        # Searching in ascending order keeps the vocabulary in the CPU cache.
        sort_order = np.argsort(tokens.hashes)
        positions = np.empty_like(sort_order)
        positions[sort_order] = np.searchsorted(
            vocabulary.hashes, tokens.hashes[sort_order]
        )
        in_vocab = positions < len(vocabulary.hashes)
        in_vocab[in_vocab] = (
            vocabulary.hashes[positions[in_vocab]] == tokens.hashes[in_vocab]
        )
        symbols = tokens.endings.astype(SYMBOL_DTYPE)
        log_counts = np.zeros(len(positions))
        symbols[in_vocab] = vocabulary.symbols[positions[in_vocab]]
        log_counts[in_vocab] = np.log10(
            vocabulary.counts[positions[in_vocab]] + _SMOOTHING
        )
        rare_hashes = tokens.hashes[tokens.codes[~in_vocab[tokens.codes]]]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "symbols": split_to_binary_array(symbols[tokens.codes], tokens.bounds),
                "n_tokens": np.diff(tokens.bounds),
                "log_counts": tokens.total(log_counts),
                "log_mass": tokens.total(np.log10(vocabulary.symbol_mass)[symbols]),
                "rare": pa.ListArray.from_arrays(
                    sizes_to_offsets(tokens.total(~in_vocab)), rare_hashes
                ),
            }
        )


def _aggregate_rare_tokens(encoded: DataFrame, rare_counts: DataFrame) -> DataFrame:
    """Count unknown tokens and sum smoothed log counts over each row's non-broadcast tokens."""
    occurrences = encoded.select("row", explode("rare").alias("token"))
    with_counts = salted_join(
        occurrences, rare_counts.select("token", "n"), ["token"], "left"
    )
    return with_counts.groupBy("row").agg(
        count_if(isnull("n")).alias("unknown"),
        F.sum(log10(coalesce("n", lit(0)) + _SMOOTHING)).alias("rare_log_counts"),
    )


def _log_likelihood(shared: Broadcast[HiddenMarkovModel]) -> Column:
    @arrow_udf("double")
    def log10_likelihood(sequences: pa.Array) -> pa.Array:
        return pa.array(shared.value.log10_likelihoods(sequences))

    return log10_likelihood("symbols")


def score_texts(
    docs: DataFrame,
    held_out: Column | bool = False,
    states: int = NUM_STATES,
    passes: int = NUM_ITERATIONS,
    max_dedicated_symbols: int | None = None,
    broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Return ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` per row.

    The model is trained on all rows where ``held_out`` is not true. Tokens are the words of the
    full text, ASCII-lowercased, followed by an end-of-text token, and are identified by a 64-bit
    hash. ``score`` is their log10 likelihood under the model. ``base_score`` is the same under a
    unigram model with a pseudocount of 0.5 added to each token and to a single unknown token.

    Every token that occurs at least 20 times in training gets a dedicated symbol. To limit the
    model size, set ``max_dedicated_symbols``: at most that many of the ``broadcast_tokens`` get one.

    A null text has only the end-of-text token. Duplicate rows are each counted, and ids may be
    null. With no training data, ``base_score`` is 0 and all suffix symbols are equally likely.
    """
    if (
        max_dedicated_symbols is not None
        and not 0
        <= max_dedicated_symbols
        <= np.iinfo(SYMBOL_DTYPE).max - _SUFFIX_SYMBOLS
    ):
        raise ValueError(
            f"{max_dedicated_symbols} tokens cannot have symbols of their own"
        )
    sc = docs.sparkSession.sparkContext
    prepare_workers(docs.sparkSession)
    is_held_out = lit(held_out).eqNullSafe(True).alias("held_out")
    texts = docs.select(col("doc_id").cast("long"), is_held_out, "text")
    with scratch_tables(docs.sparkSession, "language-model") as store:
        counts = store(
            texts.filter("NOT held_out")
            .select("text")
            .mapInArrow(_count_tokens, "token long, ending int, n long")
            .groupBy("token")
            .agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))
        )
        vocabulary = _Vocabulary.of(counts, max_dedicated_symbols, broadcast_tokens)
        encoded = texts.mapInArrow(
            partial(_encode, sc.broadcast(vocabulary)),
            "doc_id long, held_out boolean, symbols binary, n_tokens long, "
            "log_counts double, log_mass double, rare array<long>",
        )
        encoded = store(encoded.withColumn("row", monotonically_increasing_id()))

        frequencies = vocabulary.symbol_mass / vocabulary.symbol_mass.sum()
        model = baum_welch(
            encoded.filter("NOT held_out").select("symbols"),
            frequencies,
            states,
            passes,
        )
        scored = encoded.withColumn("log_symbols", _log_likelihood(sc.broadcast(model)))
        rare_stats = _aggregate_rare_tokens(
            encoded, counts.filter(col("n") < vocabulary.min_count)
        )
        log_counts = expr("log_counts + coalesce(rare_log_counts, 0)")
        log_total = np.log10(vocabulary.tokens + _SMOOTHING * (vocabulary.distinct + 1))
        return checkpoint(
            scored.join(rare_stats, "row", "left").select(
                "doc_id",
                "held_out",
                "n_tokens",
                expr("n_tokens - coalesce(unknown, 0) AS n_known"),
                lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                (log_counts - col("n_tokens") * float(log_total)).alias("base_score"),
                (log_counts - col("log_mass") + col("log_symbols")).alias("score"),
            )
        )
