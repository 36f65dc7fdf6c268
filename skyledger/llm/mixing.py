"""Upsample and downsample documents so each source gets its weighted share of a word budget.

Only per-source totals are shuffled, and they stay distributed, so skewed sources and any number
of sources are supported. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from skyledger.llm.corpus import WORD_PATTERN, packed, text_or_empty
from skyledger.operators.iteration import passes
from skyledger.operators.joins import join_lookup
from skyledger.operators.ranking import number_rows
from skyledger.workspace import checkpoint


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` is either a mapping, where missing or null sources get zero weight, or a sequence
    assigned round-robin to the sources in code point order, nulls last. The total budget is
    ``budget`` times the corpus word count, allocated by weight. Each source is capped at
    ``max_repeats`` times its own word count; any excess is redistributed to the others by weight.
    """

    weights: Mapping[str, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                f"a mix needs weights, and no number may be negative: {self}"
            )


def _size() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def _source_key() -> Column:
    """Build a null-safe join key from the ``source`` column."""
    return coalesce(concat(lit("="), "source"), lit(""))


def _deterministic_uniform(config: MixConfig) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the seed and the document."""
    return (
        shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", text_or_empty()), 11)
        / 2**53
    )


def _copies() -> Column:
    return expr("int(floor(rate)) + int(draw < rate - floor(rate))")


def _with_source_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        values = lit([float(weight) for weight in config.weights.values()])
        weight = try_element_at(
            map_from_arrays(lit(list(config.weights)), values), "source"
        )
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    weights = lit([float(weight) for weight in config.weights])
    numbered = number_rows(sources, [asc_nulls_last("source")])
    return numbered.withColumn(
        "weight", get(weights, (col("place") - 1) % len(config.weights))
    )


def _compute_sampling_rates(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``(source_key, source_size, target, rate)`` per source from ``(source, size)`` rows.

    Uses water-filling: the words per unit of weight increase until no more sources hit their cap.
    """
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = checkpoint(_with_source_weights(totals, config))
    weight = col("weight")
    cap = col("source_size") * float(config.max_repeats)
    words_per_weight, prev_num_capped = 0.0, None
    for _ in passes("sharing out the budget"):
        is_capped = weight * words_per_weight > cap
        num_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(config.budget)
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_capped = num_capped
    target = least(weight * words_per_weight, cap)
    return sources.select(
        _source_key().alias("source_key"),
        "source_size",
        target.alias("target"),
        coalesce(try_divide(target, "source_size"), lit(0.0)).alias("rate"),
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``(doc_id, size, source_size, target, taken, copies, source)`` for each input row.

    A source's sampling rate is its target divided by its word count. Each row gets ``floor(rate)``
    copies, plus one more with probability equal to the fractional part. Sampling uses a hash of
    the ID and text, so results are consistent across reruns and duplicate rows. Null text counts
    as zero words, null is treated as its own source, and sources with no words are not sampled.
    """
    doc_sizes = checkpoint(
        docs.select(
            "doc_id",
            "source",
            _size().alias("size"),
            _deterministic_uniform(config).alias("draw"),
        )
    )
    keyed = doc_sizes.withColumn("source_key", _source_key())
    return join_lookup(
        keyed, _compute_sampling_rates(doc_sizes, config), ["source_key"]
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * _copies()).alias("taken"),
        _copies().alias("copies"),
        "source",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Resample ``docs`` to the copy counts given by :func:`plan_mix`, preserving all columns."""
    rates = _compute_sampling_rates(
        docs.select("source", _size().alias("size")), config
    )
    rows = packed(docs, source_key=_source_key(), draw=_deterministic_uniform(config))
    repeats = explode(array_repeat(lit(0), _copies()))
    return (
        join_lookup(rows, rates, ["source_key"]).select("row", repeats).select("row.*")
    )
