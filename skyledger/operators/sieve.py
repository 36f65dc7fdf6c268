"""Bloom filter for pruning rows by key before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from skyledger.workspace import checkpoint

BLOOM_FILTER_WORDS_SETTING = "spark.skyledger.sieveWords"
# Gives a false positive rate of about 5% at ten million keys.
DEFAULT_BLOOM_FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 10


def _get_num_words(spark: SparkSession) -> int:
    return int(
        spark.conf.get(BLOOM_FILTER_WORDS_SETTING, str(DEFAULT_BLOOM_FILTER_WORDS))
    )


def bloom_filter_capacity(spark: SparkSession) -> int:
    """Return the number of keys a Bloom filter can hold with a low false positive rate."""
    return _KEYS_PER_WORD * _get_num_words(spark)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a DataFrame of its non-zero 64-bit words.

    The row count is capped by the configured number of words, regardless of the number of keys,
    so it is safe to broadcast. Exceeding the capacity only raises the false positive rate.
    """

    words: DataFrame
    word: Column
    bits: Column

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter from the keys of ``df``. Probed DataFrames need the same key columns."""
        num_words = _get_num_words(df.sparkSession)
        key_hash = xxhash64(
            *[col(key).try_cast(df.schema[key].dataType) for key in keys]
        )
        word_index = pmod(
            shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY), lit(num_words)
        )
        bit_offsets = [
            shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
        ]
        one = lit(1).cast("long")
        bitmask = reduce(
            lambda left, right: left.bitwiseOR(right),
            [
                call_function("shiftleft", one, offset.cast("int"))
                for offset in bit_offsets
            ],
        )
        words = df.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
        return cls(checkpoint(words), word_index, bitmask)

    def flag(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column that is true for all inserted keys and false for most others."""
        might_contain = col("_bits").bitwiseAND(self.bits).eqNullSafe(self.bits)
        probed = df.join(broadcast(self.words), self.word == col("_word"), "left")
        return probed.withColumn(output_col, might_contain).drop("_word", "_bits")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        flagged = self.flag(df, "_passes")
        return tuple(
            flagged.filter(cond).drop("_passes") for cond in ("_passes", "NOT _passes")
        )
