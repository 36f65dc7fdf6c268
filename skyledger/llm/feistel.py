"""A keyed, format-preserving permutation of mixed-radix numbers, as a column expression.

A number is represented by parallel ``digits`` and ``radices`` arrays. The digits at even and odd
positions form the two halves of a Feistel network. Each round shifts one half by SHA-256 hashes
of the key and the other half, modulo each digit's radix. The output therefore has the same format
as the input, and subtracting the same shifts in reverse order inverts the permutation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    conv,
    get,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    transform,
    when,
)

ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Encrypt or decrypt an array of digits. Each key and format has its own permutation."""
    rounds = list(range(ROUNDS))[:: -1 if inverse else 1]

    def run_round(params: Column, state: Column, round_index: Column) -> Column:
        def is_active(position: Column) -> Column:
            return (position + round_index) % 2 == 0

        def shift_digit(seed: Column, digit: Column, position: Column) -> Column:
            digest = sha2(concat(seed, position.cast("string")), 256)
            shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
            shifted = pmod(
                digit - shift if inverse else digit + shift, params["radices"][position]
            )
            return when(is_active(position), shifted.cast("int")).otherwise(digit)

        inactive_half = F.filter(state, lambda _, position: ~is_active(position))
        inputs = concat(array(round_index), params["radices"], inactive_half).cast(
            "array<string>"
        )
        return let(
            sha2(concat_ws(",", params["key"], inputs), 256),
            lambda seed: transform(
                state, lambda digit, position: shift_digit(seed, digit, position)
            ),
        )

    return let(
        struct(radices.alias("radices"), key.alias("key")),
        lambda params: aggregate(
            lit(rounds),
            digits.cast("array<int>"),
            lambda state, round_index: run_round(params, state, round_index),
        ),
    )
