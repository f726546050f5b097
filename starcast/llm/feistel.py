"""A keyed, format-preserving permutation of short sequences of bounded integers, as a Spark expression.

The input is an array of *symbols*, each an integer with its allowed range. The symbols at even and odd indices form
the two halves of a Feistel network. Each round adds a keyed hash of one half to every symbol of the other half, modulo
that symbol's radix. Every round is invertible, so the network is a permutation of all arrays with those ranges and
needs no cycle walking.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    reverse,
    sequence,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from starcast.llm.expressions import let

ROUNDS = 10


def symbol(value: Column, low: Column | int, high: Column | int) -> Column:
    """Build a symbol struct for an integer in the inclusive range ``low`` to ``high``."""
    low, high = lit(low), lit(high)
    return struct(
        value.cast("int").alias("value"),
        low.alias("low"),
        (high - low + 1).alias("radix"),
    )


def permute(
    symbols: Column, key: Column | str, tweak: Column, inverse: bool = False
) -> Column:
    """Apply the keyed permutation and return the symbol values. Each ``tweak`` selects an independent permutation."""

    def apply_round(state: Column, round_number: Column) -> Column:
        def is_fixed(index: Column) -> Column:
            return (index + round_number) % 2 == 0

        def shift_symbol(current: Column, index: Column, digest: Column) -> Column:
            shift = pmod(xxhash64(digest, index), current["radix"]).cast("int")
            offset = current["value"] - current["low"] + (-shift if inverse else shift)
            shifted = current.withField(
                "value", current["low"] + pmod(offset, current["radix"])
            )
            return when(is_fixed(index), current).otherwise(shifted)

        fixed_half = F.filter(state["value"], lambda _, index: is_fixed(index)).cast(
            "array<string>"
        )
        message = concat_ws(":", lit(key), tweak, round_number, size(state), fixed_half)
        return let(
            sha2(message, 384),
            lambda digest: transform(state, lambda s, i: shift_symbol(s, i, digest)),
        )

    rounds = sequence(lit(1), lit(ROUNDS))
    return aggregate(reverse(rounds) if inverse else rounds, symbols, apply_round)[
        "value"
    ]
