"""A keyed permutation of mixed-radix numbers, implemented with built-in Spark functions.

Uses an alternating Feistel network with digit-wise addition, as in the FFX mode of Bellare, Rogaway
and Spies (2010). The even and odd positions form the two halves. Each round adds a keyed hash of
one half to every digit of the other, modulo that digit's radix, so it can be inverted by
subtraction.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook.llm.expressions import let

NUM_ROUNDS = 10

# If half of the domain is valid, the probability of needing more steps is about 1e-19.
MAX_CYCLE_WALK_STEPS = 64


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Map `digits` one-to-one to another digit array, with each digit below its radix.

    `radices` and `key` are referenced many times, so they should be literals or lambda variables.
    """

    def run_round(state: Column, round_index: Column) -> Column:
        fixed_half = F.filter(
            state, lambda _, position: (position + round_index) % 2 == 1
        )
        seed = F.concat_ws(
            "|", key, round_index, F.size(state), fixed_half.cast("array<string>")
        )
        return let(
            F.sha2(seed, 256),
            lambda digest: _apply_round(state, radices, round_index, digest, inverse),
        )

    rounds = F.sequence(F.lit(0), F.lit(NUM_ROUNDS - 1))
    return F.aggregate(
        F.reverse(rounds) if inverse else rounds,
        digits.cast("array<bigint>"),
        run_round,
    )


def permute_within(
    digits: Column,
    radices: Column,
    key: Column,
    is_valid: Callable[[Column], Column],
    inverse: bool,
) -> Column:
    """Permute within the valid subset by cycle walking until the result satisfies `is_valid`."""

    def advance(state: Column, step: Column) -> Column:
        permuted = permute(state, radices, key, inverse)
        return F.when((step > 0) & is_valid(state), state).otherwise(permuted)

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(MAX_CYCLE_WALK_STEPS - 1)), digits, advance
    )


def _apply_round(
    state: Column, radices: Column, round_index: Column, digest: Column, inverse: bool
) -> Column:
    def shift_digit(digit: Column, position: Column) -> Column:
        # Using 60 bits of the hash makes modulo bias negligible.
        hash_prefix = F.substring(
            F.sha2(F.concat_ws("|", digest, position), 256), 1, 15
        )
        offset = F.conv(hash_prefix, 16, 10).cast("bigint")
        shifted = F.pmod(
            digit - offset if inverse else digit + offset, radices[position]
        )
        return F.when((position + round_index) % 2 == 0, shifted).otherwise(digit)

    return F.transform(state, shift_digit)
