"""A keyed permutation of mixed-radix numbers, implemented as a Spark SQL expression.

Uses an alternating Feistel network with symbol-wise addition (Bellare, Rogaway and Spies 2010).
Even and odd indices form the two halves. Each round shifts one half by offsets derived from the
SHA-256 of the secret, the round number and the other half. Every symbol stays below its own radix,
so the permutation is format-preserving without cycle walking.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.llm.frames import let

ROUNDS = 10


def permute(
    symbols: Column, radices: Column, secret: Column, inverse: bool = False
) -> Column:
    """Apply the keyed permutation, or its inverse, to an array of mixed-radix symbols.

    Each symbol must be less than the radix at the same index.
    """

    def apply_round(state: Column, round_num: Column) -> Column:
        fixed_half = F.filter(state, lambda _, index: (index + round_num) % 2 == 1)
        message = F.concat_ws(
            ":", secret, round_num, F.size(state), fixed_half.cast("array<string>")
        )

        def shift_symbol(symbol: Column, index: Column, digest: Column) -> Column:
            offset = F.pmod(F.xxhash64(digest, index), radices[index])
            shifted = F.pmod(
                symbol - offset if inverse else symbol + offset, radices[index]
            )
            return F.when((index + round_num) % 2 == 0, shifted).otherwise(symbol)

        return let(
            F.sha2(message, 256),
            lambda digest: F.transform(
                state, lambda symbol, index: shift_symbol(symbol, index, digest)
            ),
        )

    rounds = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(
        F.reverse(rounds) if inverse else rounds,
        symbols.cast("array<long>"),
        apply_round,
    )
