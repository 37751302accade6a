"""Hash functions: salted digests for masking and deterministic pseudorandom numbers for synthetic data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOW_32_BITS_MASK = 0xFFFFFFFF


def salted_hash(value: Column, salt: str) -> Column:
    """Return the first 16 hex digits of the SHA-256 of the value as a string followed by the salt. Preserves nulls."""
    return F.substring(F.sha2(F.concat(value.cast("string"), F.lit(salt)), 256), 1, 16)


def draw(key: Column, salt: str, num_choices: int) -> Column:
    """Return a pseudorandom integer in [0, `num_choices`) that depends only on the key and the salt."""
    return F.pmod(F.xxhash64(F.lit(salt), key), F.lit(num_choices))


def permute_key(key: Column, salt: str) -> Column:
    """Map 64-bit keys to pseudorandom 64-bit values without collisions.

    Uses a Feistel network: each round is invertible regardless of the hash function, so the mapping is a permutation.
    """
    high = F.shiftrightunsigned(key, 32)
    low = key.bitwiseAND(_LOW_32_BITS_MASK)
    for round_index in range(4):
        round_hash = F.xxhash64(F.lit(f"{salt}|{round_index}"), low).bitwiseAND(
            _LOW_32_BITS_MASK
        )
        high, low = low, high.bitwiseXOR(round_hash)
    return F.shiftleft(high, 32).bitwiseOR(low)
