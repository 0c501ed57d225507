"""Deterministic hashes used instead of random values so results do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.functions.columns import ColumnOrName

# Spark's xxhash64 starts from seed 42 and seeds each argument with the previous argument's hash.
# This value hashes to 0, so the next argument is hashed with seed 0.
_ZERO_HASH_INPUT = -365884300664092260


def hash_bucket(key: ColumnOrName, buckets: int) -> Column:
    """Return the unsigned XXH64 of ``key`` (seed 0) modulo ``buckets``, matching other systems."""
    signed_hash = F.xxhash64(F.lit(_ZERO_HASH_INPUT), key)
    unsigned_offset = F.shiftrightunsigned(signed_hash, 63) * (2**64 % buckets)
    return ((F.pmod(signed_hash, F.lit(buckets)) + unsigned_offset) % buckets).cast(
        "int"
    )


def seeded_hash(seed: int, *columns: ColumnOrName) -> Column:
    """Return a deterministic, pseudorandom 64-bit hash of the seed and columns."""
    return F.xxhash64(F.lit(seed).cast("long"), *columns)


def shard(num_shards: int, *columns: ColumnOrName) -> Column:
    """Hash the columns to a uniformly distributed shard ID from 0 to ``num_shards - 1``."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_shards)).cast("int")
