"""Seeded pseudo-randomness that depends on a row's values only.

Unlike ``rand``, these expressions give the same answer under any partitioning and when a lost task
is run again.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def seeded_digest(value: str, seed: int = SEED) -> Column:
    """Lower-case hex MD5 of ``<seed>:<value>``, which any other tool can reproduce."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(value).cast("string")))


def digest_bucket(value: str, buckets: int, seed: int = SEED) -> Column:
    """The first 32 bits of the seeded digest, modulo ``buckets``."""
    leading_bits = F.conv(F.substring(seeded_digest(value, seed), 1, 8), 16, 10).cast(
        "bigint"
    )
    return (leading_bits % buckets).cast("int")


def random_bits(*key: Column | str, seed: int = SEED) -> Column:
    """Sixty-four well-mixed bits for each distinct ``key``."""
    return F.xxhash64(F.lit(seed), *key)


def random_fraction(*key: Column | str, seed: int = SEED) -> Column:
    """A uniform draw from [0, 1) for each distinct ``key``."""
    return F.shiftrightunsigned(random_bits(*key, seed=seed), 11) / float(1 << 53)
