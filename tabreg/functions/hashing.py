"""Seeded hashing used for every random choice: splits, samples, folds and subset draws.

``h(s, x)`` is the first 8 hex digits of md5 of the text ``'s:x'``, read as an integer in
[0, 2^32). It depends only on the seed and the value, never on partitioning or row order,
so every draw is repeatable on any cluster layout.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2**32


def seeded_hash(seed, value) -> Column:
    """``h(seed, value)`` as a BIGINT column; ``seed`` and ``value`` are columns or literals."""
    seed_c = seed if isinstance(seed, Column) else F.lit(str(seed))
    value_c = value if isinstance(value, Column) else F.lit(str(value))
    text = F.concat(seed_c.cast("string"), F.lit(":"), value_c.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_hash_py(seed, value) -> int:
    """The same hash in plain Python, for small driver-side draws and tests."""
    return int(hashlib.md5(f"{seed}:{value}".encode()).hexdigest()[:8], 16)


def fraction_cut(fraction: float) -> float:
    """Hash threshold below which a row belongs to a sample of the given fraction."""
    return fraction * HASH_RANGE
