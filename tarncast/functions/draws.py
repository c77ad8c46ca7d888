"""Deterministic random numbers derived from a seed and a row key.

`randn` depends on partitioning, so a task retry or a new site would change a forecast.
Hash-based draws are reproducible across partitions and runs, and never need to be persisted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_UINT32_RANGE = 2**32


def random_stream(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys into a 64-bit stream ID, so long keys only need to be hashed once."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *keys)


def keyed_normal(*keys: Column | str) -> Column:
    """Draw one standard normal value per distinct key, using Box-Muller on the two 32-bit halves of its hash."""
    key_hash = F.xxhash64(*keys)
    radius = F.sqrt(
        -2.0 * F.log((F.shiftrightunsigned(key_hash, 32) + 0.5) * (1 / _UINT32_RANGE))
    )
    return radius * F.cos(
        key_hash.bitwiseAND(_UINT32_RANGE - 1) * (2 * math.pi / _UINT32_RANGE)
    )
