"""Stable hashes for splitting and sampling that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(key: Column, seed: int = 100, buckets: int = 100) -> Column:
    """First 8 hex digits of MD5('<seed>:' + key) read as an integer, modulo ``buckets``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(buckets))


def is_held_out(key: Column, seed: int = 100, percent: int = 30) -> Column:
    """True for the ``percent`` share of keys that go to the held-out side."""
    return md5_bucket(key, seed) < percent


def unit_hash(seed: int, *cols: Column) -> Column:
    """A value in [0, 1) drawn from a seeded 64-bit hash of ``cols``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)
