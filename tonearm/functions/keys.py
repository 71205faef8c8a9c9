"""Deterministic key hashing used for splits, samples, batches and hashed features.

All of them read the first eight hex digits of an MD5 digest as an unsigned 32-bit
integer. MD5 is available to every engine (and to SQL checks), so a split or a sample
is reproducible anywhere, independent of partitioning and row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0
TWO_POW_31 = 2147483648


def md5_prefix32(text: Column) -> Column:
    """First 8 hex digits of md5(UTF-8 text) as a non-negative long in [0, 2^32)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def seeded_key(seed: int, *parts: Column) -> Column:
    """The string ``seed:part1:part2...`` that the split and sample hashes are taken over."""
    pieces: list[Column] = [F.lit(str(seed))]
    for part in parts:
        pieces += [F.lit(":"), part.cast("string")]
    return F.concat(*pieces)


def unit_hash(seed: int, *parts: Column) -> Column:
    """u in [0, 1): md5_prefix32(seed:parts...) / 2^32."""
    return md5_prefix32(seeded_key(seed, *parts)) / F.lit(TWO_POW_32)
