"""Stable key hashes for sampling.

A key's hash depends only on the key, never on the rest of the table, so a key is sampled
or not wherever and whenever it is seen, batch or stream. ``h60`` is the first 15 hex
digits (60 bits) of the MD5 of the key's UTF-8 bytes read as an integer; the sampling
bucket is ``h60`` modulo one million, and a key is in a sample of rate ``f`` when its bucket
is below ``round(f * 1,000,000)``. Samples therefore nest as the rate grows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def h60(key: Column | str, seed: int | None = None) -> Column:
    """First 60 bits of MD5(key) as a non-negative BIGINT; a seed prefixes ``"<seed>:"``."""
    k = _col(key).cast("string")
    if seed is not None:
        k = F.concat(F.lit(f"{seed}:"), k)
    return F.conv(F.substring(F.md5(k), 1, 15), 16, 10).cast("bigint")


def key_bucket(key: Column | str, seed: int | None = None) -> Column:
    """Sampling bucket of a key, in [0, 1,000,000)."""
    return h60(key, seed) % F.lit(BUCKETS)


def bucket_threshold(fraction: float) -> int:
    """Bucket threshold for a sampling rate in (0, 1]: round(fraction * 1,000,000)."""
    fraction = float(fraction)
    if not 0.0 < fraction <= 1.0:
        raise ValueError(f"sampling fraction must lie in (0, 1], got {fraction}")
    return int(round(fraction * BUCKETS))
