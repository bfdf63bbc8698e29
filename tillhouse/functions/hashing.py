"""Deterministic hashing for sampling and surrogate keys, reproducible in any engine."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2**32


def stable_hash(column: str) -> Column:
    """Hash the value as a string with MD5 and return the first eight hex digits as an integer in [0, HASH_RANGE)."""
    digest = F.md5(F.col(column).cast("string"))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
