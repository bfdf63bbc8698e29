"""Deterministic hash-based sampling. Rows with the same value are kept or dropped together."""

from pyspark.sql import DataFrame

from tillhouse.functions.hashing import stable_hash


def keep_one_in(table: DataFrame, column: str, n: int) -> DataFrame:
    """Return all rows for about one in `n` distinct values of `column`."""
    return table.filter(stable_hash(column) % n == 0)


def drop_one_in(table: DataFrame, column: str, n: int) -> DataFrame:
    """Return the rows that `keep_one_in` excludes."""
    return table.filter(~(stable_hash(column) % n).eqNullSafe(0))
