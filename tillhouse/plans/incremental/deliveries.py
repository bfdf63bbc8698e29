"""Helpers for finding deliveries that have not yet been applied to a stored table."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.patched import StoredTable

DELIVERY = "delivery_no"


def pending_rows(df: DataFrame, table: StoredTable) -> DataFrame:
    """Return the rows from deliveries not yet applied to `table`."""
    return df if table.progress is None else df.filter(F.col(DELIVERY) > table.progress)


def delivery_numbers(df: DataFrame) -> list[int]:
    """Return the distinct delivery numbers in `df` in ascending order."""
    return sorted(number for (number,) in df.select(DELIVERY).distinct().collect())


def iter_deliveries(df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield each delivery's number and rows in delivery order."""
    for number in delivery_numbers(df):
        yield number, df.filter(F.col(DELIVERY) == number)
