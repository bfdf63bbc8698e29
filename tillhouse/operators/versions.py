"""Operators for versioned records, where each version is effective from a start date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
) -> DataFrame:
    """Add `value_col` from the latest matching version on or before each row's date, or null if there is none.

    `versions` must have one non-null value per join key and date. Both inputs are unioned and the
    value is forward-filled, which avoids fanning each row out across multiple versions.
    """
    timeline = df.withColumn("_is_row", F.lit(True)).unionByName(
        versions.select(*keys, date_col, value_col, F.lit(False).alias("_is_row")),
        allowMissingColumns=True,
    )
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, "_is_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    effective_value = F.last(value_col, ignorenulls=True).over(cumulative_window)
    return (
        timeline.withColumn(value_col, effective_value)
        .filter("_is_row")
        .drop("_is_row")
    )


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the greatest `order_cols`. Nulls sort lowest.

    Uses an aggregation, so each task shuffles one row per key regardless of the number of duplicates.
    """
    other_cols = [column for column in df.columns if column not in (*keys, *order_cols)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("_winner")
    )
    return max_rows.select(*keys, "_winner.*").select(*df.columns)


def set_version_end_dates(
    versions: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Set `end_col` to the day before the key's next version starts, or null for the latest version.

    A key has one version per start date, so a window partition has at most one row per calendar day.
    """
    next_start = F.lead(start_col).over(Window.partitionBy(key).orderBy(start_col))
    return versions.withColumn(end_col, F.date_sub(next_start, 1))
