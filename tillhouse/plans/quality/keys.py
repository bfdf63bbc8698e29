"""Primary key uniqueness and referential integrity checks for the raw tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators.frames import union_all
from tillhouse.plans.star import (
    CUSTOMER,
    DATE,
    DIMENSIONS,
    ITEM,
    NAMED_DIMENSIONS,
    STORE,
    Dimension,
)
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize

logger = logging.getLogger(__name__)

PRIMARY_KEYS = (
    (CUSTOMER, CUSTOMER.key),
    (DATE, "d_date_id"),
    (ITEM, ITEM.key),
    (STORE, STORE.key),
)

# Dates are identified by their business key, but sale lines join on the surrogate key.
BUILD_KEYS = (*PRIMARY_KEYS, (DATE, DATE.key))


class DuplicateKeyError(ValueError):
    """Raised when a raw dimension contains duplicate keys."""


def key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Return one row with `row_count`, `distinct_keys` and `is_unique`. Null counts as one distinct key."""
    counts = (
        df.groupBy(key)
        .count()
        .agg(
            sum_or_zero("count").alias("row_count"), F.count("*").alias("distinct_keys")
        )
    )
    return counts.withColumn("is_unique", F.col("row_count") == F.col("distinct_keys"))


def check_keys(
    raw: RawLayer, keys: Sequence[tuple[Dimension, str]], strict: bool = False
) -> DataFrame:
    """Return a key uniqueness report. Log a warning for each failed check, and raise if `strict` is set."""
    report = materialize(
        union_all(
            key_uniqueness(raw.read(dimension.table), key).select(
                F.lit(dimension.raw_name).alias("table_name"),
                F.lit(key).alias("key_column"),
                "*",
            )
            for dimension, key in keys
        )
    )
    violations = [
        f"{row.table_name} has {row.row_count} rows but {row.distinct_keys} values of {row.key_column}"
        for row in report.filter(~F.col("is_unique")).collect()
    ]
    for violation in violations:
        logger.warning("Key is not unique: %s", violation)
    if violations and strict:
        raise DuplicateKeyError("; ".join(violations))
    return report


def reference_counts(
    dimension: Dimension, dim_df: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return one row counting null-key, matched and orphan lines, and unreferenced dimension rows.

    Both tables are unioned and counted per key in one aggregation, which avoids a join on skewed keys.
    """
    tagged_keys = lines.select(
        F.col(dimension.line_key).alias("key"), F.lit(True).alias("is_line")
    ).union(dim_df.select(dimension.key, F.lit(False)))
    key_counts = tagged_keys.groupBy("key").agg(
        F.count_if("is_line").alias("lines"),
        F.count_if(~F.col("is_line")).alias("members"),
    )
    is_null = F.col("key").isNull()
    in_dimension = F.col("members") > 0
    return key_counts.agg(
        F.lit(dimension.line_key).alias("key_column"),
        sum_or_zero(F.when(is_null, F.col("lines"))).alias("null_lines"),
        sum_or_zero(F.when(~is_null & in_dimension, F.col("lines"))).alias(
            "matched_lines"
        ),
        sum_or_zero(F.when(~is_null & ~in_dimension, F.col("lines"))).alias(
            "orphan_lines"
        ),
        F.count_if(~is_null & ~in_dimension).alias("orphan_keys"),
        sum_or_zero(F.when(is_null | (F.col("lines") == 0), F.col("members"))).alias(
            "unreferenced_rows"
        ),
    )


def key_conflicts(
    dimension: Dimension, dim_df: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the row count, distinct row count and sale line count for each duplicate dimension key."""
    row_counts = (
        dim_df.filter(F.col(dimension.key).isNotNull()).groupBy(*dim_df.columns).count()
    )
    duplicate_keys = (
        row_counts.groupBy(F.col(dimension.key).alias("key_value"))
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
    )
    line_counts = lines.groupBy(F.col(dimension.line_key).alias("key_value")).count()
    return duplicate_keys.join(line_counts, "key_value", "left").select(
        F.lit(dimension.raw_name).alias("table_name"),
        *duplicate_keys.columns,
        F.coalesce("count", F.lit(0)).alias("line_count"),
    )


def pk_check(spark: SparkSession, location: str) -> DataFrame:
    """Check that each raw dimension's primary key is unique. Failures are logged and don't stop the run."""
    return check_keys(RawLayer(spark, location), PRIMARY_KEYS)


def foreign_key_report(spark: SparkSession, location: str) -> DataFrame:
    """Report referential integrity between the sale lines and each of the four dimensions."""
    raw = RawLayer(spark, location)
    return union_all(
        reference_counts(dimension, raw.read(dimension.table), raw.sales)
        for dimension in DIMENSIONS
    )


def duplicate_key_report(spark: SparkSession, location: str) -> DataFrame:
    """Report duplicate customer, item and store keys to help diagnose a failed uniqueness check."""
    raw = RawLayer(spark, location)
    return union_all(
        key_conflicts(dimension, raw.read(dimension.table), raw.sales)
        for dimension in NAMED_DIMENSIONS
    )
