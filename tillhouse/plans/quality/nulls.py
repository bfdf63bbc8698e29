"""Null profiling for the raw tables, and a breakdown of why sales are attributed to UNKNOWN."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillhouse.functions.defaults import date_or_unknown, default_literal
from tillhouse.functions.measures import sum_or_zero
from tillhouse.functions.text import quoted
from tillhouse.operators.frames import union_all
from tillhouse.operators.profile import profile_columns
from tillhouse.operators.series import DAY
from tillhouse.plans.star import (
    DIMENSIONS,
    LINE_KEYS,
    NAMED_DIMENSIONS,
    Dimension,
    with_sale_date,
)
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.raw_schemas import EXTRACT_SCHEMAS


def null_profile(df: DataFrame, key_columns: Collection[str]) -> DataFrame:
    """Count each column's rows, nulls and existing values that equal its fill default."""

    def count_defaults(field: StructField) -> str:
        return f"count_if({quoted(field.name)} = {default_literal(field, key_columns) or 'NULL'})"

    return profile_columns(df, default_count=count_defaults).select(
        "column_name",
        "row_count",
        (F.col("row_count") - F.col("value_count")).alias("null_count"),
        "default_count",
    )


def sales_by_cause(
    dimension: Dimension, dim_df: DataFrame, lines: DataFrame
) -> DataFrame:
    """Aggregate line counts and quantity by `sale_month` and dimension lookup outcome (`cause`).

    Lines are pre-aggregated by key and month before the dimension join to reduce skew.
    """
    join_key = dimension.line_key
    unknown_name_count = dimension.unknown_names
    name_status = (
        F.when(F.min(unknown_name_count) == len(dimension.names), "unnamed")
        .when(F.max(unknown_name_count) == 0, "named")
        .otherwise("partly_named")
    )
    status_by_key = (
        dimension.by_line_key(dim_df, *dimension.names)
        .groupBy(join_key)
        .agg(name_status.alias("naming"))
    )
    cause = F.when(F.col(join_key).isNull(), "null_key").otherwise(
        F.coalesce("naming", F.lit("orphan"))
    )
    return (
        lines.groupBy(join_key, "sale_month")
        .agg(
            F.count("*").alias("line_count"),
            sum_or_zero("ss_quantity").alias("quantity"),
        )
        .join(status_by_key, join_key, "left")
        .groupBy(
            F.lit(dimension.table).alias("dimension_name"),
            "sale_month",
            cause.alias("cause"),
        )
        .agg(
            F.sum("line_count").alias("line_count"), F.sum("quantity").alias("quantity")
        )
    )


def raw_null_profile(spark: SparkSession, location: str) -> DataFrame:
    """Count the nulls and the values that already equal the fill default in every raw column."""
    raw = RawLayer(spark, location)
    key_columns = {*LINE_KEYS, *(dimension.key for dimension in DIMENSIONS)}
    return union_all(
        null_profile(raw.read(table), key_columns).select(
            F.lit(f"raw_{table}").alias("table_name"), "*"
        )
        for table in EXTRACT_SCHEMAS
    )


def unknown_sales_by_cause(spark: SparkSession, location: str) -> DataFrame:
    """Report the monthly share of lines with null keys, orphan keys, and unnamed, partly named or named members."""
    raw = RawLayer(spark, location)
    month = F.trunc(date_or_unknown(DAY), "month")
    lines = with_sale_date(raw.sales, raw.calendar).withColumn("sale_month", month)
    totals_by_cause = union_all(
        sales_by_cause(dimension, raw.read(dimension.table), lines)
        for dimension in NAMED_DIMENSIONS
    )
    monthly_line_count = F.sum("line_count").over(
        Window.partitionBy("dimension_name", "sale_month")
    )
    return totals_by_cause.withColumn(
        "line_share", F.col("line_count") / monthly_line_count
    )
