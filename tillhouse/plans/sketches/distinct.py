"""Approximate distinct customer and ticket counts over any date range, using daily HyperLogLog sketches per store.

Exact daily distinct counts aren't additive, but sketches can be merged. They are built map-side, so
shuffle size depends on the number of stores and days rather than the number of lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.series import (
    DAY,
    fill_gaps,
    filter_to_calendar,
    trailing_unions,
)
from tillhouse.plans.star import clean_lines, read_dated_lines
from tillhouse.plans.warehouse.moving_averages import LOOKBACK_DAYS
from tillhouse.sources import files
from tillhouse.sources.parquet import read_table, write_table
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import create_scratch_folder

# A sketch has 2 ** PRECISION registers: at most 8 KB, for a standard error of about 1.2%.
PRECISION = 13

SUMMARY_SCHEMA = {
    "ss_store_sk": "bigint",
    DAY: "date",
    "line_count": "bigint",
    "customers": "binary",
    "tickets": "binary",
}


def write_daily_summaries(lines: DataFrame, output_path: str) -> DataFrame:
    """Write line counts and HLL sketches per store and day from cleaned lines, and return the stored table."""
    summaries = lines.groupBy("ss_store_sk", DAY).agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("ss_customer_sk", PRECISION).alias("customers"),
        F.hll_sketch_agg("ss_ticket_number", PRECISION).alias("tickets"),
    )
    write_table(summaries, output_path)
    return read_table(lines.sparkSession, output_path, SUMMARY_SCHEMA)


def distinct_subtotals(summaries: DataFrame) -> DataFrame:
    """Compute line counts and approximate distinct customers and tickets over a cube of store and month."""
    agg_exprs = [
        F.sum("line_count").alias("line_count"),
        F.hll_union_agg("customers").alias("customers"),
        F.hll_union_agg("tickets").alias("tickets"),
    ]
    monthly = summaries.groupBy(
        "ss_store_sk", F.trunc(DAY, "month").alias("sale_month")
    ).agg(*agg_exprs)
    return (
        monthly.cube("ss_store_sk", "sale_month")
        .agg(*agg_exprs)
        .select(
            "ss_store_sk",
            "sale_month",
            "line_count",
            F.hll_sketch_estimate("customers").alias("customer_count"),
            F.hll_sketch_estimate("tickets").alias("ticket_count"),
        )
    )


def trailing_customers(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Estimate distinct customers over the trailing week, month and quarter.

    Returns one row per store and calendar day within that store's date range.
    """
    daily = lines.groupBy("ss_store_sk", DAY).agg(
        F.hll_sketch_agg("ss_customer_sk", PRECISION).alias("sketch")
    )
    series = fill_gaps(daily, "ss_store_sk", "sketch", default=None)
    window_sizes = {
        f"customers_{period}": days + 1 for period, days in LOOKBACK_DAYS.items()
    }
    estimates = [
        F.coalesce(F.hll_sketch_estimate(name), F.lit(0)).alias(name)
        for name in window_sizes
    ]
    window_sketches = trailing_unions(
        series, "ss_store_sk", "sketch", window_sizes, F.hll_union
    )
    return filter_to_calendar(window_sketches, calendar).select(
        "ss_store_sk", DAY, *estimates
    )


def approx_distinct_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct customers and tickets per store, per month and overall from stored daily summaries."""
    raw = RawLayer(spark, location)
    output_path = files.join(create_scratch_folder(spark, "sketches"), "store_daily")
    return distinct_subtotals(
        write_daily_summaries(clean_lines(raw.sales, raw.calendar), output_path)
    )


def approx_trailing_customers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate active customers per store and day over the trailing week, month and quarter."""
    raw = RawLayer(spark, location)
    return trailing_customers(
        read_dated_lines(raw, "ss_store_sk", "ss_customer_sk"), raw.calendar
    )
