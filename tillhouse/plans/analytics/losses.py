"""Potential revenue leakage: returns without a matching purchase, and suspected stockouts.

Both analyses track a product across all its versions and aggregate to daily grain first, so window
partitions are bounded by the length of the calendar.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_money, sum_or_zero
from tillhouse.operators.lookup import lookup, materialize_for_size_estimate
from tillhouse.operators.series import DAY, gap_probability, daily_window
from tillhouse.plans.star import (
    PRODUCT,
    read_dated_lines,
    build_item_product_mapping,
    with_product_columns,
    with_sale_date,
)
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize

CUSTOMER_PRODUCT = ("ss_customer_sk", PRODUCT)


def trace_returns(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Match returns, per customer, product and day, to the latest dated purchase on or before that day.

    `unbacked_quantity` is the part of that day's returns that exceeds the customer's remaining balance of
    the product. Purchases with a null `ss_d_date` may have come first, so they are counted first; undated
    returns can't be ordered and are excluded.
    """
    quantity = F.col("ss_quantity")
    lines = lines.dropna(subset=["ss_customer_sk", "ss_item_sk"]).filter(
        (quantity > 0) | F.isnotnull(DAY)
    )
    product_mapping = materialize_for_size_estimate(build_item_product_mapping(items))
    return_keys = (
        with_product_columns(lines.filter(quantity < 0), product_mapping)
        .select(*CUSTOMER_PRODUCT)
        .distinct()
    )
    daily = (
        lookup(
            with_product_columns(lines, product_mapping),
            return_keys,
            CUSTOMER_PRODUCT,
            "left_semi",
        )
        .groupBy(*CUSTOMER_PRODUCT, "i_item_id", DAY)
        .agg(
            sum_or_zero(F.when(quantity > 0, quantity)).alias("bought"),
            (-sum_or_zero(F.when(quantity < 0, quantity))).alias("returned_quantity"),
            sum_money(F.when(quantity < 0, -F.col("ss_net_paid"))).alias("refund"),
        )
    )
    window = Window.partitionBy(*CUSTOMER_PRODUCT).orderBy(DAY)
    balances = daily.withColumns(
        {
            "purchase_date": F.max(F.when(F.col("bought") > 0, F.col(DAY))).over(
                window
            ),
            "balance": F.sum(F.col("bought") - F.col("returned_quantity")).over(window),
        }
    )
    # Units are unbacked when the balance reaches a new negative minimum; earlier deficits are already counted.
    prior_min_balance = F.least(
        F.min("balance").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    return (
        balances.withColumn("days_held", F.datediff(DAY, "purchase_date"))
        .withColumn(
            "unbacked_quantity",
            F.greatest(prior_min_balance - F.col("balance"), F.lit(0)),
        )
        .filter(F.col("returned_quantity") > 0)
        .drop("bought", "balance")
    )


def find_sales_gaps(
    lines: DataFrame, items: DataFrame, max_probability: float = 0.001
) -> DataFrame:
    """Find gaps in a product's sales that are too long to be explained by chance, and estimate the units lost.

    `chance` is an upper bound on the probability of such a gap anywhere in the product's history if it sold on the
    same fraction of days at random. `lost_quantity` is the gap length times its average daily units outside the gap.
    """
    daily_units = (
        lines.filter(F.col("ss_quantity") > 0)
        .groupBy("ss_item_sk", DAY)
        .agg(F.sum("ss_quantity").alias("units"))
    )
    by_product = with_product_columns(
        materialize(daily_units), build_item_product_mapping(items)
    ).groupBy(PRODUCT, "i_item_id", DAY)
    product_window = Window.partitionBy(PRODUCT)
    lifetime_days = (
        F.datediff(F.max(DAY).over(product_window), F.min(DAY).over(product_window)) + 1
    )
    next_sale_date = F.lead(DAY).over(daily_window(PRODUCT))
    gap_days = F.datediff(next_sale_date, DAY) - 1
    return (
        by_product.agg(F.sum("units").alias("units"))
        .select(
            PRODUCT,
            "i_item_id",
            F.date_add(DAY, 1).alias("first_gap_date"),
            F.date_sub(next_sale_date, 1).alias("last_gap_date"),
            gap_days.alias("gap_days"),
            gap_probability(PRODUCT, gap_days).alias("chance"),
            (
                F.sum("units").over(product_window)
                * gap_days
                / (lifetime_days - gap_days)
            ).alias("lost_quantity"),
        )
        .filter(F.col("chance") < max_probability)
    )


def return_origins(spark: SparkSession, location: str) -> DataFrame:
    """Match each customer's returns to the preceding purchase, and report units not covered by any purchase."""
    raw = RawLayer(spark, location)
    return trace_returns(with_sale_date(raw.sales, raw.calendar), raw.items)


def item_stockout_suspects(spark: SparkSession, location: str) -> DataFrame:
    """Return periods when a regularly selling product had no sales in any store, with estimated lost units."""
    raw = RawLayer(spark, location)
    return find_sales_gaps(read_dated_lines(raw, "ss_item_sk"), raw.items)
