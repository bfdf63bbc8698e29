"""Daily rollups of the sales fact table by store, by customer and by item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.rollup import (
    RollupSpec,
    scale_measures,
    sum_measures,
    with_distinct_counts,
)
from tillhouse.operators.series import DAY
from tillhouse.plans.star import CUSTOMER, ITEM, STORE, Dimension, clean_lines
from tillhouse.plans.warehouse.fact import (
    WEIGHT_COLUMN,
    find_duplicate_keys,
    with_row_weights,
)
from tillhouse.sources.raw import RawLayer

# The fact columns that every rollup sums and averages, in output column order.
MEASURES = (
    "ss_item_sk",
    "ss_quantity",
    "ss_wholesale_cost",
    "ss_list_price",
    "ss_sales_price",
    "ss_ext_discount_amt",
    "ss_ext_list_price",
    "ss_ext_tax",
    "ss_coupon_amt",
    "ss_net_paid",
    "ss_net_paid_inc_tax",
    "ss_net_profit",
)


def _build_daily_rollup_spec(
    dimension: Dimension, *other_dimensions: Dimension
) -> RollupSpec:
    return RollupSpec(
        group=(DAY, dimension.line_key),
        counted=ITEM.line_key,
        distinct=(*(other.line_key for other in other_dimensions), "ss_ticket_number"),
        measures=MEASURES,
    )


STORE_DAILY = _build_daily_rollup_spec(STORE, ITEM, CUSTOMER)
CUSTOMER_DAILY = _build_daily_rollup_spec(CUSTOMER, ITEM, STORE)
ITEM_DAILY = _build_daily_rollup_spec(ITEM, STORE, CUSTOMER)
DAILY_ROLLUPS = {STORE: STORE_DAILY, CUSTOMER: CUSTOMER_DAILY, ITEM: ITEM_DAILY}


def build_rollup_from_raw(dimension: Dimension, raw: RawLayer) -> DataFrame:
    """Build the dimension's daily rollup directly from the raw sales lines.

    Duplicate keys don't affect distinct counts, and duplicates in the grouping dimension scale whole groups.
    Lines are therefore joined only to the other dimensions' duplicate keys, and only to compute the sums.
    """
    spec = DAILY_ROLLUPS[dimension]
    lines = clean_lines(raw.sales, raw.calendar)
    duplicate_keys = find_duplicate_keys(raw)
    group_duplicates = duplicate_keys.pop(dimension, None)
    totals = sum_measures(with_row_weights(lines, duplicate_keys), spec, WEIGHT_COLUMN)
    if group_duplicates is not None:
        weight = F.coalesce("count", F.lit(1)).cast("int")
        totals = scale_measures(
            totals.join(group_duplicates, dimension.line_key, "left"), spec, weight
        )
    return with_distinct_counts(totals, lines, spec)


def rollup_store_daily(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate by day and store: line count, distinct items, customers and tickets, sums and means."""
    return build_rollup_from_raw(STORE, RawLayer(spark, location))


def rollup_customer_daily(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate by day and customer: line count, distinct items, stores and tickets, sums and means."""
    return build_rollup_from_raw(CUSTOMER, RawLayer(spark, location))


def rollup_item_daily(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate by day and item: line count, distinct stores, customers and tickets, sums and means."""
    return build_rollup_from_raw(ITEM, RawLayer(spark, location))
