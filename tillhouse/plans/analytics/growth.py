"""Year-over-year revenue analysis: comparable-store sales and price-volume-mix decomposition."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.defaults import is_unknown, text_or_unknown
from tillhouse.functions.measures import (
    MONEY_TOTAL,
    sum_money,
    safe_divide,
    sum_or_zero,
)
from tillhouse.operators.series import DAY, gap_probability, daily_window
from tillhouse.plans.star import (
    ITEM,
    PRODUCT,
    STORE,
    read_dated_lines,
    build_item_product_mapping,
    get_store_ids,
    with_product_columns,
)
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize


def _join_prior_year(
    totals: DataFrame, key: str, period_col: str, columns: Sequence[str]
) -> DataFrame:
    """Full-join each key and period's `columns` to their prior-year values, `prior_X`; either side may be null.

    `period_col` is a date column. A period is kept only if both years fall within the date range of `totals`.
    """
    prior = totals.select(
        key,
        F.add_months(period_col, 12).alias(period_col),
        *(F.col(name).alias(f"prior_{name}") for name in columns),
    )
    first_period, last_period = totals.agg(
        F.add_months(F.min(period_col), 12), F.max(period_col)
    ).first()
    joined = totals.select(key, period_col, *columns).join(
        prior, [key, period_col], "full"
    )
    return joined.filter(F.col(period_col).between(first_period, last_period))


def _growth_rate(current_col: str, prior_col: str) -> Column:
    return safe_divide(F.col(current_col) - F.col(prior_col), F.col(prior_col))


def _find_incomplete_months(daily: DataFrame, max_probability: float) -> DataFrame:
    """Find the store-months that overlap a sales gap too long to be explained by chance for that store.

    A gap is a temporary closure, or the time before opening or after closing within the months the data covers.
    """
    date_range = daily.agg(F.trunc(F.min(DAY), "month"), F.last_day(F.max(DAY))).first()
    range_start, range_end = (F.lit(day).cast("date") for day in date_range)
    window = daily_window("store")
    gap_end = F.coalesce(F.date_sub(F.lead(DAY).over(window), 1), range_end)
    leading_gap_start = F.when(F.row_number().over(window) == 1, range_start)

    def gap_months(start_date: Column, end_date: Column) -> Column:
        is_unlikely = (
            gap_probability("store", F.datediff(end_date, start_date) + 1)
            < max_probability
        )
        return F.when(
            is_unlikely,
            F.sequence(
                F.trunc(start_date, "month"), end_date, F.expr("INTERVAL 1 MONTH")
            ),
        )

    gaps = F.array(
        gap_months(leading_gap_start, F.date_sub(DAY, 1)),
        gap_months(F.date_add(DAY, 1), gap_end),
    )
    months = F.explode(F.flatten(F.array_compact("gaps"))).alias("sale_month")
    return daily.withColumn("gaps", gaps).select("store", months).distinct()


def like_for_like_sales(
    lines: DataFrame, stores: DataFrame, max_probability: float = 0.001
) -> DataFrame:
    """Compare monthly revenue year over year, for the whole chain and for comparable stores.

    A store, across all its versions, is comparable if it was open throughout both months: neither overlaps
    a sales gap whose probability is below `max_probability`. Lines without a known store count only
    toward the chain totals.
    """
    daily = materialize(
        lines.groupBy(STORE.line_key, DAY)
        .agg(sum_money("ss_net_paid").alias("paid"))
        .join(get_store_ids(stores), STORE.line_key, "left")
        .groupBy("store", DAY)
        .agg(sum_money("paid").alias("paid"))
    )
    monthly = materialize(
        daily.groupBy("store", F.trunc(DAY, "month").alias("sale_month"))
        .agg(sum_money("paid").alias("paid"))
        .join(
            _find_incomplete_months(daily, max_probability).withColumn(
                "is_whole", F.lit(False)
            ),
            ["store", "sale_month"],
            "left",
        )
        .fillna(True, "is_whole")
    )

    is_comparable = F.col("is_whole") & F.col("prior_is_whole")
    return (
        _join_prior_year(monthly, "store", "sale_month", ["paid", "is_whole"])
        .groupBy("sale_month")
        .agg(
            sum_money("paid").alias("net_paid"),
            sum_money("prior_paid").alias("prior_net_paid"),
            F.count_if(is_comparable).alias("comparable_stores"),
            sum_money(F.when(is_comparable, F.col("paid"))).alias(
                "comparable_net_paid"
            ),
            sum_money(F.when(is_comparable, F.col("prior_paid"))).alias(
                "comparable_prior_net_paid"
            ),
        )
        .withColumn("growth", _growth_rate("net_paid", "prior_net_paid"))
        .withColumn(
            "comparable_growth",
            _growth_rate("comparable_net_paid", "comparable_prior_net_paid"),
        )
    )


def _value_at_average_price(
    units: Column, base_paid: Column, base_units: Column
) -> Column:
    """Value `units` at the average price `base_paid` / `base_units`, truncated to whole cents."""
    cents = F.call_function(
        "div",
        (base_paid * 100).cast("decimal(17,0)") * units,
        F.nullif(base_units, F.lit(0)),
    )
    return (cents * Decimal("0.01")).cast(MONEY_TOTAL)


def revenue_bridge(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year revenue change into four effects that sum to it exactly.

    For products with positive units in both years, across all versions, `volume_effect` is the change in units
    at the prior average price, `mix_effect` the shift between lower- and higher-priced products, and `price_effect`
    the change in each product's price. `range_effect` is the change for all others, such as new or discontinued ones.
    """
    by_version = materialize(
        lines.groupBy(ITEM.line_key, F.trunc(DAY, "year").alias("year")).agg(
            sum_or_zero("ss_quantity").alias("units"),
            sum_money("ss_net_paid").alias("paid"),
        )
    )
    product_mapping = materialize(build_item_product_mapping(items))
    yearly = with_product_columns(by_version, product_mapping).groupBy(PRODUCT, "year")
    yearly = materialize(
        yearly.agg(sum_or_zero("units").alias("units"), sum_money("paid").alias("paid"))
    )
    categorized_items = with_product_columns(
        ITEM.by_line_key(items, "i_category").filter(~is_unknown("i_category")),
        product_mapping,
    )
    categories = categorized_items.groupBy(PRODUCT).agg(
        F.min("i_category").alias("category")
    )

    units, prior_units, paid, prior_paid = map(
        F.col, ("units", "prior_units", "paid", "prior_paid")
    )

    def sum_continuing(measure: Column) -> Column:
        return sum_or_zero(F.when((units > 0) & (prior_units > 0), measure))

    value_at_prior_prices = sum_continuing(
        _value_at_average_price(units, prior_paid, prior_units)
    )
    value_at_prior_avg_price = F.zeroifnull(
        _value_at_average_price(*map(sum_continuing, (units, prior_paid, prior_units)))
    )
    metrics = {
        "prior_net_paid": sum_or_zero(prior_paid),
        "volume_effect": value_at_prior_avg_price - sum_continuing(prior_paid),
        "mix_effect": value_at_prior_prices - value_at_prior_avg_price,
        "price_effect": sum_continuing(paid) - value_at_prior_prices,
        "range_effect": sum_or_zero(paid)
        - sum_or_zero(prior_paid)
        - sum_continuing(paid - prior_paid),
        "net_paid": sum_or_zero(paid),
    }
    return (
        _join_prior_year(yearly, PRODUCT, "year", ["units", "paid"])
        .join(categories, PRODUCT, "left")
        .groupBy(
            text_or_unknown("category").alias("category"),
            F.year("year").alias("sale_year"),
        )
        .agg(
            *(metric.cast(MONEY_TOTAL).alias(name) for name, metric in metrics.items())
        )
    )


def comparable_store_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly year-over-year growth, with and without stores that opened, paused or closed."""
    raw = RawLayer(spark, location)
    return like_for_like_sales(read_dated_lines(raw), raw.stores)


def category_revenue_bridge(spark: SparkSession, location: str) -> DataFrame:
    """Return each category's yearly revenue change, split into volume, mix, price and product range effects."""
    raw = RawLayer(spark, location)
    return revenue_bridge(read_dated_lines(raw), raw.items)
