"""Per-item price elasticity: how the quantity on a sales line responds to discounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.raw import RawLayer


def price_elasticities(lines: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit a least-squares regression of log(quantity) on log(sales price / list price) for each item.

    An item needs at least `min_lines` lines, varying quantities, and both discounted and undiscounted
    sales. The fits use partial aggregation, so a best seller's lines are never shuffled to a single task.
    """
    quantity, sales_price, list_price = map(
        F.col, ("ss_quantity", "ss_sales_price", "ss_list_price")
    )
    x = F.log(sales_price.cast("double") / list_price.cast("double"))
    y = F.log(quantity)
    is_discounted = sales_price < list_price
    return (
        lines.filter(
            F.col("ss_item_sk").isNotNull()
            & (quantity > 0)
            & (sales_price > 0)
            & (list_price > 0)
        )
        .groupBy("ss_item_sk")
        .agg(
            F.count("*").alias("line_count"),
            F.regr_slope(y, x).alias("elasticity"),
            F.regr_intercept(y, x).alias("intercept"),
            (F.regr_slope(y, x) * F.regr_slope(x, y)).alias("r_squared"),
            (
                (F.min(quantity) < F.max(quantity))
                & (F.min(is_discounted) < F.max(is_discounted))
            ).alias("varies"),
        )
        .filter((F.col("line_count") >= min_lines) & F.col("varies"))
        .drop("varies")
    )


def item_price_elasticity(spark: SparkSession, location: str) -> DataFrame:
    """Estimate each item's price elasticity. A value of -1 means that halving the price doubles the quantity."""
    return price_elasticities(RawLayer(spark, location).sales)
