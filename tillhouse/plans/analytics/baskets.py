"""Market basket analysis: ticket summaries and items that are bought together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.defaults import date_or_unknown, key_or_unknown
from tillhouse.functions.measures import sum_money, sum_or_zero
from tillhouse.operators.baskets import (
    basket_count,
    materialize_basket_items,
    frequent_pairs,
    find_frequent_itemsets,
)
from tillhouse.operators.graph import page_rank
from tillhouse.operators.series import DAY
from tillhouse.plans.star import with_sale_date
from tillhouse.sources.raw import RawLayer


def _ticket_items(lines: DataFrame) -> DataFrame:
    return materialize_basket_items(lines, "ss_ticket_number", "ss_item_sk")


def summarise_tickets(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate raw sale lines to one row per ticket, taking the minimum key or date where lines conflict.

    A distinct count would carry the sums through a shuffle by item, so duplicate items are subtracted instead.
    """
    ticket_col = "ss_ticket_number"
    totals = (
        with_sale_date(lines, calendar)
        .groupBy(ticket_col)
        .agg(
            key_or_unknown(F.min("ss_store_sk")).alias("ss_store_sk"),
            key_or_unknown(F.min("ss_customer_sk")).alias("ss_customer_sk"),
            date_or_unknown(F.min(DAY)).alias(DAY),
            F.count("*").alias("line_count"),
            F.count("ss_item_sk").alias("item_count"),
            sum_or_zero("ss_quantity").alias("quantity"),
            sum_money("ss_coupon_amt").alias("coupon_amt"),
            sum_money("ss_net_paid").alias("net_paid"),
            sum_money("ss_net_profit").alias("net_profit"),
        )
    )
    duplicates = (
        lines.dropna(subset="ss_item_sk")
        .groupBy(ticket_col, "ss_item_sk")
        .count()
        .filter(F.col("count") > 1)
    )
    duplicate_counts = duplicates.groupBy(ticket_col).agg(
        F.sum(F.col("count") - 1).alias("repeats")
    )
    item_count = F.col("item_count") - F.zeroifnull("repeats")
    return (
        totals.join(duplicate_counts, ticket_col, "left")
        .withColumn("item_count", item_count)
        .drop("repeats")
    )


def pair_affinities(lines: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute confidence and lift for item pairs that co-occur on at least `min_baskets` tickets."""
    basket_items = _ticket_items(lines)
    return (
        frequent_pairs(basket_items, min_baskets)
        .withColumn("confidence_ab", F.col("pair_baskets") / F.col("a_baskets"))
        .withColumn("confidence_ba", F.col("pair_baskets") / F.col("b_baskets"))
        .withColumn(
            "lift",
            F.col("confidence_ab") * basket_count(basket_items) / F.col("b_baskets"),
        )
    )


def find_ticket_itemsets(
    lines: DataFrame,
    min_baskets: int = 5,
    support_denominator: int = 1000,
    max_items: int = 4,
) -> DataFrame:
    """Find itemsets that appear on at least `min_baskets` tickets with support of at least 1 / `support_denominator`."""
    basket_items = _ticket_items(lines)
    total_baskets = basket_count(basket_items)
    min_support_count = max(
        min_baskets, (total_baskets + support_denominator - 1) // support_denominator
    )
    return find_frequent_itemsets(basket_items, min_support_count, max_items).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("itemset"),
        F.size("items").alias("item_count"),
        F.col("baskets").alias("basket_count"),
        (F.col("baskets") / total_baskets).alias("support"),
    )


def copurchase_centrality(
    lines: DataFrame, min_baskets: int = 3, iterations: int = 20
) -> DataFrame:
    """Compute item PageRank, with edges for pairs sharing at least `min_baskets` tickets, weighted by that count."""
    pairs = frequent_pairs(_ticket_items(lines), min_baskets)
    edges = pairs.select("item_a", "item_b", "pair_baskets").toDF("a", "b", "weight")
    return page_rank(edges, iterations).withColumnRenamed("node", "ss_item_sk")


def ticket_baskets(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per ticket, with its size, value and profit."""
    raw = RawLayer(spark, location)
    return summarise_tickets(raw.sales, raw.calendar)


def item_pair_affinity(spark: SparkSession, location: str) -> DataFrame:
    """Return item pairs bought together at least three times, with confidence and lift."""
    return pair_affinities(RawLayer(spark, location).sales)


def frequent_itemsets(spark: SparkSession, location: str) -> DataFrame:
    """Return all itemsets of up to four items that appear in at least five baskets and have at least 0.1% support."""
    return find_ticket_itemsets(RawLayer(spark, location).sales)


def item_copurchase_rank(spark: SparkSession, location: str) -> DataFrame:
    """Return each item's centrality in the co-purchase graph."""
    return copurchase_centrality(RawLayer(spark, location).sales)
