"""Product sales analytics by geography, time period and revenue class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.defaults import UNKNOWN_DATE, key_or_unknown, text_or_unknown
from tillhouse.functions.measures import (
    sum_money,
    safe_divide,
    sum_or_zero,
    weighted_sum_money,
    weighted_sum,
)
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ranking import running_totals, top_k_per_group
from tillhouse.operators.series import DAY
from tillhouse.plans.star import (
    ITEM,
    STORE,
    clean_lines,
    read_dated_lines,
    get_product_names,
)
from tillhouse.plans.warehouse.fact import (
    WEIGHT_COLUMN,
    JOINED_DIMENSIONS,
    count_rows_by_attributes,
    find_duplicate_keys,
    with_row_weights,
)
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize

# Day types in priority order. The first calendar flag set to 'Y' determines the type; the default is weekday.
DAY_TYPE_FLAGS = {
    "holiday": "d_holiday",
    "after_holiday": "d_following_holiday",
    "weekend": "d_weekend",
}

# An item gets the first class whose threshold exceeds the revenue share of all higher-ranked items, otherwise C.
CLASS_PERCENTAGES = {"A": 80, "B": 95}


def geography_subtotals(lines: DataFrame) -> DataFrame:
    """Aggregate yearly sales at each geographic level, with and without category.

    `lines` must be cleaned and include dimension attributes and the `copies` row weight. In the result, a null
    `country`, `city` or `category` marks a subtotal over that column.
    """
    labelled_lines = lines.withColumns(
        {
            "sale_year": F.year(DAY),
            "country": text_or_unknown("s_country"),
            "city": text_or_unknown("s_city"),
            "category": text_or_unknown("i_category"),
        }
    )
    group_cols = ["sale_year", "country", "city", "category"]
    grouping_sets = [
        ["sale_year", *geography, *category]
        for geography in (["country", "city"], ["country"], [])
        for category in (["category"], [])
    ]

    def expand_grouping_sets(group_key: Column) -> Column:
        fields = [
            [
                F.when(F.lit(name in grouping_set), group_key[name]).alias(name)
                for name in group_cols
            ]
            for grouping_set in grouping_sets
        ]
        return F.array(*map(F.struct, fields))

    # Pre-aggregate before expanding into grouping sets: measures are summed at the finest grain, and each
    # ticket is shuffled as the set of its distinct group keys.
    base_totals = labelled_lines.groupBy(*group_cols).agg(
        F.sum(WEIGHT_COLUMN).alias("row_count"),
        weighted_sum("ss_quantity", WEIGHT_COLUMN).alias("quantity"),
        weighted_sum_money("ss_net_paid", WEIGHT_COLUMN).alias("net_paid"),
        weighted_sum_money("ss_net_profit", WEIGHT_COLUMN).alias("net_profit"),
    )
    expanded_totals = base_totals.select(
        F.inline(expand_grouping_sets(F.struct(*group_cols))),
        *base_totals.columns[len(group_cols) :]
    )
    tickets = (
        labelled_lines.groupBy("ss_ticket_number")
        .agg(F.collect_set(F.struct(*group_cols)).alias("cells"))
        .select(
            F.inline(
                F.array_distinct(F.flatten(F.transform("cells", expand_grouping_sets)))
            ),
            F.lit(1).alias("tickets"),
        )
    )
    return (
        expanded_totals.unionByName(tickets, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("tickets").alias("ticket_count"),
            F.sum("quantity").alias("quantity"),
            sum_money("net_paid").alias("net_paid"),
            sum_money("net_profit").alias("net_profit"),
        )
    )


def top_named_products(
    totals: DataFrame, product_names: DataFrame, group_cols: Sequence[str], k: int = 10
) -> DataFrame:
    """Return the top `k` named items per group by `sum_sold`, breaking ties by ascending item key."""
    top_products = top_k_per_group(
        totals.join(product_names, "ss_item_sk"),
        group_cols,
        [F.desc("sum_sold"), "ss_item_sk"],
        k,
    )
    return top_products.select(
        *group_cols, "place", "ss_item_sk", "i_product_name", "sum_sold"
    )


def sales_by_day_type(
    lines: DataFrame, categories: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute average daily units by category and day type, and their ratio to the weekday average.

    Averages cover all calendar days between the first and last dated sale, including days without sales.
    `lines` must be cleaned and include the `copies` row weight. They are aggregated per item before the join
    to `categories`, which holds row counts per item and category.
    """
    day_type_cases = [
        F.when(F.col(flag) == "Y", name) for name, flag in DAY_TYPE_FLAGS.items()
    ]
    day_types = calendar.select(
        F.col("d_date").alias(DAY),
        F.coalesce(*day_type_cases, F.lit("weekday")).alias("day_type"),
    )
    totals = materialize(
        lookup(lines.filter(F.col(DAY) != UNKNOWN_DATE), day_types, DAY, "inner")
        .groupBy("ss_item_sk", "day_type")
        .agg(
            weighted_sum("ss_quantity", WEIGHT_COLUMN).alias("units"),
            F.min(DAY).alias("first"),
            F.max(DAY).alias("last"),
        )
        .join(categories, "ss_item_sk", "left")
        .groupBy(text_or_unknown("i_category").alias("category"), "day_type")
        .agg(
            weighted_sum("units", "coalesce(count, 1)").alias("quantity"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    in_range = F.col(DAY).between(*totals.agg(F.min("first"), F.max("last")).first())
    day_counts = (
        day_types.filter(in_range)
        .groupBy("day_type")
        .agg(F.count("*").alias("day_count"))
    )

    weekday_quantity = F.max(
        F.when(F.col("day_type") == "weekday", F.col("daily_quantity"))
    )
    return (
        totals.join(day_counts, "day_type")
        .select("category", "day_type", "day_count", "quantity")
        .withColumn("daily_quantity", F.col("quantity") / F.col("day_count"))
        .withColumn(
            "uplift",
            safe_divide(
                F.col("daily_quantity"),
                weekday_quantity.over(Window.partitionBy("category")),
            ),
        )
    )


def abc_classes(lines: DataFrame) -> DataFrame:
    """Rank items with positive revenue, highest first, and add their cumulative revenue share and ABC class."""
    item_revenue = (
        lines.dropna(subset="ss_item_sk")
        .groupBy("ss_item_sk")
        .agg(sum_money("ss_net_paid").alias("net_paid"))
        .filter(F.col("net_paid") > 0)
    )
    ranked, totals = running_totals(
        item_revenue,
        [F.desc("net_paid"), "ss_item_sk"],
        {"place": F.lit(1), "cumulative": F.col("net_paid")},
    )
    total_revenue = F.lit(totals["cumulative"])
    preceding_revenue = F.col("cumulative") - F.col("net_paid")
    class_cases = [
        F.when(preceding_revenue * 100 < total_revenue * percent, name)
        for name, percent in CLASS_PERCENTAGES.items()
    ]
    return ranked.select(
        "ss_item_sk",
        "net_paid",
        "place",
        safe_divide(F.col("cumulative"), total_revenue).alias("cumulative_share"),
        F.coalesce(*class_cases, F.lit("C")).alias("abc_class"),
    )


def category_geography_subtotals(spark: SparkSession, location: str) -> DataFrame:
    """Return yearly sales by category, country and city, with subtotals."""
    raw = RawLayer(spark, location)
    attribute_counts = {
        dimension: count_rows_by_attributes(dimension, raw)
        for dimension in JOINED_DIMENSIONS
    }
    return geography_subtotals(
        with_row_weights(clean_lines(raw.sales, raw.calendar), attribute_counts)
    )


def top_products_per_store_quarter(spark: SparkSession, location: str) -> DataFrame:
    """Return the ten best-selling named products per store and calendar quarter."""
    raw = RawLayer(spark, location)
    store_key = key_or_unknown("ss_store_sk")
    quarter = F.trunc(DAY, "quarter")
    totals = (
        read_dated_lines(raw, "ss_item_sk")
        .groupBy(
            store_key.alias("ss_store_sk"), quarter.alias("sale_quarter"), "ss_item_sk"
        )
        .agg(sum_or_zero("ss_quantity").alias("sum_sold"))
    )
    return top_named_products(
        totals, get_product_names(raw.items), ["ss_store_sk", "sale_quarter"]
    )


def category_day_type_sales(spark: SparkSession, location: str) -> DataFrame:
    """Compare each category's average daily units on holidays, post-holiday days and weekends with weekdays."""
    raw = RawLayer(spark, location)
    lines = with_row_weights(
        clean_lines(raw.sales, raw.calendar), find_duplicate_keys(raw, [STORE])
    )
    return sales_by_day_type(lines, count_rows_by_attributes(ITEM, raw), raw.calendar)


def item_abc_classes(spark: SparkSession, location: str) -> DataFrame:
    """Rank and classify items by revenue: class A covers the first 80%, B the next 15% and C the rest."""
    return abc_classes(RawLayer(spark, location).sales)
