"""Store cannibalization: customer spend that shifts from existing stores to a newly opened one."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_money, safe_divide
from tillhouse.operators.lookup import lookup
from tillhouse.operators.series import DAY, explode_date_range
from tillhouse.plans.star import STORE, read_dated_lines, get_store_ids
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize

COMPARISON_WINDOW_DAYS = 91
CUSTOMER = "ss_customer_sk"


def compute_cannibalized_spend(
    lines: DataFrame, stores: DataFrame, window_days: int = COMPARISON_WINDOW_DAYS
) -> DataFrame:
    """Aggregate, per store pair, the customers who spent at the old store before the opening and the new one after.

    `taken_net_paid` weights each customer's decrease in spend at the old store by their spend at the new store,
    divided by the larger of their total increases and total decreases. A store counts as new if the dated lines
    cover `window_days` on both sides of its opening.
    """
    lines = lookup(lines, get_store_ids(stores), STORE.line_key, "inner")
    daily = (
        lines.dropna(subset=CUSTOMER)
        .groupBy(CUSTOMER, "store", DAY)
        .agg(sum_money("ss_net_paid").alias("paid"))
    )

    def sum_spend(in_period: Column) -> Column:
        return F.greatest(sum_money(F.when(in_period, F.col("paid"))), F.lit(0))

    is_after_opening = F.col(DAY) >= F.col("opening_date")
    spend_before = F.col("before")
    spend_after = F.col("after")
    comparison_dates = explode_date_range(
        F.date_sub("opening_date", window_days),
        F.date_add("opening_date", window_days - 1),
    )
    customer_spend = (
        lookup(
            daily,
            materialize(
                _find_store_openings(lines, stores, window_days).select(
                    "*", comparison_dates
                )
            ),
            DAY,
            "inner",
        )
        .groupBy(
            "new_store_id",
            "opening_date",
            CUSTOMER,
            F.col("store").alias("old_store_id"),
        )
        .agg(
            sum_spend(~is_after_opening).alias("before"),
            sum_spend(is_after_opening).alias("after"),
        )
    )

    # This window is safe from skew: even the house account has only one row per store here.
    window = Window.partitionBy("new_store_id", CUSTOMER)
    increase = F.greatest(spend_after - spend_before, F.lit(0))
    decrease = F.greatest(spend_before - spend_after, F.lit(0))
    new_store_spend = F.max(
        F.when(F.col("old_store_id") == F.col("new_store_id"), spend_after)
    ).over(window)
    return (
        customer_spend.withColumn(
            "share",
            safe_divide(
                new_store_spend,
                F.greatest(F.sum(increase).over(window), F.sum(decrease).over(window)),
            ),
        )
        .filter((spend_before > 0) & (F.col("share") > 0))
        .groupBy("new_store_id", "old_store_id", "opening_date")
        .agg(
            F.count("*").alias("customer_count"),
            sum_money(spend_before).alias("paid_before"),
            sum_money(spend_after).alias("paid_after"),
            F.sum(decrease * F.col("share")).alias("taken_net_paid"),
        )
    )


def _find_store_openings(
    lines: DataFrame, stores: DataFrame, window_days: int
) -> DataFrame:
    """Return (`new_store_id`, `opening_date`), using the earlier of a store's first version and its first sale."""
    date_ranges = materialize(
        lines.groupBy("store").agg(F.min(DAY).alias("first"), F.max(DAY).alias("last"))
    )
    earliest, latest = date_ranges.agg(
        F.date_add(F.min("first"), window_days),
        F.date_sub(F.max("last"), window_days - 1),
    ).first()
    start_dates = date_ranges.select("store", "first").union(
        stores.select("s_store_id", "s_rec_start_date")
    )
    openings = start_dates.groupBy(F.col("store").alias("new_store_id")).agg(
        F.min("first").alias("opening_date")
    )
    return openings.filter(F.col("opening_date").between(earliest, latest))


def store_cannibalization(spark: SparkSession, location: str) -> DataFrame:
    """Return the spend that each newly opened store cannibalized from each existing store."""
    raw = RawLayer(spark, location)
    return compute_cannibalized_spend(read_dated_lines(raw), raw.stores)
