"""Customer spend, purchase frequency and retention.

Functions that take `lines` expect sale lines with a date and a customer. They aggregate by customer and
day or month before any window, so the house account, a hot key, costs no more than a daily shopper.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_number
from tillhouse.functions.measures import MONEY_TOTAL, sum_money
from tillhouse.operators.ranking import quantile_scores
from tillhouse.operators.series import DAY
from tillhouse.plans.star import read_dated_lines
from tillhouse.plans.warehouse.moving_averages import LOOKBACK_DAYS
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize


def trailing_spend(lines: DataFrame) -> DataFrame:
    """Compute daily spend and spend over trailing calendar windows for each customer and active day."""
    daily = lines.groupBy("ss_customer_sk", DAY).agg(
        sum_money("ss_net_paid").alias("net_paid")
    )
    window = Window.partitionBy("ss_customer_sk").orderBy("day_number")
    trailing_sums = [
        F.sum("net_paid")
        .over(window.rangeBetween(-days, 0))
        .cast(MONEY_TOTAL)
        .alias(f"net_paid_{period}")
        for period, days in LOOKBACK_DAYS.items()
    ]
    days_since_previous = (
        F.col("day_number") - F.lag("day_number").over(window)
    ).alias("days_since_previous")
    return daily.withColumn("day_number", F.unix_date(DAY)).select(
        *daily.columns, *trailing_sums, days_since_previous
    )


def rfm_scores(lines: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Compute each customer's recency, ticket count and spend, with a quantile score for each measure."""
    customers = materialize(
        lines.groupBy("ss_customer_sk").agg(
            F.max(DAY).alias("last_day"),
            F.count_distinct("ss_ticket_number").alias("ticket_count"),
            sum_money("ss_net_paid").alias("net_paid"),
        )
    )
    latest_day = customers.agg(F.max("last_day")).first()[0]
    recency = F.datediff(F.lit(latest_day), "last_day").alias("recency_days")
    measures = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("ticket_count"),
        "m_score": F.col("net_paid"),
    }
    return quantile_scores(
        customers.select("ss_customer_sk", recency, "ticket_count", "net_paid"),
        measures,
        num_quantiles,
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute active customers, retention and spend by first-purchase month and months elapsed."""
    monthly = lines.groupBy("ss_customer_sk", F.trunc(DAY, "month").alias("month")).agg(
        sum_money("ss_net_paid").alias("net_paid")
    )
    months_since = month_number("month") - month_number("cohort_month")
    cohorts = (
        monthly.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("ss_customer_sk"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            sum_money("net_paid").alias("net_paid"),
        )
    )
    cohort_size = F.first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohorts.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (F.col("active_customers") / cohort_size).alias("retention"),
        "net_paid",
    )


def customer_trailing_spend(spark: SparkSession, location: str) -> DataFrame:
    """Return each customer's spend over the trailing week, month and quarter, as of each purchase date."""
    return trailing_spend(read_dated_lines(RawLayer(spark, location), "ss_customer_sk"))


def customer_rfm(spark: SparkSession, location: str) -> DataFrame:
    """Score every customer with purchases from 1 to 5 on recency, frequency and monetary value."""
    return rfm_scores(read_dated_lines(RawLayer(spark, location), "ss_customer_sk"))


def customer_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Return retention and spend for each monthly cohort of first-time buyers."""
    return cohort_retention(
        read_dated_lines(RawLayer(spark, location), "ss_customer_sk")
    )
