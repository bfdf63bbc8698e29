"""Time series analytics for store sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_number
from tillhouse.functions.defaults import UNKNOWN_DATE
from tillhouse.functions.measures import sum_money, safe_divide, sum_or_zero
from tillhouse.operators.rollup import sum_measures
from tillhouse.operators.series import (
    DAY,
    exponential_averages,
    fill_gaps,
    daily_window,
    filter_to_calendar,
)
from tillhouse.plans.star import read_dated_lines, fill_line_nulls
from tillhouse.plans.warehouse.fact import WEIGHT_COLUMN, build_weighted_lines
from tillhouse.plans.warehouse.moving_averages import LOOKBACK_DAYS
from tillhouse.plans.warehouse.rollups import STORE_DAILY
from tillhouse.sources.raw import RawLayer


def daily_units(lines: DataFrame) -> DataFrame:
    """Aggregate dated sales lines into a total `quantity` per store and day."""
    return lines.groupBy("ss_store_sk", DAY).agg(
        sum_or_zero("ss_quantity").alias("quantity")
    )


def units_series(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return `daily_units`, zero-filling missing calendar days between each store's first and last sale."""
    series = filter_to_calendar(
        fill_gaps(daily_units(lines), "ss_store_sk", "quantity"), calendar
    )
    return series.select("ss_store_sk", DAY, "quantity")


def compare_monthly_yoy(store_rollup: DataFrame) -> DataFrame:
    """Aggregate the daily store rollup by month, excluding unknown dates, and add year-over-year growth."""
    monthly_sales = (
        store_rollup.filter(F.col(DAY) != UNKNOWN_DATE)
        .groupBy("ss_store_sk", F.trunc(DAY, "month").alias("sale_month"))
        .agg(
            sum_or_zero("count_ss_item_sk").alias("row_count"),
            sum_or_zero("sum_ss_quantity").alias("quantity"),
            sum_money("sum_ss_net_paid").alias("net_paid"),
        )
    )
    prior_year_window = (
        Window.partitionBy("ss_store_sk")
        .orderBy(month_number("sale_month"))
        .rangeBetween(-12, -12)
    )
    return (
        monthly_sales.withColumn("avg_quantity", F.col("quantity") / F.col("row_count"))
        .withColumn("prior_net_paid", F.max("net_paid").over(prior_year_window))
        .withColumn(
            "growth",
            safe_divide(
                F.col("net_paid") - F.col("prior_net_paid"), F.col("prior_net_paid")
            ),
        )
    )


def idle_periods(lines: DataFrame, min_days: int = 7) -> DataFrame:
    """Find gaps of at least `min_days` days without sales between a store's consecutive sale dates."""
    sale_days = lines.select("ss_store_sk", DAY).distinct()
    next_sale_day = F.lead(DAY).over(daily_window("ss_store_sk"))
    return sale_days.select(
        "ss_store_sk",
        F.date_add(DAY, 1).alias("first_idle_date"),
        F.date_sub(next_sale_day, 1).alias("last_idle_date"),
        (F.datediff(next_sale_day, DAY) - 1).alias("idle_days"),
    ).filter(F.col("idle_days") >= min_days)


def detect_daily_anomalies(
    series: DataFrame, baseline_days: int = 90, z_threshold: int = 3
) -> DataFrame:
    """Return days whose quantity is more than `z_threshold` standard deviations from the trailing mean.

    The baseline covers the preceding `baseline_days` days. Its sums are exact integers, so rounding
    errors never flag a day that is exactly at the threshold or follows a zero-variance baseline.
    """
    n = baseline_days
    units = F.col("quantity").cast("decimal(18,0)")
    store_window = daily_window("ss_store_sk")
    cumulative_window = store_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_sums = series.withColumns(
        {
            "earlier_days": F.row_number().over(store_window) - 1,
            "units": F.sum("quantity").over(cumulative_window),
            "squares": F.sum(units * units).over(cumulative_window),
        }
    )
    baselines = cumulative_sums.withColumns(
        {
            name: F.lag(name, 1).over(store_window)
            - F.coalesce(F.lag(name, n + 1).over(store_window), F.lit(0))
            for name in ("units", "squares")
        }
    )
    baseline_units = F.col("units").cast("decimal(18,0)")
    scaled_variance = n * F.col("squares") - baseline_units * baseline_units
    scaled_deviation = n * units - baseline_units
    is_anomaly = (scaled_variance > 0) & (
        scaled_deviation * scaled_deviation * (n - 1)
        > scaled_variance * (n * z_threshold**2)
    )
    stddev = F.sqrt(scaled_variance.cast("double") / (n * (n - 1)))
    return baselines.filter((F.col("earlier_days") >= n) & is_anomaly).select(
        *series.columns,
        (F.col("units") / n).alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        (scaled_deviation.cast("double") / n / stddev).alias("z_score"),
    )


def store_month_year_over_year(spark: SparkSession, location: str) -> DataFrame:
    """Return each store's monthly sales and year-over-year growth."""
    return compare_monthly_yoy(
        sum_measures(
            build_weighted_lines(RawLayer(spark, location)), STORE_DAILY, WEIGHT_COLUMN
        )
    )


def store_quantity_smoothing(spark: SparkSession, location: str) -> DataFrame:
    """Compute weekly, monthly and quarterly exponential moving averages of each store's daily units."""
    raw = RawLayer(spark, location)
    series = units_series(fill_line_nulls(read_dated_lines(raw)), raw.calendar)
    spans = {f"smooth_{days}": days for days in LOOKBACK_DAYS.values()}
    return exponential_averages(series, "ss_store_sk", "quantity", spans)


def store_idle_periods(spark: SparkSession, location: str) -> DataFrame:
    """Find gaps of a week or more in an active store's sales, which indicate closures or missing data."""
    return idle_periods(read_dated_lines(RawLayer(spark, location), "ss_store_sk"))


def store_day_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Find days when a store's units are over three standard deviations from the mean of its previous 90 days."""
    raw = RawLayer(spark, location)
    return detect_daily_anomalies(
        units_series(read_dated_lines(raw, "ss_store_sk"), raw.calendar)
    )
