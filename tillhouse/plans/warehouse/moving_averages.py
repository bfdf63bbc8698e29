"""Gap-filled daily time series of the mean line quantity, with moving averages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.defaults import UNKNOWN_DATE
from tillhouse.functions.measures import weighted_sum
from tillhouse.operators.series import (
    DAY,
    explode_date_range,
    fill_gaps,
    moving_averages,
    filter_to_calendar,
)
from tillhouse.plans.star import (
    ITEM,
    STORE,
    clean_lines,
    read_dated_lines,
    fill_line_nulls,
)
from tillhouse.plans.warehouse.fact import WEIGHT_COLUMN, build_weighted_lines
from tillhouse.sources.raw import RawLayer

# Days preceding the current day in the trailing weekly, monthly and quarterly windows.
LOOKBACK_DAYS = {"7d": 7, "1m": 30, "1q": 90}

DAILY_MEAN = "avg_ss_quantity"
WINDOW_ROWS = {
    f"{period}_ma_quantity": days + 1 for period, days in LOOKBACK_DAYS.items()
}

STORE_SERIES_SCHEMA = {
    DAY: "date",
    STORE.line_key: "bigint",
    **dict.fromkeys([DAILY_MEAN, *WINDOW_ROWS], "double"),
}


def compute_daily_means(
    lines: DataFrame, key: str, weight_expr: str = "1"
) -> DataFrame:
    """Compute the mean quantity of null-filled lines per day and key, weighted by `weight_expr`."""
    weighted_mean = weighted_sum("ss_quantity", weight_expr) / F.sum(
        F.expr(weight_expr)
    )
    return lines.groupBy(DAY, key).agg(weighted_mean.alias(DAILY_MEAN))


def compute_quantity_moving_averages(
    daily_means: DataFrame, calendar: DataFrame, key: str, skip_undated: bool = False
) -> DataFrame:
    """Gap-fill daily means (e.g. from a rollup) over each key's date range and add moving averages.

    A single undated line extends its key's series back to 1990-01-01 unless `skip_undated` is set.
    """
    if skip_undated:
        daily_means = daily_means.filter(F.col(DAY) != UNKNOWN_DATE)
    series = filter_to_calendar(fill_gaps(daily_means, key, DAILY_MEAN), calendar)
    return moving_averages(series, key, DAILY_MEAN, WINDOW_ROWS)


def compute_active_date_ranges(
    lines: DataFrame, calendar: DataFrame, key: str
) -> DataFrame:
    """Return each key's first and last sale date, with the number of sale days and calendar days in that range."""
    date_ranges = (
        lines.select(key, DAY)
        .distinct()
        .groupBy(key)
        .agg(
            F.min(DAY).alias("min_d_date"),
            F.max(DAY).alias("max_d_date"),
            F.count("*").alias("sale_days"),
        )
    )
    date_spine = filter_to_calendar(
        date_ranges.select(
            key, explode_date_range(F.col("min_d_date"), F.col("max_d_date"))
        ),
        calendar,
    )
    day_counts = date_spine.groupBy(key).agg(F.count("*").alias("calendar_days"))
    return date_ranges.join(day_counts, key, "left").fillna(0, "calendar_days")


def store_active_range(spark: SparkSession, location: str) -> DataFrame:
    """Return the date range covered by each store's daily time series."""
    raw = RawLayer(spark, location)
    return compute_active_date_ranges(
        clean_lines(raw.sales, raw.calendar), raw.calendar, STORE.line_key
    )


def store_quantity_ma(spark: SparkSession, location: str) -> DataFrame:
    """Return each store's daily mean line quantity, with weekly, monthly and quarterly moving averages."""
    raw = RawLayer(spark, location)
    return compute_quantity_moving_averages(
        compute_daily_means(build_weighted_lines(raw), STORE.line_key, WEIGHT_COLUMN),
        raw.calendar,
        STORE.line_key,
    )


def item_quantity_ma(spark: SparkSession, location: str) -> DataFrame:
    """Return each item's daily mean line quantity and moving averages, using only dated lines."""
    raw = RawLayer(spark, location)
    daily_means = compute_daily_means(
        fill_line_nulls(read_dated_lines(raw)), ITEM.line_key
    )
    return compute_quantity_moving_averages(daily_means, raw.calendar, ITEM.line_key)
