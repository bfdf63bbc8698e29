"""Daily demand forecasting per store.

A forecast is the product of three components: a chain-wide seasonal factor for the day, the store's
average daily demand, and the probability that the store is open.
"""

import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators.lookup import lookup
from tillhouse.operators.series import DAY, explode_date_range
from tillhouse.plans.models.holdout import cutoff_day, with_age
from tillhouse.plans.star import read_dated_lines
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize

HORIZON_DAYS = 28
BASELINE_DAYS = 91

# A store's level is exponentially weighted over its full history, with a half-life of one quarter.
LEVEL_HALF_LIFE = 91
OUTLIER_DAY_FACTOR = 3

# Priors: a store closes about once every two years, and a quarter of closures are short pauses.
DAILY_CLOSURE_PROBABILITY = 1 / 730
PAUSE_SHARE = 0.25


def forecast_demand(
    lines: DataFrame,
    calendar: DataFrame,
    held_back_days: int = HORIZON_DAYS,
    outlier_day_factor: float = OUTLIER_DAY_FACTOR,
) -> DataFrame:
    """Forecast four weeks of daily units from dated lines, for each store with sales in the last quarter.

    The forecast starts `held_back_days` before the data ends; pass 0 to forecast future dates. The result
    includes the actual units and a flat baseline, the store's mean over the quarter before the cutoff.

    To keep one bulk order from inflating a store's level, daily units are capped at `outlier_day_factor`
    times the store's 95th percentile over days with sales. Pass infinity to disable the cap.
    """
    daily_units = materialize(
        lines.groupBy("ss_store_sk", DAY).agg(sum_or_zero("ss_quantity").alias("units"))
    )
    cutoff = cutoff_day(daily_units, held_back_days)
    history = with_age(daily_units, cutoff).filter(F.col("age") >= 0)
    factors = materialize(_day_factors(history, calendar, cutoff))

    recent_units = F.sum(F.when(F.col("age") < BASELINE_DAYS, F.col("units")))
    stores = (
        history.groupBy("ss_store_sk")
        .agg(
            F.min(DAY).alias("first_day"),
            F.max(DAY).alias("last_day"),
            recent_units.alias("recent_units"),
        )
        .dropna(subset="recent_units")
    )
    forecast_days = explode_date_range(
        F.date_add(F.lit(cutoff), 1), F.date_add(F.lit(cutoff), HORIZON_DAYS)
    )
    store_days = _store_levels(
        stores, history, factors, cutoff, outlier_day_factor
    ).select("*", forecast_days)
    return (
        lookup(store_days, factors, DAY)
        .join(daily_units, ["ss_store_sk", DAY], "left")
        .select(
            "ss_store_sk",
            DAY,
            F.coalesce("units", F.lit(0)).alias("actual_quantity"),
            (F.col("recent_units") / BASELINE_DAYS).alias("baseline_quantity"),
            F.greatest(F.col("level") * F.col("factor"), F.lit(0.0)).alias(
                "forecast_quantity"
            ),
        )
    )


def _day_factors(
    history: DataFrame, calendar: DataFrame, cutoff: datetime.date
) -> DataFrame:
    """Estimate seasonal factors for the history and horizon with a log-linear model of chain-wide daily units."""
    holiday_flags = [
        F.max(F.col(name).eqNullSafe("Y")).alias(name)
        for name in ("d_holiday", "d_following_holiday")
    ]
    indicators = [
        *(f"dayofweek({DAY}) = {weekday}" for weekday in range(1, 8)),
        *(f"month({DAY}) = {month}" for month in range(1, 13)),
        "d_holiday IS TRUE",
        "d_following_holiday IS TRUE",
    ]
    features = array_to_vector(
        F.expr(f"array({', '.join(indicators)})").cast("array<double>")
    )
    days = (
        history.agg(F.min(DAY).alias("first_day"))
        .select(
            explode_date_range(
                F.col("first_day"), F.date_add(F.lit(cutoff), HORIZON_DAYS)
            )
        )
        .join(
            calendar.groupBy(F.col("d_date").alias(DAY)).agg(*holiday_flags),
            DAY,
            "left",
        )
        .join(
            history.groupBy(DAY).agg(F.log(F.sum("units")).alias("label")), DAY, "left"
        )
    )
    days = materialize(days).withColumn("features", features)
    train = days.dropna(subset="label")
    if train.isEmpty():
        return days.select(DAY, F.lit(1.0).alias("factor"))
    model = LinearRegression(solver="normal", regParam=0.01).fit(train)
    return model.transform(days).select(
        DAY, F.exp(F.col("prediction") - model.intercept).alias("factor")
    )


def _store_levels(
    stores: DataFrame,
    history: DataFrame,
    factors: DataFrame,
    cutoff: datetime.date,
    outlier_day_factor: float,
) -> DataFrame:
    """Estimate each store's deseasonalized daily units, scaled by the probability that it will be open."""
    store_days = with_age(
        stores.select("*", explode_date_range(F.col("first_day"), F.lit(cutoff))),
        cutoff,
    )
    store_days = lookup(store_days, factors, DAY).join(
        history.drop("age"), ["ss_store_sk", DAY], "left"
    )
    units_cap = outlier_day_factor * F.percentile(F.abs("units"), 0.95).over(
        Window.partitionBy("ss_store_sk")
    )

    weight = F.when(
        F.col(DAY) <= F.col("last_day"), F.pow(0.5, F.col("age") / LEVEL_HALF_LIFE)
    )
    sale_day_weight = F.when(F.col("units").isNotNull(), weight)
    store_stats = (
        store_days.withColumn("limit", units_cap)
        .groupBy("ss_store_sk", "recent_units", "last_day")
        .agg(
            (
                F.sum(sale_day_weight * F.least("units", "limit"))
                / F.sum(weight * F.col("factor"))
            ).alias("level"),
            (F.sum(sale_day_weight) / (F.sum(weight) + 1)).alias("sale_day_share"),
        )
    )

    # Weigh the probability that an open store sold nothing since its last sale against that of a closure in the gap.
    p_open = F.pow(1 - F.col("sale_day_share"), F.datediff(F.lit(cutoff), "last_day"))
    p_closed = DAILY_CLOSURE_PROBABILITY * (1 - p_open) / F.col("sale_day_share")
    p_future_open = (p_open + PAUSE_SHARE * p_closed) / (p_open + p_closed)
    return store_stats.select(
        "ss_store_sk", "recent_units", (F.col("level") * p_future_open).alias("level")
    )


def store_demand_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Forecast each store's demand for the last four weeks of the data, training on the earlier history."""
    raw = RawLayer(spark, location)
    return forecast_demand(read_dated_lines(raw, "ss_store_sk"), raw.calendar)
