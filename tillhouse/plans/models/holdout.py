"""Time-based holdout helpers for evaluating a model on the most recent days of data."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.defaults import UNKNOWN_DATE
from tillhouse.operators.series import DAY


def cutoff_day(df: DataFrame, held_back_days: int) -> datetime.date:
    """Return the last training date, `held_back_days` before the latest date in `df`."""
    max_date = df.agg(F.max(DAY)).first()[0] or UNKNOWN_DATE
    return max_date - datetime.timedelta(held_back_days)


def with_age(df: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Add `age`, the number of days from each row's date to the cutoff. It is negative for holdout rows."""
    return df.withColumn("age", F.datediff(F.lit(cutoff), DAY))
