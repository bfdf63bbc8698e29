"""Detect faulty feeds by checking each delivery's quantity and amount distributions for drift from historical data.

Sales lines are aggregated to value counts first, so the work after the scan does not grow with the history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_divide, sum_or_zero
from tillhouse.operators.lookup import lookup
from tillhouse.plans.incremental.deliveries import DELIVERY
from tillhouse.plans.quality.validation import REQUIRED_AMOUNTS
from tillhouse.session import map_concurrently
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize

# Drift must exceed both a minimum effect size and the Kolmogorov-Smirnov critical value at alpha = 0.001.
MIN_DISTANCE = 0.05
CRITICAL_FACTOR = 1.95

# Cumulative counts are computed in buckets of this width, so no single task sorts all values of a column.
BAND_WIDTH = 1024


def delivery_drift(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return null rates and the exact Kolmogorov-Smirnov `distance` from the history, per delivery and amount column.

    Between consecutive delivery values, only the historical CDF increases. The maximum distance therefore occurs
    at or just below a delivery value, so the CDFs are compared only at those points.
    """
    column_keys = ["column_name"]
    group_keys = [DELIVERY, "column_name"]
    counts = [
        _value_counts(history, [], "baseline"),
        _value_counts(deliveries, [DELIVERY], "value"),
    ]
    baseline_counts, delivery_counts = map_concurrently(
        history.sparkSession, materialize, counts
    )
    sample_sizes = materialize(
        _sizes(delivery_counts, group_keys, "value", "null_share")
        .join(
            _sizes(baseline_counts, column_keys, "baseline", "baseline_null_share"),
            column_keys,
            "left",
        )
        .fillna(0, "baseline_count")
    )

    join_keys = [*column_keys, "amount"]
    aligned_baseline = (
        baseline_counts.dropna()
        .join(delivery_counts.select(*join_keys).dropna().distinct(), join_keys, "full")
        .fillna(0)
    )
    cumulative = _cumulative_counts(delivery_counts.dropna(), group_keys, "value").join(
        _cumulative_counts(aligned_baseline, column_keys, "baseline"), join_keys
    )
    m = F.col("value_count")
    n = F.col("baseline_count")
    cdf_diffs = [
        F.abs(
            safe_divide(F.col(f"value_{suffix}"), m)
            - safe_divide(F.col(f"baseline_{suffix}"), n)
        )
        for suffix in ("below", "up_to")
    ]
    distances = (
        lookup(cumulative, sample_sizes, group_keys)
        .groupBy(*group_keys)
        .agg(F.max(F.greatest(*cdf_diffs)).alias("distance"))
    )
    threshold = F.greatest(
        F.lit(MIN_DISTANCE),
        CRITICAL_FACTOR * F.sqrt(safe_divide(F.lit(1), m) + safe_divide(F.lit(1), n)),
    )
    return sample_sizes.join(distances, group_keys, "left").select(
        *group_keys,
        m,
        n,
        "null_share",
        "baseline_null_share",
        "distance",
        (F.col("distance") > threshold).alias("is_drifted"),
    )


def _value_counts(
    lines: DataFrame, group_keys: Sequence[str], prefix: str
) -> DataFrame:
    amounts = [
        F.col(name).cast("decimal(12,2)").alias(name) for name in REQUIRED_AMOUNTS
    ]
    unpivoted = lines.unpivot(list(group_keys), amounts, "column_name", "amount")
    return unpivoted.groupBy(*group_keys, "column_name", "amount").agg(
        F.count("*").alias(f"{prefix}_lines")
    )


def _sizes(
    counts: DataFrame, group_keys: Sequence[str], prefix: str, null_rate_column: str
) -> DataFrame:
    line_count = F.col(f"{prefix}_lines")
    non_null_count = sum_or_zero(F.when(F.isnotnull("amount"), line_count))
    null_rate = safe_divide(F.sum(line_count) - non_null_count, F.sum(line_count))
    return counts.groupBy(*group_keys).agg(
        non_null_count.alias(f"{prefix}_count"), null_rate.alias(null_rate_column)
    )


def _cumulative_counts(
    counts: DataFrame, group_keys: Sequence[str], prefix: str
) -> DataFrame:
    """Return exclusive and inclusive cumulative line counts within each group, ordered by amount."""
    line_count = F.col(f"{prefix}_lines")
    bucketed = counts.withColumn("band", F.floor(F.col("amount") / BAND_WIDTH))
    offset = F.sum("in_band").over(
        Window.partitionBy(*group_keys).orderBy("band")
    ) - F.col("in_band")
    bucket_offsets = (
        bucketed.groupBy(*group_keys, "band")
        .agg(F.sum(line_count).alias("in_band"))
        .withColumn("earlier", offset)
    )
    cumulative_count = F.col("earlier") + F.sum(line_count).over(
        Window.partitionBy(*group_keys, "band").orderBy("amount")
    )
    return bucketed.join(bucket_offsets, [*group_keys, "band"]).select(
        *group_keys,
        "amount",
        (cumulative_count - line_count).alias(f"{prefix}_below"),
        cumulative_count.alias(f"{prefix}_up_to"),
    )


def delivery_drift_check(spark: SparkSession, location: str) -> DataFrame:
    """Check each sales delivery's quantity and amount distributions for drift from the raw extract."""
    raw = RawLayer(spark, location)
    return delivery_drift(raw.sales, raw.read("store_sales_delta"))
