"""Approximate quantiles of purchase value, and heavy-hitter detection for sale line keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_money
from tillhouse.operators.series import DAY
from tillhouse.plans.star import LINE_KEYS, clean_lines, fill_line_nulls
from tillhouse.sources.raw import RawLayer

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000

# With this many counters, the error in a key's estimated count is below 0.04% of all lines.
TRACKED_KEYS = 10_000
MERGE_GROUPS = 512


def purchase_quantiles(lines: DataFrame) -> DataFrame:
    """Compute purchase counts and approximate value quantiles per store and year from cleaned lines."""
    purchases = lines.groupBy(
        "ss_store_sk", F.year(DAY).alias("sale_year"), "ss_ticket_number"
    ).agg(sum_money("ss_net_paid").alias("value"))
    quantiles = F.percentile_approx("value", list(QUANTILES.values()), RANK_ACCURACY)
    return purchases.groupBy("ss_store_sk", "sale_year").agg(
        F.count("*").alias("ticket_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.009
) -> DataFrame:
    """Return the values in each column whose estimated share of rows is at least `min_share`.

    The columns must not contain nulls. Each task keeps a fixed number of counters per column. The
    sketches are merged in two stages so that no task has to merge one from every input partition.
    """
    unpivoted = df.unpivot([], list(columns), "key_column", "key_value")
    merge_group = (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
    sketches = (
        unpivoted.groupBy("key_column", merge_group)
        .agg(
            F.expr(f"approx_top_k_accumulate(key_value, {TRACKED_KEYS}) AS sketch"),
            F.count("*").alias("lines"),
        )
        .groupBy("key_column")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {TRACKED_KEYS}) AS sketch"),
            F.sum("lines").alias("total_lines"),
        )
    )
    top_k = F.inline(F.expr(f"approx_top_k_estimate(sketch, {ceil(1 / min_share)})"))
    return sketches.select(
        "key_column", top_k.alias("key_value", "line_count"), "total_lines"
    ).filter(F.col("line_count") >= F.col("total_lines") * min_share)


def approx_ticket_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median and upper percentiles of purchase value per store and year."""
    raw = RawLayer(spark, location)
    return purchase_quantiles(clean_lines(raw.sales, raw.calendar))


def approx_heavy_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find the customer, date, item and store keys on about 1% or more of all lines. Nulls are reported as -1."""
    return find_heavy_hitters(
        fill_line_nulls(RawLayer(spark, location).sales), LINE_KEYS
    )
