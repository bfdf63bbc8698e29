"""Ranks, running totals and lead values, computed without a single-partition sort."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_or_zero
from tillhouse.sources.scratch import materialize


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based row number in `place`.

    Spark also applies the limit before the shuffle, so each task sends at most `k` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range partition by `order_by`, add the partition ID as `_range`, and materialize to keep boundaries stable."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int | Decimal]]:
    """Add a running total for each integer or decimal amount, and also return the grand totals.

    `order_by` must have no ties. Each range partition is summed independently, and only one subtotal
    per partition is collected to the driver to compute the partition offsets.
    """
    ranged_df = _range_partition(df, order_by)
    subtotals = ranged_df.groupBy("_range").agg(
        *(sum_or_zero(amount).alias(name) for name, amount in amounts.items())
    )
    range_totals = {row["_range"]: row for row in subtotals.collect()}
    range_ids = range(max(range_totals, default=0) + 1)
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    running_sums, grand_totals = {}, {}
    for name, amount in amounts.items():
        offsets = list(
            accumulate(
                (range_totals[i][name] if i in range_totals else 0 for i in range_ids),
                initial=0,
            )
        )
        offset = F.expr(
            f"array({', '.join(format(Decimal(value), 'f') for value in offsets)})[_range]"
        )
        running_sums[name], grand_totals[name] = (
            offset + F.sum(amount).over(running_window),
            offsets[-1],
        )
    return ranged_df.withColumns(running_sums).drop("_range"), grand_totals


def quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], num_quantiles: int
) -> DataFrame:
    """Add a score from 1 to `num_quantiles` for each exact, non-null measure. Ties get the same score.

    A row's score is 1 + floor(num_quantiles * W / N), where W of the N rows have a smaller value. Only the
    quantile boundaries are computed, so the input rows themselves are never shuffled.
    `df` is read twice: materialize it first if it is expensive to compute.
    """
    values = df.select(
        F.posexplode(F.array(*measures.values())).alias("measure", "value")
    )
    cumulative_counts, totals = running_totals(
        values.groupBy("measure", "value").count(),
        ["measure", "value"],
        {"so_far": F.col("count")},
    )
    row_count = max(totals["so_far"] // len(measures), 1)
    quantile = F.expr(
        f"{num_quantiles} * (so_far - count - measure * {row_count}L) DIV {row_count}L"
    ).alias("step")
    boundaries = (
        cumulative_counts.groupBy("measure", quantile)
        .agg(F.min("value").alias("value"))
        .collect()
    )

    scores = dict.fromkeys(measures, F.lit(1))
    for measure_index, quantile_index, lower_bound in sorted(boundaries):
        name = list(measures)[measure_index]
        scores[name] = F.when(
            measures[name] >= lower_bound, quantile_index + 1
        ).otherwise(scores[name])
    return df.withColumns(scores)


def with_next_value(
    df: DataFrame, key_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add `output_col` with the next `value` in ascending order among rows with the same non-null key.

    A key with many rows spans several range partitions. Each is sorted independently, and only their
    minimum values are shuffled to a single task.
    """
    ranged_df = _range_partition(df.withColumn("_value", value), [key_col, "_value"])
    range_mins = ranged_df.groupBy(key_col, "_range").agg(
        F.min("_value").alias("_head")
    )
    next_mins = range_mins.withColumn(
        "_head", F.lead("_head").over(Window.partitionBy(key_col).orderBy("_range"))
    )
    next_in_range = F.lead("_value").over(
        Window.partitionBy(key_col, "_range").orderBy("_value")
    )
    return (
        ranged_df.withColumn(output_col, next_in_range)
        .join(next_mins.dropna(subset="_head"), [key_col, "_range"], "left")
        .select(*df.columns, F.coalesce(output_col, "_head").alias(output_col))
    )
