"""Operators for daily time series: one row per key and day, with the date in `ss_d_date`.

Callers aggregate to daily grain first. A series then has at most one row per calendar day, however
many sale lines its key has, so window partitions stay bounded.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.frames import spread
from tillhouse.operators.lookup import lookup

DAY = "ss_d_date"

# Fractional parts are summed in fixed point, in units of 1 / FRACTION_STEPS; millions of days fit in a bigint.
FRACTION_STEPS = 2**41

# Rows per block of the exponential moving average; keeps the rescaled weights within the range of a double.
SMOOTHING_BLOCK = 256


def daily_window(key: str) -> WindowSpec:
    """Return a window partitioned by `key` and ordered by day."""
    return Window.partitionBy(key).orderBy(DAY)


def filter_to_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep the rows whose day matches a `d_date` in the calendar."""
    return lookup(df, calendar.select(F.col("d_date").alias(DAY)), DAY, "left_semi")


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Return a generator column with one row per day from `start_date` to `end_date`, inclusive."""
    return F.explode(F.sequence(start_date, end_date)).alias(DAY)


def fill_gaps(
    series: DataFrame, key: str, value_col: str, default: int | None = 0
) -> DataFrame:
    """Return (`key`, day, `value_col`) for every day from a key's first observation to its last.

    Missing days are filled with `default`. Each row generates the missing days that follow it, so
    the single shuffle moves only the input rows, and downstream windows reuse its partitioning.
    """
    days_to_next = F.coalesce(
        F.datediff(F.lead(DAY).over(daily_window(key)), DAY), F.lit(1)
    )
    return (
        spread(series.select(key, DAY, value_col), key)
        .withColumn("_days", days_to_next)
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), F.col("_days") - 1)))
        .select(
            key,
            F.date_add(DAY, "_offset").alias(DAY),
            F.when(F.col("_offset") == 0, F.col(value_col))
            .otherwise(default)
            .alias(value_col),
        )
    )


def gap_probability(key: str, gap_days: Column) -> Column:
    """Return an upper bound on the probability of a gap this long if a key's observations fall on random days."""
    key_window = Window.partitionBy(key)
    observed_days = F.count("*").over(key_window)
    total_days = (
        F.datediff(F.max(DAY).over(key_window), F.min(DAY).over(key_window)) + 1
    )
    return observed_days * F.pow(1 - observed_days / total_days, gap_days)


def moving_averages(
    series: DataFrame, key: str, value_col: str, window_sizes: Mapping[str, int]
) -> DataFrame:
    """Add a trailing moving average of `value_col` for each column name and row count in `window_sizes`.

    Partial windows at the start of a series average the available rows. Window sums are differences
    of running totals, so their cost is independent of window size. Integer and fractional parts are
    totaled separately as integers: rounding error doesn't accumulate, zeros average to exactly 0,
    and an average is unaffected by rows before its window.
    """
    window = daily_window(key)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    integer_part = F.floor(value_col)
    scaled_fraction = F.rint((F.col(value_col) - integer_part) * FRACTION_STEPS).cast(
        "bigint"
    )
    running_totals = series.withColumns(
        {
            "_rows": F.row_number().over(window),
            "_whole": F.sum(integer_part).over(cumulative_window),
            "_fraction": F.sum(scaled_fraction).over(cumulative_window),
        }
    )

    def trailing_mean(window_size: int) -> Column:
        integer_sum, fraction_sum = (
            F.col(total_col) - F.lag(total_col, window_size, 0).over(window)
            for total_col in ("_whole", "_fraction")
        )
        row_count = F.least("_rows", F.lit(window_size))
        return F.when(row_count == 1, F.col(value_col)).otherwise(
            (integer_sum + fraction_sum / FRACTION_STEPS) / row_count
        )

    return running_totals.select(
        *series.columns,
        *(trailing_mean(size).alias(name) for name, size in window_sizes.items()),
    )


def exponential_averages(
    series: DataFrame, key: str, value_col: str, spans: Mapping[str, int]
) -> DataFrame:
    """Add an exponential moving average with smoothing factor 2 / (span + 1) for each name in `spans`.

    The average is seeded with the first value and uses the full history. The recurrence is computed as a
    running sum of rescaled values within each block of rows, plus the carry-over from earlier blocks.
    """
    if min(spans.values()) < 2:
        raise ValueError("A span must be at least 2")
    row_index = F.row_number().over(daily_window(key)) - 1
    with_blocks = series.withColumns(
        {
            "_block": F.floor(row_index / SMOOTHING_BLOCK),
            "_step": row_index % SMOOTHING_BLOCK,
        }
    )
    block_window = (
        Window.partitionBy(key, "_block")
        .orderBy(DAY)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = daily_window(key).rowsBetween(Window.unboundedPreceding, -1)
    is_first_row = (F.col("_block") == 0) & (F.col("_step") == 0)

    def block_contribution(decay: float) -> Column:
        weighted = F.when(is_first_row, 1.0).otherwise(1 - decay) * F.col(value_col)
        return F.sum(weighted / F.pow(decay, "_step")).over(block_window) * F.pow(
            decay, "_step"
        )

    def carry_contribution(name: str, decay: float) -> Column:
        block_totals = F.collect_list(
            F.when(F.col("_step") == SMOOTHING_BLOCK - 1, F.col(name))
        ).over(preceding_window)
        carry = F.aggregate(
            block_totals, F.lit(0.0), lambda acc, x: acc * decay**SMOOTHING_BLOCK + x
        )
        return carry * F.pow(decay, F.col("_step") + 1)

    decays = {name: 1 - 2 / (span + 1) for name, span in spans.items()}
    return with_blocks.withColumns(
        {name: block_contribution(decay) for name, decay in decays.items()}
    ).select(
        *series.columns,
        *(
            (F.col(name) + carry_contribution(name, decay)).alias(name)
            for name, decay in decays.items()
        ),
    )


def trailing_unions(
    series: DataFrame,
    key: str,
    value_col: str,
    window_sizes: Mapping[str, int],
    union: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add the trailing `union` of `value_col` for each column name and row count in `window_sizes`.

    Nulls are skipped. Overlap doesn't affect a union, so the span is repeatedly doubled and each window
    is then covered by two spans: a window of n rows takes about log2(n) unions instead of n.
    """

    def union_with_lag(df: DataFrame, offset: int, output_col: str) -> DataFrame:
        current = F.col("_span")
        lagged = F.col("_earlier")
        df = df.withColumn("_earlier", F.lag(current, offset).over(daily_window(key)))
        return df.withColumn(
            output_col, F.coalesce(union(current, lagged), current, lagged)
        )

    df, span = series.withColumn("_span", F.col(value_col)), 1
    for name, size in sorted(window_sizes.items(), key=lambda entry: entry[1]):
        while 2 * span <= size:
            df, span = union_with_lag(df, span, "_span"), 2 * span
        df = (
            union_with_lag(df, size - span, name)
            if size > span
            else df.withColumn(name, F.col("_span"))
        )
    return df.select(*series.columns, *window_sizes)
