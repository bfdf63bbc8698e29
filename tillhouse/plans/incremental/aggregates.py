"""Incremental refresh of stored rollups and moving averages from the fact table's change log."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.lookup import materialize_for_size_estimate, sparse_lookup
from tillhouse.operators.rollup import roll_up
from tillhouse.operators.series import (
    DAY,
    explode_date_range,
    moving_averages,
    filter_to_calendar,
)
from tillhouse.plans.incremental.deliveries import DELIVERY, pending_rows
from tillhouse.plans.incremental.fact import (
    STORE_DAY,
    open_change_log,
    read_fact_periods,
    merge_tickets,
    open_fact_table,
)
from tillhouse.plans.star import CUSTOMER, ITEM, STORE, Dimension
from tillhouse.plans.warehouse.fact import (
    WEIGHT_COLUMN,
    FACT_SCHEMA,
    build_weighted_lines,
)
from tillhouse.plans.warehouse.moving_averages import (
    DAILY_MEAN,
    LOOKBACK_DAYS,
    STORE_SERIES_SCHEMA,
    WINDOW_ROWS,
    compute_quantity_moving_averages,
)
from tillhouse.plans.warehouse.rollups import DAILY_ROLLUPS, STORE_DAILY
from tillhouse.plans.warehouse.tables import ROLLUP_TABLES, STORE_SERIES_TABLE
from tillhouse.session import run_actions_concurrently
from tillhouse.sources import files
from tillhouse.sources.partitioning import build_period_partition_expr
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.versioned import VersionedTable

ROLLUP_SCHEMA = {**STORE_DAILY.schema(FACT_SCHEMA), "is_restated": "boolean"}

# The store rollup and series have at most one row per store and day, regardless of sales volume.
BY_YEAR = build_period_partition_expr(DAY, "year")


def _get_changed_groups(
    target: VersionedTable,
    source: VersionedTable,
    folder: str,
    group_cols: Sequence[str] = STORE_DAY,
) -> DataFrame:
    """Return the distinct group keys affected by deliveries applied to `source` but not yet to `target`."""
    pending = pending_rows(open_change_log(target.spark, folder).read(), target)
    return materialize_for_size_estimate(
        pending.filter(F.col(DELIVERY) <= source.progress)
        .select(*group_cols)
        .distinct()
    )


def load_store_rollup(raw: RawLayer, folder: str) -> VersionedTable:
    """Create the daily store rollup from the extract if it doesn't exist."""
    rollup = VersionedTable(
        raw.spark, files.join(folder, ROLLUP_TABLES[STORE]), ROLLUP_SCHEMA, BY_YEAR
    )
    if not rollup.exists:
        rollup.commit(
            roll_up(build_weighted_lines(raw), STORE_DAILY, WEIGHT_COLUMN).withColumn(
                "is_restated", F.lit(False)
            )
        )
    return rollup


def load_store_series(raw: RawLayer, folder: str) -> VersionedTable:
    """Create the moving averages table from the stored rollup if it doesn't exist."""
    series = VersionedTable(
        raw.spark, files.join(folder, STORE_SERIES_TABLE), STORE_SERIES_SCHEMA, BY_YEAR
    )
    if not series.exists:
        rollup = load_store_rollup(raw, folder)
        series.commit(
            compute_quantity_moving_averages(
                rollup.read(), raw.calendar, STORE.line_key
            ),
            progress=rollup.progress,
        )
    return series


def refresh_store_rollup(raw: RawLayer, folder: str) -> VersionedTable:
    """Sync the daily store rollup with the fact table, recomputing only changed store-days.

    Distinct counts aren't additive, so those store-days are re-aggregated from the fact partitions
    that contain them. They are flagged `is_restated`, or deleted if no sales lines remain.
    """
    fact = open_fact_table(raw.spark, folder)
    rollup = load_store_rollup(raw, folder)
    if rollup.progress != fact.progress:
        changed_groups = _get_changed_groups(rollup, fact, folder)
        fact_rows = sparse_lookup(
            read_fact_periods(fact, changed_groups),
            changed_groups,
            STORE_DAY,
            "left_semi",
        )
        restated = roll_up(fact_rows, STORE_DAILY).withColumn(
            "is_restated", F.lit(True)
        )
        rollup.upsert(restated, STORE_DAY, fact.progress, stale=changed_groups)
    return rollup


def refresh_store_series(raw: RawLayer, folder: str) -> VersionedTable:
    """Sync the store rollup and then the store moving averages with the fact table."""
    rollup = refresh_store_rollup(raw, folder)
    series = load_store_series(raw, folder)
    if series.progress != rollup.progress:
        daily_means = rollup.read().select(*STORE_DAY, DAILY_MEAN)
        changed_groups = _get_changed_groups(series, rollup, folder)
        days = materialize(
            _days_to_read(
                changed_groups,
                series.read(),
                daily_means,
                _max_lookback_days(raw.calendar),
            )
        )
        window_inputs = filter_to_calendar(days.filter("in_range"), raw.calendar).join(
            daily_means, list(STORE_DAY), "left"
        )
        recomputed = moving_averages(
            window_inputs.fillna(0, DAILY_MEAN), STORE.line_key, DAILY_MEAN, WINDOW_ROWS
        )
        updates = recomputed.filter("is_stale").select(*STORE_SERIES_SCHEMA)
        series.upsert(
            updates, STORE_DAY, rollup.progress, stale=days.filter("is_stale")
        )
    return series


def refresh_member_rollup(
    dimension: Dimension, raw: RawLayer, folder: str
) -> VersionedTable:
    """Sync the daily item or customer rollup with the fact table.

    These rollups have nearly as many rows as the fact table, and a delivery affects few rows per period. Only
    the changed (day, member) groups are re-aggregated and appended, and their old rows are logically deleted.
    """
    fact = open_fact_table(raw.spark, folder)
    spec = DAILY_ROLLUPS[dimension]
    location = files.join(folder, ROLLUP_TABLES[dimension])
    rollup = VersionedTable(raw.spark, location, spec.schema(FACT_SCHEMA))
    if not rollup.exists:
        rollup.commit(roll_up(fact.read(), spec), progress=fact.progress)
    elif rollup.progress != fact.progress:
        changed_groups = _get_changed_groups(rollup, fact, folder, spec.group)
        fact_rows = sparse_lookup(
            read_fact_periods(fact, changed_groups),
            changed_groups,
            spec.group,
            "left_semi",
        )
        rollup.commit(
            roll_up(fact_rows, spec), progress=fact.progress, hiding=[changed_groups]
        )
    return rollup


def refresh_aggregates(raw: RawLayer, folder: str) -> None:
    """Sync all three daily rollups and the moving averages with the fact table."""
    member_refreshes = [
        partial(refresh_member_rollup, dimension, raw, folder)
        for dimension in (CUSTOMER, ITEM)
    ]
    run_actions_concurrently(
        raw.spark, partial(refresh_store_series, raw, folder), *member_refreshes
    )


def _max_lookback_days(calendar: DataFrame) -> int:
    """Return the maximum lookback in days: the longest window's lookback rows plus dates missing from the calendar."""
    missing_days = (
        F.datediff(F.max("d_date"), F.min("d_date")) + 1 - F.count_distinct("d_date")
    )
    return max(LOOKBACK_DAYS.values()) + (calendar.agg(missing_days).first()[0] or 0)


def _days_to_read(
    changed_groups: DataFrame,
    existing_series: DataFrame,
    daily_means: DataFrame,
    lookback_days: int,
) -> DataFrame:
    """Return the store-days that may have changed, flagged `is_stale`, plus the days in their lookback windows.

    A day is stale if its window contains a changed day, if it was added to or removed from either end
    of a series, or if its window overlaps a changed series start. `in_range` flags the days within
    the current date range of the store's series.
    """
    store_key = STORE.line_key

    def get_date_bounds(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(store_key).agg(
            F.min(DAY).alias(f"{prefix}_first"), F.max(DAY).alias(f"{prefix}_last")
        )

    def build_stale_ranges(df: DataFrame, start: Column, end: Column) -> DataFrame:
        return df.select(
            store_key,
            start.alias("first"),
            F.date_add(end, lookback_days).alias("last"),
        )

    new_bounds = get_date_bounds(daily_means, "new")
    joined_bounds = get_date_bounds(existing_series, "old").join(
        new_bounds, store_key, "full"
    )
    changed_starts = joined_bounds.filter(
        ~F.col("old_first").eqNullSafe(F.col("new_first"))
    )
    changed_ends = joined_bounds.filter(F.col("old_last") != F.col("new_last"))
    # A newly added or fully deleted series is stale through its last day.
    later_start = F.greatest(
        F.coalesce("old_first", "new_last"), F.coalesce("new_first", "old_last")
    )
    stale_ranges = (
        build_stale_ranges(changed_groups, F.col(DAY), F.col(DAY))
        .union(
            build_stale_ranges(
                changed_starts, F.least("old_first", "new_first"), later_start
            )
        )
        .union(
            build_stale_ranges(
                changed_ends,
                F.least("old_last", "new_last"),
                F.greatest("old_last", "new_last"),
            )
        )
    )
    return (
        stale_ranges.select(
            store_key,
            "first",
            explode_date_range(F.date_sub("first", lookback_days), F.col("last")),
        )
        .groupBy(*STORE_DAY)
        .agg(F.max(F.col(DAY) >= F.col("first")).alias("is_stale"))
        .join(new_bounds, store_key, "left")
        .select(
            *STORE_DAY,
            "is_stale",
            F.col(DAY).between(F.col("new_first"), F.col("new_last")).alias("in_range"),
        )
    )


def _merge_pending_deliveries(raw: RawLayer, folder: str) -> None:
    merge_tickets(raw, raw.read("store_sales_delta"), folder, catch_up=True)


def rollup_store_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Load the daily store rollup from the extract, then restate the store-days affected by deliveries."""
    raw = RawLayer(spark, location)
    folder = create_scratch_folder(spark, "sales")
    run_actions_concurrently(
        spark,
        partial(load_store_rollup, raw, folder),
        partial(_merge_pending_deliveries, raw, folder),
    )
    return refresh_store_rollup(raw, folder).read()


def store_quantity_ma_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Load the moving averages from the extract, then recompute the date ranges affected by deliveries."""
    raw = RawLayer(spark, location)
    folder = create_scratch_folder(spark, "sales")
    run_actions_concurrently(
        spark,
        partial(load_store_series, raw, folder),
        partial(_merge_pending_deliveries, raw, folder),
    )
    return refresh_store_series(raw, folder).read()
