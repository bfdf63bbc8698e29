"""Incremental streaming updates to the daily store rollup, with exact distinct counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.lookup import anti_join_large_table, build_range_filter
from tillhouse.operators.rollup import (
    merge_rollups,
    count_distinct_values,
    distinct_values,
    sum_measures,
)
from tillhouse.operators.series import DAY
from tillhouse.plans.star import clean_lines
from tillhouse.plans.warehouse.fact import (
    WEIGHT_COLUMN,
    FACT_SCHEMA,
    find_duplicate_keys,
    with_row_weights,
)
from tillhouse.plans.warehouse.rollups import STORE_DAILY
from tillhouse.sources import files
from tillhouse.sources.partitioning import Layout, build_period_partition_expr
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.versioned import VersionedTable
from tillhouse.streaming.feeds import replay_sales_stream
from tillhouse.streaming.sinks import run_available_now, foreach_batch_writer

DISTINCT_STATE_SCHEMA = {
    DAY: "date",
    "ss_store_sk": "bigint",
    "position": "int",
    "value": "bigint",
}


def open_store_rollup_table(
    spark: SparkSession, folder: str, layout: Layout = Layout()
) -> VersionedTable:
    """Return the target table of `store_rollup_writer`. A new table is partitioned by `layout.period`."""
    location = files.join(folder, "store_daily")
    return VersionedTable(
        spark,
        location,
        STORE_DAILY.schema(FACT_SCHEMA),
        build_period_partition_expr(DAY, layout.period),
    )


def store_rollup_writer(
    lines: DataFrame, raw: RawLayer, folder: str, layout: Layout = Layout()
) -> DataStreamWriter:
    """Build a writer that merges each batch's sums and counts of new distinct values into the rollup.

    The distinct items, customers and tickets per store and day grow with the input and never expire, so
    they are kept in a table rather than a state store. Reads are pruned to the batch's periods and value
    ranges, which avoids scanning old undated tickets.
    """
    rollup_table = open_store_rollup_table(raw.spark, folder, layout)
    location = files.join(folder, "store_daily_seen")
    state_table = VersionedTable(
        raw.spark,
        location,
        DISTINCT_STATE_SCHEMA,
        layout.by_period_and_range(DAY, "value"),
    )
    duplicate_keys = {
        dimension: materialize(df) for dimension, df in find_duplicate_keys(raw).items()
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitions = rollup_table.partitions_of(batch_df)
        if not state_table.reflects(batch_id):
            values = materialize(distinct_values(batch_df, STORE_DAILY))
            pruned_state = state_table.read(state_table.partitions_of(values)).filter(
                build_range_filter(values, "position", "value")
            )
            state_table.commit(
                anti_join_large_table(
                    values, pruned_state, list(DISTINCT_STATE_SCHEMA)
                ),
                progress=batch_id,
            )
        sums = sum_measures(
            with_row_weights(batch_df, duplicate_keys), STORE_DAILY, WEIGHT_COLUMN
        )
        new_value_counts = count_distinct_values(
            state_table.last_written(), STORE_DAILY
        )
        rollup_table.commit(
            merge_rollups(
                [rollup_table.read(partitions), sums, new_value_counts], STORE_DAILY
            ),
            partitions,
            batch_id,
        )

    return foreach_batch_writer(
        clean_lines(lines, raw.calendar).select(*STORE_DAILY.inputs),
        [rollup_table, state_table],
        process_batch,
    )


def stream_rollup_store_daily(spark: SparkSession, location: str) -> DataFrame:
    """Replay the sales stream and return the incrementally built daily store rollup."""
    raw = RawLayer(spark, location)
    folder = create_scratch_folder(spark, "stream")
    run_available_now(store_rollup_writer(replay_sales_stream(raw), raw, folder))
    return open_store_rollup_table(spark, folder).read()
