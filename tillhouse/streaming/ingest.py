"""Streaming ingestion of sale lines into the warehouse: deduplication and fact table loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.lookup import lookup
from tillhouse.plans.incremental.keys import key_tables
from tillhouse.plans.warehouse.fact import (
    FACT_SCHEMA,
    build_dimension_lookups,
    to_fact_rows,
)
from tillhouse.plans.warehouse.tables import FACT_TABLE, Warehouse
from tillhouse.session import map_concurrently
from tillhouse.sources import files
from tillhouse.sources.parquet import read_table, write_table
from tillhouse.sources.partitioning import Layout
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.raw_schemas import STORE_SALES
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.versioned import VersionedTable
from tillhouse.streaming.feeds import replay_sales_stream
from tillhouse.streaming.sinks import run_available_now, foreach_batch_writer

TICKET = "ss_ticket_number"


def distinct_lines(
    spark: SparkSession, folder: str, layout: Layout = Layout()
) -> VersionedTable:
    """Open the output table of `dedup_writer`. A new table is partitioned by the layout's ticket ranges."""
    return VersionedTable(
        spark,
        files.join(folder, "distinct_lines"),
        STORE_SALES,
        layout.by_range(TICKET),
    )


def dedup_writer(
    lines: DataFrame, folder: str, layout: Layout = Layout()
) -> DataStreamWriter:
    """Build a writer that appends new sale lines and drops duplicates, however late they arrive.

    A state store would have to hold every line ever seen. Instead, each batch is deduplicated against
    the target table's rows with the same ticket numbers, which also works for undated lines.
    """
    table = distinct_lines(lines.sparkSession, folder, layout)

    def append_new_lines(batch_df: DataFrame, batch_id: int) -> None:
        in_ticket_range = F.col(TICKET).between(
            *batch_df.agg(F.min(TICKET), F.max(TICKET)).first()
        )
        candidates_df = table.read(table.partitions_of(batch_df)).filter(
            in_ticket_range
        )
        existing_df = lookup(
            candidates_df, batch_df.select(TICKET).distinct(), TICKET, "left_semi"
        )
        combined_df = batch_df.withColumn("seen", F.lit(False)).unionByName(
            existing_df.withColumn("seen", F.lit(True))
        )
        new_df = (
            combined_df.groupBy(*STORE_SALES)
            .agg(F.max("seen").alias("seen"))
            .filter(~F.col("seen"))
        )
        table.commit(new_df, progress=batch_id)

    return foreach_batch_writer(lines, [table], append_new_lines)


def fact_writer(lines: DataFrame, raw: RawLayer, folder: str) -> DataStreamWriter:
    """Build a writer that appends to the `f_store_sales` Parquet table, using a startup snapshot of the dimensions.

    The table is partitioned by `batch`, so a retried batch overwrites its own rows. The surrogate key
    mapping tables are stored alongside the fact table and extended on every startup.
    """
    Warehouse(raw.spark, folder).require_plain_folders([FACT_TABLE])
    fact_path = files.join(folder, FACT_TABLE)
    lookups = build_dimension_lookups(raw, key_tables(raw, folder))
    materialized_lookups = dict(
        zip(lookups, map_concurrently(raw.spark, materialize, lookups.values()))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(
            to_fact_rows(batch_df, raw.calendar, materialized_lookups),
            files.join(fact_path, f"batch={batch_id}"),
        )

    return lines.writeStream.option(
        "checkpointLocation", f"{fact_path}_checkpoint"
    ).foreachBatch(write_batch)


def stream_dedup_lines(spark: SparkSession, location: str) -> DataFrame:
    """Replay the raw sales and return them without the duplicates resent by tills."""
    raw = RawLayer(spark, location)
    folder = create_scratch_folder(spark, "stream")
    run_available_now(dedup_writer(replay_sales_stream(raw), folder))
    return distinct_lines(spark, folder).read()


def stream_fact_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Build and return the sales fact table by replaying the raw sales, appending each line exactly once."""
    raw = RawLayer(spark, location)
    folder = create_scratch_folder(spark, "stream")
    run_available_now(fact_writer(replay_sales_stream(raw), raw, folder))
    return read_table(spark, files.join(folder, FACT_TABLE), FACT_SCHEMA)
