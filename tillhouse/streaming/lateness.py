"""Route late-arriving sale lines to a separate table, using a cutoff one week behind the latest sale date.

Spark's watermark advances per micro-batch and would drop late lines. This cutoff advances per
delivery, regardless of micro-batch boundaries, and late lines are retained.
"""

import datetime
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.defaults import key_or_unknown
from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators.series import DAY
from tillhouse.plans.incremental.deliveries import DELIVERY, iter_deliveries
from tillhouse.plans.star import with_sale_date
from tillhouse.session import map_concurrently
from tillhouse.sources import files
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.raw_schemas import DELIVERY_SCHEMAS
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.versioned import VersionedTable
from tillhouse.streaming.feeds import read_file_stream
from tillhouse.streaming.sinks import run_available_now, foreach_batch_writer

ALLOWED_LATENESS_DAYS = 7

DELIVERED_SCHEMA = DELIVERY_SCHEMAS["store_sales_delta"]
ROUTED_SCHEMA = {
    **DELIVERED_SCHEMA,
    DAY: "date",
    "open_from": "date",
    "status": "string",
}


def open_routed_tables(
    spark: SparkSession, folder: str
) -> tuple[VersionedTable, VersionedTable]:
    """Open the output tables of `late_lines_writer`: one for on-time lines, one for late or undated lines."""
    return (
        VersionedTable(spark, files.join(folder, "on_time_lines"), ROUTED_SCHEMA),
        VersionedTable(spark, files.join(folder, "late_lines"), ROUTED_SCHEMA),
    )


def _compute_lateness_cutoff(
    max_dates: Mapping[str, str], deliveries: list[int]
) -> Column:
    """Build a column with each delivery's earliest on-time date, from the max sale dates of prior deliveries."""
    cutoff = F.lit(None).cast("date")
    for delivery in deliveries:
        prior_dates = [
            max_date
            for other_delivery, max_date in max_dates.items()
            if int(other_delivery) < delivery
        ]
        if prior_dates:
            cutoff_date = datetime.date.fromisoformat(
                max(prior_dates)
            ) - datetime.timedelta(ALLOWED_LATENESS_DAYS)
            cutoff = F.when(F.col(DELIVERY) == delivery, cutoff_date).otherwise(cutoff)
    return cutoff


def late_lines_writer(
    deliveries: DataFrame, raw: RawLayer, folder: str
) -> DataStreamWriter:
    """Build a writer that routes lines to the on-time or late table. Lines must arrive in delivery order."""
    on_time_table, late_table = open_routed_tables(raw.spark, folder)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_max_dates = dict(
            batch_df.groupBy(DELIVERY).agg(F.max(DAY).cast("string")).collect()
        )
        max_dates = dict(on_time_table.notes)
        for delivery, max_date in batch_max_dates.items():
            if max_date:
                max_dates[str(delivery)] = max(
                    max_date, max_dates.get(str(delivery), max_date)
                )

        status = (
            F.when(F.isnull(DAY), "undated")
            .when(F.col(DAY) < F.col("open_from"), "late")
            .otherwise("on_time")
        )
        routed_df = batch_df.withColumn(
            "open_from", _compute_lateness_cutoff(max_dates, list(batch_max_dates))
        ).withColumn("status", status)
        outputs = {
            on_time_table: routed_df.filter("status = 'on_time'"),
            late_table: routed_df.filter("status <> 'on_time'"),
        }
        pending_tables = [table for table in outputs if not table.reflects(batch_id)]
        map_concurrently(
            raw.spark,
            lambda table: table.commit(outputs[table], (), batch_id, max_dates),
            pending_tables,
        )

    return foreach_batch_writer(
        with_sale_date(deliveries, raw.calendar),
        [on_time_table, late_table],
        route_batch,
    )


def summarise_lateness(routed_df: DataFrame) -> DataFrame:
    """Aggregate line counts and quantities by delivery, store and status."""
    store_key = key_or_unknown("ss_store_sk").alias("ss_store_sk")
    return routed_df.groupBy(DELIVERY, store_key, "status", "open_from").agg(
        F.count("*").alias("line_count"), sum_or_zero("ss_quantity").alias("quantity")
    )


def stream_late_lines(spark: SparkSession, location: str) -> DataFrame:
    """Replay the deliveries and summarise on-time, late and undated lines by delivery and store."""
    raw = RawLayer(spark, location)
    folder = create_scratch_folder(spark, "stream")
    input_path = create_scratch_folder(spark, "inbox")
    writer = late_lines_writer(
        read_file_stream(spark, input_path, DELIVERED_SCHEMA), raw, folder
    )
    for _, delivery_df in iter_deliveries(raw.read("store_sales_delta")):
        delivery_df.write.mode("append").parquet(input_path)
        run_available_now(writer)
    on_time_table, late_table = open_routed_tables(spark, folder)
    return summarise_lateness(on_time_table.read().union(late_table.read()))
