"""Streaming aggregations for dashboards, published after each micro-batch.

Hourly totals use Spark's state store, since their state is bounded by the number of stores and hours.
Per-item and per-customer totals grow without bound, so their state is kept only in stored tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.defaults import key_or_unknown
from tillhouse.functions.measures import MONEY_TOTAL, sum_money, sum_or_zero
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import anti_join_large_table, build_range_filter
from tillhouse.operators.series import DAY
from tillhouse.plans.analytics.products import top_named_products
from tillhouse.plans.star import (
    LINE_KEYS,
    NAMED_DIMENSIONS,
    get_product_names,
    with_sale_date,
)
from tillhouse.sources import files
from tillhouse.sources.parquet import create_empty_dataframe
from tillhouse.sources.partitioning import build_period_partition_expr
from tillhouse.sources.patched import PatchedTable
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.versioned import DEFAULT_PARTITION, VersionedTable
from tillhouse.streaming.feeds import replay_sales_stream
from tillhouse.streaming.sinks import (
    run_available_now,
    foreach_batch_writer,
    upsert_writer,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

HOUR_KEYS = {"ss_store_sk": "bigint", DAY: "date", "sale_hour": "int"}
HOURLY_SCHEMA = {
    **HOUR_KEYS,
    "line_count": "bigint",
    "quantity": "bigint",
    "net_paid": MONEY_TOTAL,
}

ORPHAN_KEYS = {"key_column": "string", "key_value": "bigint"}
ORPHAN_SCHEMA = {
    **ORPHAN_KEYS,
    "line_count": "bigint",
    "quantity": "bigint",
    "first_date": "date",
    "last_date": "date",
}

MONTH_ITEM_KEYS = {"sale_month": "date", "ss_item_sk": "bigint"}
MONTHLY_UNITS_SCHEMA = {**MONTH_ITEM_KEYS, "sum_sold": "bigint"}
LEADERBOARD_SCHEMA = {
    "sale_month": "date",
    "place": "int",
    "ss_item_sk": "bigint",
    "i_product_name": "string",
    "sum_sold": "bigint",
}


def hourly_sales(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the target table of `hourly_sales_writer`."""
    return VersionedTable(
        spark,
        files.join(folder, "store_hourly_sales"),
        HOURLY_SCHEMA,
        build_period_partition_expr(DAY, "quarter"),
    )


def hourly_sales_writer(
    lines: DataFrame, raw: RawLayer, folder: str
) -> DataStreamWriter:
    """Build a writer that upserts line count, quantity and net paid per store, date and local hour.

    Lines without a valid date and time are excluded.
    """
    second_of_day = F.col("ss_sold_time_sk")
    hourly_totals = (
        with_sale_date(
            lines.filter(second_of_day.between(0, SECONDS_PER_DAY - 1)),
            raw.calendar,
            "inner",
        )
        .withColumn("ss_store_sk", key_or_unknown("ss_store_sk"))
        .withColumn("sale_hour", F.floor(second_of_day / SECONDS_PER_HOUR).cast("int"))
        .groupBy(*HOUR_KEYS)
        .agg(
            F.count("*").alias("line_count"),
            sum_or_zero("ss_quantity").alias("quantity"),
            sum_money("ss_net_paid").alias("net_paid"),
        )
    )
    return upsert_writer(
        hourly_totals, hourly_sales(raw.spark, folder), list(HOUR_KEYS)
    )


def orphan_keys(spark: SparkSession, folder: str) -> PatchedTable:
    """Return the target table of `orphan_keys_writer`."""
    return PatchedTable(
        spark, files.join(folder, "orphan_keys"), ORPHAN_SCHEMA, list(ORPHAN_KEYS)
    )


def _aggregate_orphan_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(*ORPHAN_KEYS).agg(
        F.sum("line_count").alias("line_count"),
        sum_or_zero("quantity").alias("quantity"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def orphan_keys_writer(
    lines: DataFrame, raw: RawLayer, folder: str
) -> DataStreamWriter:
    """Build a writer that tracks line count, quantity and date range per orphan customer, item and store key.

    An orphan key has no match in its dimension. Each batch is pre-aggregated by key before the anti-join
    to reduce skew from hot keys. The sorted dimension keys are pruned to the batch's key ranges, and only
    new or changed totals are written.
    """
    table = orphan_keys(raw.spark, folder)
    if not table.exists:
        table.load(create_empty_dataframe(raw.spark, ORPHAN_SCHEMA))
    dimension_keys = union_all(
        raw.read(dimension.table)
        .select(F.lit(dimension.line_key), dimension.key)
        .toDF(*ORPHAN_KEYS)
        for dimension in NAMED_DIMENSIONS
    )
    valid_keys = materialize(dimension_keys.distinct().orderBy(*ORPHAN_KEYS))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = materialize(_aggregate_orphan_totals(batch_df))
        orphans = materialize(
            anti_join_large_table(
                totals,
                valid_keys.filter(build_range_filter(totals, *ORPHAN_KEYS)),
                list(ORPHAN_KEYS),
            )
        )
        table.replace(
            _aggregate_orphan_totals(table.read(matching=orphans).unionByName(orphans)),
            batch_id,
        )

    sale_date = F.col(DAY)
    measures = {
        "line_count": F.lit(1),
        "quantity": F.col("ss_quantity"),
        "first_date": sale_date,
        "last_date": sale_date,
    }
    foreign_keys = (
        with_sale_date(lines, raw.calendar)
        .withColumns(measures)
        .unpivot(
            list(measures),
            [dimension.line_key for dimension in NAMED_DIMENSIONS],
            *ORPHAN_KEYS
        )
        .dropna(subset="key_value")
    )
    return foreach_batch_writer(foreign_keys, [table], process_batch)


def leaderboard(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the target table of `leaderboard_writer`."""
    return VersionedTable(
        spark, files.join(folder, "product_leaderboard"), LEADERBOARD_SCHEMA
    )


def leaderboard_writer(
    lines: DataFrame, raw: RawLayer, folder: str
) -> DataStreamWriter:
    """Build a writer that maintains each month's top ten named products by units sold.

    Returns can drop a product out of the top ten, so monthly units are also stored for all items and
    used to re-rank the months affected by each batch.
    """
    leaderboard_table = leaderboard(raw.spark, folder)
    product_names = materialize(get_product_names(raw.items))
    location = files.join(folder, "product_monthly_units")
    units_table = VersionedTable(
        raw.spark,
        location,
        MONTHLY_UNITS_SCHEMA,
        build_period_partition_expr("sale_month", "month"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        months = units_table.partitions_of(batch_df)
        if not units_table.reflects(batch_id):
            combined_units = units_table.read(months).unionByName(batch_df)
            units_table.commit(
                combined_units.groupBy(*MONTH_ITEM_KEYS).agg(
                    sum_or_zero("sum_sold").alias("sum_sold")
                ),
                months,
                batch_id,
            )
        unchanged_rankings = leaderboard_table.read().filter(
            ~F.col("sale_month").cast("string").isin(months)
        )
        updated_rankings = top_named_products(
            units_table.read(months), product_names, ["sale_month"]
        )
        leaderboard_table.commit(
            unchanged_rankings.unionByName(updated_rankings),
            [DEFAULT_PARTITION],
            batch_id,
        )

    item_sales = with_sale_date(
        lines.dropna(subset="ss_item_sk"), raw.calendar, "inner"
    ).select(
        F.trunc(DAY, "month").alias("sale_month"),
        "ss_item_sk",
        F.col("ss_quantity").alias("sum_sold"),
    )
    return foreach_batch_writer(
        item_sales, [leaderboard_table, units_table], process_batch
    )


def stream_store_hourly_sales(spark: SparkSession, location: str) -> DataFrame:
    """Replay the sales stream and return hourly sales totals per store."""
    raw = RawLayer(spark, location)
    folder = create_scratch_folder(spark, "stream")
    lines = replay_sales_stream(
        raw,
        [
            "ss_sold_date_sk",
            "ss_sold_time_sk",
            "ss_store_sk",
            "ss_quantity",
            "ss_net_paid",
        ],
    )
    run_available_now(hourly_sales_writer(lines, raw, folder))
    return hourly_sales(spark, folder).read()


def stream_orphan_keys(spark: SparkSession, location: str) -> DataFrame:
    """Replay the sales stream and return orphan foreign keys, so missing dimension members can be requested."""
    raw = RawLayer(spark, location)
    folder = create_scratch_folder(spark, "stream")
    run_available_now(
        orphan_keys_writer(
            replay_sales_stream(raw, [*LINE_KEYS, "ss_quantity"]), raw, folder
        )
    )
    return orphan_keys(spark, folder).read()


def stream_top_products(spark: SparkSession, location: str) -> DataFrame:
    """Replay the sales stream and return the ten best-selling named products of each month."""
    raw = RawLayer(spark, location)
    folder = create_scratch_folder(spark, "stream")
    run_available_now(
        leaderboard_writer(
            replay_sales_stream(raw, ["ss_sold_date_sk", "ss_item_sk", "ss_quantity"]),
            raw,
            folder,
        )
    )
    return leaderboard(spark, folder).read()
