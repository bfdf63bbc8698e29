"""Incremental merges of customer and item deliveries into their stored tables.

Delivered keys are spread across the whole key range, so both tables use `PatchedTable`: each delivery
reads and writes only the rows for its own keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.versions import set_version_end_dates, deduplicate_by_max
from tillhouse.plans.incremental.deliveries import (
    DELIVERY,
    iter_deliveries,
    pending_rows,
)
from tillhouse.sources import files
from tillhouse.sources.patched import PatchedTable
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.raw_schemas import DELIVERY_SCHEMAS
from tillhouse.sources.scratch import create_scratch_folder

CUSTOMER_TABLE = "customer_current"
CUSTOMER_SCHEMA = {**DELIVERY_SCHEMAS["customer_delta"], "change_type": "string"}

VERSION_COLUMNS = (
    "i_item_id",
    "i_rec_start_date",
    "i_rec_end_date",
    "i_item_sk",
    "i_current_price",
    DELIVERY,
)
HISTORY_SCHEMA = {
    **{name: DELIVERY_SCHEMAS["item_delta"][name] for name in VERSION_COLUMNS},
    "is_current": "boolean",
}


def upsert_customers(
    customers: DataFrame, deliveries: DataFrame, folder: str
) -> PatchedTable:
    """Load the customer table if it is new, then upsert each pending delivery.

    Delivered rows replace all stored rows with the same key. `change_type` is relative to the initial
    extract: 'kept', 'updated' or 'inserted'.
    """
    key = "c_customer_sk"
    table = PatchedTable(
        customers.sparkSession,
        files.join(folder, CUSTOMER_TABLE),
        CUSTOMER_SCHEMA,
        [key],
    )
    if not table.exists:
        table.load(
            customers.withColumns({DELIVERY: F.lit(0), "change_type": F.lit("kept")})
        )
    for number, delta in iter_deliveries(pending_rows(deliveries, table)):
        initial_customers = table.read(matching=delta).filter(
            F.col("change_type") != "inserted"
        )
        updated_keys = initial_customers.select(
            key, F.lit("updated").alias("change_type")
        ).distinct()
        table.replace(
            delta.distinct()
            .join(updated_keys, key, "left")
            .fillna("inserted", "change_type"),
            number,
        )
    return table


def _filter_dated_versions(items: DataFrame) -> DataFrame:
    return items.dropna(subset=["i_item_sk", "i_rec_start_date"]).select(
        *VERSION_COLUMNS
    )


def build_contiguous_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history in which each version ends the day before the next one starts.

    Versions are deduplicated by product and start date, keeping the latest delivery. Ties are broken by
    the highest item key, then the highest price.
    """
    deduplicated = deduplicate_by_max(
        versions,
        ["i_item_id", "i_rec_start_date"],
        [DELIVERY, "i_item_sk", "i_current_price"],
    )
    history = set_version_end_dates(
        deduplicated, "i_item_id", "i_rec_start_date", "i_rec_end_date"
    )
    return history.withColumn("is_current", F.col("i_rec_end_date").isNull())


def merge_item_history(
    items: DataFrame, deliveries: DataFrame, folder: str
) -> PatchedTable:
    """Load the item history if it is new, then merge each pending delivery's versions by start date."""
    table = PatchedTable(
        items.sparkSession,
        files.join(folder, "item_history"),
        HISTORY_SCHEMA,
        ["i_item_id"],
    )
    if not table.exists:
        table.load(
            build_contiguous_history(
                _filter_dated_versions(items.withColumn(DELIVERY, F.lit(0)))
            )
        )
    for number, delta in iter_deliveries(
        pending_rows(_filter_dated_versions(deliveries), table)
    ):
        table.replace(
            build_contiguous_history(
                table.read(matching=delta).drop("is_current").unionByName(delta)
            ),
            number,
        )
    return table


def customer_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Return the customer table after all deliveries, keeping the latest delivery for each key."""
    raw = RawLayer(spark, location)
    return upsert_customers(
        raw.customers,
        raw.read("customer_delta"),
        create_scratch_folder(spark, "customers"),
    ).read()


def item_history_merge(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's history after all deliveries, with contiguous, non-overlapping date ranges."""
    raw = RawLayer(spark, location)
    return merge_item_history(
        raw.items, raw.read("item_delta"), create_scratch_folder(spark, "items")
    ).read()
