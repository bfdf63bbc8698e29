"""Backfill of late-arriving items, replacing UNKNOWN placeholders in the item dimension and fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.defaults import UNKNOWN
from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators.lookup import lookup, materialize_for_size_estimate
from tillhouse.plans.incremental.deliveries import DELIVERY
from tillhouse.plans.incremental.fact import load_fact, open_fact_table
from tillhouse.plans.incremental.keys import attribute_keys
from tillhouse.plans.star import ITEM
from tillhouse.plans.warehouse.dimensions import CATEGORY, conform_dimension
from tillhouse.plans.warehouse.tables import REPORTING_SCHEMAS
from tillhouse.sources import files
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.versioned import VersionedTable

# The source of an item row. For placeholders it is 'UNKNOWN', like all their other string columns.
ORIGIN = "origin"
EXTRACTED, DELIVERED = "extract", "delivery"

ITEM_SCHEMA = {**REPORTING_SCHEMAS[ITEM.warehouse_name], ORIGIN: "string"}


def open_item_dimension(raw: RawLayer, folder: str) -> VersionedTable:
    """Open the item dimension under `folder`. It is partitioned by origin, so a repair rewrites only placeholders."""
    return VersionedTable(
        raw.spark, files.join(folder, ITEM.warehouse_name), ITEM_SCHEMA, ORIGIN
    )


def _dimension_rows(
    items: DataFrame, referenced_keys: DataFrame, origin: str, folder: str
) -> DataFrame:
    keys = {CATEGORY: attribute_keys(CATEGORY, items, folder)}
    return conform_dimension(
        ITEM, items.withColumn(ORIGIN, F.lit(origin)), referenced_keys, keys
    )


def repair_late_items(
    raw: RawLayer, deliveries: DataFrame, folder: str
) -> VersionedTable:
    """Replace placeholder items with their delivered rows and update the category key on their fact rows.

    Items that the fact table references but the dimension lacks are added first.
    """
    fact = load_fact(raw, folder)
    items = open_item_dimension(raw, folder)
    if not items.exists or items.progress != fact.progress:
        missing_keys = ITEM.sold_keys(fact.read()).join(
            items.read().select(ITEM.key).distinct(), ITEM.key, "left_anti"
        )
        items.commit(
            _dimension_rows(raw.items, missing_keys, EXTRACTED, folder),
            progress=fact.progress,
        )

    placeholders = items.read([UNKNOWN])
    late_items = materialize(
        deliveries.drop(DELIVERY).distinct().join(placeholders, ITEM.key, "left_semi")
    )
    if not late_items.isEmpty():
        repaired_items = _dimension_rows(
            late_items, late_items.select(ITEM.key), DELIVERED, folder
        )
        items.commit(
            placeholders.join(late_items, ITEM.key, "left_anti").unionByName(
                repaired_items
            ),
            [UNKNOWN],
        )
    _restate_categories(fact, items.read([DELIVERED]))
    return items


def _restate_categories(fact: VersionedTable, items: DataFrame) -> None:
    """Rewrite the fact partitions containing rows whose category key doesn't match the item's."""
    categories = materialize_for_size_estimate(ITEM.by_line_key(items, CATEGORY.key))
    matched = lookup(fact.read(), categories, ITEM.line_key, "inner")
    partitions = fact.partitions_of(
        matched.filter(F.col(CATEGORY.fact_key) != F.col(CATEGORY.key))
    )
    if partitions:
        fact_rows = lookup(fact.read(partitions), categories, ITEM.line_key)
        restated = fact_rows.withColumn(
            CATEGORY.fact_key, F.coalesce(CATEGORY.key, CATEGORY.fact_key)
        )
        fact.commit(restated, partitions)


def placeholder_report(items: DataFrame, fact: DataFrame) -> DataFrame:
    """Report the repair status, fact row count and quantity of items missing from the extract."""
    placeholders = ITEM.by_line_key(
        items.filter(F.col(ORIGIN) != EXTRACTED), ORIGIN, "i_product_name", "i_category"
    )
    sales = fact.groupBy(ITEM.line_key, CATEGORY.fact_key).agg(
        F.count("*").alias("fact_rows"), sum_or_zero("ss_quantity").alias("quantity")
    )
    report = placeholders.join(sales, ITEM.line_key).withColumn(
        ORIGIN, F.col(ORIGIN) == DELIVERED
    )
    return report.withColumnRenamed(ORIGIN, "is_repaired")


def late_item_repair(spark: SparkSession, location: str) -> DataFrame:
    """Load the item dimension and fact table, backfill late-arriving items and return the placeholder report."""
    raw = RawLayer(spark, location)
    folder = create_scratch_folder(spark, "sales")
    items = repair_late_items(raw, raw.read("item_delta"), folder)
    return placeholder_report(items.read(), open_fact_table(spark, folder).read())
