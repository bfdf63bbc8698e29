"""Append-only surrogate key tables. New values get new keys, and existing keys never change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.defaults import UNKNOWN
from tillhouse.operators.keys import assign_surrogate_keys, extend_surrogate_keys
from tillhouse.plans.incremental.deliveries import iter_deliveries, pending_rows
from tillhouse.plans.warehouse.dimensions import (
    ATTRIBUTES,
    DimensionAttribute,
    KeyTables,
)
from tillhouse.session import map_concurrently
from tillhouse.sources import files
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.versioned import VersionedTable

PRODUCT_NAME_SCHEMA = {
    "product_name": "string",
    "product_name_sk": "bigint",
    "first_delivery": "int",
}


def attribute_keys(
    attribute: DimensionAttribute, members: DataFrame, folder: str
) -> DataFrame:
    """Return the attribute's stored surrogate keys, extended to cover 'UNKNOWN' and every value in `members`."""
    spark = members.sparkSession
    table = VersionedTable(spark, files.join(folder, attribute.table), attribute.schema)
    labels = members.select(attribute.column).toDF(attribute.label).dropna().distinct()
    if not table.exists:
        unknown_row = spark.range(1, numPartitions=1).select(F.lit(UNKNOWN))
        table.commit(
            assign_surrogate_keys(
                labels.union(unknown_row), attribute.label, attribute.label_key
            )
        )
    elif not labels.join(table.read(), attribute.label, "left_anti").isEmpty():
        table.commit(
            extend_surrogate_keys(
                table.read(), labels, attribute.label, attribute.label_key
            )
        )
    # The labels are already unique, but dropDuplicates tells the optimizer that a join on them can't fan out.
    return table.read().dropDuplicates([attribute.label])


def key_tables(raw: RawLayer, folder: str) -> KeyTables:
    """Return the stored category, city and country keys, extended to cover the raw items and stores."""

    def extend_keys(attribute: DimensionAttribute) -> DataFrame:
        return attribute_keys(attribute, raw.read(attribute.dimension.table), folder)

    return dict(zip(ATTRIBUTES, map_concurrently(raw.spark, extend_keys, ATTRIBUTES)))


def extend_product_names(
    items: DataFrame, deliveries: DataFrame, folder: str
) -> VersionedTable:
    """Assign surrogate keys to the product names in `items`, then append new names from each pending delivery."""
    table = VersionedTable(
        items.sparkSession, files.join(folder, "d_product_name"), PRODUCT_NAME_SCHEMA
    )
    name_col, key_col, first_delivery_col = PRODUCT_NAME_SCHEMA
    if not table.exists:
        keys = assign_surrogate_keys(
            items.withColumnRenamed("i_product_name", name_col), name_col, key_col
        )
        table.commit(keys.withColumn(first_delivery_col, F.lit(0)))
    for number, rows in iter_deliveries(pending_rows(deliveries, table)):
        keys = extend_surrogate_keys(
            table.read(),
            rows.withColumnRenamed("i_product_name", name_col),
            name_col,
            key_col,
        )
        table.commit(
            keys.withColumn(first_delivery_col, F.lit(number)), progress=number
        )
    return table


def product_name_keys_extend(spark: SparkSession, location: str) -> DataFrame:
    """Return every product name seen so far, with its stable surrogate key and the delivery that introduced it."""
    raw = RawLayer(spark, location)
    return extend_product_names(
        raw.items, raw.read("item_delta"), create_scratch_folder(spark, "names")
    ).read()
