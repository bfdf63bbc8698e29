"""The seven dimension tables and the four audit tables.

Sales lines are reduced to their distinct keys before being joined to a dimension, so hot keys such as a
best seller or the house account don't skew the join.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import fill_nulls
from tillhouse.operators.keys import assign_surrogate_keys
from tillhouse.operators.lookup import lookup
from tillhouse.operators.members import referenced_members, unreferenced_members
from tillhouse.plans.star import CUSTOMER, DATE, ITEM, STORE, Dimension
from tillhouse.session import map_concurrently
from tillhouse.sources.parquet import Schema
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize

# Foreign keys to tables that aren't part of the warehouse.
UNUSED_CUSTOMER_KEYS = ("c_current_cdemo_sk", "c_current_hdemo_sk", "c_current_addr_sk")


@dataclass(frozen=True)
class DimensionAttribute:
    """A string `column` of a dimension, with surrogate keys and its own attribute dimension table.

    The surrogate key column is named `key` in the parent dimension and `fact_key` in the fact table.
    The attribute dimension is named `table` and has the columns `label` and `label_key`.
    """

    dimension: Dimension
    column: str
    fact_key: str
    table: str
    label: str

    @property
    def key(self) -> str:
        return f"{self.column}_sk"

    @property
    def label_key(self) -> str:
        return f"{self.label}_sk"

    @property
    def schema(self) -> Schema:
        return {self.label: "string", self.label_key: "bigint"}


CATEGORY = DimensionAttribute(
    ITEM, "i_category", "ss_item_category_sk", "d_item_category", "ic_category"
)
CITY = DimensionAttribute(
    STORE, "s_city", "ss_store_city_sk", "d_store_city", "sc_city"
)
COUNTRY = DimensionAttribute(
    STORE, "s_country", "ss_store_country_sk", "d_store_country", "sc_country"
)
ATTRIBUTES = (CATEGORY, CITY, COUNTRY)

# Maps each attribute to a two-column lookup table of (value, surrogate key).
KeyTables = Mapping[DimensionAttribute, DataFrame]


def get_attributes(dimension: Dimension) -> list[DimensionAttribute]:
    """Return the attributes that belong to `dimension`."""
    return [attribute for attribute in ATTRIBUTES if attribute.dimension == dimension]


def generate_surrogate_keys(dimension: Dimension, members: DataFrame) -> KeyTables:
    """Generate surrogate keys for the attribute values of all raw members, with or without sales.

    The keys are consistent across all tables derived from these members and require no scan of the sales.
    """
    return {
        attribute: assign_surrogate_keys(members, attribute.column, attribute.key)
        for attribute in get_attributes(dimension)
    }


def materialise_surrogate_keys(raw: RawLayer) -> KeyTables:
    """Materialise the surrogate keys of all attributes concurrently, for reuse by downstream tables."""

    def materialise_key_table(attribute: DimensionAttribute) -> DataFrame:
        return materialize(
            assign_surrogate_keys(
                raw.read(attribute.dimension.table), attribute.column, attribute.key
            )
        )

    return dict(
        zip(ATTRIBUTES, map_concurrently(raw.spark, materialise_key_table, ATTRIBUTES))
    )


def with_surrogate_keys(
    dimension: Dimension, members: DataFrame, keys: KeyTables
) -> DataFrame:
    """Add a surrogate key column for each of the dimension's attributes. Null values get null keys."""
    for attribute in get_attributes(dimension):
        members = lookup(
            members,
            keys[attribute].toDF(attribute.column, attribute.key),
            attribute.column,
        )
    return members


def conform_dimension(
    dimension: Dimension,
    members: DataFrame,
    referenced_keys: DataFrame,
    keys: KeyTables | None = None,
) -> DataFrame:
    """Conform the raw members matching `referenced_keys` to the warehouse schema.

    Adds surrogate keys, fills nulls and inserts a placeholder row for each key with no matching member.
    """
    keys = keys or generate_surrogate_keys(dimension, members)
    members_with_keys = with_surrogate_keys(
        dimension, members.drop(*UNUSED_CUSTOMER_KEYS), keys
    )
    return fill_nulls(
        referenced_members(members_with_keys, referenced_keys),
        [attribute.key for attribute in get_attributes(dimension)],
    )


def build_attribute_dimension(
    attribute: DimensionAttribute, members: DataFrame
) -> DataFrame:
    """Return an attribute's distinct values and surrogate keys from the conformed members."""
    return (
        members.select(attribute.column, attribute.key)
        .toDF(*attribute.schema)
        .distinct()
    )


def _build_conformed_dimension(dimension: Dimension, raw: RawLayer) -> DataFrame:
    return conform_dimension(
        dimension, raw.read(dimension.table), dimension.sold_keys(raw.sales)
    )


def _find_unreferenced_members(dimension: Dimension, raw: RawLayer) -> DataFrame:
    return unreferenced_members(
        raw.read(dimension.table), dimension.sold_keys(raw.sales)
    )


def dim_customer(spark: SparkSession, location: str) -> DataFrame:
    """Return the customers referenced by sales, with placeholders for missing ones."""
    return _build_conformed_dimension(CUSTOMER, RawLayer(spark, location))


def dim_date(spark: SparkSession, location: str) -> DataFrame:
    """Return the dates referenced by sales, with placeholders for keys missing from the calendar."""
    return _build_conformed_dimension(DATE, RawLayer(spark, location))


def dim_item(spark: SparkSession, location: str) -> DataFrame:
    """Return the item versions referenced by sales, with placeholders and category keys."""
    return _build_conformed_dimension(ITEM, RawLayer(spark, location))


def dim_store(spark: SparkSession, location: str) -> DataFrame:
    """Return the store versions referenced by sales, with placeholders and city and country keys."""
    return _build_conformed_dimension(STORE, RawLayer(spark, location))


def dim_item_category(spark: SparkSession, location: str) -> DataFrame:
    """Return the categories of sold items with their surrogate keys."""
    return build_attribute_dimension(CATEGORY, dim_item(spark, location))


def dim_store_city(spark: SparkSession, location: str) -> DataFrame:
    """Return the cities of stores that have sales, with their surrogate keys."""
    return build_attribute_dimension(CITY, dim_store(spark, location))


def dim_store_country(spark: SparkSession, location: str) -> DataFrame:
    """Return the countries of stores that have sales, with their surrogate keys."""
    return build_attribute_dimension(COUNTRY, dim_store(spark, location))


def audit_customer(spark: SparkSession, location: str) -> DataFrame:
    """Return the customers not referenced by any sales line."""
    return _find_unreferenced_members(CUSTOMER, RawLayer(spark, location))


def audit_date(spark: SparkSession, location: str) -> DataFrame:
    """Return the calendar dates not referenced by any sales line."""
    return _find_unreferenced_members(DATE, RawLayer(spark, location))


def audit_item(spark: SparkSession, location: str) -> DataFrame:
    """Return the item versions not referenced by any sales line."""
    return _find_unreferenced_members(ITEM, RawLayer(spark, location))


def audit_store(spark: SparkSession, location: str) -> DataFrame:
    """Return the store versions not referenced by any sales line."""
    return _find_unreferenced_members(STORE, RawLayer(spark, location))
