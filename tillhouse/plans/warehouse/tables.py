"""Folder names, schemas and read/write access for the sixteen warehouse tables."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.defaults import UNKNOWN, UNKNOWN_DATE
from tillhouse.operators.series import DAY
from tillhouse.plans.star import CUSTOMER, DATE, DIMENSIONS, ITEM, STORE
from tillhouse.plans.warehouse.dimensions import (
    CATEGORY,
    CITY,
    COUNTRY,
    UNUSED_CUSTOMER_KEYS,
    DimensionAttribute,
)
from tillhouse.plans.warehouse.fact import FACT_SCHEMA
from tillhouse.plans.warehouse.moving_averages import STORE_SERIES_SCHEMA
from tillhouse.plans.warehouse.rollups import DAILY_ROLLUPS
from tillhouse.sources import files, raw_schemas
from tillhouse.sources.parquet import Schema, read_table, write_table
from tillhouse.sources.patched import open_table
from tillhouse.sources.versioned import RESERVED_FOLDERS

logger = logging.getLogger(__name__)

FACT_TABLE = "f_store_sales"
STORE_SERIES_TABLE = "a_store_sales_store_quantity_ma"
ROLLUP_TABLES = {
    STORE: "a_store_sales_store_lvl",
    CUSTOMER: "a_store_sales_customer_lvl",
    ITEM: "a_store_sales_item_lvl",
}


def _with_attributes(schema: Schema, *attributes: DimensionAttribute) -> Schema:
    """For each attribute in order, move its column to the front of the schema and append its surrogate key."""
    for attribute in attributes:
        schema = {attribute.column: "string", **schema, attribute.key: "bigint"}
    return schema


# The tables that analysts query.
REPORTING_SCHEMAS = {
    "d_customer": {
        name: data_type
        for name, data_type in raw_schemas.CUSTOMER.items()
        if name not in UNUSED_CUSTOMER_KEYS
    },
    "d_date_dim": raw_schemas.DATE_DIM,
    "d_item": _with_attributes(raw_schemas.ITEM, CATEGORY),
    "d_store": _with_attributes(raw_schemas.STORE, CITY, COUNTRY),
    **{attribute.table: attribute.schema for attribute in (CATEGORY, CITY, COUNTRY)},
    FACT_TABLE: FACT_SCHEMA,
    **{
        name: DAILY_ROLLUPS[dimension].schema(FACT_SCHEMA)
        for dimension, name in ROLLUP_TABLES.items()
    },
    STORE_SERIES_TABLE: STORE_SERIES_SCHEMA,
}

AUDIT_SCHEMAS = {
    dimension.audit_name: raw_schemas.EXTRACT_SCHEMAS[dimension.table]
    for dimension in DIMENSIONS
}

WAREHOUSE_SCHEMAS = REPORTING_SCHEMAS | AUDIT_SCHEMAS


@dataclass(frozen=True)
class Warehouse:
    """A warehouse rooted at `location`, with one Parquet folder per table.

    Two settings apply only to writes: `partition_fact` partitions the fact table by sale date,
    and `max_files` limits the number of files per table or partition.
    """

    spark: SparkSession
    location: str
    partition_fact: bool = False
    max_files: int | None = None

    def path(self, name: str) -> str:
        """Return the path of the table's folder."""
        return files.join(self.location, name)

    def read(self, name: str) -> DataFrame:
        """Read a table, whether written by a full build or incrementally updated from deliveries."""
        if incremental_table := open_table(self.spark, self.path(name)):
            return incremental_table.read().select(*WAREHOUSE_SCHEMAS[name])
        return read_table(self.spark, self.path(name), WAREHOUSE_SCHEMAS[name])

    def calendar(self) -> DataFrame:
        """Return (`d_date_sk`, `d_date`) for every date in the raw calendar, with or without sales."""
        is_placeholder = (F.col("d_date_id") == UNKNOWN) & (
            F.col("d_date") == UNKNOWN_DATE
        )
        dates = (
            self.read(DATE.warehouse_name)
            .filter(~is_placeholder)
            .union(self.read(DATE.audit_name))
        )
        return dates.select(DATE.key, "d_date")

    def require_plain_folders(self, names: Iterable[str] = WAREHOUSE_SCHEMAS) -> None:
        """Raise if any of these tables is managed by a merge or streaming job, as plain Parquet writes would corrupt it."""
        for name in names:
            if RESERVED_FOLDERS.intersection(
                files.list_names(self.spark, self.path(name))
            ):
                raise FileExistsError(
                    f"{self.path(name)} is kept current by another job, and isn't plain Parquet"
                )

    def write(self, name: str, df: DataFrame) -> None:
        """Replace the stored table. The new one must have exactly its declared schema."""
        if df.dtypes != list(WAREHOUSE_SCHEMAS[name].items()):
            raise ValueError(f"{name} doesn't have its declared schema: {df.dtypes}")
        partition_by = DAY if name == FACT_TABLE and self.partition_fact else None
        write_table(df, self.path(name), partition_by, self.max_files)
        logger.info("Wrote %s", self.path(name))

    def register_views(self) -> dict[str, DataFrame]:
        """Register each reporting table as a temp view named after its folder, and return the DataFrames by name."""
        tables = {name: self.read(name) for name in REPORTING_SCHEMAS}
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return tables
