"""Catalog definitions of the twelve reporting tables, so that analysts can query them by name."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.profile import profile_columns
from tillhouse.plans.warehouse.build import build_scratch_warehouse
from tillhouse.plans.warehouse.tables import REPORTING_SCHEMAS, Warehouse
from tillhouse.sources.catalog import (
    build_database_statement,
    table_identifier,
    build_table_statements,
)
from tillhouse.sources.raw import RawLayer


def build_catalog_statements(warehouse: Warehouse, database: str) -> list[str]:
    """The SQL statements that define the reporting tables, with their declared schemas, in `database`."""
    warehouse.require_plain_folders()
    # Dropping a database deletes its folder, so its location must not be the warehouse root.
    statements = [
        build_database_statement(
            warehouse.spark, database, warehouse.path(f"_{database}.db")
        )
    ]
    for name, schema in REPORTING_SCHEMAS.items():
        statements += build_table_statements(
            warehouse.spark, database, name, schema, warehouse.path(name)
        )
    return statements


def register_tables(warehouse: Warehouse, database: str) -> None:
    """Register any reporting tables that don't already exist in `database`."""
    for statement in build_catalog_statements(warehouse, database):
        warehouse.spark.sql(statement)


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return the catalog metadata and value count of every column in the reporting tables."""
    return union_all(
        profile_columns(spark.table(table_identifier(database, name))).select(
            F.lit(name).alias("table_name"),
            "column_name",
            "column_position",
            "data_type",
            "value_count",
        )
        for name in REPORTING_SCHEMAS
    )


def warehouse_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Build a scratch warehouse, register its tables in a new database and describe them."""
    database = f"tillhouse_{uuid.uuid4().hex}"
    register_tables(build_scratch_warehouse(RawLayer(spark, location)), database)
    return describe_tables(spark, database)
