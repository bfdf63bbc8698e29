"""DDL helpers for external catalog tables backed by Parquet folders."""

from pyspark.sql import SparkSession

from tillhouse.functions.text import quoted, text_literal
from tillhouse.sources import files
from tillhouse.sources.parquet import Schema, schema_to_ddl


def table_identifier(database: str, table: str) -> str:
    """Return the quoted, database-qualified table name."""
    return f"{quoted(database)}.{quoted(table)}"


def build_database_statement(spark: SparkSession, database: str, location: str) -> str:
    """Return the DDL statement that creates the database if it doesn't exist."""
    location_literal = text_literal(files.qualify_path(spark, location))
    return (
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location_literal}"
    )


def build_table_statements(
    spark: SparkSession, database: str, table: str, schema: Schema, location: str
) -> list[str]:
    """Return the DDL statements that create an external table over an existing folder, unless already registered.

    Dropping the table keeps the files. If the folder is partitioned, so is the table, and its partitions are synced.
    """
    qualified_name = table_identifier(database, table)
    location_literal = text_literal(files.qualify_path(spark, location))
    partition_columns = {
        entry.partition("=")[0] for entry in files.list_names(spark, location)
    }.intersection(schema)
    partition_clause = (
        f" PARTITIONED BY ({', '.join(map(quoted, partition_columns))})"
        if partition_columns
        else ""
    )
    return [
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({schema_to_ddl(schema)}) USING PARQUET{partition_clause} LOCATION {location_literal}",
        (
            f"REPAIR TABLE {qualified_name} SYNC PARTITIONS"
            if partition_columns
            else f"REFRESH TABLE {qualified_name}"
        ),
    ]
