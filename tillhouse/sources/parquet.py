"""Parquet folders with declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import quoted
from tillhouse.session import shuffle_partitions

# Ordered mapping of column names to Spark SQL types.
Schema = Mapping[str, str]


def schema_to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL column list for readers and CREATE TABLE."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def create_empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = [
        f"CAST(NULL AS {data_type}) AS {quoted(name)}"
        for name, data_type in schema.items()
    ]
    return spark.range(1).selectExpr(*columns).limit(0)


def read_table(spark: SparkSession, location: str, schema: Schema) -> DataFrame:
    """Read a Parquet table with the schema's types and column order, regardless of its partition columns."""
    df = spark.read.schema(schema_to_ddl(schema)).parquet(location)
    return df if df.columns == list(schema) else df.select(*schema)


def write_table(
    df: DataFrame,
    location: str,
    partition_by: str | None = None,
    max_files: int | None = None,
) -> None:
    """Overwrite `location` with the DataFrame as Snappy-compressed Parquet.

    `partition_by` names the partition column. `max_files` caps the number of files per partition, or
    in total for an unpartitioned table. It also limits write parallelism, so leave it unset for
    large tables: Spark then splits large partitions and coalesces small ones by size.
    """
    if max_files is not None and max_files < 1:
        raise ValueError(f"max_files must be at least 1, not {max_files}")
    writer = _repartition_for_write(df, partition_by, max_files).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by).option(
            "partitionOverwriteMode", "static"
        )
    if max_files:
        writer = writer.option("maxRecordsPerFile", 0)
    writer.parquet(location, compression="snappy")


def _repartition_for_write(
    df: DataFrame, partition_by: str | None, max_files: int | None
) -> DataFrame:
    if not partition_by:
        return df.repartition(max_files) if max_files else df
    if max_files:
        salt = F.pmod(F.xxhash64(*map(quoted, df.columns)), F.lit(max_files))
        return df.repartition(shuffle_partitions(df.sparkSession), partition_by, salt)
    return df.hint("rebalance", partition_by)
