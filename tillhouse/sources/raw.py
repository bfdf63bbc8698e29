"""The raw layer: the five tables of the initial extract and their incremental deliveries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files
from tillhouse.sources.parquet import read_table
from tillhouse.sources.raw_schemas import RAW_SCHEMAS


class RawLayer:
    """Reader for the raw tables under a root location.

    A table such as `item` is a Parquet file or folder named `raw_item` (preferred) or `item`, with an
    optional `.parquet` suffix. Tables are opened lazily, so only those that a job reads need to exist.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @cached_property
    def _entries(self) -> list[str]:
        return files.list_names(self.spark, self.location)

    def path(self, table_name: str) -> str:
        """Resolve the path of a raw table."""
        for name in (
            f"raw_{table_name}",
            f"raw_{table_name}.parquet",
            table_name,
            f"{table_name}.parquet",
        ):
            if name in self._entries:
                return files.join(self.location, name)
        raise FileNotFoundError(f"No raw table '{table_name}' in {self.location}")

    def read(self, table_name: str) -> DataFrame:
        """The table with its declared schema. Narrower integers in the files are widened."""
        return read_table(self.spark, self.path(table_name), RAW_SCHEMAS[table_name])

    def read_as_stored(self, table_name: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self.spark.read.parquet(self.path(table_name))

    def require_columns(self, table_name: str) -> None:
        """Raise if the files lack a declared column, which would otherwise be read as all nulls."""
        stored_columns = {
            name.lower() for name in self.read_as_stored(table_name).columns
        }
        missing_columns = [
            name for name in RAW_SCHEMAS[table_name] if name not in stored_columns
        ]
        if missing_columns:
            raise ValueError(
                f"{self.path(table_name)} lacks the columns {', '.join(missing_columns)}"
            )

    def require_elsewhere(self, target: str) -> None:
        """Raise if writing raw tables to `target` would overwrite the source tables."""
        if files.qualify_path(self.spark, target) == files.qualify_path(
            self.spark, self.location
        ):
            raise ValueError(
                f"Writing to {target} would overwrite the tables that are being read"
            )

    @cached_property
    def sales(self) -> DataFrame:
        """One row per line item of a sales ticket."""
        return self.read("store_sales")

    @cached_property
    def customers(self) -> DataFrame:
        """One row per customer account."""
        return self.read("customer")

    @cached_property
    def items(self) -> DataFrame:
        """One row per version of a product."""
        return self.read("item")

    @cached_property
    def stores(self) -> DataFrame:
        """One row per version of a store."""
        return self.read("store")

    @cached_property
    def calendar(self) -> DataFrame:
        """One row per day."""
        return self.read("date_dim")
