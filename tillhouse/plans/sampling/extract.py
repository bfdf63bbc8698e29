"""Sampling of the raw extract, as input for a quick warehouse build.

The sample retains a small fraction of tickets but most dimension rows. The dropped rows leave orphan
keys in the sampled lines, so a warehouse built from the sample exercises the UNKNOWN placeholders.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.sampling import drop_one_in, keep_one_in
from tillhouse.session import map_concurrently
from tillhouse.sources import files
from tillhouse.sources.parquet import write_table
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.raw_schemas import EXTRACT_SCHEMAS
from tillhouse.sources.scratch import create_scratch_folder

TICKETS_PER_SAMPLED_TICKET = 50

# Sample dimensions by business key so that all versions of a member are kept or dropped together.
SAMPLERS = {
    "store_sales": partial(
        keep_one_in, column="ss_ticket_number", n=TICKETS_PER_SAMPLED_TICKET
    ),
    "customer": partial(drop_one_in, column="c_customer_id", n=8),
    "item": partial(drop_one_in, column="i_item_id", n=8),
    "store": partial(drop_one_in, column="s_store_id", n=10),
}


def sample_table(raw: RawLayer, table: str) -> DataFrame:
    """Sample a raw table, preserving its stored schema. The date dimension is returned in full."""
    df = raw.read_as_stored(table)
    return SAMPLERS[table](df) if table in SAMPLERS else df


def write_sample(raw: RawLayer, output_path: str) -> RawLayer:
    """Overwrite the five tables under `output_path` with the sample and return them as a raw layer."""
    raw.require_elsewhere(output_path)

    def write_sampled_table(table: str) -> None:
        write_table(
            sample_table(raw, table).hint("rebalance"), files.join(output_path, table)
        )

    map_concurrently(raw.spark, write_sampled_table, EXTRACT_SCHEMAS)
    return RawLayer(raw.spark, output_path)


def sample_summary(raw: RawLayer, sample: RawLayer) -> DataFrame:
    """Return each table's row count before and after sampling."""
    return union_all(
        raw.read(table)
        .agg(F.lit(table).alias("table_name"), F.count("*").alias("rows_in"))
        .withColumn("rows_out", sample.read(table).agg(F.count("*")).scalar())
        for table in EXTRACT_SCHEMAS
    )


def raw_sample_extract(spark: SparkSession, location: str) -> DataFrame:
    """Write the sample to a scratch folder and count each table's rows before and after sampling."""
    raw = RawLayer(spark, location)
    return sample_summary(
        raw, write_sample(raw, create_scratch_folder(spark, "sample"))
    )


def sample_sales_by_ticket(spark: SparkSession, location: str) -> DataFrame:
    """Sample about 2% of tickets, keeping all lines of each."""
    return sample_table(RawLayer(spark, location), "store_sales")


def sample_customer(spark: SparkSession, location: str) -> DataFrame:
    """Sample about 87.5% of customers."""
    return sample_table(RawLayer(spark, location), "customer")


def sample_item(spark: SparkSession, location: str) -> DataFrame:
    """Sample about 87.5% of products, keeping all versions of each."""
    return sample_table(RawLayer(spark, location), "item")


def sample_store(spark: SparkSession, location: str) -> DataFrame:
    """Sample about 90% of stores, keeping all versions of each."""
    return sample_table(RawLayer(spark, location), "store")
