"""Check item and store SCD Type 2 histories for gaps and overlaps, and that sales reference the valid item version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.defaults import key_or_unknown
from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators.frames import union_all
from tillhouse.operators.ranking import with_next_value
from tillhouse.operators.series import DAY
from tillhouse.operators.versions import as_of_join
from tillhouse.plans.star import ITEM, STORE, read_dated_lines
from tillhouse.session import shuffle_partitions
from tillhouse.sources.raw import RawLayer

# The business key, surrogate key, start date and end date columns of each versioned dimension.
VERSION_COLUMNS = {
    ITEM: ("i_item_id", "i_item_sk", "i_rec_start_date", "i_rec_end_date"),
    STORE: ("s_store_id", "s_store_sk", "s_rec_start_date", "s_rec_end_date"),
}


def find_overlaps_and_gaps(versions: DataFrame) -> DataFrame:
    """Return versions that overlap the next version of the same business key or leave a gap before it.

    `versions` has the columns `business_id`, `version_key`, `start_date` and `end_date`.
    """
    versions = versions.dropna(subset=["version_key", "start_date"]).distinct()
    sort_key = F.struct(
        "start_date",
        "version_key",
        F.col("end_date").isNull().alias("is_open"),
        "end_date",
    )
    days_to_next = F.datediff("next.start_date", "end_date")
    return (
        with_next_value(versions, "business_id", sort_key, "next")
        .filter(F.col("next").isNotNull() & ~days_to_next.eqNullSafe(1))
        .select(
            *versions.columns,
            F.col("next.version_key").alias("next_key"),
            F.col("next.start_date").alias("next_start_date"),
            F.when(days_to_next > 1, "gap").otherwise("overlap").alias("problem"),
        )
    )


def sales_by_valid_version(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate dated sales lines by the referenced item version and the version valid on the sale date."""
    # Salt the join to avoid skew from products with many surrogate keys; each shard gets the product's full history.
    salt = F.pmod(
        F.xxhash64("ss_item_sk"), F.lit(shuffle_partitions(lines.sparkSession))
    )
    versions = ITEM.by_line_key(items, "i_item_id", "i_rec_start_date").dropna(
        subset="ss_item_sk"
    )
    products = (
        versions.groupBy("ss_item_sk")
        .agg(F.min("i_item_id").alias("i_item_id"))
        .withColumn("shard", salt)
    )
    histories = (
        versions.dropna(subset="i_rec_start_date")
        .groupBy("i_item_id", F.col("i_rec_start_date").alias(DAY))
        .agg(F.max("ss_item_sk").alias("valid_item_sk"))
        .join(products.select("i_item_id", "shard").distinct(), "i_item_id")
    )
    daily_sales = (
        lines.groupBy("ss_item_sk", DAY)
        .agg(
            F.count("*").alias("line_count"),
            sum_or_zero("ss_quantity").alias("quantity"),
        )
        .join(products, "ss_item_sk")
    )
    return (
        as_of_join(daily_sales, histories, ["i_item_id", "shard"], DAY, "valid_item_sk")
        .groupBy("ss_item_sk", key_or_unknown("valid_item_sk").alias("valid_item_sk"))
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("quantity").alias("quantity"),
            F.min(DAY).alias("first_date"),
            F.max(DAY).alias("last_date"),
        )
    )


def version_history_check(spark: SparkSession, location: str) -> DataFrame:
    """Report overlaps and gaps between the validity ranges of successive item and store versions."""
    raw = RawLayer(spark, location)
    return union_all(
        find_overlaps_and_gaps(
            raw.read(dimension.table)
            .select(*columns)
            .toDF("business_id", "version_key", "start_date", "end_date")
        ).select(F.lit(dimension.raw_name).alias("table_name"), "*")
        for dimension, columns in VERSION_COLUMNS.items()
    )


def item_version_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Map sales to the item version valid on the sale date; mismatched keys indicate stale references."""
    raw = RawLayer(spark, location)
    return sales_by_valid_version(read_dated_lines(raw), raw.items)
