"""Column-level change log per delivery. Preserves the history that an upsert would overwrite."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.operators.versions import deduplicate_by_max
from tillhouse.plans.incremental.deliveries import DELIVERY
from tillhouse.plans.star import CUSTOMER
from tillhouse.sources.raw import RawLayer


def changed_values(extract: DataFrame, deliveries: DataFrame, key: str) -> DataFrame:
    """Return one row per `key`, delivery and changed column, with the old and new values as strings.

    A key's first version doesn't count as a change. Duplicate keys in the extract resolve to the maximum row.
    """
    value_cols = [name for name in extract.columns if name != key]
    initial_versions = lookup(
        extract, deliveries.select(key).distinct(), key, "left_semi"
    ).withColumn(DELIVERY, F.lit(0))
    versions = deduplicate_by_max(
        initial_versions.unionByName(deliveries), [key, DELIVERY], value_cols
    )

    new_values = F.array(*(F.col(name).cast("string") for name in value_cols))
    old_values = F.lag(new_values).over(Window.partitionBy(key).orderBy(DELIVERY))
    diff_cols = {
        "column_name": F.lit(value_cols),
        "old_value": old_values,
        "new_value": new_values,
    }
    return (
        versions.withColumns(diff_cols)
        .dropna(subset="old_value")
        .select(key, DELIVERY, F.inline(F.arrays_zip(*diff_cols)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def customer_change_log(spark: SparkSession, location: str) -> DataFrame:
    """Return the old and new value of every customer attribute that a delivery updated or set to null."""
    raw = RawLayer(spark, location)
    return changed_values(raw.customers, raw.read("customer_delta"), CUSTOMER.key)
