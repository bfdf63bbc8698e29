"""Approximate customer overlap between stores, using one theta sketch per store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import explode_range
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ranking import running_totals
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize

# A sketch retains about 2 ** PRECISION customer hashes and is exact below that cardinality.
PRECISION = 13


def store_overlaps(lines: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of the customer sets for each store pair with `store_a` < `store_b`.

    Lines are aggregated into sketches first to avoid a self-join on customer. Each output row then
    requires only one comparison of two sketches.
    """
    sketches = materialize(
        lines.dropna(subset=["ss_store_sk", "ss_customer_sk"])
        .groupBy("ss_store_sk")
        .agg(F.theta_sketch_agg("ss_customer_sk", PRECISION).alias("customers"))
    )
    indexed_stores, _ = running_totals(sketches, ["ss_store_sk"], {"number": F.lit(1)})
    pairs = explode_range(
        indexed_stores.select(F.col("number").alias("b")), F.col("b") - 1, "a"
    )
    for side in "ab":
        pairs = lookup(
            pairs, indexed_stores.toDF(f"store_{side}", f"customers_{side}", side), side
        )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("customers_a", "customers_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("customers_a", "customers_b", PRECISION + 2)
    )
    return pairs.select(
        "store_a",
        "store_b",
        F.least(intersection_size / union_size, F.lit(1.0)).alias("jaccard"),
    )


def approx_store_customer_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Estimate, for each pair of stores, the share of their combined customers who buy at both."""
    return store_overlaps(RawLayer(spark, location).sales)
