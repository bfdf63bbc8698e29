"""Cluster customers by purchase frequency, basket size, spend and price sensitivity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_or_zero
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize

FEATURES = ("log_tickets", "log_basket", "log_spend", "discount_share")

# Features with a standard deviation at or below this vary only by rounding error and are ignored.
MIN_STDDEV = 1e-12


def customer_features(lines: DataFrame) -> DataFrame:
    """Compute each customer's log ticket count, log basket size, log spend and share of discounted lines."""
    ticket_count = F.count_distinct("ss_ticket_number")
    discounted_count = F.count_if(F.col("ss_sales_price") < F.col("ss_list_price"))
    return (
        lines.dropna(subset="ss_customer_sk")
        .groupBy("ss_customer_sk")
        .agg(
            F.log(ticket_count).alias("log_tickets"),
            F.log(F.count("*") / ticket_count).alias("log_basket"),
            F.log1p(F.greatest(sum_or_zero("ss_net_paid"), F.lit(0))).alias(
                "log_spend"
            ),
            (discounted_count / F.count("*")).alias("discount_share"),
        )
    )


def segment_customers(lines: DataFrame, num_segments: int = 6) -> DataFrame:
    """Return each customer's features and `segment`, using k-means on features scaled to unit variance."""
    customers = materialize(customer_features(lines))
    stddevs = customers.agg(*map(F.stddev_pop, FEATURES)).first()
    scaled_features = [
        F.col(name) / stddev
        for name, stddev in zip(FEATURES, stddevs)
        if (stddev or 0) > MIN_STDDEV
    ]
    if not scaled_features:
        return customers.withColumn("segment", F.lit(0))
    feature_vectors = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, maxIter=40, tol=0.01, seed=0, predictionCol="segment"
    ).fit(feature_vectors)
    return model.transform(feature_vectors).drop("features")


def customer_segments(spark: SparkSession, location: str) -> DataFrame:
    """Assign each customer with purchases to one of six segments."""
    return segment_customers(RawLayer(spark, location).sales)
