"""Identity resolution: group customer accounts by shared email addresses and logins."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_or_zero
from tillhouse.functions.text import folded
from tillhouse.operators.graph import connected_components
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize

IDENTIFIERS = ("c_email_address", "c_login")

# A value shared by more accounts than this is treated as a point-of-sale placeholder, not a real identifier.
MAX_ACCOUNTS_PER_VALUE = 20


def shared_identifier_links(customers: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) linking each account to the lowest account key with the same email address or login."""
    identifiers = F.posexplode(F.array(*map(folded, IDENTIFIERS))).alias(
        "identifier", "value"
    )
    account_identifiers = (
        customers.select("c_customer_sk", identifiers).dropna().distinct()
    )

    # One account over the limit is enough to detect a placeholder, so the rest need not be shuffled.
    capped_accounts = top_k_per_group(
        account_identifiers,
        ["identifier", "value"],
        ["c_customer_sk"],
        MAX_ACCOUNTS_PER_VALUE + 1,
    )
    identifier_window = Window.partitionBy("identifier", "value")
    edges = capped_accounts.select(
        F.min("c_customer_sk").over(identifier_window).alias("a"),
        F.col("c_customer_sk").alias("b"),
        F.count("*").over(identifier_window).alias("holders"),
    )
    return edges.filter(
        (F.col("holders") <= MAX_ACCOUNTS_PER_VALUE) & (F.col("a") != F.col("b"))
    ).drop("holders")


def identity_groups(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each account with the minimum key, size and total units of its connected component."""
    components = connected_components(shared_identifier_links(customers)).toDF(
        "c_customer_sk", "component"
    )
    units = lines.groupBy(F.col("ss_customer_sk").alias("c_customer_sk")).agg(
        F.sum("ss_quantity").alias("units")
    )
    accounts = materialize(
        customers.select("c_customer_sk")
        .dropna()
        .distinct()
        .join(components, "c_customer_sk", "left")
        .join(units, "c_customer_sk", "left")
        .withColumn("component", F.coalesce("component", "c_customer_sk"))
    )
    groups = accounts.groupBy("component").agg(
        F.min("c_customer_sk").alias("group_key"),
        F.count("*").alias("group_size"),
        sum_or_zero("units").alias("group_quantity"),
    )
    return lookup(accounts, groups, "component", "inner").drop("component", "units")


def customer_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group customer accounts that are transitively linked by shared email addresses or logins."""
    raw = RawLayer(spark, location)
    return identity_groups(raw.customers, raw.sales)
