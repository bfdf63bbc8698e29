"""Daily reconciliation of the raw sale lines against the stored fact and rollup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_money, sum_or_zero
from tillhouse.operators.series import DAY
from tillhouse.plans.star import clean_lines
from tillhouse.plans.warehouse.build import write_sales_tables
from tillhouse.plans.warehouse.tables import FACT_TABLE, ROLLUP_TABLES, Warehouse
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import create_scratch_folder


def _aggregate_daily_totals(df: DataFrame, count_alias: str, prefix: str) -> DataFrame:
    return df.groupBy(DAY).agg(
        F.count("*").alias(count_alias),
        sum_or_zero("ss_quantity").alias(f"{prefix}_quantity"),
        sum_money("ss_net_paid").alias(f"{prefix}_net_paid"),
    )


def reconcile(raw: RawLayer, warehouse: Warehouse) -> DataFrame:
    """Compare daily totals across the raw, fact and rollup layers. Dates missing from a layer get zeros.

    `is_inflated` flags dates on which duplicate item or store keys caused join fan-out.
    """
    report = _aggregate_daily_totals(
        clean_lines(raw.sales, raw.calendar), "raw_lines", "raw"
    ).join(
        _aggregate_daily_totals(warehouse.read(FACT_TABLE), "fact_rows", "fact"),
        DAY,
        "full",
    )
    for dimension, table in ROLLUP_TABLES.items():
        total_quantity = sum_or_zero("sum_ss_quantity").alias(
            f"{dimension.table}_quantity"
        )
        report = report.join(
            warehouse.read(table).groupBy(DAY).agg(total_quantity), DAY, "full"
        )
    return report.fillna(0).withColumn(
        "is_inflated", F.col("fact_rows") > F.col("raw_lines")
    )


def rollup_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Write the sales tables to a scratch folder and reconcile the fact and rollups with the raw lines."""
    raw = RawLayer(spark, location)
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    write_sales_tables(raw, warehouse)
    return reconcile(raw, warehouse)
