"""Erase inactive customers from an existing warehouse, reassigning their sales to the unknown customer.

The six tables with customer data are fully rewritten so that no old files remain. They are first staged
under `_erasure`. Once staging completes, an interrupted run can resume from the staged copies, which
contain no data on the erased customers and are truncated at the end.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.defaults import UNKNOWN_KEY
from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import sparse_lookup
from tillhouse.operators.members import unreferenced_members
from tillhouse.operators.rollup import roll_up
from tillhouse.operators.series import DAY
from tillhouse.plans.star import CUSTOMER, DATE, ITEM, STORE, Dimension, with_sale_date
from tillhouse.plans.warehouse.build import UNITS_COLUMNS, build_scratch_warehouse
from tillhouse.plans.warehouse.dimensions import conform_dimension
from tillhouse.plans.warehouse.rollups import DAILY_ROLLUPS
from tillhouse.plans.warehouse.tables import (
    FACT_TABLE,
    ROLLUP_TABLES,
    WAREHOUSE_SCHEMAS,
    Warehouse,
)
from tillhouse.session import map_concurrently, run_actions_concurrently
from tillhouse.sources import files
from tillhouse.sources.parquet import create_empty_dataframe
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize

RETENTION_DAYS = 365
STAGING_FOLDER = "_erasure"
RESTATED_TABLES = (
    FACT_TABLE,
    CUSTOMER.warehouse_name,
    CUSTOMER.audit_name,
    *ROLLUP_TABLES.values(),
)
CUSTOMER_COUNT = f"cnt_dist_{CUSTOMER.line_key}"


def find_inactive_customers(
    warehouse: Warehouse, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return customer keys whose last dated sale or review is more than `retention_days` before the latest dated sale."""
    columns = (CUSTOMER.line_key, DATE.line_key)
    calendar = warehouse.calendar()
    sales = with_sale_date(
        warehouse.read(FACT_TABLE).select(*columns), calendar, "inner"
    )
    reviews = [
        with_sale_date(
            members.select(CUSTOMER.key, "c_last_review_date").toDF(*columns),
            calendar,
            "inner",
        )
        for members in map(
            warehouse.read, (CUSTOMER.warehouse_name, CUSTOMER.audit_name)
        )
    ]
    latest_sale_date = F.lit(sales.agg(F.max(DAY)).first()[0]).cast("date")
    return (
        union_all([sales, *reviews])
        .filter(F.col(CUSTOMER.line_key) != UNKNOWN_KEY)
        .groupBy(F.col(CUSTOMER.line_key).alias(CUSTOMER.key))
        .agg(F.datediff(latest_sale_date, F.max(DAY)).alias("silent_days"))
        .filter(F.col("silent_days") > retention_days)
        .select(CUSTOMER.key)
    )


def erase_inactive_customers(
    spark: SparkSession, location: str, retention_days: int = RETENTION_DAYS
) -> int:
    """Erase inactive customers from the warehouse at `location` and return the number of keys found in this run."""
    if retention_days < 0:
        raise ValueError(f"The retention period can't be {retention_days} days")
    warehouse = Warehouse(spark, location)
    warehouse.require_plain_folders()
    _commit_staged_tables(warehouse)
    erased_keys = materialize(find_inactive_customers(warehouse, retention_days))
    erased_count = erased_keys.count()
    if erased_count:
        _stage_restated_tables(warehouse, erased_keys)
        _commit_staged_tables(warehouse)
    return erased_count


def _get_staging_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, files.join(warehouse.location, STAGING_FOLDER))


def _list_journal_files(warehouse: Warehouse) -> list[str]:
    staging = _get_staging_warehouse(warehouse)
    names = files.list_names(warehouse.spark, staging.location)
    return [staging.path(name) for name in names if name.endswith(".json")]


def _write_journal_entry(warehouse: Warehouse, **entry) -> None:
    location = _get_staging_warehouse(warehouse).path(
        f"{len(_list_journal_files(warehouse)):010d}.json"
    )
    files.publish_text(warehouse.spark, location, json.dumps(entry))


def _get_build_fingerprint(warehouse: Warehouse) -> list[str]:
    """Return the date dimension's file names, which change on every build but never on erasure."""
    return files.list_names(warehouse.spark, warehouse.path(DATE.warehouse_name))


def _recompute_customer_counts(
    dimension: Dimension, warehouse: Warehouse, sales_to_merge: DataFrame
) -> DataFrame:
    """Adjust the store or item rollup to count all customers in `sales_to_merge` as one. Other columns are unchanged."""
    rollup = warehouse.read(ROLLUP_TABLES[dimension])
    group_columns = DAILY_ROLLUPS[dimension].group
    decrements = (
        sales_to_merge.select(*group_columns, CUSTOMER.line_key)
        .distinct()
        .groupBy(*group_columns)
        .agg((F.count("*") - 1).alias("lost"))
    )
    joined = sparse_lookup(rollup, decrements.filter("lost > 0"), group_columns)
    return joined.withColumn(
        CUSTOMER_COUNT, F.col(CUSTOMER_COUNT) - F.zeroifnull("lost")
    ).select(*rollup.columns)


def _restate_customer_rollup(
    warehouse: Warehouse, erased_keys: DataFrame, unknown_sales: DataFrame
) -> DataFrame:
    """Return the customer rollup without the erased customers, re-aggregating only the unknown customer's rows."""
    rollup = warehouse.read(ROLLUP_TABLES[CUSTOMER]).filter(
        F.col(CUSTOMER.line_key) != UNKNOWN_KEY
    )
    retained_rows = sparse_lookup(
        rollup, erased_keys.toDF(CUSTOMER.line_key), CUSTOMER.line_key, "left_anti"
    )
    return roll_up(unknown_sales, DAILY_ROLLUPS[CUSTOMER]).unionByName(retained_rows)


def _stage_restated_tables(warehouse: Warehouse, erased_keys: DataFrame) -> None:
    spark, staging, fact = (
        warehouse.spark,
        _get_staging_warehouse(warehouse),
        warehouse.read(FACT_TABLE),
    )
    replacement_keys = erased_keys.toDF(CUSTOMER.line_key).withColumn(
        "stand_in", F.lit(UNKNOWN_KEY)
    )
    joined = sparse_lookup(fact, replacement_keys, CUSTOMER.line_key)
    new_key = F.coalesce("stand_in", CUSTOMER.line_key)
    anonymised_fact = joined.withColumn(CUSTOMER.line_key, new_key)
    sales_to_merge = joined.filter(new_key == UNKNOWN_KEY)
    run_actions_concurrently(
        spark,
        lambda: staging.write(FACT_TABLE, anonymised_fact.select(*fact.columns)),
        lambda: staging.write(
            ROLLUP_TABLES[STORE],
            _recompute_customer_counts(STORE, warehouse, sales_to_merge),
        ),
        lambda: staging.write(
            ROLLUP_TABLES[ITEM],
            _recompute_customer_counts(ITEM, warehouse, sales_to_merge),
        ),
    )

    # The fact may now reference the unknown customer for the first time, which requires a dimension row.
    fact, customers, audit = staging.read(FACT_TABLE), *map(
        warehouse.read, (CUSTOMER.warehouse_name, CUSTOMER.audit_name)
    )
    unknown_sales = fact.filter(F.col(CUSTOMER.line_key) == UNKNOWN_KEY)
    unknown_keys = CUSTOMER.sold_keys(unknown_sales)
    newly_referenced_keys = materialize(
        unknown_keys.subtract(
            customers.select(CUSTOMER.key).filter(F.col(CUSTOMER.key) == UNKNOWN_KEY)
        )
    )
    tables = {
        CUSTOMER.warehouse_name: unreferenced_members(customers, erased_keys).union(
            conform_dimension(CUSTOMER, audit, newly_referenced_keys)
        ),
        CUSTOMER.audit_name: unreferenced_members(
            audit, erased_keys.union(newly_referenced_keys)
        ),
        ROLLUP_TABLES[CUSTOMER]: _restate_customer_rollup(
            warehouse, erased_keys, unknown_sales
        ),
    }
    map_concurrently(spark, lambda name: staging.write(name, tables[name]), tables)
    is_partitioned = any(
        name.startswith(f"{DAY}=")
        for name in files.list_names(spark, warehouse.path(FACT_TABLE))
    )
    _write_journal_entry(
        warehouse,
        state="staged",
        build=_get_build_fingerprint(warehouse),
        partition_fact=is_partitioned,
    )


def _commit_staged_tables(warehouse: Warehouse) -> None:
    """Publish staged tables unless the warehouse was rebuilt after staging, then truncate the staged copies."""
    spark = warehouse.spark
    staging = _get_staging_warehouse(warehouse)
    journal_files = _list_journal_files(warehouse)
    last_entry = (
        json.loads(files.read_text(spark, journal_files[-1]))
        if journal_files
        else {"state": "finished"}
    )
    if last_entry["state"] == "staged":
        if last_entry["build"] == _get_build_fingerprint(warehouse):
            target = Warehouse(spark, warehouse.location, last_entry["partition_fact"])
            map_concurrently(
                spark,
                lambda name: target.write(name, staging.read(name)),
                RESTATED_TABLES,
            )
        _write_journal_entry(warehouse, state="replaced")
    if last_entry["state"] != "finished":
        empty_tables = {
            name: create_empty_dataframe(spark, WAREHOUSE_SCHEMAS[name])
            for name in RESTATED_TABLES
        }
        map_concurrently(
            spark, lambda name: staging.write(name, empty_tables[name]), empty_tables
        )
        _write_journal_entry(warehouse, state="finished")


def _compute_customer_totals(warehouse: Warehouse) -> DataFrame:
    def summarise_table(name: str) -> DataFrame:
        df = warehouse.read(name)
        anonymous_quantity = F.lit(None)
        customer_total = F.lit(None)
        if CUSTOMER.line_key in df.columns:
            anonymous_quantity = sum_or_zero(
                F.when(
                    F.col(CUSTOMER.line_key) == UNKNOWN_KEY, F.col(UNITS_COLUMNS[name])
                )
            )
        if CUSTOMER_COUNT in df.columns:
            customer_total = sum_or_zero(CUSTOMER_COUNT)
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("rows_after"),
            anonymous_quantity.cast("bigint").alias("anonymous_quantity"),
            customer_total.cast("bigint").alias("customer_total"),
        )

    return union_all(map(summarise_table, WAREHOUSE_SCHEMAS))


def customer_erasure(spark: SparkSession, location: str) -> DataFrame:
    """Build a scratch warehouse, erase customers inactive for over a year, and compare row counts before and after."""
    warehouse = build_scratch_warehouse(RawLayer(spark, location))
    counts_before = materialize(
        _compute_customer_totals(warehouse).selectExpr(
            "table_name", "rows_after AS rows_before"
        )
    )
    erase_inactive_customers(spark, warehouse.location)
    return counts_before.join(_compute_customer_totals(warehouse), "table_name")
