"""Job that builds the full warehouse from the raw extract.

Raw sales lines are read, cleaned and joined once to build the fact table. The rollups and dimensions are
then built concurrently, each reading only the columns it needs from the written fact. Surrogate keys are
generated once, from the raw dimensions alone, so they are consistent across all tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators.frames import union_all
from tillhouse.operators.members import unreferenced_members
from tillhouse.operators.rollup import roll_up
from tillhouse.plans.quality.keys import BUILD_KEYS, check_keys
from tillhouse.plans.star import DIMENSIONS, STORE, Dimension
from tillhouse.plans.warehouse.dimensions import (
    KeyTables,
    build_attribute_dimension,
    get_attributes,
    conform_dimension,
    materialise_surrogate_keys,
)
from tillhouse.plans.warehouse.fact import build_sales_fact
from tillhouse.plans.warehouse.moving_averages import compute_quantity_moving_averages
from tillhouse.plans.warehouse.rollups import DAILY_ROLLUPS
from tillhouse.plans.warehouse.tables import (
    FACT_TABLE,
    ROLLUP_TABLES,
    STORE_SERIES_TABLE,
    WAREHOUSE_SCHEMAS,
    Warehouse,
)
from tillhouse.session import map_concurrently, run_actions_concurrently
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.raw_schemas import EXTRACT_SCHEMAS
from tillhouse.sources.scratch import materialize, create_scratch_folder

UNITS_COLUMNS = {
    FACT_TABLE: "ss_quantity",
    **dict.fromkeys(ROLLUP_TABLES.values(), "sum_ss_quantity"),
}


def build_warehouse(
    raw: RawLayer,
    warehouse: Warehouse,
    strict_keys: bool = False,
    skip_undated: bool = False,
) -> None:
    """Build all sixteen tables, overwriting the output of any previous run.

    Duplicate dimension keys are logged, and fail the build only if `strict_keys` is set. `skip_undated`
    excludes undated lines from the daily store time series.
    """
    warehouse.require_plain_folders()
    map_concurrently(raw.spark, raw.require_columns, EXTRACT_SCHEMAS)
    if strict_keys:
        check_keys(raw, BUILD_KEYS, strict=True)
    keys = materialise_surrogate_keys(raw)
    warning_checks = [] if strict_keys else [partial(check_keys, raw, BUILD_KEYS)]
    run_actions_concurrently(
        raw.spark,
        lambda: warehouse.write(FACT_TABLE, build_sales_fact(raw, keys)),
        *warning_checks,
    )
    run_actions_concurrently(
        raw.spark,
        *(
            partial(write_rollup, dimension, raw, warehouse, skip_undated)
            for dimension in DAILY_ROLLUPS
        ),
        *(
            partial(write_dimension, dimension, raw, warehouse, keys)
            for dimension in DIMENSIONS
        ),
    )


def write_sales_tables(raw: RawLayer, warehouse: Warehouse) -> None:
    """Write only the fact table, its three daily rollups and the store moving averages."""
    warehouse.write(FACT_TABLE, build_sales_fact(raw))
    map_concurrently(
        raw.spark,
        lambda dimension: write_rollup(dimension, raw, warehouse),
        DAILY_ROLLUPS,
    )


def write_rollup(
    dimension: Dimension,
    raw: RawLayer,
    warehouse: Warehouse,
    skip_undated: bool = False,
) -> None:
    """Write a daily rollup of the stored fact table and, for the store dimension, the moving averages."""
    warehouse.write(
        ROLLUP_TABLES[dimension],
        roll_up(warehouse.read(FACT_TABLE), DAILY_ROLLUPS[dimension]),
    )
    if dimension == STORE:
        rollup = warehouse.read(ROLLUP_TABLES[STORE])
        warehouse.write(
            STORE_SERIES_TABLE,
            compute_quantity_moving_averages(
                rollup, raw.calendar, STORE.line_key, skip_undated
            ),
        )


def write_dimension(
    dimension: Dimension, raw: RawLayer, warehouse: Warehouse, keys: KeyTables
) -> None:
    """Write a dimension for the stored fact table, along with its audit table and attribute dimensions."""
    members = raw.read(dimension.table)
    referenced_keys = materialize(dimension.sold_keys(warehouse.read(FACT_TABLE)))
    warehouse.write(
        dimension.warehouse_name,
        conform_dimension(dimension, members, referenced_keys, keys),
    )
    warehouse.write(
        dimension.audit_name, unreferenced_members(members, referenced_keys)
    )
    for attribute in get_attributes(dimension):
        warehouse.write(
            attribute.table,
            build_attribute_dimension(
                attribute, warehouse.read(dimension.warehouse_name)
            ),
        )


def build_scratch_warehouse(raw: RawLayer) -> Warehouse:
    """Build a temporary warehouse that exists for the lifetime of the Spark application."""
    warehouse = Warehouse(raw.spark, create_scratch_folder(raw.spark, "warehouse"))
    build_warehouse(raw, warehouse)
    return warehouse


def summarise_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count, column count and, where applicable, total quantity in each table's files."""

    def summarise_table(name: str) -> DataFrame:
        df = warehouse.spark.read.parquet(warehouse.path(name))
        total_quantity = (
            sum_or_zero(UNITS_COLUMNS[name]) if name in UNITS_COLUMNS else F.lit(None)
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            total_quantity.cast("bigint").alias("quantity_total"),
        )

    return union_all(
        map_concurrently(warehouse.spark, summarise_table, WAREHOUSE_SCHEMAS)
    )


def warehouse_build(spark: SparkSession, location: str) -> DataFrame:
    """Build the warehouse in a scratch folder and summarise the sixteen tables."""
    return summarise_tables(build_scratch_warehouse(RawLayer(spark, location)))
