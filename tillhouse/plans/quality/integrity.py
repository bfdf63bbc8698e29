"""Check consistency across the tables of a written warehouse.

A build overwrites tables one at a time, so an interrupted build can leave a mix of tables from two
different extracts. These checks read only the warehouse itself.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import quoted
from tillhouse.operators.frames import union_all
from tillhouse.operators.rollup import roll_up
from tillhouse.operators.series import DAY
from tillhouse.plans.star import DIMENSIONS, STORE
from tillhouse.plans.warehouse.build import build_scratch_warehouse
from tillhouse.plans.warehouse.dimensions import ATTRIBUTES
from tillhouse.plans.warehouse.moving_averages import (
    DAILY_MEAN,
    WINDOW_ROWS,
    compute_quantity_moving_averages,
)
from tillhouse.plans.warehouse.rollups import DAILY_ROLLUPS
from tillhouse.plans.warehouse.tables import (
    FACT_TABLE,
    REPORTING_SCHEMAS,
    ROLLUP_TABLES,
    STORE_SERIES_TABLE,
    Warehouse,
)
from tillhouse.sources.raw import RawLayer

# Maps each foreign key in the fact table to the table and column it references.
REFERENCES = {
    **{
        dimension.line_key: (dimension.warehouse_name, dimension.key)
        for dimension in DIMENSIONS
    },
    **{
        attribute.fact_key: (attribute.table, attribute.label_key)
        for attribute in ATTRIBUTES
    },
}

TOLERANCE = 1e-9


def integrity_report(warehouse: Warehouse, skip_undated: bool = False) -> DataFrame:
    """Return the number of `violations` for each table (`subject`) and check (`problem`).

    `skip_undated` must match the value used for the build.
    """
    checks = [
        *_nulls(warehouse),
        *_check_references(warehouse),
        *_check_audit_tables(warehouse),
        *_check_rollups(warehouse),
    ]
    return union_all([*checks, _check_store_series(warehouse, skip_undated)])


def _count_violations(df: DataFrame, table: str, **conditions: Column) -> DataFrame:
    counts = df.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return counts.unpivot(
        F.lit(table).alias("subject"), list(conditions), "problem", "violations"
    )


def _nulls(warehouse: Warehouse) -> Iterator[DataFrame]:
    """Count rows with nulls in each reporting table. Parquet statistics let the scans skip files without nulls."""
    for table, schema in REPORTING_SCHEMAS.items():
        null_rows = warehouse.read(table).filter(
            " OR ".join(f"{quoted(column)} IS NULL" for column in schema)
        )
        yield _count_violations(null_rows, table, rows_with_nulls=F.lit(True))


def _check_references(warehouse: Warehouse) -> Iterator[DataFrame]:
    """Check that each dimension contains exactly the keys referenced by the fact table."""
    fact = warehouse.read(FACT_TABLE)
    for fact_key, (table, dimension_key) in REFERENCES.items():
        all_keys = fact.select(fact_key, F.lit(True).alias("in_fact")).union(
            warehouse.read(table).select(dimension_key, F.lit(False))
        )
        key_usage = all_keys.groupBy(fact_key).agg(
            F.every("in_fact").alias("only_fact"), F.some("in_fact").alias("is_used")
        )
        yield _count_violations(
            key_usage,
            table,
            missing_keys=F.col("only_fact"),
            unused_keys=~F.col("is_used"),
        )


def _check_audit_tables(warehouse: Warehouse) -> Iterator[DataFrame]:
    """Check that no audit table shares keys with its dimension table."""
    for dimension in DIMENSIONS:
        tables = dimension.warehouse_name, dimension.audit_name
        dimension_keys, audit_keys = (
            warehouse.read(table).select(dimension.key) for table in tables
        )
        yield _count_violations(
            audit_keys.distinct().intersect(dimension_keys.distinct()),
            dimension.audit_name,
            sold_keys=F.lit(True),
        )


def _check_rollups(warehouse: Warehouse) -> Iterator[DataFrame]:
    """Check that each rollup has one row per day and key, with counts, sums and means matching the fact table."""
    for dimension, table in ROLLUP_TABLES.items():
        spec = DAILY_ROLLUPS[dimension]
        rollups_by_sign = {
            1: warehouse.read(table),
            -1: roll_up(warehouse.read(FACT_TABLE), spec),
        }
        row_hash = F.xxhash64(*REPORTING_SCHEMAS[table]).alias("digest")
        combined = union_all(
            df.select(*spec.group, row_hash, F.lit(sign).alias("side"))
            for sign, df in rollups_by_sign.items()
        )
        compared = combined.groupBy(*spec.group).agg(
            F.expr("sum(side) <> 0 OR min(digest) <> max(digest) AS differs")
        )
        yield _count_violations(compared, table, totals_unlike_fact=F.col("differs"))


def _check_store_series(warehouse: Warehouse, skip_undated: bool) -> DataFrame:
    """Check that the store series' dates, means and moving averages match those recomputed from the store rollup."""
    group_keys = [DAY, STORE.line_key]
    mean_columns = [DAILY_MEAN, *WINDOW_ROWS]
    expected = compute_quantity_moving_averages(
        warehouse.read(ROLLUP_TABLES[STORE]),
        warehouse.calendar(),
        STORE.line_key,
        skip_undated,
    )
    compared = (
        warehouse.read(STORE_SERIES_TABLE)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("rows"), F.max(F.struct(*mean_columns)).alias("stored"))
        .join(
            expected.select(*group_keys, F.struct(*mean_columns).alias("expected")),
            group_keys,
            "full",
        )
    )
    stored, expected = F.col("stored"), F.col("expected")
    errors = [
        F.abs(stored[name] - expected[name]) - TOLERANCE * F.abs(expected[name])
        for name in WINDOW_ROWS
    ]
    return _count_violations(
        compared,
        STORE_SERIES_TABLE,
        missing_days=stored.isNull(),
        surplus_days=expected.isNull() | (F.col("rows") > 1),
        means_unlike_rollup=stored[DAILY_MEAN] != F.zeroifnull(expected[DAILY_MEAN]),
        wrong_moving_averages=F.greatest(*errors) > TOLERANCE,
    )


def warehouse_integrity_check(spark: SparkSession, location: str) -> DataFrame:
    """Build a scratch warehouse and count its nulls, orphaned foreign keys, missing rows and mismatched totals."""
    return integrity_report(build_scratch_warehouse(RawLayer(spark, location)))
