"""Incremental sync of dimensions, audit tables and attribute dimensions with the fact table.

A stored reference count per key shows when a delivery adds a key's first fact row or removes its last,
which avoids scanning the fact table. Only those keys and the delivered members are written.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import lookup
from tillhouse.operators.members import unreferenced_members
from tillhouse.plans.incremental.deliveries import DELIVERY
from tillhouse.plans.incremental.fact import open_change_log
from tillhouse.plans.star import DIMENSIONS, LINE_KEYS, Dimension
from tillhouse.plans.warehouse.dimensions import (
    KeyTables,
    build_attribute_dimension,
    get_attributes,
    conform_dimension,
)
from tillhouse.plans.warehouse.tables import WAREHOUSE_SCHEMAS
from tillhouse.session import map_concurrently, run_actions_concurrently
from tillhouse.sources import files
from tillhouse.sources.patched import PatchedTable
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize
from tillhouse.sources.versioned import DEFAULT_PARTITION, VersionedTable

REFERENCE_KEYS = ["key_column", "member_key"]

# `last_moved` is the latest delivery that changed whether the key is referenced. `last_revised` is the latest
# delivery that either changed that status or included the member.
REFERENCES_SCHEMA = {
    "key_column": "string",
    "member_key": "bigint",
    "fact_rows": "bigint",
    "last_moved": "int",
    "last_revised": "int",
}


def open_reference_counts(spark: SparkSession, folder: str) -> PatchedTable:
    """Open the table that counts the fact rows referencing each dimension key."""
    return PatchedTable(
        spark,
        files.join(folder, "member_references"),
        REFERENCES_SCHEMA,
        REFERENCE_KEYS,
    )


def _open_member_tables(
    dimension: Dimension, spark: SparkSession, folder: str
) -> dict[str, PatchedTable]:
    table_names = dimension.warehouse_name, dimension.audit_name
    return {
        name: PatchedTable(
            spark, files.join(folder, name), WAREHOUSE_SCHEMAS[name], [dimension.key]
        )
        for name in table_names
    }


def _unpivot_foreign_keys(df: DataFrame) -> DataFrame:
    return df.unpivot("gained", list(LINE_KEYS), *REFERENCE_KEYS)


def _select_dimension_keys(dimension: Dimension, ref_counts: DataFrame) -> DataFrame:
    return ref_counts.filter(F.col("key_column") == dimension.line_key).select(
        F.col("member_key").alias(dimension.key)
    )


def load_dimensions(
    raw: RawLayer, fact: DataFrame, keys: KeyTables, folder: str
) -> None:
    """Create any missing dimension and audit tables from the extract and its `fact` rows."""
    ref_counts = open_reference_counts(raw.spark, folder)
    if not ref_counts.exists:
        counts = (
            _unpivot_foreign_keys(fact.withColumn("gained", F.lit(1)))
            .groupBy(*REFERENCE_KEYS)
            .count()
        )
        null_delivery = F.lit(None).cast("int")
        ref_counts.load(
            counts.select("*", null_delivery, null_delivery).toDF(*REFERENCES_SCHEMA)
        )

    def load_dimension(dimension: Dimension) -> None:
        dimension_table, audit_table = _open_member_tables(
            dimension, raw.spark, folder
        ).values()
        members = raw.read(dimension.table)
        referenced_keys = _select_dimension_keys(dimension, ref_counts.read())
        if not dimension_table.exists:
            dimension_table.load(
                conform_dimension(dimension, members, referenced_keys, keys)
            )
        if not audit_table.exists:
            audit_table.load(unreferenced_members(members, referenced_keys))
        _sync_attribute_tables(dimension, dimension_table, folder)

    map_concurrently(raw.spark, load_dimension, DIMENSIONS)


def level_dimensions(
    members: RawLayer,
    delivered: Mapping[Dimension, DataFrame],
    keys: KeyTables,
    folder: str,
    number: int,
) -> None:
    """Apply delivery `number` to the dimension and audit tables.

    The delivery must already be merged into the fact table, and `members` must include the `delivered` rows.
    """
    spark = members.spark
    ref_counts = open_reference_counts(spark, folder)
    if not ref_counts.reflects(number):
        ref_counts.replace(
            _recount_references(ref_counts, delivered, folder, number), number
        )
    revised_counts = materialize(
        ref_counts.read().filter(F.col("last_revised") == number)
    )

    def sync_dimension(dimension: Dimension) -> None:
        dimension_table, audit_table = _open_member_tables(
            dimension, spark, folder
        ).values()
        stale_keys = _select_dimension_keys(dimension, revised_counts)
        referenced_keys = _select_dimension_keys(
            dimension, revised_counts.filter("fact_rows > 0")
        )
        member_rows = lookup(
            members.read(dimension.table), stale_keys, dimension.key, "left_semi"
        )
        patches = {
            dimension_table: conform_dimension(
                dimension, member_rows, referenced_keys, keys
            ),
            audit_table: unreferenced_members(member_rows, referenced_keys),
        }
        outdated_tables = [table for table in patches if not table.reflects(number)]
        run_actions_concurrently(
            spark,
            *(
                partial(table.replace, patches[table], number, stale_keys)
                for table in outdated_tables
            ),
        )
        _sync_attribute_tables(dimension, dimension_table, folder)

    changed_key_cols = {
        column for (column,) in revised_counts.select("key_column").distinct().collect()
    }
    map_concurrently(
        spark,
        sync_dimension,
        [
            dimension
            for dimension in DIMENSIONS
            if dimension.line_key in changed_key_cols
        ],
    )


def _recount_references(
    ref_counts: PatchedTable,
    delivered: Mapping[Dimension, DataFrame],
    folder: str,
    number: int,
) -> DataFrame:
    """Return the updated reference counts for the keys affected by delivery `number`."""
    fact_changes = (
        open_change_log(ref_counts.spark, folder)
        .read()
        .filter(F.col(DELIVERY) == number)
    )
    events = [
        _unpivot_foreign_keys(fact_changes).withColumn("is_delivered", F.lit(False))
    ]
    for dimension, member_rows in delivered.items():
        member_events = member_rows.select(
            F.lit(0), F.lit(dimension.line_key), dimension.key, F.lit(True)
        )
        events.append(member_events.toDF(*events[0].columns))
    deltas = materialize(
        union_all(events)
        .groupBy(*REFERENCE_KEYS)
        .agg(
            F.sum("gained").alias("gained"), F.max("is_delivered").alias("is_delivered")
        )
    )
    old_count = F.coalesce("fact_rows", F.lit(0))
    new_count = old_count + F.col("gained")
    status_changed = (old_count > 0) != (new_count > 0)
    return deltas.join(ref_counts.read(deltas), REFERENCE_KEYS, "left").select(
        *REFERENCE_KEYS,
        new_count.alias("fact_rows"),
        F.when(status_changed, number)
        .otherwise(F.col("last_moved"))
        .alias("last_moved"),
        F.when(status_changed | F.col("is_delivered"), number)
        .otherwise(F.col("last_revised"))
        .alias("last_revised"),
    )


def _sync_attribute_tables(
    dimension: Dimension, dimension_table: PatchedTable, folder: str
) -> None:
    for attribute in get_attributes(dimension):
        table = VersionedTable(
            dimension_table.spark, files.join(folder, attribute.table), attribute.schema
        )
        if not table.exists or table.progress != dimension_table.progress:
            table.commit(
                build_attribute_dimension(attribute, dimension_table.read()),
                [DEFAULT_PARTITION],
                dimension_table.progress,
            )


def member_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, null count, business ID and `last_moved` per key in each dimension and audit table."""
    summaries = []
    for dimension in DIMENSIONS:
        for name, table in _open_member_tables(dimension, spark, folder).items():
            null_count = F.expr(
                " + ".join(f"int({column} IS NULL)" for column in table.schema)
            )
            group_cols = F.lit(name).alias("table_name"), F.lit(
                dimension.line_key
            ).alias("key_column")
            by_key = table.read().groupBy(
                *group_cols, F.col(dimension.key).alias("member_key")
            )
            business_id = F.min(dimension.key.replace("_sk", "_id")).alias(
                "business_id"
            )
            counts = F.count("*").alias("row_count"), F.sum(null_count).alias(
                "null_values"
            )
            summaries.append(by_key.agg(*counts, business_id))
    status_changes = (
        open_reference_counts(spark, folder).read().dropna(subset="last_moved")
    )
    return (
        union_all(summaries)
        .join(status_changes, REFERENCE_KEYS, "left")
        .select(
            "table_name",
            "member_key",
            "row_count",
            "null_values",
            "business_id",
            "last_moved",
        )
    )
