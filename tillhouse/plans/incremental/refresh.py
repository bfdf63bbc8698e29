"""Incremental refresh of the warehouse from sales, customer and item deliveries.

After each delivery, the tables match a full rebuild from the updated raw tables and are read through
`Warehouse` in the same way. The fact table is updated first and writes a change log, which then drives
the dimension and aggregate refreshes.
"""

from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.defaults import UNKNOWN, UNKNOWN_KEY, key_or_unknown
from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators.frames import explode_range, union_all
from tillhouse.operators.lookup import (
    lookup,
    materialize_for_size_estimate,
    sparse_lookup,
)
from tillhouse.operators.versions import deduplicate_by_max
from tillhouse.plans.incremental.aggregates import refresh_aggregates
from tillhouse.plans.incremental.deliveries import DELIVERY, delivery_numbers
from tillhouse.plans.incremental.dimensions import (
    level_dimensions,
    load_dimensions,
    member_summary,
)
from tillhouse.plans.incremental.fact import (
    ROW_KEYS,
    TICKET,
    open_change_log,
    load_fact,
    ticket_changes,
)
from tillhouse.plans.incremental.keys import attribute_keys, key_tables
from tillhouse.plans.star import CUSTOMER, ITEM, Dimension
from tillhouse.plans.warehouse.build import UNITS_COLUMNS
from tillhouse.plans.warehouse.dimensions import (
    CATEGORY,
    KeyTables,
    with_surrogate_keys,
)
from tillhouse.plans.warehouse.fact import (
    FACT_SCHEMA,
    build_dimension_lookups,
    to_fact_rows,
)
from tillhouse.plans.warehouse.tables import FACT_TABLE, WAREHOUSE_SCHEMAS, Warehouse
from tillhouse.session import map_concurrently, run_actions_concurrently
from tillhouse.sources import files
from tillhouse.sources.partitioning import Layout
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.sizes import fits_broadcast_threshold
from tillhouse.sources.versioned import VersionedTable

# Stores every surrogate key ever assigned. The small dimensions contain only the keys in use.
KEY_SUBFOLDER = "generated_keys"

# Per-table SQL predicates that identify rows with an unknown category or customer.
UNKNOWN_ROWS = {
    FACT_TABLE: f"{CATEGORY.fact_key} = {UNKNOWN_KEY}",
    ITEM.warehouse_name: f"{CATEGORY.key} = {UNKNOWN_KEY}",
    CUSTOMER.warehouse_name: f"c_last_name = '{UNKNOWN}'",
}

MemberDeliveries = Mapping[Dimension, DataFrame]


class UpdatedRawLayer(RawLayer):
    """A view of the raw layer with dimension deliveries up to and including `number` upserted by key."""

    def __init__(self, raw: RawLayer, deliveries: MemberDeliveries, number: int):
        super().__init__(raw.spark, raw.location)
        self._deliveries = {
            dimension: df.filter(F.col(DELIVERY) <= number)
            for dimension, df in deliveries.items()
        }

    def read(self, table: str) -> DataFrame:
        df = super().read(table)
        for dimension, delta in self._deliveries.items():
            if dimension.table == table:
                latest = deduplicate_by_max(delta, [dimension.key], [DELIVERY]).drop(
                    DELIVERY
                )
                df = lookup(
                    df,
                    delta.select(dimension.key).distinct(),
                    dimension.key,
                    "left_anti",
                )
                df = df.unionByName(latest)
        return df


def read_member_deliveries(deliveries: RawLayer) -> MemberDeliveries:
    """Read the customer and item deliveries, keyed by dimension."""
    return {
        dimension: deliveries.read(f"{dimension.table}_delta")
        for dimension in (CUSTOMER, ITEM)
    }


def refresh_warehouse(
    raw: RawLayer, deliveries: RawLayer, folder: str, layout: Layout = Layout()
) -> Warehouse:
    """Load the warehouse in `folder` from the initial extract if it is new, then apply all pending deliveries."""
    for _ in apply_deliveries(
        raw,
        deliveries.read("store_sales_delta"),
        read_member_deliveries(deliveries),
        folder,
        layout,
    ):
        pass
    return Warehouse(raw.spark, folder)


def apply_deliveries(
    raw: RawLayer,
    sales_deliveries: DataFrame,
    member_deliveries: MemberDeliveries,
    folder: str,
    layout: Layout = Layout(),
    aggregates: bool = True,
) -> Iterator[int]:
    """Apply deliveries in order, yielding each delivery number once all tables reflect it.

    If `aggregates` is False, rollups and moving averages are skipped. The last delivery committed to the
    fact table is always replayed, since an interrupted run may have left other tables out of date.
    """
    spark = raw.spark
    fact = load_fact(raw, folder, layout, KEY_SUBFOLDER)
    key_folder = files.join(folder, KEY_SUBFOLDER)
    keys = key_tables(raw, key_folder)
    dimension_lookups = None
    aggregate_actions = [partial(refresh_aggregates, raw, folder)] if aggregates else []
    if fact.progress is None:
        run_actions_concurrently(
            spark,
            partial(load_dimensions, raw, fact.read(), keys, folder),
            *aggregate_actions,
        )

    for number in delivery_numbers(
        union_all(
            df.select(DELIVERY)
            for df in (sales_deliveries, *member_deliveries.values())
        )
    ):
        if fact.reflects(number + 1):
            continue
        member_deltas = {
            dimension: df.filter(F.col(DELIVERY) == number)
            for dimension, df in member_deliveries.items()
        }
        updated_raw = UpdatedRawLayer(raw, member_deliveries, number)
        if not fact.reflects(number):
            revised_items = None
            if ITEM in member_deltas:
                keys = {
                    **keys,
                    CATEGORY: attribute_keys(CATEGORY, member_deltas[ITEM], key_folder),
                }
                revised_items = _find_revised_items(
                    Warehouse(spark, folder).read(ITEM.warehouse_name),
                    member_deltas[ITEM],
                    keys,
                )
            if member_deltas or dimension_lookups is None:
                dimension_lookups = build_dimension_lookups(updated_raw, keys)
            fact_delta = _build_fact_rows(
                sales_deliveries.filter(F.col(DELIVERY) == number),
                raw.calendar,
                dimension_lookups,
            )
            _merge_into_fact(
                fact, open_change_log(spark, folder), fact_delta, revised_items, number
            )
        run_actions_concurrently(
            spark,
            partial(level_dimensions, updated_raw, member_deltas, keys, folder, number),
            *aggregate_actions,
        )
        yield number


def _build_fact_rows(
    lines: DataFrame,
    calendar: DataFrame,
    dimension_lookups: Mapping[Dimension, DataFrame],
) -> DataFrame:
    """Build and materialize the fact rows for delivered sales lines.

    The lookups come from `build_dimension_lookups` and are pruned to the referenced keys before joining.
    """
    pruned_lookups = {
        dimension: df.join(
            dimension.by_line_key(
                materialize_for_size_estimate(dimension.sold_keys(lines))
            ),
            dimension.line_key,
            "semi",
        )
        for dimension, df in dimension_lookups.items()
    }
    return materialize(to_fact_rows(lines, calendar, pruned_lookups))


def _find_revised_items(
    existing_items: DataFrame, item_delta: DataFrame, keys: KeyTables
) -> DataFrame | None:
    """Return the sold items whose fact rows need restating, with `old_rows` and `new_category`, or None."""
    items = with_surrogate_keys(
        ITEM, item_delta.select(ITEM.key, CATEGORY.column).distinct(), keys
    )
    new_category = key_or_unknown(CATEGORY.key).alias("new_category")
    revised_items = materialize(
        lookup(existing_items, items.select(ITEM.key, new_category), ITEM.key, "inner")
        .groupBy(F.col(ITEM.key).alias(ITEM.line_key), "new_category")
        .agg(F.count("*").alias("old_rows"), F.min(CATEGORY.key).alias("old_category"))
        .filter("old_rows > 1 OR old_category <> new_category")
    )
    return None if revised_items.isEmpty() else revised_items


def _merge_into_fact(
    fact: VersionedTable,
    change_log: VersionedTable,
    fact_delta: DataFrame,
    revised_items: DataFrame | None,
    number: int,
) -> None:
    """Replace the delivered tickets and restate the other sales of `revised_items` in a single commit.

    An item's sales span all periods, so the old rows are logically deleted to avoid rewriting partitions.
    """
    existing_rows = fact.read()
    tickets = materialize_for_size_estimate(fact_delta.select(TICKET).distinct())
    changes = ticket_changes(existing_rows, fact_delta)
    inserts = fact_delta.drop(DELIVERY)
    delete_keys = []
    if revised_items is not None:
        delete_keys.append(revised_items.select(ITEM.line_key))
        affected_rows = sparse_lookup(
            existing_rows, revised_items, ITEM.line_key, "inner"
        )
        if not fits_broadcast_threshold(tickets):
            affected_rows = materialize(affected_rows)
        # Undo the join fan-out: each sales line had one fact row per old item row, and now has exactly one.
        restated_lines = materialize(
            lookup(affected_rows, tickets, TICKET, "left_anti")
            .withColumn(CATEGORY.fact_key, F.col("new_category"))
            .groupBy(*FACT_SCHEMA, "old_rows")
            .agg(
                F.count("*").alias("before"),
                F.expr("count(*) DIV old_rows").alias("after"),
            )
        )
        inserts = inserts.union(
            explode_range(restated_lines, F.col("after"), "copy").select(*FACT_SCHEMA)
        )
        changes = changes.union(
            restated_lines.filter("old_rows > 1").selectExpr(
                *ROW_KEYS, str(number), "after - before"
            )
        )

    if not change_log.reflects(number):
        change_log.commit(changes, progress=number)
    removals = change_log.read().filter(
        (F.col(DELIVERY) == number) & (F.col("gained") < 0)
    )
    fact.commit(
        inserts,
        progress=number,
        hiding=[tickets.join(removals, TICKET, "left_semi"), *delete_keys],
    )


def refresh_summary(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count and, where applicable, total quantity, total net paid and unknown row count."""

    def summarize_table(name: str) -> DataFrame:
        units_column = UNITS_COLUMNS.get(name)
        quantity, net_paid = (
            (
                sum_or_zero(units_column),
                sum_or_zero(units_column.replace("quantity", "net_paid")),
            )
            if units_column
            else [F.lit(None)] * 2
        )
        unknown_count = (
            F.count_if(F.expr(UNKNOWN_ROWS[name]))
            if name in UNKNOWN_ROWS
            else F.lit(None)
        )
        return warehouse.read(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            quantity.cast("bigint").alias("quantity_total"),
            net_paid.cast("decimal(27,2)").alias("net_paid_total"),
            unknown_count.cast("bigint").alias("unknown_rows"),
        )

    return union_all(
        map_concurrently(warehouse.spark, summarize_table, WAREHOUSE_SCHEMAS)
    )


def dim_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Apply all sales deliveries and return each dimension and audit table key, with when it last moved between them."""
    raw = RawLayer(spark, location)
    folder = create_scratch_folder(spark, "warehouse")
    for _ in apply_deliveries(
        raw, raw.read("store_sales_delta"), {}, folder, aggregates=False
    ):
        pass
    return member_summary(spark, folder)


def warehouse_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Apply all deliveries to a scratch warehouse and summarize its sixteen tables after each one."""
    raw = RawLayer(spark, location)
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))

    def build_summary(number: int) -> DataFrame:
        return refresh_summary(warehouse).select(F.lit(number).alias(DELIVERY), "*")

    applied_numbers = apply_deliveries(
        raw,
        raw.read("store_sales_delta"),
        read_member_deliveries(raw),
        warehouse.location,
    )
    return union_all(
        map_concurrently(spark, materialize, map(build_summary, applied_numbers))
        or [build_summary(0).limit(0)]
    )
