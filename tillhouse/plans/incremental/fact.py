"""Upserts of new, late-arriving and corrected tickets into the sales fact table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import (
    lookup,
    materialize_for_size_estimate,
    sparse_lookup,
)
from tillhouse.operators.series import DAY
from tillhouse.plans.incremental.deliveries import (
    DELIVERY,
    delivery_numbers,
    pending_rows,
)
from tillhouse.plans.incremental.keys import key_tables
from tillhouse.plans.star import LINE_KEYS
from tillhouse.plans.warehouse.fact import (
    FACT_SCHEMA,
    build_dimension_lookups,
    build_sales_fact,
    to_fact_rows,
)
from tillhouse.plans.warehouse.tables import FACT_TABLE
from tillhouse.sources import files
from tillhouse.sources.partitioning import (
    Layout,
    build_period_partition_expr,
    get_partition_period,
)
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.versioned import VersionedTable

TICKET = "ss_ticket_number"
STORE_DAY = (DAY, "ss_store_sk")

# The change log holds the keys of inserted and deleted rows. `gained` is the row count delta, negative for deletes.
ROW_KEYS = (TICKET, DAY, *LINE_KEYS)
CHANGE_LOG_SCHEMA = {
    **{name: FACT_SCHEMA[name] for name in ROW_KEYS},
    DELIVERY: "int",
    "gained": "bigint",
}


def open_fact_table(
    spark: SparkSession, folder: str, layout: Layout = Layout()
) -> VersionedTable:
    """Open the fact table under `folder`. `layout` applies only if the table is new."""
    return VersionedTable(
        spark,
        files.join(folder, FACT_TABLE),
        FACT_SCHEMA,
        layout.by_period_and_range(DAY, TICKET),
    )


def open_change_log(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the log of changes made by each merge, used to refresh tables derived from the fact table."""
    return VersionedTable(
        spark, files.join(folder, f"{FACT_TABLE}_changes"), CHANGE_LOG_SCHEMA
    )


def load_fact(
    raw: RawLayer, folder: str, layout: Layout = Layout(), key_subfolder: str = ""
) -> VersionedTable:
    """Create the fact table from the extract if it doesn't exist, writing its key tables to `key_subfolder`."""
    fact = open_fact_table(raw.spark, folder, layout)
    if not fact.exists:
        metadata = {
            "periods": build_period_partition_expr(DAY, layout.period),
            "key_subfolder": key_subfolder,
        }
        fact.commit(
            build_sales_fact(raw, key_tables(raw, files.join(folder, key_subfolder))),
            notes=metadata,
        )
    elif fact.notes.get("key_subfolder", "") != key_subfolder:
        raise FileExistsError(f"The fact in {folder} is kept by another kind of job")
    return fact


def get_period_partitioning(fact: VersionedTable) -> str:
    """Return the expression that partitions by the fact table's period only."""
    return fact.notes.get("periods", fact.partitioning)


def read_fact_periods(fact: VersionedTable, days: DataFrame) -> DataFrame:
    """Read only the fact partitions whose period contains a date in `days`."""
    periods = {
        period
        for (period,) in days.select(
            F.expr(get_period_partitioning(fact)).cast("string")
        )
        .distinct()
        .collect()
    }
    return fact.read(
        [
            partition
            for partition in fact.partitions
            if get_partition_period(partition) in periods
        ]
    )


def merge_tickets(
    raw: RawLayer,
    deliveries: DataFrame,
    folder: str,
    catch_up: bool = False,
    layout: Layout = Layout(),
) -> VersionedTable:
    """Upsert delivered tickets, replacing all existing rows with the same ticket number regardless of date.

    Deliveries are committed one at a time. Each commit appends its rows and rewrites only partitions with
    deletes. With `catch_up`, all pending deliveries are applied in a single commit, with the same result.
    """
    fact = load_fact(raw, folder, layout)
    change_log = open_change_log(raw.spark, folder)
    pending = pending_rows(deliveries, fact)
    pending_numbers = delivery_numbers(pending)
    if not pending_numbers:
        return fact
    enriched = to_fact_rows(
        pending, raw.calendar, build_dimension_lookups(raw, key_tables(raw, folder))
    )
    incoming_rows = materialize(enriched.hint("rebalance", DELIVERY, DAY))

    # Write the change log first so that it always contains every change committed to the fact table.
    if not change_log.reflects(pending_numbers[-1]):
        change_log.commit(
            pending_rows(ticket_changes(fact.read(), incoming_rows), change_log),
            progress=pending_numbers[-1],
        )
    partitions_with_deletes = fact.partitions_by(
        pending_rows(change_log.read(), fact).filter("gained < 0"), DELIVERY
    )

    batches = (
        [pending_numbers] if catch_up else [[number] for number in pending_numbers]
    )
    for batch in batches:
        batch_rows = incoming_rows.filter(F.col(DELIVERY).isin(batch))
        partitions = {
            partition
            for number in batch
            for partition in partitions_with_deletes.get(number, [])
        }
        tickets = materialize_for_size_estimate(
            batch_rows.groupBy(TICKET).agg(F.max(DELIVERY).alias(DELIVERY))
        )
        unchanged_rows = lookup(fact.read(partitions), tickets, TICKET, "left_anti")
        latest_rows = (
            lookup(batch_rows, tickets, [TICKET, DELIVERY], "left_semi")
            if len(batch) > 1
            else batch_rows
        )
        fact.commit(
            unchanged_rows.unionByName(latest_rows.drop(DELIVERY)),
            partitions,
            batch[-1],
        )
    return fact


def ticket_changes(existing_rows: DataFrame, incoming_rows: DataFrame) -> DataFrame:
    """Build change log entries for incoming fact rows and the rows they replace.

    A corrected ticket can be in any period. A single scan of the key columns covers all deliveries and skips
    files whose ticket numbers are all below the lowest incoming ticket number.
    """
    existing_rows = existing_rows.filter(
        F.col(TICKET) >= incoming_rows.agg(F.min(TICKET)).first()[0]
    )
    previous_delivery = F.lag(DELIVERY).over(
        Window.partitionBy(TICKET).orderBy(DELIVERY)
    )
    ticket_versions = (
        incoming_rows.select(TICKET, DELIVERY)
        .distinct()
        .withColumn("replaces", previous_delivery)
    )
    row_versions = existing_rows.select(*ROW_KEYS, F.lit(None).alias("came_in")).union(
        incoming_rows.select(*ROW_KEYS, DELIVERY)
    )
    replaced_rows = sparse_lookup(
        row_versions, ticket_versions, TICKET, "inner"
    ).filter(F.col("came_in").eqNullSafe(F.col("replaces")))
    deletes = replaced_rows.selectExpr(*ROW_KEYS, DELIVERY, "-1L AS gained")
    return deletes.union(incoming_rows.selectExpr(*ROW_KEYS, DELIVERY, "1L"))


def fact_upsert_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Merge each delivery into the sales fact table in order and return the result."""
    raw = RawLayer(spark, location)
    return merge_tickets(
        raw, raw.read("store_sales_delta"), create_scratch_folder(spark, "sales")
    ).read()
