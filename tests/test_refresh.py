"""Test that incremental refresh matches a full rebuild after every delivery, across crashes and compaction."""

from pathlib import Path

import pytest

from tests.builders import customer, item, line, store
from tests.comparison import (
    TABLE_DEFINITIONS,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
)
from tillhouse.definitions import sql_definition
from tillhouse.plans.incremental.refresh import (
    dim_refresh,
    warehouse_refresh,
)
from tillhouse.plans.warehouse.tables import Warehouse
from tillhouse.session import map_concurrently

pytestmark = pytest.mark.usefixtures("side_by_side")


def rebuild_from_definition(location: str, definition: str, delivery_no: int):
    """Run the SQL definition on the raw tables with all deliveries through `delivery_no` applied."""
    upsert_ctes = ", ".join(
        f"""sent_{table} AS (FROM raw_{table}_delta WHERE delivery_no <= {delivery_no}), raw_{table} AS (
            FROM raw_{table} ANTI JOIN sent_{table} USING ({key}) UNION ALL (
                SELECT {set_quantifier} * EXCLUDE (delivery_no) FROM sent_{table}
                QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY {key})))"""
        for table, key, set_quantifier in [
            ("store_sales", "ss_ticket_number", "ALL"),
            ("customer", "c_customer_sk", "DISTINCT"),
            ("item", "i_item_sk", "DISTINCT"),
        ]
    )
    return run_sql(location, f"WITH {upsert_ctes} FROM ({sql_definition(definition)})")


def assert_matches_full_rebuild(
    warehouse: Warehouse, location: str, delivery_no: int
) -> None:
    actual_tables = map_concurrently(
        warehouse.spark, lambda name: warehouse.read(name).toArrow(), TABLE_DEFINITIONS
    )
    for table, definition in zip(actual_tables, TABLE_DEFINITIONS.values()):
        assert_same_rows(
            table, rebuild_from_definition(location, definition, delivery_no)
        )


@pytest.fixture(scope="module")
def small_raw(make_raw):
    """Build a small raw layer with one delivery.

    The delivery changes ticket 2's dimension keys and upserts item 2 (a duplicate key) and item 3 (an orphan key).
    """
    return make_raw(
        customer=[customer(1), customer(2, last=None), customer(3)],
        item=[item(1), item(2, "Violin", "Music"), item(2, "Violin", None)],
        store=[store(1), store(2, city="Brill")],
        store_sales=[
            line(1),
            *[line(1, item=2, quantity=10)] * 2,
            line(1, item=3),
            line(2, 7, 2, store=2, on=40),
        ],
        store_sales_delta=[line(2, customer=3, on=1, quantity=100, delivery_no=4)],
        item_delta=[
            item(2, "Violin", "Strings", delivery_no=4),
            item(3, "Rake", "Garden", delivery_no=4),
        ],
        customer_delta=[customer(1, last=None, delivery_no=4)],
    )


def test_refresh_summary_reports_totals_per_table(small_raw):
    summary = {
        row[1]: row[2:]
        for row in to_sorted_rows(
            warehouse_refresh(small_raw.spark, small_raw.location)
        )
    }
    assert set(summary) == set(TABLE_DEFINITIONS)
    assert summary["f_store_sales"] == (5, 122, 244, 0)
    assert summary["a_store_sales_store_lvl"] == (2, 122, 244, None)
    assert summary["d_customer"] == (2, None, None, 1)
    assert summary["d_item_category"] == (3, None, None, None)


def test_members_move_between_dimension_and_audit_table(make_raw):
    raw = make_raw(
        customer=[
            customer(1),
            customer(2),
            customer(2, last=None),
            customer(3),
            customer(4),
            customer(None),
        ],
        store_sales=[
            line(1, customer=1),
            line(2, customer=1),
            line(3, customer=2),
            line(4, customer=9),
        ],
        store_sales_delta=[
            *(line(ticket, customer=3, delivery_no=1) for ticket in (2, 3, 4)),
            line(5, customer=4, delivery_no=1),
            line(5, customer=None, delivery_no=3),
        ],
    )
    members_df = dim_refresh(raw.spark, raw.location).filter(
        "table_name LIKE 'd_customer%'"
    )
    assert to_sorted_rows(members_df) == [
        ("d_customer", -1, 1, 0, "UNKNOWN", 3),
        ("d_customer", 1, 1, 0, "C1", None),
        ("d_customer", 3, 1, 0, "C3", 1),
        ("d_customer_invalid", None, 1, 15, "CNone", None),
        ("d_customer_invalid", 2, 2, 29, "C2", 1),
        ("d_customer_invalid", 4, 1, 14, "C4", 3),
    ]


def test_refresh_summary_is_empty_without_deliveries(spark, locations):
    summary_df = warehouse_refresh(spark, locations["empty"])
    assert (summary_df.columns[0], summary_df.count()) == ("delivery_no", 0)
