"""Tests that erasing inactive customers removes them completely and matches a warehouse built without them."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.builders import customer, date_key, day, item, line
from tests.comparison import (
    TABLE_DEFINITIONS,
    assert_matches_definition,
    to_sorted_rows,
)
from tillhouse.operators.rollup import roll_up
from tillhouse.plans.warehouse.build import build_warehouse
from tillhouse.plans.warehouse.erasure import customer_erasure, erase_inactive_customers
from tillhouse.plans.warehouse.tables import FACT_TABLE, ROLLUP_TABLES, Warehouse

# The latest sale is on day 500, so activity on day 135 is just inside the retention window.
LAST_SALE_DAYS = {1: 500, 2: 135, 3: 134, 4: 10, 5: None, 9: 20}
CUSTOMERS = [
    *map(customer, (-1, 1, 2, 3, 3, 5, 8, None)),
    *(
        customer(key, c_last_review_date=date_key(day(review_day)))
        for key, review_day in [(4, 400), (6, 7), (7, 600)]
    ),
]
ERASED_KEYS = {3, 6, 9}


def extract(erased_keys=()) -> dict:
    sales = [
        line(
            key, customer=None if key in erased_keys else key, on=sale_day, quantity=key
        )
        for key, sale_day in LAST_SALE_DAYS.items()
    ]
    sales.append(line(10, customer=None if erased_keys else 3, on=20))
    customers = [row for row in CUSTOMERS if row["c_customer_sk"] not in erased_keys]
    return {"store_sales": sales, "customer": customers, "item": [item(1)] * 2}


def test_erasure_reaggregates_only_anonymous_sales(make_raw, shuffling_spark, tmp_path):
    def make_sales(erased_keys=()) -> list[dict]:
        visits = [
            (0, 1),
            (0, 2),
            (0, 2),
            (0, 3),
            (0, None),
            (1, 2),
            (1, 3),
            (2, 3),
            (2, 1),
            (3, None),
            (500, 1),
        ]
        return [
            line(
                n,
                n % 2,
                None if customer_key in erased_keys else customer_key,
                on=sale_day,
            )
            for n, (sale_day, customer_key) in enumerate(visits)
        ]

    def roll_up_spy(df, spec):
        input_row_counts.append(df.count())
        return roll_up(df, spec)

    raw = make_raw(store_sales=make_sales())
    input_row_counts = []
    warehouse = Warehouse(raw.spark, str(tmp_path))
    build_warehouse(raw, warehouse)
    with patch("tillhouse.plans.warehouse.erasure.roll_up", roll_up_spy):
        assert erase_inactive_customers(shuffling_spark, warehouse.location) == 2

    assert input_row_counts == [8]
    anonymized_location = make_raw(store_sales=make_sales({2, 3})).location
    for name in (FACT_TABLE, *ROLLUP_TABLES.values()):
        assert_matches_definition(
            warehouse.read(name), anonymized_location, TABLE_DEFINITIONS[name]
        )


def test_erasure_summary_reports_per_table_metrics(spark, make_raw):
    summary = {
        row[0]: row[1:]
        for row in to_sorted_rows(
            customer_erasure(spark, make_raw(**extract()).location)
        )
    }
    assert summary["f_store_sales"] == (14, 14, 26, None)
    assert summary["a_store_sales_customer_lvl"] == (7, 6, 26, None)
    assert summary["a_store_sales_store_lvl"] == (6, 6, None, 6)
    assert (summary["d_customer"], summary["d_customer_invalid"]) == (
        (7, 5, None, None),
        (5, 3, None, None),
    )


def test_negative_retention_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="retention"):
        erase_inactive_customers(spark, str(tmp_path), -1)
