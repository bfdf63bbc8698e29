"""Tests for product, store and customer analytics, using synthetic data with hand-computed expected results."""

import datetime
from decimal import Decimal

import pytest

from tests.builders import calendar, customer, day, item, line, store
from tests.comparison import to_sorted_rows
from tillhouse.plans.analytics.growth import (
    category_revenue_bridge,
    comparable_store_sales,
)
from tillhouse.plans.analytics.losses import item_stockout_suspects, return_origins
from tillhouse.plans.analytics.openings import store_cannibalization
from tillhouse.plans.incremental.changes import customer_change_log

pytestmark = pytest.mark.usefixtures("side_by_side")

# Items 1 and 2 are versions of the same product.
ITEMS = [
    item(1, i_item_id="kettle"),
    item(2, i_item_id="kettle"),
    item(3),
    item(4),
    item(5),
]


def test_stockout_detection_flags_sales_gaps_but_not_version_changes(spark, make_raw):
    sales = [
        line(sale_day, item=1 if sale_day < 100 else 2, on=sale_day)
        for sale_day in range(300)
    ] + [line(1000, item=1, on=290)]
    sales += [
        line(sale_day, item=key, on=sale_day, quantity=2)
        for key in (3, 99)
        for sale_day in range(300)
        if sale_day not in range(50, 70)
    ]
    gaps = item_stockout_suspects(
        spark, make_raw(item=ITEMS, store_sales=sales).location
    )
    assert to_sorted_rows(gaps.drop("chance")) == [
        (3, "I3", day(50), day(69), 20, 40),
        (99, None, day(50), day(69), 20, 40),
    ]


def test_revenue_bridge_treats_repriced_version_as_price_effect_not_assortment_change(
    spark, make_raw
):
    prior_year = [(1, 10, "2.00"), (3, 10, "6.00"), (4, 1, "5.00")]
    current_year = [(2, 30, "3.00"), (3, 10, "6.00"), (5, 1, "12.00")]
    sales_by_day = {9: prior_year, 400: current_year}
    sales = [
        line(1, key, on=sale_day, quantity=n, price=price)
        for sale_day in sales_by_day
        for key, n, price in sales_by_day[sale_day]
    ]
    bridge = category_revenue_bridge(
        spark, make_raw(item=ITEMS, store_sales=sales).location
    )
    # Volume: 20 more units at the prior mean of 4.00. Mix: those were kettles at 2.00. Price: 30 kettles up 1.00 each.
    assert to_sorted_rows(bridge) == [("Home", 2001, 85, 80, -40, 30, 12 - 5, 162)]


def test_returns_match_any_item_version_and_undated_purchases(spark, make_raw):
    sales = [
        line(1, on=3, quantity=2),
        line(2, item=2, on=10, quantity=-1),
        line(3, item=2, on=12, quantity=-3),
    ]
    sales += [line(4, customer=2, on=None), line(5, customer=2, on=5, quantity=-1)]
    sales += [
        line(6, customer=3, on=sale_day, quantity=quantity)
        for sale_day, quantity in [(5, -1), (6, 1), (None, -1)]
    ]
    assert to_sorted_rows(
        return_origins(spark, make_raw(item=ITEMS, store_sales=sales).location)
    ) == [
        (1, 1, "kettle", day(10), 1, 2, day(3), 7, 0),
        (1, 1, "kettle", day(12), 3, 6, day(3), 9, 2),
        (2, 1, "kettle", day(5), 1, 2, None, None, 0),
        (3, 1, "kettle", day(5), 1, 2, None, None, 1),
    ]


def test_comparable_sales_exclude_months_when_store_opened_paused_or_closed(
    spark, make_raw
):
    is_open = {
        1: lambda date: date.weekday() < 6,
        2: lambda date: not datetime.date(2001, 6, 2)
        <= date
        <= datetime.date(2001, 6, 30),
        3: lambda date: date >= datetime.date(2000, 2, 10),
        4: lambda date: date <= datetime.date(2001, 10, 31),
    }
    sales = [
        line(sale_day, store=key, on=sale_day)
        for key in is_open
        for sale_day in range(731)
        if is_open[key](day(sale_day))
    ]
    raw = make_raw(
        store=map(store, is_open),
        store_sales=sales,
        date_dim=calendar(map(day, range(731))),
    )
    monthly_sales = comparable_store_sales(spark, raw.location)
    actual = to_sorted_rows(
        monthly_sales, "sale_month", "comparable_stores", "comparable_growth"
    )
    assert [store_count for _, store_count, _ in actual] == [
        3,
        3,
        4,
        4,
        4,
        3,
        4,
        4,
        4,
        4,
        3,
        3,
    ]
    assert actual[5] == (datetime.date(2001, 6, 1), 3, 0)


def test_cannibalization_attributes_share_of_customer_spend_decline_to_new_store(
    spark, make_raw
):
    purchases = [
        # Customer 1 spends 30.00 less at store 1 and 40.00 more at other stores, half of it at the new store.
        *[
            (1, 1, 150, "50.00"),
            (1, 1, 250, "20.00"),
            (1, 3, 250, "20.00"),
            (1, 2, 250, "20.00"),
        ],
        # Customer 2 spends 80.00 less at store 1, and only 10.00 at the new store.
        *[(2, 1, 109, "80.00"), (2, 3, 290, "10.00")],
        # Customer 3's first purchase is just outside the comparison window. The anonymous sale sets the data end date.
        *[(3, 1, 108, "9.00"), (3, 3, 250, "9.00"), (None, 1, 300, "1.00")],
    ]
    sales = [
        line(1, customer=customer_key, store=store_key, on=sale_day, price=price)
        for customer_key, store_key, sale_day, price in purchases
    ]
    stores = [
        store(1),
        store(2, s_rec_start_date=day(0)),
        store(3, s_rec_start_date=day(200)),
    ]
    (actual,) = to_sorted_rows(
        store_cannibalization(spark, make_raw(store=stores, store_sales=sales).location)
    )
    assert actual == (
        "S3",
        "S1",
        day(200),
        2,
        Decimal("130.00"),
        Decimal("20.00"),
        pytest.approx(15 + 10),
    )


def test_change_log_lists_updated_and_nulled_fields(spark, make_raw):
    delta_rows = [customer(1, "Noor", delivery_no=1)] * 2 + [
        customer(1, "Noor", None, delivery_no=3)
    ]
    delta_rows += [
        customer(2, delivery_no=1),
        customer(3, delivery_no=1),
        customer(3, c_birth_day=9, delivery_no=2),
    ]
    raw = make_raw(customer=[customer(1), customer(2)], customer_delta=delta_rows)
    assert to_sorted_rows(customer_change_log(spark, raw.location)) == [
        (1, 1, "c_first_name", "Robin", "Noor"),
        (1, 3, "c_last_name", "Marsh", None),
        (3, 2, "c_birth_day", None, "9"),
    ]
