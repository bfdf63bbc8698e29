"""Test promotion uplift estimates on synthetic sales with known effects."""

from itertools import count, product
from random import Random

import numpy as np
import pytest

from tests.builders import item, line
from tests.comparison import assert_same_rows, run_sql
from tillhouse.definitions import sql_definition
from tillhouse.plans.models.promotions import promotion_uplift

pytestmark = pytest.mark.usefixtures("side_by_side")

KETTLE, TOASTER, VIOLIN, RAKE = range(4)
ITEMS = [
    item(KETTLE),
    item(TOASTER),
    item(VIOLIN, category="Music"),
    item(RAKE, category="Garden"),
]


def daily_line_specs(day: int) -> list[tuple[int, int, dict]]:
    """Return a day's sales as (line count, item key, promotion/price/quantity overrides) tuples."""
    control_specs = [(5, VIOLIN, {}), (5, RAKE, {})]
    if day in range(10, 20):
        # Cannibalisation: toaster buyers switch to the cheaper kettle, with no new customers.
        return [(4, KETTLE, {"ss_promo_sk": 1, "price": "1.50"}), *control_specs]
    if day in range(30, 40):
        # The kettle promotion attracts three new customers.
        return [
            (5, KETTLE, {"ss_promo_sk": 2, "price": "1.50"}),
            (2, TOASTER, {}),
            *control_specs,
        ]
    if day in range(50, 60):
        # Existing customers buy two kettles each.
        return [
            (2, KETTLE, {"ss_promo_sk": 3, "quantity": 2}),
            (2, TOASTER, {}),
            *control_specs,
        ]
    return [(2, KETTLE, {}), (2, TOASTER, {}), *control_specs]


def visitor_count(store: int, day: int) -> int:
    """Return a store's daily traffic. Promotion 1 runs in peak season, and store 2 opens as promotion 2 starts."""
    return int(day >= 30) if store == 2 else 3 if day in range(5, 25) else 1


def test_uplift_controls_for_seasonality_new_stores_and_cannibalisation(
    spark, make_raw
):
    tickets = count()
    sales = [
        line(next(tickets), key, store=store, on=day, **overrides)
        for store, day in product((1, 2), range(80))
        for line_count, key, overrides in daily_line_specs(day)
        for _ in range(line_count * visitor_count(store, day))
    ]
    effects = (
        promotion_uplift(spark, make_raw(item=ITEMS, store_sales=sales).location)
        .orderBy("ss_promo_sk")
        .collect()
    )
    assert [row.quantity for row in effects] == [120, 100, 80]
    assert [row.extra_units for row in effects] == pytest.approx([0, 60, 40], abs=0.1)
    assert [row.extra_profit for row in effects] == pytest.approx(
        [-60, 10, 40], abs=0.1
    )


def estimate_simulated_effects(spark, make_raw, get_daily_sales, days: int = 60):
    """Simulate sales and return the estimated promotion effects.

    `get_daily_sales(item, day)` returns the regular line count, promoted line count and promotion key.
    There are three categories of three items. Sales volume triples from day 30, and a second store, which
    stocks only the first two items of each category, opens on day 5.
    """
    sales = []
    for key, store, day in product(range(9), (1, 2), range(days)):
        regular_count, promoted_count, promo_key = get_daily_sales(key, day)
        multiplier = (store == 1 or (day >= 5 and key % 3 < 2)) * (
            3 if day >= 30 else 1
        )
        sales += [line(day, key, store=store, on=day)] * regular_count * multiplier
        sales += (
            [line(day, key, store=store, on=day, ss_promo_sk=promo_key)]
            * promoted_count
            * multiplier
        )
    raw = make_raw(
        item=[item(key, category=f"C{key // 3}") for key in range(9)], store_sales=sales
    )
    return (
        promotion_uplift(spark, raw.location)
        .orderBy("ss_promo_sk")
        .toArrow()
        .to_pandas()
    )


def test_uplift_with_all_categories_promoted_at_once(spark, make_raw):
    def get_daily_sales(key, day):
        # The first two promotions add lines; the third only tags lines that would have been sold anyway.
        return (
            {0: (2, 5, 1), 3: (2, 3, 2), 6: (0, 2, 3)}.get(key, (2, 0, None))
            if 10 <= day < 20
            else (2, 0, None)
        )

    effects = estimate_simulated_effects(spark, make_raw, get_daily_sales)
    assert list(effects.extra_units) == pytest.approx([100, 60, 0], abs=0.1)
    assert list(effects.baseline_share) == [1, 1, 1]


def test_uplift_with_all_categories_continuously_promoted(spark, make_raw):
    def get_daily_sales(key, day):
        # Promotions rotate through each category's items, and every line of the promoted item is tagged.
        return (0, 2 + key, key) if day // 20 == key % 3 else (2, 0, None)

    store_days = [20 + 15, 2 * (10 + 30), 60]
    effects = estimate_simulated_effects(spark, make_raw, get_daily_sales)
    assert list(effects.extra_units) == pytest.approx(
        [key * store_days[key % 3] for key in range(9)], abs=0.1
    )


def test_uplift_is_attributed_per_promotion_within_a_category(spark, make_raw):
    def get_daily_sales(key, day):
        return (
            {0: (0, 6, 1), 1: (0, 2, 2)}.get(key, (2, 0, None))
            if 10 <= day < 20
            else (2, 0, None)
        )

    assert list(
        estimate_simulated_effects(spark, make_raw, get_daily_sales).extra_units
    ) == pytest.approx([80, 0], abs=0.1)


def test_randomly_assigned_promotions_show_no_uplift(spark, make_raw):
    rng = Random(0)
    sales = [
        line(
            day,
            key,
            on=day,
            ss_promo_sk=rng.choice([None, None, 10 * (day // 20) + key % 3]),
        )
        for day in range(100)
        for key in rng.choices(range(150), k=15)
    ]
    raw = make_raw(
        item=[item(key, category=f"C{key % 3}") for key in range(150)],
        store_sales=sales,
    )
    effects = promotion_uplift(spark, raw.location).toArrow().to_pandas()
    assert effects.quantity.sum() > 400
    assert effects.extra_units.abs().sum() < 5


@pytest.mark.parametrize("layer", ["realistic", "awkward", "empty"])
def test_every_promotion_has_exact_sales_and_finite_effects(spark, locations, layer):
    result = promotion_uplift(spark, locations[layer]).toArrow()
    expected_sales = run_sql(locations[layer], sql_definition("promotion_sales"))
    assert_same_rows(result.select(expected_sales.column_names), expected_sales)
    effects = result.to_pandas()
    assert np.isfinite(effects.drop(columns=expected_sales.column_names)).all(axis=None)
    assert list(effects.extra_units + effects.displaced_units) == pytest.approx(
        list(effects.quantity)
    )
