"""Test that rule-based scoring matches brute force without producing a row per purchase-rule pair."""

from random import Random

import pytest

from tests.builders import line
from tests.comparison import count_shuffled_rows
from tillhouse.operators.scoring import recommend_top_items
from tillhouse.plans.models.recommendations import item_recommendations


def test_top_items_match_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.operators.scoring.TERMS_PER_STEP", 20)
    rng, items = Random(0), range(-5, 55)
    # Multiples of a power of two sum without rounding error in any order, and often produce ties.
    base_scores = {item: rng.randrange(1, 8) / 64 for item in items}
    weights = {
        (a, b): 2.0 ** -rng.randrange(1, 9)
        for a in items[3:]
        for b in rng.sample(items, 25)
        if a != b
    }
    buyers = [
        (n, sorted(rng.sample(items, rng.choice([1, 2, 5, 20, 58, 60]))), n % 7 / 32)
        for n in range(200)
    ]
    actual = recommend_top_items(
        spark.createDataFrame(
            buyers, "buyer bigint, items array<bigint>, floor double"
        ),
        spark.createDataFrame(
            [(a, b, weight, base_scores[b]) for (a, b), weight in weights.items()],
            "owned bigint, item bigint, weight double, base double",
        ),
        count=3,
        rules_per_slice=400,
    ).collect()

    for buyer, owned, min_score in buyers:
        candidates = {b for _, b in weights} - set(owned)
        scores = {
            b: base_scores[b] + sum(weights.get((a, b), 0) for a in owned) / len(owned)
            for b in candidates
        }
        expected = sorted(
            (-score, item) for item, score in scores.items() if score >= min_score
        )
        assert (
            sorted(
                (-score, item)
                for row_buyer, item, score in actual
                if row_buyer == buyer
            )[:3]
            == expected[:3]
        )


def test_best_seller_rules_are_not_shuffled_per_buyer(spark, make_raw):
    num_buyers, num_related = 800, 400
    paired_sales = [
        line(n, item, customer=n)
        for n in range(num_buyers)
        for item in (num_related, n % num_related)
    ]
    other_sales = [
        line(num_buyers + n, num_related + 1, customer=num_buyers, on=n)
        for n in range(200)
    ]
    recommendations_df = item_recommendations(
        spark, make_raw(store_sales=paired_sales + other_sales).location
    )
    assert count_shuffled_rows(recommendations_df) < num_buyers * num_related / 2
    assert len(recommendations_df.collect()) == 10 * (num_buyers + 1)
