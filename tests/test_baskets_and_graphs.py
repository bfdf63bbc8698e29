"""Tests for itemset counts and graph algorithms against brute force, covering large baskets, hubs and long chains."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from tests.comparison import to_sorted_rows
from tillhouse.operators.baskets import (
    MAX_DEFERRED_BASKETS,
    materialize_basket_items,
    frequent_pairs,
    find_frequent_itemsets,
)
from tillhouse.operators.graph import connected_components, page_rank

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_basket_members(spark, baskets: list[list[int]]):
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in (*items, items[0], None)
    ]
    return materialize_basket_items(
        spark.createDataFrame(rows, "ticket bigint, product bigint"),
        "ticket",
        "product",
    )


def count_itemsets(baskets: list[list[int]], size: int) -> Counter:
    return Counter(
        itemset for items in baskets for itemset in combinations(sorted(items), size)
    )


@pytest.mark.parametrize(
    ("min_baskets", "huge_items"),
    [(1, 64), (3, 64), (3, 140), (MAX_DEFERRED_BASKETS + 3, 64)],
)
def test_pair_counts_are_exact_when_large_baskets_are_split_or_deferred(
    spark, min_baskets, huge_items
):
    rng = Random(0)
    baskets = [
        rng.sample(range(160), size) for size in [*range(60, 160, 7), *[4] * 200]
    ]
    item_counts = count_itemsets(baskets, 1)
    assert to_sorted_rows(
        frequent_pairs(make_basket_members(spark, baskets), min_baskets, huge_items)
    ) == sorted(
        (a, b, n, item_counts[a,], item_counts[b,])
        for (a, b), n in count_itemsets(baskets, 2).items()
        if n >= min_baskets
    )


def test_basket_containing_all_items_avoids_pair_explosion(spark):
    # Expanding the 300,000-item basket would produce 45 billion pairs. Each item shares two small baskets with one other item.
    basket_items = spark.range(300_000).selectExpr(
        "explode(array(-1, id - id % 2, id - id % 2 + 1)) AS ticket", "id"
    )
    pairs = frequent_pairs(materialize_basket_items(basket_items, "ticket", "id"), 3)
    pair_summary = pairs.groupBy(pairs.item_b - pairs.item_a, "pair_baskets").count()
    assert to_sorted_rows(pair_summary) == [(1, 3, 150_000)]


def test_frequent_itemsets_match_brute_force_for_all_sizes(shuffling_spark):
    rng = Random(0)
    baskets = [[-3, *rng.sample(range(11), rng.randrange(7))] for _ in range(120)]
    expected = {
        items: n
        for size in range(1, 5)
        for items, n in count_itemsets(baskets, size).items()
        if n >= 5
    }
    actual = find_frequent_itemsets(
        make_basket_members(shuffling_spark, baskets), 5, 4
    ).collect()
    assert sorted((tuple(items), n) for items, n in actual) == sorted(expected.items())
    assert max(map(len, expected)) == 4


def test_page_rank_matches_reference_when_hub_edges_are_split(spark):
    rng, num_nodes = Random(0), 40
    edges = [
        (a, b, rng.randrange(1, 9))
        for a, b in combinations(range(num_nodes), 2)
        if a == 0 or rng.random() < 0.1
    ]
    weights = np.zeros((num_nodes, num_nodes))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        scores = 0.15 / num_nodes + 0.85 * weights @ (scores / weights.sum(axis=0))

    ranked = page_rank(
        spark.createDataFrame(edges, "a bigint, b bigint, weight bigint"),
        7,
        slice_links=4,
    )
    expected = np.column_stack(
        [range(num_nodes), (weights > 0).sum(axis=0), weights.sum(axis=0), scores]
    )
    np.testing.assert_allclose(to_sorted_rows(ranked), expected, rtol=1e-12)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = Random(0).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (-1, -2),
        (-2, -1),
        (-5, -5),
    ]
    node_labels = (
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
        .toArrow()
        .to_pandas()
    )
    components = sorted(node_labels.groupby("component").node.apply(sorted))
    assert components == [[-5], [-2, -1], list(range(300)), list(range(1000, 1200))]
