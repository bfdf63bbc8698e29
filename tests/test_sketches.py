"""Test that sketch estimates stay within their stated error bounds, using exact results from DuckDB."""

import bisect
from math import ceil, floor
from random import Random

import pandas as pd
import pytest

from tests.builders import line, write_raw_layer
from tests.comparison import run_sql
from tillhouse.definitions import sql_definition
from tillhouse.plans.sketches.distinct import (
    approx_distinct_rollup,
    approx_trailing_customers,
)
from tillhouse.plans.sketches.distributions import (
    QUANTILES,
    approx_heavy_keys,
    approx_ticket_quantiles,
)
from tillhouse.plans.sketches.overlap import approx_store_customer_overlap


@pytest.fixture(scope="module", params=["realistic", "awkward", "empty", "crowded"])
def location(request, locations, tmp_path_factory) -> str:
    if request.param != "crowded":
        return locations[request.param]
    # High cardinality forces every sketch to approximate. Items 1 and 2 are near the heavy-hitter threshold.
    rng = Random(0)
    lines = [
        line(
            ticket,
            item=rng.choices([1, 2, ticket + 3], [0.011, 0.007, 0.982])[0],
            customer=rng.randrange(60_000) + 25_000 * (ticket % 3),
            store=ticket % 3,
            on=rng.randrange(120),
            price=f"{rng.expovariate(0.05):.2f}",
        )
        for ticket in range(150_000)
    ]
    return write_raw_layer(tmp_path_factory.mktemp("crowded"), store_sales=lines)


def join_exact_results(
    estimates_df, location: str, definition: str, join_keys: list[str]
) -> pd.DataFrame:
    """Join estimates to the SQL definition's exact results, asserting a one-to-one match with no unmatched rows."""
    approx = estimates_df.toArrow().to_pandas()
    exact = run_sql(location, sql_definition(definition)).to_pandas()
    joined = approx.merge(
        exact, on=join_keys, suffixes=("", "_exact"), validate="one_to_one"
    )
    assert len(joined) == len(approx) == len(exact)
    return joined


def assert_counts_close(joined: pd.DataFrame, column: str) -> None:
    exact = joined[f"{column}_exact"]
    error = (joined[column] - exact).abs()
    assert (error <= (0.15 * exact).clip(lower=5)).all()
    assert (error > (0.05 * exact).clip(lower=2)).sum() <= 0.05 * len(joined)
    assert (joined[column][exact == 0] == 0).all()


def test_distinct_rollup_is_within_error_bounds(spark, location):
    estimates_df = approx_distinct_rollup(spark, location)
    joined = join_exact_results(
        estimates_df, location, "exact_distinct_rollup", ["ss_store_sk", "sale_month"]
    )
    assert joined.line_count.equals(joined.line_count_exact)
    assert_counts_close(joined, "customer_count")
    assert_counts_close(joined, "ticket_count")


def test_trailing_customer_counts_are_within_error_bounds(spark, location):
    estimates_df = approx_trailing_customers(spark, location)
    joined = join_exact_results(
        estimates_df, location, "exact_trailing_customers", ["ss_store_sk", "ss_d_date"]
    )
    for period in ("7d", "1m", "1q"):
        assert_counts_close(joined, f"customers_{period}")


def test_purchase_quantiles_are_within_rank_error_bounds(spark, location):
    estimates_df = approx_ticket_quantiles(spark, location)
    joined = join_exact_results(
        estimates_df, location, "sorted_purchase_values", ["ss_store_sk", "sale_year"]
    )
    for _, row in joined.iterrows():
        n = len(row.purchases)
        assert row.ticket_count == n
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            min_rank = bisect.bisect_left(row.purchases, row[name]) + 1
            max_rank = bisect.bisect(row.purchases, row[name])
            assert max(min_rank, floor((quantile - 0.001) * n)) <= min(
                max_rank, ceil((quantile + 0.001) * n)
            )


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(spark, location):
    query = sql_definition("exact_key_counts")
    exact = {
        (column, key): n
        for column, key, n in map(dict.values, run_sql(location, query).to_pylist())
    }
    total_lines = sum(exact.values()) // 4
    heavy_hitters = {
        (row.key_column, row.key_value): row
        for row in approx_heavy_keys(spark, location).collect()
    }

    assert {key for key, n in exact.items() if n >= 0.01 * total_lines} <= set(
        heavy_hitters
    )
    for key, row in heavy_hitters.items():
        assert exact[key] >= 0.008 * total_lines
        assert abs(row.line_count - exact[key]) <= ceil(0.001 * total_lines)
        assert row.total_lines == total_lines


def test_pairwise_store_customer_overlap_is_within_error_bounds(spark, location):
    estimates_df = approx_store_customer_overlap(spark, location)
    joined = join_exact_results(
        estimates_df, location, "exact_store_customer_overlap", ["store_a", "store_b"]
    )
    excess_error = (
        joined.jaccard - joined.jaccard_exact
    ).abs() - joined.jaccard_exact / 10
    assert joined.jaccard.between(0, 1).all()
    assert (excess_error <= 0.03).all()
    assert (excess_error > 0.005).sum() <= 0.05 * len(joined)
