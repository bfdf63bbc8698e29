"""Test the physical plan properties that determine how the core jobs scale."""

import re

import pytest

from tests.comparison import to_sorted_rows, count_shuffled_rows
from tillhouse.operators.lookup import (
    LOOKUP_JOIN_TYPES,
    anti_join_large_table,
    sparse_lookup,
)
from tillhouse.queries import all_queries


@pytest.fixture
def plan_of(spark, locations, capsys):
    """Return a function that maps a query name to its formatted physical plan, including operator details."""

    def explain(name: str, session=spark) -> str:
        all_queries()[name](session, locations["realistic"]).explain("formatted")
        return capsys.readouterr().out

    return explain


def sales_columns_read(plan: str) -> list[set[str]]:
    """Return the columns read by each scan of the sales table."""
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(ss_.*)>", plan)
    ]


def shuffled_columns(plan: str) -> list[set[str]]:
    """Return the input columns of each shuffle."""
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_products", {"ss_item_sk", "ss_store_sk", "ss_quantity"}),
        ("audit_customer", {"ss_customer_sk"}),
        (
            "store_quantity_ma",
            {"ss_sold_date_sk", "ss_item_sk", "ss_store_sk", "ss_quantity"},
        ),
        (
            "store_month_year_over_year",
            {
                "ss_sold_date_sk",
                "ss_item_sk",
                "ss_store_sk",
                "ss_quantity",
                "ss_net_paid",
            },
        ),
    ],
)
def test_sales_are_scanned_once_with_column_pruning(plan_of, name, columns):
    assert sales_columns_read(plan_of(name)) == [columns]


@pytest.mark.parametrize(
    "name", ["fact_store_sales", "rollup_store_daily", "sample_sales_by_ticket"]
)
def test_small_dimension_joins_do_not_shuffle_full_sales_rows(plan_of, name):
    assert not any(
        "ss_net_profit" in columns for columns in shuffled_columns(plan_of(name))
    )


def test_rollup_looks_up_duplicate_keys_only_for_sums(plan_of, shuffling_spark):
    shuffles = shuffled_columns(plan_of("rollup_item_daily", shuffling_spark))
    assert sum("ss_net_profit" in columns for columns in shuffles) == 2
    assert sum("ss_ticket_number" in columns for columns in shuffles) == 1


def test_subtotals_shuffle_tickets_without_sums(plan_of):
    plan = plan_of("category_geography_subtotals")
    assert "Expand" not in plan
    ticket_shuffles = [
        columns for columns in shuffled_columns(plan) if "ss_ticket_number" in columns
    ]
    assert ticket_shuffles == [{"ss_ticket_number", "buf"}]


def test_dimensions_above_threshold_are_not_broadcast(
    plan_of, shuffling_spark, monkeypatch
):
    # A 1% sample of such a small dataset would not reliably detect the hot keys.
    monkeypatch.setattr("tillhouse.operators.lookup.HOT_KEY_SAMPLE", 1.0)
    plan = plan_of("fact_store_sales", shuffling_spark)
    assert any(
        {"ss_net_profit", "_salt"} <= columns for columns in shuffled_columns(plan)
    )
    assert all(
        "_salts" in columns
        for columns in re.findall(r"\) BroadcastExchange\nInput (.*)", plan)
    )


def test_anti_join_prefilters_large_table_with_broadcast_semi_join(spark, capsys):
    unmatched_df = anti_join_large_table(spark.range(-2, 2), spark.range(10**7), ["id"])
    unmatched_df.explain()
    assert re.search("BroadcastHashJoin .* LeftSemi", capsys.readouterr().out)
    assert to_sorted_rows(unmatched_df) == [(-2,), (-1,)]


@pytest.mark.parametrize("how", LOOKUP_JOIN_TYPES)
def test_sparse_lookup_matches_join_and_shuffles_few_rows(shuffling_spark, how):
    source_df = shuffling_spark.range(5000).selectExpr(
        "id", "nullif(id DIV 2, 7) AS key"
    )
    lookup_df = shuffling_spark.range(-3, 20).selectExpr(
        "int(nullif(id DIV 2, 3)) AS key", "id AS value"
    )
    joined_df = sparse_lookup(source_df, lookup_df, "key", how)
    assert count_shuffled_rows(joined_df) < 500
    assert to_sorted_rows(joined_df) == to_sorted_rows(
        source_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    "name", ["store_quantity_ma", "store_active_range", "dim_store", "item_abc_classes"]
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan_of(name)
    )
