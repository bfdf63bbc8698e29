"""Tests for the warehouse build, catalog, quality checks and report, on an extract small enough to verify by hand."""

import datetime
import logging
import re
import shutil
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import calendar, customer, day, item, line, store, write_raw_layer
from tests.comparison import assert_same_rows, to_sorted_rows
from tillhouse.functions.defaults import UNKNOWN_DATE
from tillhouse.plans.quality.integrity import (
    integrity_report,
    warehouse_integrity_check,
)
from tillhouse.plans.quality.keys import DuplicateKeyError, pk_check
from tillhouse.plans.quality.reconciliation import reconcile
from tillhouse.plans.reports.questions import QUESTIONS, query_warehouse, top_stores
from tillhouse.plans.reports.report import business_report
from tillhouse.plans.warehouse.build import build_warehouse
from tillhouse.plans.warehouse.catalog import (
    register_tables,
    describe_tables,
    warehouse_catalog,
)
from tillhouse.plans.warehouse.fact import fact_store_sales, write_partitioned_fact
from tillhouse.plans.warehouse.moving_averages import store_quantity_ma
from tillhouse.plans.warehouse.rollups import rollup_store_daily
from tillhouse.plans.warehouse.tables import (
    REPORTING_SCHEMAS,
    WAREHOUSE_SCHEMAS,
    Warehouse,
)
from tillhouse.sources.raw import RawLayer

# Item 2 has a duplicate key, item 3 and customer 3 have no dimension rows, item 4 has no sales,
# and the last sales line is null except for its ticket number.
EXTRACT = {
    "item": [
        item(1),
        item(2, "Violin", "Music"),
        item(2, "Violin", None),
        item(4, "Rake", "Garden"),
        item(None),
    ],
    "customer": [customer(1), customer(2, last=None)],
    "store": [store(1), store(2, "Hilltop", city=None)],
    "store_sales": [
        line(10, item=1, quantity=5),
        line(10, item=2, quantity=1),
        line(11, item=3, customer=2, store=2, on=2, quantity=7),
        line(12, item=1, customer=3, on=3, quantity=-2),
        line(13, item=1, store=2, on=None, quantity=4),
        {"ss_ticket_number": 14},
    ],
}


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory) -> RawLayer:
    return RawLayer(spark, write_raw_layer(tmp_path_factory.mktemp("raw"), **EXTRACT))


@pytest.fixture(scope="module")
def warehouse(raw, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(raw.spark, str(tmp_path_factory.mktemp("warehouse")))
    build_warehouse(raw, warehouse)
    return warehouse


@pytest.fixture
def copy(warehouse, tmp_path) -> Warehouse:
    """Return a copy of the warehouse that a test can safely modify."""
    return Warehouse(
        warehouse.spark, str(shutil.copytree(warehouse.location, tmp_path / "copy"))
    )


def test_dimension_has_sold_members_and_placeholders_and_audit_table_has_rejected_rows(
    warehouse,
):
    assert to_sorted_rows(
        warehouse.read("d_item"), "i_item_sk", "i_product_name", "i_category"
    ) == [
        (-1, "UNKNOWN", "UNKNOWN"),
        (1, "Kettle", "Home"),
        (2, "Violin", "Music"),
        (2, "Violin", "UNKNOWN"),
        (3, "UNKNOWN", "UNKNOWN"),
    ]
    assert to_sorted_rows(warehouse.read("d_item_invalid"), "i_item_sk", "i_brand") == [
        (None, None),
        (4, None),
    ]
    assert to_sorted_rows(warehouse.read("d_item_category"), "ic_category") == [
        ("Home",),
        ("Music",),
        ("UNKNOWN",),
    ]


def test_fact_foreign_keys_resolve_and_duplicate_item_key_fans_out(warehouse):
    warehouse.register_views()
    joined_df = warehouse.spark.sql(
        """SELECT ss_ticket_number, ss_d_date, ic_category, sc_city, sc_country FROM f_store_sales
        JOIN d_item_category ON ss_item_category_sk = ic_category_sk
        JOIN d_store_city ON ss_store_city_sk = sc_city_sk
        JOIN d_store_country ON ss_store_country_sk = sc_country_sk"""
    )
    assert to_sorted_rows(joined_df) == [
        (10, day(0), "Home", "Aldwick", "Northland"),
        (10, day(0), "Music", "Aldwick", "Northland"),
        (10, day(0), "UNKNOWN", "Aldwick", "Northland"),
        (11, day(2), "UNKNOWN", "UNKNOWN", "Northland"),
        (12, day(3), "Home", "Aldwick", "Northland"),
        (13, UNKNOWN_DATE, "Home", "UNKNOWN", "Northland"),
        (14, UNKNOWN_DATE, "UNKNOWN", "UNKNOWN", "UNKNOWN"),
    ]


def test_fan_out_inflates_rollup_totals_but_not_distinct_counts(warehouse):
    first_day_df = warehouse.read("a_store_sales_store_lvl").filter(
        F.col("ss_d_date") == day(0)
    )
    measures = [
        "count_ss_item_sk",
        "cnt_dist_ss_item_sk",
        "sum_ss_quantity",
        "sum_ss_net_paid",
        "avg_ss_net_paid",
    ]
    assert to_sorted_rows(first_day_df, *measures) == [
        (3, 2, 7, Decimal("14.00"), Decimal("4.666667"))
    ]


def test_aggregates_weight_duplicate_keys_without_fan_out(spark, make_raw):
    # This single sales line would fan out to ten billion fact rows.
    raw = make_raw(
        item=[item(1)] * 10**5,
        store=[store(1)] * 10**5,
        store_sales=[line(1, quantity=3)],
    )
    measures = [
        "count_ss_item_sk",
        "cnt_dist_ss_item_sk",
        "sum_ss_net_paid",
        "avg_ss_net_paid",
    ]
    assert to_sorted_rows(rollup_store_daily(spark, raw.location), *measures) == [
        (10**10, 1, 6 * 10**10, 6)
    ]
    assert to_sorted_rows(top_stores(spark, raw.location)) == [
        (1, 3 * 10**15, "Quayside")
    ]


@pytest.mark.parametrize("form", ["sql", "code"])
def test_report_returns_expected_rows_and_excludes_customer_without_last_name(
    warehouse, form
):
    assert to_sorted_rows(business_report(warehouse, [form]).drop("form")) == [
        ("top_customers", 1, 1, "Robin", "Marsh", 11),
        ("top_products", 1, 1, "Kettle", None, 7),
        ("top_products", 2, 2, "Violin", None, 4),
        ("top_stores", 1, 2, "Hilltop", None, 11),
        ("top_stores", 2, 1, "Quayside", None, 5),
        ("unknown_customers", 1, None, "UNKNOWN", "UNKNOWN", -2),
        ("unknown_products", 1, None, "UNKNOWN", None, 7),
        ("unknown_stores", 1, None, "UNKNOWN", None, 0),
    ]


def test_unknown_member_without_rollup_rows_returns_no_row_in_sql_and_null_in_dataframe_api(
    warehouse, copy
):
    copy.write(
        "a_store_sales_store_lvl",
        warehouse.read("a_store_sales_store_lvl").filter("ss_store_sk <> -1"),
    )
    copy.register_views()
    assert to_sorted_rows(copy.spark.sql(QUESTIONS["unknown_stores"].sql())) == []
    assert to_sorted_rows(query_warehouse(QUESTIONS["unknown_stores"], copy)) == [
        ("UNKNOWN", None)
    ]


def test_top_stores_breaks_tie_at_cutoff_by_smallest_key(spark, make_raw):
    units = {9: 1, 5: 1, 7: 3, 8: 2}
    raw = make_raw(
        store=map(store, units),
        store_sales=[line(1, store=key, quantity=n) for key, n in units.items()],
    )
    assert [row.ss_store_sk for row in top_stores(spark, raw.location).collect()] == [
        7,
        8,
        5,
    ]


def test_build_options_control_file_layout_and_moving_average_dates(
    raw, warehouse, tmp_path
):
    custom = Warehouse(raw.spark, str(tmp_path), partition_fact=True, max_files=1)
    build_warehouse(raw, custom, skip_undated=True)
    register_tables(custom, "shaped")

    directories = [path.parent for path in tmp_path.rglob("*.parquet")]
    assert len(directories) == len(set(directories)) == 15 + 4
    assert_same_rows(custom.read("f_store_sales"), warehouse.read("f_store_sales"))
    assert (
        raw.spark.table("shaped.f_store_sales")
        .filter(F.col("ss_d_date") == day(0))
        .count()
        == 3
    )
    series_dfs = [
        wh.read("a_store_sales_store_quantity_ma").filter("ss_store_sk = 2")
        for wh in (warehouse, custom)
    ]
    assert [to_sorted_rows(df, "ss_d_date")[0] for df in series_dfs] == [
        (day(0),),
        (day(2),),
    ]


def test_duplicate_keys_are_logged_and_fail_only_strict_build(raw, tmp_path, caplog):
    with caplog.at_level(logging.WARNING, "tillhouse"):
        report_df = pk_check(raw.spark, raw.location)
    assert to_sorted_rows(report_df.filter("NOT is_unique")) == [
        ("raw_item", "i_item_sk", 5, 4, False)
    ]
    assert caplog.messages == [
        "Key is not unique: raw_item has 5 rows but 4 values of i_item_sk"
    ]

    with pytest.raises(DuplicateKeyError, match="raw_item"):
        build_warehouse(raw, Warehouse(raw.spark, str(tmp_path)), strict_keys=True)
    assert not list(tmp_path.iterdir())


def test_pk_check_allows_one_null_key_but_not_two(spark, make_raw):
    raw = make_raw(item=[item(None), item(1)], store=[store(None), store(None)])
    assert to_sorted_rows(
        pk_check(spark, raw.location).filter("NOT is_unique"), "table_name"
    ) == [("raw_store",)]


def test_build_rejects_raw_table_with_missing_column(make_raw, tmp_path):
    raw = make_raw(**EXTRACT)
    pq.write_table(
        pq.read_table(raw.path("store")).drop_columns("s_city"), raw.path("store")
    )
    with pytest.raises(ValueError, match="s_city"):
        build_warehouse(raw, Warehouse(raw.spark, str(tmp_path)))


def test_write_rejects_schema_mismatch(warehouse, copy):
    with pytest.raises(ValueError, match="declared schema"):
        copy.write("d_store_city", warehouse.read("d_store_country"))


def test_weekly_average_spans_eight_days_and_undated_line_extends_date_range(
    spark, make_raw
):
    sales = [
        line(1, on=0, quantity=16),
        line(2, on=1, quantity=8),
        line(3, on=9, quantity=4),
    ]
    sales += [
        line(4, store=2, on=None),
        line(5, store=2, on=0),
        line(6, store=3, on=4, quantity=3),
    ]
    dates = [UNKNOWN_DATE, datetime.date(1995, 6, 1), *map(day, range(20))]
    series_df = store_quantity_ma(
        spark, make_raw(store_sales=sales, date_dim=calendar(dates)).location
    )

    rows = to_sorted_rows(
        series_df,
        "ss_store_sk",
        "ss_d_date",
        "avg_ss_quantity",
        "7d_ma_quantity",
        "1q_ma_quantity",
    )
    assert [mean for _, _, mean, _, _ in rows[:10]] == [16, 8, 0, 0, 0, 0, 0, 0, 0, 4]
    assert [weekly_avg for _, _, _, weekly_avg, _ in rows[7:10]] == [3, 1, 0.5]
    assert [(key, date) for key, date, *_ in rows[10:13]] == [
        (2, date) for date in dates[:3]
    ]
    assert rows[13:] == [(3, day(4), 3, 3, 3)]


def test_partitioned_fact_prunes_partitions_on_date_filter(raw, make_raw, tmp_path):
    fact_path = str(tmp_path / "fact")
    write_partitioned_fact(
        make_raw(store_sales=[line(ticket, on=50) for ticket in range(200)]),
        fact_path,
        max_files=3,
    )
    assert 1 < len(list(tmp_path.rglob("*.parquet"))) <= 3

    fact_df = write_partitioned_fact(raw, fact_path)
    assert_same_rows(fact_df, fact_store_sales(raw.spark, raw.location))

    # Corrupt this partition so that the query fails unless it is pruned.
    next(tmp_path.glob(f"fact/ss_d_date={day(0)}/*.parquet")).write_bytes(
        b"not Parquet"
    )
    assert to_sorted_rows(
        fact_df.filter(F.col("ss_d_date").between(day(1), day(3))), "ss_ticket_number"
    ) == [(11,), (12,)]


def test_catalog_tables_match_files_and_registration_is_idempotent(warehouse):
    spark = warehouse.spark
    register_tables(warehouse, "retail")
    register_tables(warehouse, "retail")

    expected = []
    for name in REPORTING_SCHEMAS:
        df = spark.read.parquet(warehouse.path(name))
        row_count = df.count()
        expected += [
            (name, column, ordinal, dtype, row_count)
            for ordinal, (column, dtype) in enumerate(df.dtypes, 1)
        ]
    assert to_sorted_rows(describe_tables(spark, "retail")) == sorted(expected)

    spark.sql("DROP DATABASE retail CASCADE")
    assert warehouse.read("f_store_sales").count() == 7


def test_catalog_of_an_empty_extract_has_all_columns(spark, locations):
    columns = warehouse_catalog(spark, locations["empty"]).collect()
    assert len(columns) == sum(map(len, REPORTING_SCHEMAS.values()))
    assert {column.value_count for column in columns} == {0}


def test_newly_built_warehouse_passes_all_integrity_checks(awkward):
    report_rows = warehouse_integrity_check(awkward.spark, awkward.location).collect()
    assert {row.subject for row in report_rows} == set(WAREHOUSE_SCHEMAS)
    assert {row.violations for row in report_rows} == {0}


def test_integrity_report_and_reconciliation_detect_corruption(raw, warehouse, copy):
    corruptions = {
        "d_customer": lambda df: df.replace(3, 4, "c_customer_sk"),
        "d_store_city": lambda df: df.replace("Aldwick", None),
        "a_store_sales_store_lvl": lambda df: df.filter(F.col("ss_d_date") != day(2)),
    }
    for name, corrupt in corruptions.items():
        copy.write(name, corrupt(warehouse.read(name)))

    assert to_sorted_rows(integrity_report(copy).filter("violations > 0")) == [
        ("a_store_sales_store_lvl", "totals_unlike_fact", 1),
        ("a_store_sales_store_quantity_ma", "means_unlike_rollup", 1),
        ("a_store_sales_store_quantity_ma", "surplus_days", 3),
        ("d_customer", "missing_keys", 1),
        ("d_customer", "unused_keys", 1),
        ("d_store_city", "rows_with_nulls", 1),
    ]
    assert to_sorted_rows(
        reconcile(raw, copy).filter("store_quantity <> fact_quantity"), "ss_d_date"
    ) == [(day(2),)]


@pytest.mark.parametrize(("kept_days", "missing"), [(0, 7), (2, 3)])
def test_integrity_report_detects_missing_days_wrong_totals_and_sold_audit_keys(
    warehouse, copy, kept_days, missing
):
    ma_table = "a_store_sales_store_quantity_ma"
    corruptions = {
        ma_table: lambda df: df.filter(F.col("ss_d_date") < day(kept_days)).withColumn(
            "1m_ma_quantity", F.lit(9.0)
        ),
        "a_store_sales_store_lvl": lambda df: df.withColumn(
            "sum_ss_net_paid", F.lit(0).cast("decimal(17,2)")
        ),
        "a_store_sales_item_lvl": lambda df: df.union(df.filter("ss_item_sk = 3")),
        "a_store_sales_customer_lvl": lambda df: df.replace(
            2, 1, "cnt_dist_ss_item_sk"
        ),
        "d_item_invalid": lambda df: df.replace(4, 1, "i_item_sk"),
    }
    for name, corrupt in corruptions.items():
        copy.write(name, corrupt(warehouse.read(name)))

    assert to_sorted_rows(integrity_report(copy).filter("violations > 0")) == [
        ("a_store_sales_customer_lvl", "totals_unlike_fact", 1),
        ("a_store_sales_item_lvl", "totals_unlike_fact", 1),
        ("a_store_sales_store_lvl", "totals_unlike_fact", 4),
        (ma_table, "missing_days", missing),
        *[(ma_table, "wrong_moving_averages", 4)] * bool(kept_days),
        ("d_item_invalid", "sold_keys", 1),
    ]


def test_build_scans_raw_sales_only_for_fact_table(raw, tmp_path, monkeypatch):
    original_write = Warehouse.write
    tables_scanning_sales = []

    def spy_write(target, name, table):
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        tables_scanning_sales.extend(
            [name]
            * len(re.findall(r"Relation \[ss_sold_date_sk#\d+L,ss_sold_time_sk", plan))
        )
        original_write(target, name, table)

    monkeypatch.setattr(Warehouse, "write", spy_write)
    build_warehouse(raw, Warehouse(raw.spark, str(tmp_path)))
    assert tables_scanning_sales == ["f_store_sales"]
