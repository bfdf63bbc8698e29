"""Tests that merges recover from crashes, are idempotent, load incrementally and rewrite only affected data."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest

from tests.builders import customer, day, item, line, store
from tests.comparison import (
    assert_matches_definition,
    assert_same_rows,
    to_sorted_rows,
    count_shuffled_rows,
    count_written_rows,
)
from tests.stops import restarted_until_done, stopping_at_every_commit
from tillhouse.plans.incremental.aggregates import refresh_aggregates
from tillhouse.plans.incremental.fact import (
    ROW_KEYS,
    load_fact,
    merge_tickets,
    open_fact_table,
    ticket_changes,
)
from tillhouse.plans.incremental.keys import extend_product_names
from tillhouse.plans.incremental.late_items import placeholder_report, repair_late_items
from tillhouse.plans.incremental.members import merge_item_history, upsert_customers
from tillhouse.plans.reports.report import current_report
from tillhouse.sources.partitioning import Layout
from tillhouse.sources.patched import open_tables
from tillhouse.sources.raw import RawLayer


def merge_sales(raw: RawLayer, folder: str, delivered: str = "true") -> None:
    merge_tickets(raw, raw.read("store_sales_delta").filter(delivered), folder)
    refresh_aggregates(raw, folder)


JOBS = {
    "sales": merge_sales,
    "late items": lambda raw, folder: repair_late_items(
        raw, raw.read("item_delta"), folder
    ),
    "customers": lambda raw, folder: upsert_customers(
        raw.customers, raw.read("customer_delta"), folder
    ),
    "history": lambda raw, folder: merge_item_history(
        raw.items, raw.read("item_delta"), folder
    ),
    "names": lambda raw, folder: extend_product_names(
        raw.items, raw.read("item_delta"), folder
    ),
}

# Maps each table to the SQL definition it must match after all sales deliveries are merged.
SALES_TABLES = {
    "f_store_sales": "fact_upsert_deliveries",
    "a_store_sales_store_lvl": "rollup_store_refresh",
    "a_store_sales_store_quantity_ma": "store_quantity_ma_refresh",
}


@pytest.fixture(scope="module")
def folder_after_stops(awkward, tmp_path_factory):
    """Crash and restart each job at every commit, then return a function that looks up a job's output folder."""
    folders = {name: str(tmp_path_factory.mktemp("tables")) for name in JOBS}
    with stopping_at_every_commit(), ThreadPoolExecutor(len(JOBS)) as pool:
        futures = {
            name: pool.submit(
                restarted_until_done, partial(JOBS[name], awkward, folders[name])
            )
            for name in JOBS
        }

    def get_output_folder(name: str) -> str:
        futures[name].result()
        return folders[name]

    return get_output_folder


def test_late_item_repair_recovers_from_crashes(awkward, folder_after_stops):
    tables = open_tables(awkward.spark, folder_after_stops("late items"))
    report_df = placeholder_report(
        tables["d_item"].read(), tables["f_store_sales"].read()
    )
    assert_matches_definition(report_df, awkward.location, "late_item_repair")


@pytest.mark.parametrize("job", JOBS)
def test_rerun_writes_no_files(awkward, folder_after_stops, job):
    folder = folder_after_stops(job)
    paths_before = set(Path(folder).rglob("*"))
    JOBS[job](awkward, folder)
    assert set(Path(folder).rglob("*")) == paths_before


def test_ticket_date_change_rewrites_only_old_partition(make_raw, tmp_path):
    raw = make_raw(
        store_sales=[
            line(1, on=0),
            line(2, on=1),
            line(2, on=1, item=2),
            line(3, on=2),
        ],
        store_sales_delta=[line(2, on=2, quantity=9, delivery_no=1)],
    )
    files_before = set(load_fact(raw, str(tmp_path), Layout("day")).read().inputFiles())
    merged_df = merge_tickets(raw, raw.read("store_sales_delta"), str(tmp_path)).read()

    assert to_sorted_rows(merged_df, "ss_ticket_number", "ss_d_date") == [
        (1, day(0)),
        (2, day(2)),
        (3, day(2)),
    ]
    assert [
        Path(path).parent.name for path in files_before - set(merged_df.inputFiles())
    ] == [f"part={day(1)}_0"]


def test_updating_null_date_ticket_rewrites_only_its_key_range(make_raw, tmp_path):
    raw = make_raw(
        store_sales=[line(n, on=None) for n in range(100)],
        store_sales_delta=[line(95, delivery_no=1)],
    )
    load_fact(raw, str(tmp_path), Layout(keys_per_range=10))
    assert (
        merge_tickets(raw, raw.read("store_sales_delta"), str(tmp_path)).read().count()
        == 100
    )
    assert count_written_rows(tmp_path / "f_store_sales") == 100 + 10


def test_ticket_changes_does_not_shuffle_existing_fact_table(shuffling_spark):
    existing_df = shuffling_spark.range(5000).selectExpr(
        *(f"id AS {name}" for name in ROW_KEYS)
    )
    updates_df = existing_df.filter("ss_ticket_number IN (0, 4999)").selectExpr(
        "*", "1 AS delivery_no"
    )
    changes_df = ticket_changes(existing_df, updates_df)
    assert count_shuffled_rows(changes_df) < 100
    assert to_sorted_rows(changes_df, "ss_ticket_number", "gained") == [
        (0, -1),
        (0, 1),
        (4999, -1),
        (4999, 1),
    ]


@pytest.mark.parametrize(("job", "patched_rows"), [("customers", 3), ("history", 6)])
def test_merge_writes_only_rows_for_affected_keys(
    make_raw, tmp_path, job, patched_rows
):
    raw = make_raw(
        customer=map(customer, range(500)),
        customer_delta=[customer(100 * n, "Noor", delivery_no=n) for n in (1, 2, 3)],
        item=map(item, range(500)),
        item_delta=[
            item(500 + n, i_item_id=f"I{n}", i_rec_start_date=day(n), delivery_no=n)
            for n in (1, 2, 3)
        ],
    )
    JOBS[job](raw, str(tmp_path))
    assert count_written_rows(tmp_path) == 500 + patched_rows


def test_report_requires_sales_merge_followed_by_item_merge(make_raw, tmp_path):
    raw = make_raw(store_sales_delta=[line(1, delivery_no=1)])
    folder = str(tmp_path)
    repair_late_items(raw, raw.read("item_delta"), folder)
    with pytest.raises(FileNotFoundError, match="No sales"):
        current_report(raw, folder)
    merge_sales(raw, folder)
    with pytest.raises(ValueError, match="merge them again"):
        current_report(raw, folder)


def test_late_arriving_item_adds_category_without_changing_other_keys(
    make_raw, tmp_path
):
    raw = make_raw(
        item=[item(1)],
        store=[store(1)],
        store_sales=[line(1, item=1), line(1, item=2), line(2, item=3, on=40)],
        item_delta=[
            item(2, "Rake", "Garden", delivery_no=1),
            item(1, "Kettle", "Music", delivery_no=1),
        ],
    )
    folder = str(tmp_path)
    before_df = load_fact(raw, folder).read()
    items_df = repair_late_items(raw, raw.read("item_delta"), folder).read()
    after_df = open_fact_table(raw.spark, folder).read()

    category_keys = dict(
        to_sorted_rows(open_tables(raw.spark, folder)["d_item_category"].read())
    )
    expected = [(1, category_keys["Home"]), (2, category_keys["Garden"]), (3, -1)]
    assert set(category_keys) == {"Home", "Garden", "UNKNOWN"}
    assert to_sorted_rows(items_df, "i_item_sk", "i_category_sk") == expected
    assert to_sorted_rows(after_df, "ss_item_sk", "ss_item_category_sk") == expected
    assert_same_rows(
        after_df.filter("ss_item_sk <> 2"), before_df.filter("ss_item_sk <> 2")
    )
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 1
