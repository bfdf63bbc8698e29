"""Test that streaming jobs produce the same tables regardless of input order, batch boundaries and restarts."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.builders import day, item, line, write_rows
from tests.comparison import (
    assert_matches_definition,
    to_sorted_rows,
    count_written_rows,
)
from tests.stops import CRASH_MESSAGE, restarted_until_done, stopping_at_every_commit
from tillhouse.sources.partitioning import Layout
from tillhouse.sources.patched import open_tables
from tillhouse.sources.raw import RawLayer
from tillhouse.streaming.feeds import MIN_REPLAY_BATCHES, replay_sales_stream
from tillhouse.streaming.ingest import distinct_lines
from tillhouse.streaming.jobs import STREAM_JOBS
from tillhouse.streaming.lateness import summarise_lateness, open_routed_tables
from tillhouse.streaming.monitors import leaderboard
from tillhouse.streaming.rollup import open_store_rollup_table
from tillhouse.streaming.sinks import run_available_now

# Maps each job to its output table and the SQL definition of the expected final result.
RESULTS = {
    "dedup": ("distinct_lines", "stream_dedup_lines"),
    "store-rollup": ("store_daily", "rollup_store_daily"),
    "hourly-sales": ("store_hourly_sales", "stream_store_hourly_sales"),
    "orphan-keys": ("orphan_keys", "stream_orphan_keys"),
    "leaderboard": ("product_leaderboard", "stream_top_products"),
}


class StreamHarness:
    """Send batches of sales lines to a streaming job, restarting it for each batch."""

    def __init__(
        self, job: str, raw: RawLayer, base_dir: Path, layout: Layout = Layout("day")
    ):
        self.job, self.raw, self.layout = job, raw, layout
        self.inbox = base_dir / "inbox"
        self.tables = str(base_dir / "tables")
        self.inbox.mkdir()

    def drop_off(self, lines: list[dict]) -> None:
        table = "store_sales_delta" if self.job == "late-lines" else "store_sales"
        write_rows(
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet", table, lines
        )

    def run_job(self) -> None:
        run_available_now(
            STREAM_JOBS[self.job].watch(
                str(self.inbox), self.raw, self.tables, self.layout
            )
        )

    def send(self, *lines: dict) -> None:
        self.drop_off(list(lines))
        self.run_job()


@pytest.fixture(scope="module")
def folder_after_stops(awkward, tmp_path_factory):
    """Crash and restart jobs at every commit, then return a function mapping a job to its output directory."""
    tables = generate_edge_case_tables()
    sales = Random(1).sample(tables["store_sales"], len(tables["store_sales"]))
    deliveries = sorted(tables["store_sales_delta"], key=lambda row: row["delivery_no"])

    def run_batches(harness: StreamHarness) -> str:
        lines = deliveries if harness.job == "late-lines" else sales
        for batch in (lines[: len(lines) // 2], [], lines[len(lines) // 2 :]):
            harness.drop_off(batch)
            restarted_until_done(harness.run_job)
        return harness.tables

    layout = Layout("quarter", keys_per_range=100)
    harnesses = [
        StreamHarness(job, awkward, tmp_path_factory.mktemp(job), layout)
        for job in (*RESULTS, "late-lines")
    ]
    with stopping_at_every_commit(), ThreadPoolExecutor(len(harnesses)) as pool:
        futures = {
            harness.job: pool.submit(run_batches, harness) for harness in harnesses
        }
    return lambda job: futures[job].result()


@pytest.mark.parametrize("job", RESULTS)
def test_output_is_independent_of_restarts_and_input_order(
    awkward, folder_after_stops, job
):
    table_name, definition = RESULTS[job]
    output_table = open_tables(awkward.spark, folder_after_stops(job))[table_name]
    assert_matches_definition(output_table.read(), awkward.location, definition)


def test_lateness_depends_on_deliveries_not_batch_boundaries(
    awkward, folder_after_stops
):
    on_time, late = (
        table.read()
        for table in open_routed_tables(awkward.spark, folder_after_stops("late-lines"))
    )
    assert_matches_definition(
        summarise_lateness(on_time.union(late)), awkward.location, "stream_late_lines"
    )
    assert set(to_sorted_rows(on_time, "status")) == {("on_time",)}
    assert set(to_sorted_rows(late, "status")) == {("late",), ("undated",)}


def test_watermark_never_moves_backwards(make_raw, tmp_path):
    harness = StreamHarness("late-lines", make_raw(), tmp_path)
    harness.send(line(1, on=20, delivery_no=1), line(2, on=5, delivery_no=2))
    harness.send(line(3, on=12, delivery_no=3), line(4, on=13, delivery_no=3))
    on_time, late = open_routed_tables(harness.raw.spark, harness.tables)
    assert to_sorted_rows(on_time.read(), "ss_ticket_number", "open_from") == [
        (1, None),
        (4, day(13)),
    ]
    assert to_sorted_rows(late.read(), "ss_ticket_number", "open_from") == [
        (2, day(13)),
        (3, day(13)),
    ]


def test_fact_ingest_is_idempotent_on_batch_replay(awkward, tmp_path):
    lines = generate_edge_case_tables()["store_sales"]
    harness = StreamHarness("fact", awkward, tmp_path)
    harness.send(*lines[700:])
    # Simulate a crash between writing the batch and committing it to the checkpoint.
    for commit_file in Path(harness.tables).glob("f_store_sales_checkpoint/commits/*"):
        commit_file.unlink()
    harness.send(*lines[:700])

    fact_df = awkward.spark.read.parquet(f"{harness.tables}/f_store_sales")
    assert set(to_sorted_rows(fact_df, "batch")) == {(0,), (1,)}
    assert_matches_definition(
        fact_df.drop("batch"), awkward.location, "fact_store_sales"
    )
    cities_df = open_tables(awkward.spark, harness.tables)["d_store_city"].read()
    assert set(to_sorted_rows(fact_df, "ss_store_city_sk")) <= set(
        to_sorted_rows(cities_df, "sc_city_sk")
    )


def test_dedup_drops_late_duplicates_and_keeps_near_duplicates(make_raw, tmp_path):
    harness = StreamHarness("dedup", make_raw(), tmp_path)
    harness.send(line(1), line(2, on=None), line(3, on=700))
    harness.send(line(1), line(2, on=None), line(1, ss_promo_sk=0))
    deduped_df = distinct_lines(harness.raw.spark, harness.tables).read()
    assert to_sorted_rows(deduped_df, "ss_ticket_number", "ss_promo_sk") == [
        (1, None),
        (1, 0),
        (2, None),
        (3, None),
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [("dedup", "distinct_lines"), ("store-rollup", "store_daily_seen")],
)
def test_batch_prunes_undated_partitions_of_old_tickets(make_raw, tmp_path, job, table):
    harness = StreamHarness(job, make_raw(), tmp_path, Layout(keys_per_range=10))
    harness.send(*(line(ticket, on=None) for ticket in range(10, 45)))
    table_path = Path(harness.tables, table)
    old_files = {
        path: path.read_bytes()
        for path in table_path.glob("data/*/part=*[123]/*.parquet")
    }
    count_before = count_written_rows(table_path)
    # Corrupt the old files for the duration of the batch so that any attempt to read them fails.
    for path in old_files:
        path.write_bytes(b"not Parquet")
    harness.send(line(44, on=None), line(45, on=None))
    for path, content in old_files.items():
        path.write_bytes(content)
    assert (len(old_files), count_written_rows(table_path)) == (3, count_before + 1)


def test_batch_writes_only_new_and_changed_orphan_keys(make_raw, tmp_path):
    harness = StreamHarness("orphan-keys", make_raw(), tmp_path)
    harness.send(*(line(1, item=key, customer=None, store=None) for key in range(200)))
    harness.send(
        *(line(2, item=key, customer=None, store=None, on=5) for key in (7, 900))
    )
    orphans_df = open_tables(harness.raw.spark, harness.tables)["orphan_keys"].read()
    assert to_sorted_rows(
        orphans_df.filter("last_date > '2000-01-01'"), "key_value", "line_count"
    ) == [(7, 2), (900, 1)]
    assert (orphans_df.count(), count_written_rows(Path(harness.tables))) == (201, 202)


def test_distinct_counts_span_batches(make_raw, tmp_path):
    harness = StreamHarness("store-rollup", make_raw(), tmp_path)
    harness.send(line(1, item=1), line(1, item=2), line(2, on=700))
    harness.send(line(1, item=2), line(3, item=3))
    rollup_df = open_store_rollup_table(harness.raw.spark, harness.tables).read()
    count_columns = [
        "count_ss_item_sk",
        "cnt_dist_ss_item_sk",
        "cnt_dist_ss_ticket_number",
        "cnt_dist_ss_customer_sk",
    ]
    assert to_sorted_rows(rollup_df, "ss_d_date", *count_columns) == [
        (day(0), 4, 3, 2, 1),
        (day(700), 1, 1, 1, 1),
    ]


def test_compaction_is_safe_with_partially_committed_batch(make_raw, tmp_path):
    harness = StreamHarness("store-rollup", make_raw(), tmp_path)
    harness.send(line(1, item=1))
    harness.drop_off([line(1, item=1), line(2, item=2)])
    with stopping_at_every_commit():
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match=CRASH_MESSAGE):
                harness.run_job()

    tables = open_tables(harness.raw.spark, harness.tables)
    assert {name: table.progress for name, table in tables.items()} == {
        "store_daily": 0,
        "store_daily_seen": 1,
    }
    for table in tables.values():
        table.compact()
    harness.run_job()
    rollup_df = open_store_rollup_table(harness.raw.spark, harness.tables).read()
    assert to_sorted_rows(
        rollup_df, "count_ss_item_sk", "cnt_dist_ss_item_sk", "cnt_dist_ss_customer_sk"
    ) == [(3, 2, 1)]


def test_product_return_removes_top_item_from_leaderboard(make_raw, tmp_path):
    harness = StreamHarness(
        "leaderboard", make_raw(item=map(item, range(1, 12))), tmp_path
    )

    def get_ranked_items() -> list[int]:
        leaderboard_df = leaderboard(harness.raw.spark, harness.tables).read()
        return [
            key
            for _, _, key in to_sorted_rows(
                leaderboard_df, "sale_month", "place", "ss_item_sk"
            )
        ]

    harness.send(
        *(line(1, item=key, quantity=key) for key in range(1, 12)),
        line(2, item=5, on=31),
    )
    assert get_ranked_items() == [*range(11, 1, -1), 5]
    harness.send(line(3, item=11, quantity=-11))
    assert get_ranked_items() == [*range(10, 0, -1), 5]


@pytest.mark.parametrize("file_count", [1, 6])
def test_replay_streams_all_rows_in_multiple_batches(spark, tmp_path, file_count):
    (tmp_path / "store_sales").mkdir()
    for file_index in range(file_count):
        lines = map(line, range(file_index, 12, file_count))
        write_rows(
            tmp_path / "store_sales" / f"{file_index}.parquet", "store_sales", lines
        )

    batches = []
    stream_df = replay_sales_stream(
        RawLayer(spark, str(tmp_path)), ["ss_ticket_number"]
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    run_available_now(
        writer.foreachBatch(
            lambda batch_df, _: batches.append(to_sorted_rows(batch_df))
        )
    )
    assert len(batches) == MIN_REPLAY_BATCHES
    assert sorted(ticket for batch in batches for (ticket,) in batch) == list(range(12))
