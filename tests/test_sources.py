"""Test raw table reads, Parquet writes, scratch storage and versioned tables."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import day, line, write_rows
from tests.comparison import to_sorted_rows, count_shuffled_rows
from tests.stops import restarted_until_done, stopping_at_every_commit
from tillhouse.sources import files
from tillhouse.sources.parquet import read_table, write_table
from tillhouse.sources.partitioning import Layout, build_period_partition_expr
from tillhouse.sources.patched import PatchedTable, open_tables
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize
from tillhouse.sources.versioned import VersionedTable

SCHEMA = {"sold": "date", "units": "int"}
JANUARY = day(0)
FEBRUARY = day(31)
MARCH = day(60)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, "sold date, units int")


@pytest.fixture
def table(spark, rows, tmp_path) -> VersionedTable:
    table = VersionedTable(
        spark,
        str(tmp_path / "units"),
        SCHEMA,
        build_period_partition_expr("sold", "month"),
    )
    table.commit(rows((JANUARY, 1), (day(1), 2), (FEBRUARY, 3)))
    return table


def reopen_table(table: VersionedTable) -> VersionedTable:
    return open_tables(table.spark, str(Path(table.location).parent))["units"]


@pytest.mark.parametrize(
    "path",
    [
        "raw_store_sales.parquet",
        "store_sales/part-0.parquet",
        "raw_store_sales/0.parquet",
    ],
)
def test_reads_raw_table_from_file_or_directory(spark, tmp_path, path):
    (tmp_path / path).parent.mkdir(exist_ok=True)
    write_rows(tmp_path / path, "store_sales", [line(7)])
    raw = RawLayer(spark, f"{tmp_path.as_uri()}/")
    assert to_sorted_rows(raw.sales, "ss_ticket_number") == [(7,)]
    with pytest.raises(FileNotFoundError, match="item"):
        raw.read("item")


def test_int_keys_are_cast_to_bigint(spark, tmp_path):
    pq.write_table(
        pa.table({"s_store_sk": pa.array([4], pa.int32())}), tmp_path / "store.parquet"
    )
    stores_df = RawLayer(spark, str(tmp_path)).stores.select("s_store_sk")
    assert (stores_df.dtypes, to_sorted_rows(stores_df)) == (
        [("s_store_sk", "bigint")],
        [(4,)],
    )


def test_partitioned_write_overwrites_all_partitions_even_in_dynamic_mode(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for row in [(JANUARY, 1), (FEBRUARY, 2)]:
        write_table(
            session.createDataFrame([row], "sold date, units int"),
            str(tmp_path),
            partition_by="sold",
        )
    assert to_sorted_rows(read_table(session, str(tmp_path), SCHEMA)) == [(FEBRUARY, 2)]


def test_file_limit_must_be_positive(spark, tmp_path):
    with pytest.raises(ValueError, match="max_files"):
        write_table(spark.range(1), str(tmp_path), max_files=0)


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized_df = materialize(session.range(3))
    assert to_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        path.startswith(tmp_path.as_uri()) for path in materialized_df.inputFiles()
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    for setting in (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "16k")
    write_table(
        session.range(100_000).selectExpr("id", "int(id > 9) AS hot"),
        str(tmp_path),
        partition_by="hot",
    )
    assert (
        len(list(tmp_path.glob("hot=0/*.parquet")))
        == 1
        < len(list(tmp_path.glob("hot=1/*.parquet")))
    )


def test_layout_splits_periods_into_bounded_number_of_buckets(rows):
    partition_expr = Layout("month", keys_per_range=10, buckets=3).by_period_and_range(
        "sold", "units"
    )
    sales_df = rows((day(1), 9), (day(2), 10), (day(3), 35), (FEBRUARY, -15))
    assert to_sorted_rows(sales_df.selectExpr("sold", partition_expr).drop("sold")) == [
        (name,)
        for name in ("2000-01-01_0", "2000-01-01_0", "2000-01-01_1", "2000-02-01_2")
    ]
    with pytest.raises(ValueError, match="period"):
        Layout("fortnight")


def test_patches_upsert_and_delete_keys_and_survive_interrupted_compaction(
    spark, rows, tmp_path
):
    table = PatchedTable(spark, str(tmp_path / "units"), SCHEMA, ["sold"])
    table.load(rows((JANUARY, 1), (JANUARY, 2), (FEBRUARY, 3), (None, 4)))
    table.replace(rows((JANUARY, 5), (MARCH, 6)), 1)
    table.replace(
        rows((MARCH, 7), (MARCH, 7)), 2, stale=rows((FEBRUARY, 0), (MARCH, 0))
    )
    expected = [(None, 4), (JANUARY, 5), (MARCH, 7), (MARCH, 7)]
    assert to_sorted_rows(reopen_table(table).read()) == expected
    assert to_sorted_rows(table.read(matching=rows((JANUARY, 0), (FEBRUARY, 0)))) == [
        (JANUARY, 5)
    ]

    with stopping_at_every_commit():
        restarted_until_done(lambda: reopen_table(table).compact())
    table = reopen_table(table)
    assert (to_sorted_rows(table.read()), table.progress) == (expected, 2)
    assert not any("/patches/" in path for path in table.read().inputFiles())
    table.replace(rows((JANUARY, 8)), 3)
    assert to_sorted_rows(table.read(), "units") == [(4,), (7,), (7,), (8,)]


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "units"), SCHEMA)
    assert not table.exists and not table.reflects(0)
    assert (table.read().dtypes, table.read().count()) == (list(SCHEMA.items()), 0)


def test_upsert_rewrites_only_affected_partitions(table, rows):
    snapshot_df = table.read()
    february_files = table.read([str(FEBRUARY)]).inputFiles()
    table.upsert(rows((JANUARY, 10), (MARCH, 4)), ["sold"], progress=3)

    table = reopen_table(table)
    assert to_sorted_rows(table.read()) == [
        (JANUARY, 10),
        (day(1), 2),
        (FEBRUARY, 3),
        (MARCH, 4),
    ]
    assert table.read([str(FEBRUARY)]).inputFiles() == february_files
    assert table.reflects(3) and not table.reflects(4)
    assert to_sorted_rows(snapshot_df, "units") == [(1,), (2,), (3,)]


def test_upsert_deletes_stale_keys_without_replacement_rows(table, rows):
    table.upsert(rows(), ["sold"], stale=rows((FEBRUARY, 0)))
    assert to_sorted_rows(reopen_table(table).read()) == [(JANUARY, 1), (day(1), 2)]


def test_conflicting_commit_fails_and_leaves_table_unchanged(table, rows):
    concurrent_writer = reopen_table(table)
    table.commit(rows((MARCH, 4)))
    with pytest.raises(FileExistsError):
        concurrent_writer.commit(rows((MARCH, 5)), replacing=[str(JANUARY)])
    assert to_sorted_rows(reopen_table(table).read(), "units") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_existing_table_keeps_partitioning_and_rejects_schema_mismatch(table):
    daily_table = VersionedTable(
        table.spark, table.location, SCHEMA, build_period_partition_expr("sold", "day")
    )
    assert daily_table.partitions_of(daily_table.read()) == [
        str(JANUARY),
        str(FEBRUARY),
    ]
    with pytest.raises(ValueError, match="other columns"):
        VersionedTable(table.spark, table.location, {"sold": "date"})


def test_compaction_preserves_rows_and_supersedes_old_folders(table, rows):
    table.commit(rows((day(2), 5)), progress=1)
    table.commit(rows((day(3), 6)), progress=2, notes={"latest": "yes"})
    rows_before = to_sorted_rows(table.read())
    table.compact()

    table = reopen_table(table)
    assert (to_sorted_rows(table.read()), table.progress, table.notes) == (
        rows_before,
        2,
        {"latest": "yes"},
    )
    assert len(table.read().inputFiles()) == 2
    assert to_sorted_rows(table.last_written()) == [(day(3), 6)]
    assert to_sorted_rows(
        table.spark.read.parquet(*table.superseded_folders()), "units"
    ) == [(1,), (2,), (5,)]


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_equality_deletes_affect_only_earlier_rows_and_are_applied_by_compaction(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    table = VersionedTable(
        spark,
        str(tmp_path / "units"),
        {"ticket": "bigint", "item": "bigint"},
        "ticket % 2",
    )
    table.commit(spark.range(2000).selectExpr("id AS ticket", "nullif(id, 4) AS item"))
    initial_files = set(table.read().inputFiles())
    table.commit(
        spark.sql("SELECT 1L AS ticket, 2L AS item"),
        hiding=[spark.range(2).toDF("ticket")],
    )
    delete_keys = [spark.range(3, 4).toDF("ticket"), spark.range(2, 3).toDF("item")]
    table.commit(spark.sql("SELECT 0L AS ticket, 2L AS item"), hiding=delete_keys)
    table.commit(spark.sql("SELECT 3L AS ticket, 2L AS item"))

    table = reopen_table(table)
    expected = [(0, 2), (3, 2), (4, None), *((n, n) for n in range(5, 2000))]
    assert to_sorted_rows(table.read()) == expected
    assert (
        initial_files < set(table.read().inputFiles())
        and len(table.superseded_folders()) == 1
    )
    assert count_shuffled_rows(table.read()) < 100
    table.compact()
    assert (
        to_sorted_rows(spark.read.parquet(*reopen_table(table).read().inputFiles()))
        == expected
    )


def test_publish_text_round_trips_and_rejects_overwrite(spark, tmp_path):
    location = str(tmp_path / "notes" / "first.json")
    files.publish_text(spark, location, "café")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, location, "tea")
    assert files.read_text(spark, location) == "café"
