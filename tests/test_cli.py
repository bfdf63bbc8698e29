"""End-to-end CLI tests, from the raw extract to the report."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.builders import customer, item, line, store, write_rows
from tests.comparison import assert_matches_definition, assert_same_rows, to_sorted_rows
from tillhouse.cli import main
from tillhouse.plans.warehouse.dimensions import CITY
from tillhouse.queries import all_queries
from tillhouse.sources.parquet import create_empty_dataframe, write_table
from tillhouse.sources.raw_schemas import EXTRACT_SCHEMAS


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command in the test Spark session and returns its stdout."""

    def run_command(*arguments) -> str:
        main(list(map(str, arguments)))
        return capsys.readouterr().out

    return run_command


def test_sample_build_verify_and_report(spark, run, locations, tmp_path):
    raw_dir = locations["realistic"]
    sample_dir = tmp_path / "sample"
    warehouse_dir = tmp_path / "warehouse"
    assert run("sample", raw_dir, sample_dir) == run("sample", raw_dir, sample_dir)
    for table in EXTRACT_SCHEMAS:
        parquet_file = pq.ParquetFile(next((sample_dir / table).glob("*.parquet")))
        assert parquet_file.schema_arrow.equals(
            pq.read_schema(f"{raw_dir}/raw_{table}.parquet")
        )
        assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"

    run("build", sample_dir, warehouse_dir, "--shuffle-partitions", 8)
    run("verify", warehouse_dir)
    run("report", warehouse_dir, "--form", "sql", "--output", tmp_path / "report")
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert_matches_definition(
        report_df.drop("form"), raw_dir, "sampled_warehouse_report"
    )
    assert (
        run("catalog", warehouse_dir, "shop", "--dry-run").count(
            "CREATE TABLE IF NOT EXISTS `shop`."
        )
        == 12
    )
    assert not spark.catalog.databaseExists("shop")
    assert "is_inflated" in run("reconcile", sample_dir, warehouse_dir, "--show", 1)

    write_table(
        create_empty_dataframe(spark, CITY.schema), str(warehouse_dir / "d_store_city")
    )
    with pytest.raises(SystemExit, match=r"d_store_city: \d+ missing_keys"):
        run("verify", warehouse_dir)


def test_sample_refuses_to_overwrite_its_input(run, make_raw):
    raw_dir = make_raw().location
    with pytest.raises(ValueError, match="overwrite"):
        run("sample", raw_dir, Path(raw_dir).as_uri())


def test_validate_splits_sales_without_losing_rows(spark, run, awkward, tmp_path):
    run("validate", awkward.location, tmp_path)
    accepted_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("accepted", "quarantine")
    )
    assert_same_rows(accepted_df.union(quarantine_df.drop("reasons")), awkward.sales)
    assert not accepted_df.isEmpty()


def test_merged_tables_can_be_compacted_and_queried(run, make_raw, tmp_path):
    raw = make_raw(
        store=[store(1)],
        item=[item(1)],
        store_sales=[line(1)],
        store_sales_delta=[line(1, item=2, customer=5, quantity=42, delivery_no=1)],
        item_delta=[item(2, "Rake", "Garden", delivery_no=1)],
        customer_delta=[customer(5, "Noor", delivery_no=1)],
    )
    for command in ("merge-sales", "merge-items", "merge-customers"):
        run(command, raw.location, tmp_path)
    assert any(
        "f_store_sales" in folder for folder in run("compact", tmp_path).splitlines()
    )

    statement = """
        SELECT concat_ws(' ', c_first_name, ic_category, sum_ss_quantity) FROM f_store_sales
        JOIN customer_current ON ss_customer_sk = c_customer_sk
        JOIN d_item_category ON ss_item_category_sk = ic_category_sk
        JOIN a_store_sales_store_lvl USING (ss_store_sk)"""
    assert "Noor Garden 42" in run("sql", tmp_path, statement)
    report_rows = (
        run("report-merged", raw.location, tmp_path).replace(" ", "").splitlines()[3:-2]
    )
    assert report_rows == [
        "|top_customers|1|5|Noor|Marsh|42|",
        "|top_products|1|2|Rake|NULL|42|",
        "|top_stores|1|1|Quayside|NULL|42|",
    ]


def test_builds_and_merges_reject_incompatible_output_dirs_before_writing(
    run, make_raw, tmp_path
):
    raw = make_raw(
        store=[store(1)],
        store_sales=[line(1)],
        store_sales_delta=[line(1, quantity=42, delivery_no=1)],
    )
    build_dir = tmp_path / "built"
    refresh_dir = tmp_path / "refreshed"
    run("build", raw.location, build_dir)
    run("refresh", raw.location, raw.location, refresh_dir, "--period", "week")
    paths_before = set(tmp_path.rglob("*"))
    for arguments in [
        ("merge-sales", raw.location, build_dir),
        ("merge-items", raw.location, build_dir),
        ("refresh", raw.location, raw.location, build_dir),
        ("stream", raw.location, raw.location, build_dir, "fact", "--once"),
        ("build", raw.location, refresh_dir),
        ("merge-sales", raw.location, refresh_dir),
        ("stream", raw.location, raw.location, refresh_dir, "fact", "--once"),
        ("erase", refresh_dir),
    ]:
        with pytest.raises(FileExistsError):
            run(*arguments)
    assert set(tmp_path.rglob("*")) == paths_before
    assert "|Quayside|NULL|1|" in run("report", build_dir, "--form", "sql").replace(
        " ", ""
    )
    assert "|Quayside|NULL|42|" in run("report", refresh_dir, "--form", "sql").replace(
        " ", ""
    )
    assert run("erase", build_dir, "--retention-days", 30) == "Erased 0 customers\n"


def test_stream_processes_input_files_exactly_once(run, make_raw, tmp_path):
    raw_dir = make_raw().location
    input_dir = tmp_path / "inbox"
    tables_dir = tmp_path / "tables"
    input_dir.mkdir()
    write_rows(input_dir / "0.parquet", "store_sales", [line(1, quantity=4321)] * 2)
    for job in ("fact", "dedup", "fact"):
        run("stream", raw_dir, input_dir, tables_dir, job, "--once")
    assert "8642" in run(
        "sql", tables_dir, "SELECT sum(ss_quantity) FROM f_store_sales"
    )
    assert "4321" in run(
        "sql", tables_dir, "SELECT sum(ss_quantity) FROM distinct_lines"
    )


def test_queries_are_listed_and_run_by_name(spark, run, make_raw, tmp_path):
    assert [entry.split()[0] for entry in run("list").splitlines()] == list(
        all_queries()
    )
    raw_dir = make_raw(store_sales=[line(1, quantity=3)]).location
    output_dir = str(tmp_path / "result")
    run("query", raw_dir, "unknown_stores", "--output", output_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        run("query", raw_dir, "top_stores", "--output", output_dir)
    assert to_sorted_rows(spark.read.parquet(output_dir)) == [("UNKNOWN", 3)]


@pytest.mark.parametrize(
    "arguments",
    [[], ["build", "in"], ["build", "in", "out", "--shuffle-partitions", "0"]],
)
def test_invalid_arguments_are_rejected(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
