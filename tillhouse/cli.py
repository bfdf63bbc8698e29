"""Command-line interface. Each command runs as one Spark application; locations are paths or file system URIs."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.incremental.aggregates import refresh_aggregates
from tillhouse.plans.incremental.fact import merge_tickets
from tillhouse.plans.incremental.keys import extend_product_names
from tillhouse.plans.incremental.late_items import repair_late_items
from tillhouse.plans.incremental.members import merge_item_history, upsert_customers
from tillhouse.plans.incremental.refresh import refresh_warehouse
from tillhouse.plans.quality.cleansing import cleanse
from tillhouse.plans.quality.integrity import integrity_report
from tillhouse.plans.quality.reconciliation import reconcile
from tillhouse.plans.quality.validation import validate_lines
from tillhouse.plans.reports.report import FORMS, business_report, current_report
from tillhouse.plans.sampling.extract import sample_summary, write_sample
from tillhouse.plans.warehouse.build import build_warehouse
from tillhouse.plans.warehouse.catalog import build_catalog_statements, register_tables
from tillhouse.plans.warehouse.erasure import RETENTION_DAYS, erase_inactive_customers
from tillhouse.plans.warehouse.tables import WAREHOUSE_SCHEMAS, Warehouse
from tillhouse.queries import all_queries, get_docstring_summary
from tillhouse.session import get_session
from tillhouse.sources import files
from tillhouse.sources.partitioning import PERIODS, Layout
from tillhouse.sources.patched import open_tables
from tillhouse.sources.raw import RawLayer
from tillhouse.streaming.jobs import STREAM_JOBS
from tillhouse.streaming.sinks import run_available_now

Options = argparse.Namespace

LOCATION_HELP = {
    "raw": "location of the raw tables",
    "sample": "location to write the sampled raw tables to",
    "clean": "location to write the cleansed raw tables and the folder 'quarantine' to",
    "deliveries": "location of the delivered sales, customers and items",
    "warehouse": "location of the warehouse",
    "checked": "location to write the folders 'accepted' and 'quarantine' to",
    "tables": "location of the tables that the job keeps up to date",
    "location": "location of a warehouse, or of tables that jobs keep up to date",
    "inbox": "folder in which Parquet files of sale lines arrive",
}


def sample_command(spark: SparkSession, options: Options) -> DataFrame:
    """Write a small, deterministic sample of the five raw tables."""
    raw = RawLayer(spark, options.raw)
    return sample_summary(raw, write_sample(raw, options.sample))


def cleanse_command(spark: SparkSession, options: Options) -> DataFrame:
    """Write cleansed raw tables: deduplicate rows and keys, quarantine invalid lines and impute missing values."""
    return cleanse(RawLayer(spark, options.raw), options.clean)


def build_command(spark: SparkSession, options: Options) -> None:
    """Build the sixteen warehouse tables from the raw tables."""
    warehouse = Warehouse(
        spark, options.warehouse, options.partition_fact, options.max_files
    )
    build_warehouse(
        RawLayer(spark, options.raw),
        warehouse,
        options.strict_keys,
        options.skip_undated,
    )


def refresh_command(spark: SparkSession, options: Options) -> None:
    """Incrementally refresh all sixteen warehouse tables: run the initial load once, then apply pending batches."""
    raw = RawLayer(spark, options.raw)
    deltas = RawLayer(spark, options.deliveries)
    refresh_warehouse(raw, deltas, options.warehouse, _layout_from_options(options))


def erase_command(spark: SparkSession, options: Options) -> None:
    """Permanently delete inactive customers from a built warehouse and anonymize their sales."""
    print(
        f"Erased {erase_inactive_customers(spark, options.warehouse, options.retention_days)} customers"
    )


def report_command(spark: SparkSession, options: Options) -> DataFrame:
    """Run the six business report queries against a warehouse."""
    report_df = business_report(
        Warehouse(spark, options.warehouse), [options.form] if options.form else FORMS
    )
    return report_df.orderBy("question", "form", "place")


def sql_command(spark: SparkSession, options: Options) -> DataFrame:
    """Run a SQL statement against the tables at a location, each registered as a view named after its directory."""
    warehouse = Warehouse(spark, options.location)
    versioned_tables = open_tables(spark, options.location)
    for name in files.list_names(spark, options.location):
        if name in versioned_tables:
            versioned_tables[name].read().createOrReplaceTempView(name)
        elif name in WAREHOUSE_SCHEMAS:
            warehouse.read(name).createOrReplaceTempView(name)
    return spark.sql(options.statement)


def catalog_command(spark: SparkSession, options: Options) -> None:
    """Register a warehouse's twelve reporting tables in the session catalog."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.dry_run:
        for statement in build_catalog_statements(warehouse, options.database):
            print(f"{statement};")
    else:
        register_tables(warehouse, options.database)


def validate_command(spark: SparkSession, options: Options) -> None:
    """Validate the raw sales lines and split them into accepted and quarantined rows."""
    validate_lines(RawLayer(spark, options.raw).sales, options.checked)


def reconcile_command(spark: SparkSession, options: Options) -> DataFrame:
    """Reconcile raw sales against a warehouse's fact table and rollups by date."""
    return reconcile(RawLayer(spark, options.raw), Warehouse(spark, options.warehouse))


def verify_command(spark: SparkSession, options: Options) -> None:
    """Run integrity checks across a warehouse's tables and fail on any violation."""
    report_df = integrity_report(
        Warehouse(spark, options.warehouse), options.skip_undated
    )
    failed_checks = report_df.filter("violations > 0").collect()
    if failed_checks:
        raise SystemExit(
            "\n".join(
                f"{row.subject}: {row.violations} {row.problem}"
                for row in sorted(failed_checks)
            )
        )


def merge_sales_command(spark: SparkSession, options: Options) -> None:
    """Merge pending sales batches into the fact table, daily rollups and moving averages."""
    raw = RawLayer(spark, options.raw)
    merge_tickets(
        raw,
        raw.read("store_sales_delta"),
        options.tables,
        options.catch_up,
        _layout_from_options(options),
    )
    refresh_aggregates(raw, options.tables)


def merge_customers_command(spark: SparkSession, options: Options) -> None:
    """Upsert pending customer batches into the customer table."""
    raw = RawLayer(spark, options.raw)
    upsert_customers(raw.customers, raw.read("customer_delta"), options.tables)


def merge_items_command(spark: SparkSession, options: Options) -> None:
    """Merge pending item batches into the version history and product name keys, and backfill late-arriving items."""
    raw = RawLayer(spark, options.raw)
    delta_df = raw.read("item_delta")
    repair_late_items(raw, delta_df, options.tables)
    merge_item_history(raw.items, delta_df, options.tables)
    extend_product_names(raw.items, delta_df, options.tables)


def report_merged_command(spark: SparkSession, options: Options) -> DataFrame:
    """Run the six business report queries as of the latest merged batches."""
    return current_report(RawLayer(spark, options.raw), options.tables).orderBy(
        "question", "place"
    )


def stream_command(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on files arriving in an input directory."""
    raw = RawLayer(spark, options.raw)
    writer = STREAM_JOBS[options.job].watch(
        options.inbox, raw, options.tables, _layout_from_options(options)
    )
    if options.once:
        run_available_now(writer)
    else:
        writer.trigger(processingTime=options.every).start().awaitTermination()


def compact_command(spark: SparkSession, options: Options) -> None:
    """Compact small files and patches, and print the directories that can be deleted. Stop the tables' jobs first."""
    for table in open_tables(spark, options.tables).values():
        table.compact()
        for directory in table.superseded_folders():
            print(directory)


def query_command(spark: SparkSession, options: Options) -> DataFrame:
    """Run one of the library's queries over the raw tables."""
    return all_queries()[options.name](spark, options.raw)


def _add_command(
    subparsers, command: Callable, *locations: str
) -> argparse.ArgumentParser:
    name = command.__name__.removesuffix("_command").replace("_", "-")
    parser = subparsers.add_parser(
        name,
        help=get_docstring_summary(command),
        description=get_docstring_summary(command),
    )
    parser.set_defaults(command=command)
    for location in locations:
        parser.add_argument(location, help=LOCATION_HELP[location])
    parser.add_argument(
        "--shuffle-partitions",
        type=_positive,
        metavar="N",
        help="partitions that shuffles start with",
    )
    if command.__annotations__["return"] is DataFrame:
        parser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the whole result to this new folder",
        )
        parser.add_argument(
            "--show",
            type=_positive,
            default=100,
            metavar="N",
            help="rows to show (default: 100)",
        )
    return parser


def _add_layout_arguments(parser: argparse.ArgumentParser) -> None:
    defaults = Layout()
    group = parser.add_argument_group("layout of new tables")
    group.add_argument(
        "--period",
        choices=PERIODS,
        default=defaults.period,
        help="per partition (default: %(default)s)",
    )
    for name, help_text in (
        ("keys_per_range", "tickets per partition"),
        ("buckets", "most ticket ranges per period"),
    ):
        option = f"--{name.replace('_', '-')}"
        help_text = f"{help_text} (default: %(default)s)"
        group.add_argument(
            option,
            type=_positive,
            default=getattr(defaults, name),
            metavar="N",
            help=help_text,
        )


def _layout_from_options(options: Options) -> Layout:
    return Layout(options.period, options.keys_per_range, options.buckets)


def _positive(text: str) -> int:
    if not text.isdigit() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"'{text}' is not a positive whole number")
    return int(text)


def make_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail sales warehouse on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    _add_command(subparsers, sample_command, "raw", "sample")
    _add_command(subparsers, cleanse_command, "raw", "clean")

    build = _add_command(subparsers, build_command, "raw", "warehouse")
    build.add_argument(
        "--partition-fact",
        action="store_true",
        help="give each sale date a subfolder of the fact",
    )
    build.add_argument(
        "--max-files",
        type=_positive,
        metavar="N",
        help="most files per folder; for small data",
    )
    build.add_argument(
        "--strict-keys", action="store_true", help="stop if a dimension key is repeated"
    )
    build.add_argument(
        "--skip-undated",
        action="store_true",
        help="keep undated lines out of the moving averages",
    )

    _add_layout_arguments(
        _add_command(subparsers, refresh_command, "raw", "deliveries", "warehouse")
    )
    _add_command(subparsers, erase_command, "warehouse").add_argument(
        "--retention-days",
        type=_positive,
        default=RETENTION_DAYS,
        metavar="N",
        help="default: %(default)s",
    )

    report = _add_command(subparsers, report_command, "warehouse")
    report.add_argument("--form", choices=FORMS, help="ask only as SQL or only as code")

    _add_command(subparsers, sql_command, "location").add_argument(
        "statement", help="a Spark SQL statement"
    )

    catalog = _add_command(subparsers, catalog_command, "warehouse")
    catalog.add_argument("database", help="created if it doesn't exist")
    catalog.add_argument(
        "--dry-run",
        action="store_true",
        help="print the statements instead of running them",
    )

    _add_command(subparsers, validate_command, "raw", "checked")
    _add_command(subparsers, reconcile_command, "raw", "warehouse")
    verify = _add_command(subparsers, verify_command, "warehouse")
    verify.add_argument(
        "--skip-undated",
        action="store_true",
        help="if the warehouse was built with this option",
    )

    merge_sales = _add_command(subparsers, merge_sales_command, "raw", "tables")
    merge_sales.add_argument(
        "--catch-up",
        action="store_true",
        help="merge all pending deliveries in one step",
    )
    _add_layout_arguments(merge_sales)
    _add_command(subparsers, merge_customers_command, "raw", "tables")
    _add_command(subparsers, merge_items_command, "raw", "tables")
    _add_command(subparsers, report_merged_command, "raw", "tables")

    stream = _add_command(subparsers, stream_command, "raw", "inbox", "tables")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--every",
        default="1 minute",
        metavar="INTERVAL",
        help="between batches (default: 1 minute)",
    )
    _add_layout_arguments(stream)
    stream.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )

    _add_command(subparsers, compact_command, "tables")

    query = _add_command(subparsers, query_command, "raw")
    query.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="as 'tillhouse list' shows it",
    )

    subparsers.add_parser(
        "list", help="List the queries and what each returns."
    ).set_defaults(command=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = make_parser().parse_args(argv)
    if options.command is None:
        for name, query in all_queries().items():
            print(f"{name:34} {get_docstring_summary(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    result_df = options.command(
        get_session(shuffle_partitions=options.shuffle_partitions), options
    )
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(options.show, truncate=False)
