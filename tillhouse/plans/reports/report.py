"""A combined report of all business questions, from a stored warehouse or incrementally merged tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.plans.incremental.members import CUSTOMER_TABLE
from tillhouse.plans.reports.questions import QUESTIONS, query_rollup, query_warehouse
from tillhouse.plans.sampling.extract import write_sample
from tillhouse.plans.star import CUSTOMER, ITEM
from tillhouse.plans.warehouse.build import build_scratch_warehouse
from tillhouse.plans.warehouse.tables import ROLLUP_TABLES, Warehouse
from tillhouse.sources.patched import open_tables
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import create_scratch_folder

FORMS = ("sql", "code")

# Dimension tables maintained by incremental merges.
MERGED_MEMBERS = {CUSTOMER: CUSTOMER_TABLE, ITEM: ITEM.warehouse_name}


def business_report(warehouse: Warehouse, forms: Sequence[str] = FORMS) -> DataFrame:
    """Run every question in each of `forms` and union the results. The SQL form registers the warehouse views."""
    if "sql" in forms:
        warehouse.register_views()
    return _combine_answers(
        {
            (name, form): (
                warehouse.spark.sql(question.sql())
                if form == "sql"
                else query_warehouse(question, warehouse)
            )
            for name, question in QUESTIONS.items()
            for form in forms
        }
    )


def current_report(raw: RawLayer, path: str) -> DataFrame:
    """Build the report from the batches merged into `path`. Unmerged dimensions are read from the raw extract."""
    tables, results = open_tables(raw.spark, path), {}
    if not set(ROLLUP_TABLES.values()) <= set(tables):
        raise FileNotFoundError(f"No sales have been merged into {path}")
    item_table = tables.get(ITEM.warehouse_name)
    if item_table and item_table.progress != tables[ROLLUP_TABLES[ITEM]].progress:
        raise ValueError(
            f"The items in {path} may lack newly sold ones; merge them again first"
        )
    for name, question in QUESTIONS.items():
        merged_table = tables.get(MERGED_MEMBERS.get(question.dimension))
        dim_df = (
            merged_table.read() if merged_table else raw.read(question.dimension.table)
        )
        results[name, "code"] = query_rollup(
            question, tables[ROLLUP_TABLES[question.dimension]].read(), dim_df
        )
    return _combine_answers(results).drop("form")


def _combine_answers(results: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Union the results under a common schema and number the rows within each question and form."""
    combined = union_all(
        _format_answer(name, form, result) for (name, form), result in results.items()
    )
    window = Window.partitionBy("question", "form").orderBy(
        F.desc("sum_sold"), "member_key", "member_name", "last_name"
    )
    row_number = F.row_number().over(window).alias("place")
    return combined.select(
        "question",
        "form",
        row_number,
        "member_key",
        "member_name",
        "last_name",
        "sum_sold",
    )


def _format_answer(name: str, form: str, result: DataFrame) -> DataFrame:
    dimension = QUESTIONS[name].dimension
    key = (
        F.col(dimension.line_key)
        if dimension.line_key in result.columns
        else F.lit(None)
    )
    return result.select(
        F.lit(name).alias("question"),
        F.lit(form).alias("form"),
        key.cast("bigint").alias("member_key"),
        F.col(dimension.names[0]).alias("member_name"),
        F.get(F.array(*dimension.names), 1).alias("last_name"),
        "sum_sold",
    )


def bi_report(spark: SparkSession, location: str) -> DataFrame:
    """Build a scratch warehouse and run the report with both Spark SQL and the DataFrame API."""
    return business_report(build_scratch_warehouse(RawLayer(spark, location)))


def sampled_warehouse_report(spark: SparkSession, location: str) -> DataFrame:
    """Run the pipeline end to end: sample the raw tables, build a warehouse from the sample and report on it."""
    sample = write_sample(
        RawLayer(spark, location), create_scratch_folder(spark, "sample")
    )
    return business_report(build_scratch_warehouse(sample), forms=["code"]).drop("form")
