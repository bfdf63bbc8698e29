"""The sales fact table: cleaned sales lines with their date and their category, city and country keys.

Each line produces one fact row per combination of matching item and store rows, with left join semantics.
No lines are dropped, but duplicate dimension keys cause fan-out, which the quality reports identify.
Identical dimension rows are aggregated to counts before the join and exploded only in the final fact.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.defaults import key_or_unknown
from tillhouse.functions.measures import sum_money, sum_or_zero
from tillhouse.functions.text import quoted
from tillhouse.operators.lookup import lookup, materialize_for_size_estimate
from tillhouse.operators.members import member_counts
from tillhouse.operators.series import DAY
from tillhouse.plans.star import ITEM, STORE, Dimension, clean_lines, fill_line_nulls
from tillhouse.plans.warehouse.dimensions import (
    ATTRIBUTES,
    KeyTables,
    get_attributes,
    materialise_surrogate_keys,
    with_surrogate_keys,
)
from tillhouse.session import map_concurrently
from tillhouse.sources import files
from tillhouse.sources.parquet import read_table, write_table
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.raw_schemas import STORE_SALES
from tillhouse.sources.scratch import create_scratch_folder

# Of the raw foreign keys, the fact table retains only those to the four dimensions.
FACT_SCHEMA = {
    **dict.fromkeys(
        ["ss_store_sk", "ss_item_sk", "ss_sold_date_sk", "ss_customer_sk"], "bigint"
    ),
    **{
        name: data_type
        for name, data_type in STORE_SALES.items()
        if not name.endswith("_sk")
    },
    DAY: "date",
    **{attribute.fact_key: "bigint" for attribute in ATTRIBUTES},
}

# Dimensions joined to build the fact table. Duplicate keys in these cause fan-out.
JOINED_DIMENSIONS = (STORE, ITEM)

# The number of fact rows that a sales line represents.
WEIGHT_COLUMN = "copies"


def find_duplicate_keys(
    raw: RawLayer, dimensions: Sequence[Dimension] = JOINED_DIMENSIONS
) -> dict[Dimension, DataFrame]:
    """Return each raw dimension's duplicate join keys with their row `count`.

    Duplicates are rare, so the result can often be broadcast even when the full dimension can't.
    """

    def count_duplicates(dimension: Dimension) -> DataFrame:
        counts = member_counts(
            dimension.by_line_key(raw.read(dimension.table)), dimension.line_key
        )
        return materialize_for_size_estimate(counts.filter(F.col("count") > 1))

    return dict(
        zip(dimensions, map_concurrently(raw.spark, count_duplicates, dimensions))
    )


def count_rows_by_attributes(dimension: Dimension, raw: RawLayer) -> DataFrame:
    """Return the raw dimension's row `count` by join key and nullable attributes (category, or city and country)."""
    columns = [attribute.column for attribute in get_attributes(dimension)]
    return member_counts(
        dimension.by_line_key(raw.read(dimension.table), *columns),
        dimension.line_key,
        *columns
    )


def with_row_weights(
    lines: DataFrame, counts_by_dimension: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Join null-filled lines to each dimension's row counts and add the product of the counts as `copies`."""
    lines = lines.withColumn(WEIGHT_COLUMN, F.lit(1))
    for dimension, counts in counts_by_dimension.items():
        weight = F.col(WEIGHT_COLUMN) * F.coalesce("count", F.lit(1))
        lines = (
            lookup(lines, counts, dimension.line_key)
            .withColumn(WEIGHT_COLUMN, weight)
            .drop("count")
        )
    return lines


def build_weighted_lines(raw: RawLayer) -> DataFrame:
    """Return cleaned sales lines with the `copies` weight column.

    A weighted aggregation of these lines is equivalent to aggregating the fact table, but avoids the fan-out.
    """
    return with_row_weights(
        clean_lines(raw.sales, raw.calendar), find_duplicate_keys(raw)
    )


def build_dimension_lookups(
    raw: RawLayer, keys: KeyTables | None = None
) -> dict[Dimension, DataFrame]:
    """Return `count_rows_by_attributes` for stores and items, with attribute values replaced by surrogate keys.

    Uses `keys` if provided, and generates the surrogate keys otherwise.
    """
    keys = keys or materialise_surrogate_keys(raw)

    def build_lookup(dimension: Dimension) -> DataFrame:
        attribute_columns = [
            attribute.column for attribute in get_attributes(dimension)
        ]
        return materialize_for_size_estimate(
            with_surrogate_keys(
                dimension, count_rows_by_attributes(dimension, raw), keys
            ).drop(*attribute_columns)
        )

    return dict(
        zip(
            JOINED_DIMENSIONS,
            map_concurrently(raw.spark, build_lookup, JOINED_DIMENSIONS),
        )
    )


def to_fact_rows(
    lines: DataFrame,
    calendar: DataFrame,
    dimension_lookups: Mapping[Dimension, DataFrame],
) -> DataFrame:
    """Convert raw sales lines to fact rows using the output of `build_dimension_lookups`. Extra columns are kept at the end."""
    return (
        with_row_weights(clean_lines(lines, calendar), dimension_lookups)
        .withColumns(
            {
                attribute.fact_key: key_or_unknown(attribute.key)
                for attribute in ATTRIBUTES
            }
        )
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), WEIGHT_COLUMN)))
        .selectExpr(
            *FACT_SCHEMA,
            *(quoted(name) for name in lines.columns if name not in STORE_SALES)
        )
    )


def build_sales_fact(raw: RawLayer, keys: KeyTables | None = None) -> DataFrame:
    """Build the sales fact table from the raw extract."""
    return to_fact_rows(raw.sales, raw.calendar, build_dimension_lookups(raw, keys))


def write_partitioned_fact(
    raw: RawLayer, target_path: str, max_files: int | None = None
) -> DataFrame:
    """Write the fact table partitioned by sale date, with at most `max_files` files per partition, and read it back.

    This enables partition pruning for filters on `ss_d_date`.
    """
    write_table(
        build_sales_fact(raw), target_path, partition_by=DAY, max_files=max_files
    )
    return read_table(raw.spark, target_path, FACT_SCHEMA)


def compute_daily_totals(fact: DataFrame) -> DataFrame:
    """Return the row count, distinct ticket count, total quantity and net paid amount per sale date."""
    return fact.groupBy(DAY).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("ss_ticket_number").alias("ticket_count"),
        sum_or_zero("ss_quantity").alias("quantity"),
        sum_money("ss_net_paid").alias("net_paid"),
    )


def fill_na_fact(spark: SparkSession, location: str) -> DataFrame:
    """Return the raw sales lines with all nulls replaced by default values."""
    return fill_line_nulls(RawLayer(spark, location).sales)


def fact_store_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return the cleaned sales lines with their date and their category, city and country keys."""
    return build_sales_fact(RawLayer(spark, location))


def fact_partitioned_by_date(spark: SparkSession, location: str) -> DataFrame:
    """Write the fact table to a scratch folder, partitioned by sale date, and return totals per partition."""
    target_path = files.join(create_scratch_folder(spark, "fact"), "f_store_sales")
    return compute_daily_totals(
        write_partitioned_fact(RawLayer(spark, location), target_path)
    )
