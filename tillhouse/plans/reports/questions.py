"""Queries for the top products, stores and customers, and for sales attributed to UNKNOWN.

Each question is implemented with the DataFrame API and as SQL over the warehouse views. Both
pre-aggregate units by key, so the sales side of the dimension join has one row per key.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.defaults import UNKNOWN
from tillhouse.functions.measures import weighted_sum
from tillhouse.operators.members import member_counts
from tillhouse.plans.star import CUSTOMER, ITEM, STORE, Dimension, fill_line_nulls
from tillhouse.plans.warehouse.fact import (
    WEIGHT_COLUMN,
    find_duplicate_keys,
    with_row_weights,
)
from tillhouse.plans.warehouse.tables import ROLLUP_TABLES, Warehouse
from tillhouse.sources.raw import RawLayer

MEMBER_UNITS_SQL = """
WITH sold AS (
    SELECT {line_key}, sum(sum_ss_quantity) AS units FROM {rollup} GROUP BY {line_key}
), members AS (
    SELECT {key}, {names}, count(*) AS copies FROM {dimension} GROUP BY ALL
), member_units AS (
    SELECT {line_key}, units * copies AS units, {names} FROM sold JOIN members ON {line_key} = {key}
)"""

BEST_SELLERS_SQL = """{member_units}
SELECT {line_key}, units AS sum_sold, {names}
FROM member_units
WHERE '{unknown}' NOT IN ({names})
ORDER BY sum_sold DESC, {line_key}, {names}
LIMIT {count}"""

UNKNOWN_TOTAL_SQL = """{member_units}
SELECT {names}, sum(units) AS sum_sold
FROM member_units
WHERE {all_unknown}
GROUP BY ALL"""


def _member_units_sql(dimension: Dimension) -> str:
    return MEMBER_UNITS_SQL.format(
        line_key=dimension.line_key,
        key=dimension.key,
        names=", ".join(dimension.names),
        rollup=ROLLUP_TABLES[dimension],
        dimension=dimension.warehouse_name,
    )


@dataclass(frozen=True)
class BestSellers:
    """Query for the top `count` fully named members by units sold. Ties are broken by ascending key, then name."""

    dimension: Dimension
    count: int

    def answer(
        self, units_by_key: DataFrame, dim_df: DataFrame, has_placeholders: bool
    ) -> DataFrame:
        """Join per-key `units` to the dimension and return the top members, excluding placeholders."""
        key = self.dimension.line_key
        names = self.dimension.names
        named = member_counts(
            dim_df.filter(self.dimension.unknown_names == 0), key, *names
        )
        totals = units_by_key.join(named, key).select(
            key, (F.col("units") * F.col("count")).alias("sum_sold"), *names
        )
        return totals.orderBy(F.desc("sum_sold"), key, *names).limit(self.count)

    def sql(self) -> str:
        """Return the equivalent Spark SQL query over the warehouse views."""
        return BEST_SELLERS_SQL.format(
            member_units=_member_units_sql(self.dimension),
            line_key=self.dimension.line_key,
            names=", ".join(self.dimension.names),
            unknown=UNKNOWN,
            count=self.count,
        )


@dataclass(frozen=True)
class UnknownTotal:
    """Query for the total units of members with no known name. The result is empty if none of them has sales."""

    dimension: Dimension

    def answer(
        self, units_by_key: DataFrame, dim_df: DataFrame, has_placeholders: bool
    ) -> DataFrame:
        """Sum per-key `units` over the members whose name columns are all unknown.

        Unless the dimension includes placeholders, each orphan sales key counts as one unknown member.
        """
        key = self.dimension.line_key
        names = self.dimension.names
        unknown_counts = dim_df.groupBy(key).agg(
            F.count_if(self.dimension.unknown_names == len(names)).alias("count")
        )
        return (
            units_by_key.join(
                unknown_counts, key, "right" if has_placeholders else "left"
            )
            .fillna(1, "count")
            .filter(F.col("count") > 0)
            .groupBy(*(F.lit(UNKNOWN).alias(name) for name in names))
            .agg(weighted_sum("units", "count").alias("sum_sold"))
        )

    def sql(self) -> str:
        """Return the equivalent Spark SQL query over the warehouse views."""
        return UNKNOWN_TOTAL_SQL.format(
            member_units=_member_units_sql(self.dimension),
            names=", ".join(self.dimension.names),
            all_unknown=" AND ".join(
                f"{name} = '{UNKNOWN}'" for name in self.dimension.names
            ),
        )


Question = BestSellers | UnknownTotal

QUESTIONS: dict[str, Question] = {
    "top_products": BestSellers(ITEM, 10),
    "top_stores": BestSellers(STORE, 3),
    "top_customers": BestSellers(CUSTOMER, 20),
    "unknown_products": UnknownTotal(ITEM),
    "unknown_stores": UnknownTotal(STORE),
    "unknown_customers": UnknownTotal(CUSTOMER),
}


def query_rollup(
    question: Question,
    rollup: DataFrame,
    dim_df: DataFrame,
    has_placeholders: bool = False,
) -> DataFrame:
    """Evaluate `question` against its dimension's daily rollup and dimension table."""
    dimension = question.dimension
    units_by_key = rollup.groupBy(dimension.line_key).agg(
        F.sum("sum_ss_quantity").alias("units")
    )
    return question.answer(
        units_by_key, dimension.by_line_key(dim_df, *dimension.names), has_placeholders
    )


def query_warehouse(question: Question, warehouse: Warehouse) -> DataFrame:
    """Evaluate `question` against the stored warehouse tables.

    If the dimension has unknown members but none of them has rows in the rollup, their total is null.
    """
    dimension = question.dimension
    rollup = warehouse.read(ROLLUP_TABLES[dimension])
    dim_df = warehouse.read(dimension.warehouse_name)
    return query_rollup(question, rollup, dim_df, has_placeholders=True)


def _raw_units(dimension: Dimension, raw: RawLayer) -> DataFrame:
    """Compute the fact table's `units` per key from the raw lines.

    This dimension's duplicate key counts are applied after aggregation to avoid a per-line lookup.
    """
    key = dimension.line_key
    duplicates_by_dimension = find_duplicate_keys(raw)
    duplicate_counts = duplicates_by_dimension.pop(dimension, None)
    lines = with_row_weights(fill_line_nulls(raw.sales), duplicates_by_dimension)
    units_by_key = lines.groupBy(key).agg(
        weighted_sum("ss_quantity", WEIGHT_COLUMN).alias("units")
    )
    if duplicate_counts is None:
        return units_by_key
    return units_by_key.join(duplicate_counts, key, "left").selectExpr(
        key, "units * coalesce(count, 1) AS units"
    )


def query_raw(question: Question, raw: RawLayer) -> DataFrame:
    """Compute the warehouse's result without building it, in one column-pruned scan of the raw lines."""
    dimension = question.dimension
    dim_df = dimension.by_line_key(raw.read(dimension.table), *dimension.names)
    return question.answer(_raw_units(dimension, raw), dim_df, has_placeholders=False)


def top_products(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 10 named products by units sold."""
    return query_raw(QUESTIONS["top_products"], RawLayer(spark, location))


def top_stores(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 3 named stores by units sold."""
    return query_raw(QUESTIONS["top_stores"], RawLayer(spark, location))


def top_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 20 customers by units purchased, among those with a known first and last name."""
    return query_raw(QUESTIONS["top_customers"], RawLayer(spark, location))


def unknown_products(spark: SparkSession, location: str) -> DataFrame:
    """Return the total units sold of products whose name is unknown."""
    return query_raw(QUESTIONS["unknown_products"], RawLayer(spark, location))


def unknown_stores(spark: SparkSession, location: str) -> DataFrame:
    """Return the total units sold by stores whose name is unknown."""
    return query_raw(QUESTIONS["unknown_stores"], RawLayer(spark, location))


def unknown_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return the total units purchased by customers whose first and last name are both unknown."""
    return query_raw(QUESTIONS["unknown_customers"], RawLayer(spark, location))
