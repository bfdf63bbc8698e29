"""Declarative rollups with a count, exact distinct counts, sums and means."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    MONEY,
    MONEY_MEAN,
    MONEY_TOTAL,
    money_mean,
    sum_or_zero,
    weighted_sum_money,
    weighted_sum,
)
from tillhouse.sources.parquet import Schema


@dataclass(frozen=True)
class RollupSpec:
    """The aggregates to compute for each combination of the `group` columns.

    `counted` produces `count_X`. The `distinct` columns must share a type, and each produces `cnt_dist_X`.
    The `measures` must be integer or money columns, and each produces `sum_X` and `avg_X`.
    """

    group: tuple[str, ...]
    counted: str
    distinct: tuple[str, ...]
    measures: tuple[str, ...]

    @property
    def inputs(self) -> list[str]:
        return list(
            dict.fromkeys([*self.group, self.counted, *self.distinct, *self.measures])
        )

    @property
    def count_column(self) -> str:
        return f"count_{self.counted}"

    @property
    def distinct_columns(self) -> list[str]:
        return [f"cnt_dist_{name}" for name in self.distinct]

    @property
    def sum_columns(self) -> list[str]:
        return [f"sum_{name}" for name in self.measures]

    def schema(self, source_schema: Schema) -> Schema:
        """Derive the rollup's output schema from the source table's schema."""
        is_money = {name: source_schema[name] == MONEY for name in self.measures}
        return {
            **{name: source_schema[name] for name in self.group},
            **dict.fromkeys([self.count_column, *self.distinct_columns], "bigint"),
            **{
                f"sum_{name}": MONEY_TOTAL if money else "bigint"
                for name, money in is_money.items()
            },
            **{
                f"avg_{name}": MONEY_MEAN if money else "double"
                for name, money in is_money.items()
            },
        }


def roll_up(df: DataFrame, spec: RollupSpec, weight: str = "1") -> DataFrame:
    """Aggregate `df` according to `spec`, counting each row `weight` times. Nulls must already be filled.

    Several distinct counts in one aggregation would make Spark shuffle every sum once per distinct
    value. Instead, sums are partially aggregated before their shuffle, and distinct counts shuffle only
    narrow rows keyed by group and value, so a group of any size is distributed across all tasks. Each
    distinct count is the group's row count minus its duplicates, so unique values need no further shuffle.
    """
    return with_distinct_counts(sum_measures(df, spec, weight), df, spec)


def with_distinct_counts(
    totals: DataFrame, df: DataFrame, spec: RollupSpec
) -> DataFrame:
    """Add distinct counts and means to `totals`, the `sum_measures` result for `df`. No weights are needed."""
    duplicates = (
        _explode_distinct_columns(df, spec)
        .groupBy(*spec.group, "position", "value")
        .count()
        .filter(F.col("count") > 1)
    )
    duplicate_counts = _sum_by_position(duplicates, spec, F.col("count") - 1)
    distinct_counts = {
        name: F.col("_rows") - F.zeroifnull(name) for name in spec.distinct_columns
    }
    return with_means(
        totals.join(duplicate_counts, list(spec.group), "left").withColumns(
            distinct_counts
        ),
        spec,
    )


def sum_measures(df: DataFrame, spec: RollupSpec, weight: str = "1") -> DataFrame:
    """Compute each group's weighted count and sums, plus its unweighted row count as `_rows`."""
    dtypes = dict(df.dtypes)
    count = weighted_sum(f"isnotnull({spec.counted})", weight).alias(spec.count_column)

    def build_sum_expr(name: str) -> Column:
        if dtypes[name] != MONEY:
            return weighted_sum(name, weight)
        # Without weights, Spark already sums these low-precision decimals as integer cents.
        return F.sum(name) if weight == "1" else weighted_sum_money(name, weight)

    sums = [
        build_sum_expr(name).alias(column)
        for name, column in zip(spec.measures, spec.sum_columns)
    ]
    return df.groupBy(*spec.group).agg(F.count("*").alias("_rows"), count, *sums)


def scale_measures(totals: DataFrame, spec: RollupSpec, factor: Column) -> DataFrame:
    """Multiply the weighted count and sums from `sum_measures` by `factor`, preserving their types."""
    dtypes = dict(totals.dtypes)
    additive_cols = [spec.count_column, *spec.sum_columns]
    return totals.withColumns(
        {name: (F.col(name) * factor).cast(dtypes[name]) for name in additive_cols}
    )


def distinct_values(df: DataFrame, spec: RollupSpec) -> DataFrame:
    """Return distinct (group, `position`, `value`) rows, where `position` is a column's index in `spec.distinct`."""
    return _explode_distinct_columns(df, spec).distinct()


def count_distinct_values(values_df: DataFrame, spec: RollupSpec) -> DataFrame:
    """Compute each group's distinct counts from the output of `distinct_values`."""
    return _sum_by_position(values_df, spec, F.lit(1))


def _explode_distinct_columns(df: DataFrame, spec: RollupSpec) -> DataFrame:
    return df.select(
        *spec.group, F.posexplode(F.array(*spec.distinct)).alias("position", "value")
    )


def _sum_by_position(
    values_df: DataFrame, spec: RollupSpec, amount: Column
) -> DataFrame:
    agg_exprs = [
        sum_or_zero(F.when(F.col("position") == position, amount)).alias(name)
        for position, name in enumerate(spec.distinct_columns)
    ]
    return values_df.groupBy(*spec.group).agg(*agg_exprs)


def merge_rollups(partials: Sequence[DataFrame], spec: RollupSpec) -> DataFrame:
    """Merge partial rollups by adding their counts and sums per group, using the column types of the first.

    Later partials may omit columns. Their distinct counts must cover values that no other partial counted.
    """
    dtypes = dict(partials[0].dtypes)
    unioned_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), partials
    )
    additive_cols = [spec.count_column, *spec.distinct_columns, *spec.sum_columns]
    agg_exprs = [
        F.sum(column).cast(dtypes[column]).alias(column) for column in additive_cols
    ]
    return with_means(unioned_df.groupBy(*spec.group).agg(*agg_exprs), spec)


def with_means(totals: DataFrame, spec: RollupSpec) -> DataFrame:
    """Compute means from the counts and sums, and select the final rollup columns."""
    dtypes = dict(totals.dtypes)
    count_col = spec.count_column
    means = []
    for name, sum_col in zip(spec.measures, spec.sum_columns):
        mean = (
            money_mean(sum_col, count_col)
            if dtypes[sum_col] == MONEY_TOTAL
            else F.col(sum_col) / F.col(count_col)
        )
        means.append(mean.alias(f"avg_{name}"))
    return totals.select(
        *spec.group, count_col, *spec.distinct_columns, *spec.sum_columns, *means
    )
