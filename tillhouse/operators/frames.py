"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import shuffle_partitions

# Maximum length of a sequence that one task generates for one input row.
NUMBERS_PER_BLOCK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` into the full number of shuffle partitions before a step with high fan-out.

    Adaptive query execution sizes partitions by their input and would give such a step too few tasks.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def explode_range(df: DataFrame, end: Column, output_col: str) -> DataFrame:
    """Repeat each row with `output_col` running from 1 to `end` inclusive. Large ranges are split across tasks."""
    block_start = F.explode(F.sequence(F.lit(1), end, F.lit(NUMBERS_PER_BLOCK)))
    blocks = spread(
        df.filter(end >= 1).withColumn("_first", block_start), *df.columns, "_first"
    )
    numbers = F.sequence(
        "_first", F.least(F.col("_first") + (NUMBERS_PER_BLOCK - 1), end)
    )
    return blocks.select(*df.columns, F.explode(numbers).alias(output_col))
