"""Unique, deterministic surrogate keys for names, assigned without a global sort or counter.

A name's key is its stable hash. Collisions are resolved by ranking the names within their hash bucket
and adding HASH_RANGE for each preceding name. Buckets hold only a few names at most, so the work is
evenly distributed at any cardinality.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.defaults import UNKNOWN, UNKNOWN_KEY, text_or_unknown
from tillhouse.functions.hashing import HASH_RANGE, stable_hash


def assign_surrogate_keys(df: DataFrame, name_col: str, key_col: str) -> DataFrame:
    """Return one (`name_col`, `key_col`) row per distinct name. Null maps to 'UNKNOWN', whose key is -1."""
    return _distinct_names(df, name_col).select(
        name_col, _surrogate_key_expr(name_col, F.lit(0)).alias(key_col)
    )


def extend_surrogate_keys(
    existing_df: DataFrame, incoming_df: DataFrame, name_col: str, key_col: str
) -> DataFrame:
    """Return (`name_col`, `key_col`) for incoming names missing from `existing_df`, assigning each an unused key."""
    incoming_names = _distinct_names(incoming_df, name_col)
    existing_buckets = (
        existing_df.select(name_col, key_col, stable_hash(name_col).alias("_bucket"))
        .join(incoming_names.select("_bucket"), "_bucket", "left_semi")
        .groupBy("_bucket")
        .agg(
            F.collect_list(name_col).alias("_stored_names"),
            (F.floor(F.max(key_col) / HASH_RANGE) + 1).alias("_taken"),
        )
    )
    return (
        incoming_names.join(existing_buckets, "_bucket", "left")
        .filter(
            F.col("_stored_names").isNull()
            | ~F.array_contains("_stored_names", F.col(name_col))
        )
        .select(
            name_col,
            _surrogate_key_expr(name_col, F.coalesce("_taken", F.lit(0))).alias(
                key_col
            ),
        )
    )


def _distinct_names(df: DataFrame, name_col: str) -> DataFrame:
    names = df.select(text_or_unknown(name_col).alias(name_col)).distinct()
    return names.withColumn("_bucket", stable_hash(name_col))


def _surrogate_key_expr(name_col: str, slot_offset: Column) -> Column:
    slot = (
        slot_offset
        + F.row_number().over(Window.partitionBy("_bucket").orderBy(name_col))
        - 1
    )
    return F.when(F.col(name_col) == UNKNOWN, UNKNOWN_KEY).otherwise(
        F.col("_bucket") + slot * HASH_RANGE
    )
