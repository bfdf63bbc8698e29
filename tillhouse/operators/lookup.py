"""Lookup joins that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import quoted
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizes import (
    estimate_size_in_bytes,
    fits_broadcast_threshold,
    is_plain_scan,
)

# Hot keys are detected by sampling. The sample affects only partitioning, never the join result.
HOT_KEY_SAMPLE = 0.01
MIN_SAMPLED_ROWS = 20

# Salted splits of a hot key hash to arbitrary partitions, so they must be small to balance the load.
SPLITS_PER_PARTITION = 16

# The Bloom filter has one 64-bit word per BYTES_PER_BLOOM_WORD bytes of table (a few keys), up to MAX_BLOOM_WORDS.
BYTES_PER_BLOOM_WORD = 16
MAX_BLOOM_WORDS = 2**19

LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a skew-aware equivalent of `df.join(lookup_df, on, how)`.

    If `lookup_df` fits the broadcast threshold, it is broadcast and `df` is not shuffled. Otherwise both
    sides are shuffled: hot keys, including null, are salted across several tasks, and only their lookup
    rows are replicated. Detecting hot keys takes an extra scan of the join keys in `df`, so materialize
    it first if it is expensive to compute. A stream can't be sampled in advance: join each micro-batch
    instead if the lookup table may be large.
    """
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(f"A lookup is one of {LOOKUP_JOIN_TYPES}, not '{how}'")
    keys = [on] if isinstance(on, str) else list(on)
    lookup_df = materialize_for_size_estimate(lookup_df)
    if fits_broadcast_threshold(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    hot_df = None if df.isStreaming else _find_skewed_keys(df, keys)
    if hot_df is None:
        return df.join(lookup_df, keys, how)

    def add_salt_counts(side: DataFrame) -> DataFrame:
        return side.join(
            F.broadcast(hot_df),
            [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in keys],
            "left",
        )

    # Salt by input partition ID rather than a random number, so that task retries are deterministic.
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = add_salt_counts(df).withColumn(
        "_salt", F.spark_partition_id() % num_salts
    )
    replicated = add_salt_counts(lookup_df).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop(*hot_df.columns)
        .join(replicated.drop(*hot_df.columns), [*keys, "_salt"], how)
        .drop("_salt")
    )


def sparse_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a `lookup` optimized for a materialized `df` with few matching rows.

    Rows ruled out by a Bloom filter are not shuffled, even if the lookup table is large.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup_df = materialize_for_size_estimate(lookup_df)
    if fits_broadcast_threshold(lookup_df):
        return lookup(df, lookup_df, keys, how)
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, keys)
    joined_df = lookup(candidates_df, lookup_df, keys, how)
    return (
        joined_df
        if how in ("inner", "left_semi")
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `lookup_df` on `keys` and rows that cannot.

    Uses a broadcast Bloom filter of bounded size. Beyond roughly ten million keys it saturates and most rows pass.
    """
    num_words = min(
        estimate_size_in_bytes(lookup_df) // BYTES_PER_BLOOM_WORD + 1, MAX_BLOOM_WORDS
    )
    hash_sql = f"xxhash64({', '.join(map(quoted, keys))})"
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 18), {num_words})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    lookup_keys = lookup_df.select(
        *(F.col(key).try_cast(df.schema[key].dataType).alias(key) for key in keys)
    )
    bloom = lookup_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom), may_match, "left_semi"), df.join(
        F.broadcast(bloom), may_match, "left_anti"
    )


def anti_join_large_table(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join `df` against a potentially much larger `lookup_df`. `keys` must be unique on both sides.

    An anti join can broadcast only its right side, so a large `lookup_df` is first semi joined to the keys
    in `df`. This takes one scan and no shuffle if `df` is small.
    """
    if not fits_broadcast_threshold(lookup_df):
        lookup_df = lookup_df.join(df, list(keys), "left_semi")
    return df.join(lookup_df, list(keys), "left_anti")


def build_range_filter(df: DataFrame, group_col: str, value_col: str) -> Column:
    """Build a data-skipping predicate from the min and max of `value_col` per low-cardinality `group_col`."""
    ranges = df.groupBy(group_col).agg(F.min(value_col), F.max(value_col)).collect()
    conditions = (
        (F.col(group_col) == group) & F.col(value_col).between(low, high)
        for group, low, high in ranges
    )
    return reduce(or_, conditions, F.lit(False))


def materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize `df` if that is the only way to tell whether it is small enough to broadcast.

    Spark's size estimates for filters, joins and aggregates are far too high.
    """
    return df if fits_broadcast_threshold(df) or is_plain_scan(df) else materialize(df)


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys that fill over half a shuffle partition and their salt counts (`_salts`), or None if none do.

    The result has fewer than two keys per partition, regardless of data size.
    """
    spark = df.sparkSession
    counts = df.select(*keys).sample(HOT_KEY_SAMPLE, seed=0).groupBy(*keys).count()
    partitions_filled = (
        F.col("count") / counts.agg(F.sum("count")).scalar() * shuffle_partitions(spark)
    )
    num_salts = F.ceil(partitions_filled * SPLITS_PER_PARTITION).cast("int")
    hot_df = materialize(
        counts.filter(
            (F.col("count") >= MIN_SAMPLED_ROWS) & (partitions_filled > 0.5)
        ).select(
            *(F.col(key).alias(f"_hot_{key}") for key in keys),
            num_salts.alias("_salts"),
        )
    )
    return None if hot_df.isEmpty() else hot_df
