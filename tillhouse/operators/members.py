"""Helpers for splitting dimension members by whether facts reference them."""

from pyspark.sql import DataFrame

from tillhouse.operators.lookup import lookup, materialize_for_size_estimate


def referenced_members(dim_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return dimension rows matching the distinct keys in `keys_df`, plus a null-filled row per unmatched key."""
    keys_df, (key_col,) = materialize_for_size_estimate(keys_df), keys_df.columns
    unmatched_keys = keys_df.join(
        dim_df.select(key_col).distinct(), key_col, "left_anti"
    )
    matched_df = lookup(dim_df, keys_df, key_col, "left_semi").select(*dim_df.columns)
    return matched_df.unionByName(unmatched_keys, allowMissingColumns=True)


def unreferenced_members(dim_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return dimension rows with no match in `keys_df`, including all rows with a null key."""
    (key_col,) = keys_df.columns
    return lookup(dim_df, keys_df, key_col, "left_anti").select(*dim_df.columns)


def member_counts(dim_df: DataFrame, key_col: str, *columns: str) -> DataFrame:
    """Count dimension rows grouped by `key_col` and `columns`, excluding null keys."""
    return dim_df.dropna(subset=key_col).groupBy(key_col, *columns).count()
