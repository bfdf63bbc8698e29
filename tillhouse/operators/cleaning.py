"""Null replacement with type-specific defaults."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tillhouse.functions.defaults import default_literal
from tillhouse.functions.text import quoted


def fill_nulls(df: DataFrame, key_cols: Collection[str] = ()) -> DataFrame:
    """Replace nulls with type-specific defaults, preserving column names and types.

    The defaults are -1 for `key_cols`; 0 for other integers, decimals and floats; 'UNKNOWN' for strings;
    and 1990-01-01 for dates. Doubles, booleans, timestamps and nested types are left unchanged.
    """
    missing_cols = set(key_cols).difference(df.columns)
    if missing_cols:
        raise ValueError(
            f"Key columns not in the table: {', '.join(sorted(missing_cols))}"
        )
    exprs = []
    for field in df.schema:
        name = quoted(field.name)
        default = default_literal(field, key_cols)
        exprs.append(f"coalesce({name}, {default}) AS {name}" if default else name)
    return df.selectExpr(*exprs)
