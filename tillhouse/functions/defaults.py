"""Default values for missing data throughout the warehouse."""

import datetime
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
)

# Sentinel values for null keys, strings and dates. Null numeric values default to 0.
UNKNOWN_KEY = -1
UNKNOWN = "UNKNOWN"
UNKNOWN_DATE = datetime.date(1990, 1, 1)


def default_literal(field: StructField, key_columns: Collection[str]) -> str | None:
    """Return the SQL expression used to fill nulls in `field`, or None if its type has no default."""
    if field.name in key_columns:
        value = UNKNOWN_KEY
    elif isinstance(field.dataType, IntegralType | DecimalType | FloatType):
        value = 0
    elif isinstance(field.dataType, StringType):
        value = UNKNOWN
    elif isinstance(field.dataType, DateType):
        value = UNKNOWN_DATE
    else:
        return None
    return f"CAST('{value}' AS {field.dataType.simpleString()})"


def key_or_unknown(column: Column | str) -> Column:
    """Replace null keys with -1."""
    return F.coalesce(column, F.lit(UNKNOWN_KEY))


def text_or_unknown(column: Column | str) -> Column:
    """Replace null strings with 'UNKNOWN'."""
    return F.coalesce(column, F.lit(UNKNOWN))


def date_or_unknown(column: Column | str) -> Column:
    """Replace null dates with 1990-01-01."""
    return F.coalesce(column, F.lit(UNKNOWN_DATE.isoformat()).cast("date"))


def is_unknown(column: Column | str) -> Column:
    """Return whether the value is null or exactly 'UNKNOWN'. Empty strings and other spellings are valid names."""
    return text_or_unknown(column) == UNKNOWN
