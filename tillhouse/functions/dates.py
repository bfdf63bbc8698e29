"""Date arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_number(date_col: Column | str) -> Column:
    """Return a month index counted from year 0, for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)
