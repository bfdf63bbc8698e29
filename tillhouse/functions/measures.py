"""Sum and average expressions for quantities and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(7,2)"
MONEY_TOTAL = "decimal(17,2)"
MONEY_MEAN = "decimal(11,6)"


def sum_or_zero(column: Column | str) -> Column:
    """Sum the column, returning 0 if all values are null."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_money(column: Column | str) -> Column:
    """Sum monetary amounts or subtotals, returning 0.00 if all values are null."""
    return sum_or_zero(column).cast(MONEY_TOTAL)


def weighted_sum(column: str, weight_col: str) -> Column:
    """Sum an integer column, weighting each row by `weight_col`."""
    return F.expr(f"sum(bigint({column}) * {weight_col})")


def weighted_sum_money(column: str, weight_col: str) -> Column:
    """Like `weighted_sum`, for monetary amounts. Summing integer cents is exact and much faster than wide decimals.

    A double has ample precision for a seven-digit amount and is the fastest way to convert it to cents.
    """
    return F.expr(
        f"CAST(sum(bigint(rint(double({column}) * 100)) * {weight_col}) * 0.01 AS {MONEY_TOTAL})"
    )


def money_mean(total: str, count: str) -> Column:
    """Divide a monetary total by a positive count, rounding half away from zero to six decimal places.

    Spark's `avg` converts low-precision decimals to doubles, which can round ties incorrectly. Exact
    decimal division is slow, so it is skipped for the common case of single-row groups.
    """
    return F.expr(
        f"if({count} = 1, CAST({total} AS {MONEY_MEAN}), CAST({total} / {count} AS {MONEY_MEAN}))"
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is not positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )
