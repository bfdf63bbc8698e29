"""Imputation of missing sale line values from other lines on the ticket and other columns in the row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.plans.quality.validation import REQUIRED_AMOUNTS
from tillhouse.sources.raw import RawLayer

TICKET = "ss_ticket_number"
TICKET_KEYS = ("ss_sold_date_sk", "ss_store_sk", "ss_customer_sk")

# (result, left operand, operator, right operand), in priority order.
EQUATIONS = (
    ("ss_ext_wholesale_cost", "ss_quantity", "*", "ss_wholesale_cost"),
    ("ss_ext_list_price", "ss_quantity", "*", "ss_list_price"),
    ("ss_ext_sales_price", "ss_quantity", "*", "ss_sales_price"),
    ("ss_ext_list_price", "ss_ext_discount_amt", "+", "ss_ext_sales_price"),
    ("ss_ext_sales_price", "ss_net_paid", "+", "ss_coupon_amt"),
    ("ss_net_paid_inc_tax", "ss_net_paid", "+", "ss_ext_tax"),
    ("ss_net_paid", "ss_net_profit", "+", "ss_ext_wholesale_cost"),
)

MAX_CENTS = 9_999_999


def repair_lines(lines: DataFrame) -> DataFrame:
    """Fill nulls that can be inferred unambiguously and add a `repaired_count` column.

    A missing date, store or customer key is copied from the ticket's other lines if they all agree. Amounts are
    derived iteratively from the first equation with one unknown and an exact solution. Other values are unchanged.
    """
    null_count = F.expr(
        " + ".join(f"int({name} IS NULL)" for name in (*TICKET_KEYS, *REQUIRED_AMOUNTS))
    )
    repaired = _derive_missing_amounts(
        _fill_ticket_keys(lines.withColumn("_nulls", null_count))
    )
    return repaired.select(
        *lines.columns, (F.col("_nulls") - null_count).alias("repaired_count")
    )


def _fill_ticket_keys(lines: DataFrame) -> DataFrame:
    """Fill null keys from other lines on the same ticket, joining back only tickets with fillable keys."""
    fill_exprs = {
        f"_{key}": F.when(
            (F.min(key) == F.max(key)) & (F.count(key) < F.count("*")), F.min(key)
        )
        for key in TICKET_KEYS
    }
    tickets = lines.groupBy(TICKET).agg(
        *(expr.alias(name) for name, expr in fill_exprs.items())
    )
    joined = lookup(lines, tickets.dropna("all", subset=list(fill_exprs)), TICKET)
    return joined.withColumns({key: F.coalesce(key, f"_{key}") for key in TICKET_KEYS})


def _derive_missing_amounts(lines: DataFrame) -> DataFrame:
    """Solve for nulls in an array of the quantity and the amounts in cents. Each equation fills at most one null."""
    dtypes = dict(lines.dtypes)
    scales = {name: 1 if name == "ss_quantity" else 100 for name in REQUIRED_AMOUNTS}
    initial_values = F.array(
        *((F.col(name) * scale).cast("bigint") for name, scale in scales.items())
    )
    solved = F.aggregate(
        F.sequence(F.lit(1), F.lit(len(EQUATIONS))),
        initial_values,
        lambda acc, _: _fill_one_null(acc),
    )
    has_nulls = F.expr(" OR ".join(f"{name} IS NULL" for name in scales))
    fill_exprs = {
        name: F.expr(
            f"coalesce({name}, CAST(_solved[{index}] * {1 / scale} AS {dtypes[name]}))"
        )
        for index, (name, scale) in enumerate(scales.items())
    }
    return lines.withColumn("_solved", F.when(has_nulls, solved)).withColumns(
        fill_exprs
    )


def _fill_one_null(values: Column) -> Column:
    def divide_exact(dividend: Column, divisor: Column) -> Column:
        return F.when(
            F.try_mod(dividend, divisor) == 0, F.call_function("div", dividend, divisor)
        )

    candidates = []
    for *names, operator, right_name in EQUATIONS:
        indices = [REQUIRED_AMOUNTS.index(name) for name in (*names, right_name)]
        result, left, right = (values[index] for index in indices)
        if operator == "*":
            solutions = (
                left * right,
                divide_exact(result, right),
                divide_exact(result, left),
            )
        else:
            solutions = left + right, result - right, result - left
        for index, solution in zip(indices, solutions):
            can_fill = values[index].isNull() & (F.abs(solution) <= MAX_CENTS)
            padding = F.array_repeat(F.lit(None).cast("bigint"), index)
            candidates.append(F.when(can_fill, F.concat(padding, F.array(solution))))
    return F.coalesce(
        F.zip_with(
            values, F.coalesce(*candidates), lambda old, new: F.coalesce(old, new)
        ),
        values,
    )


def sale_line_repair(spark: SparkSession, location: str) -> DataFrame:
    """Return the raw sale lines with missing keys filled from their tickets and missing amounts derived."""
    return repair_lines(RawLayer(spark, location).sales)
