"""Column profiling for any DataFrame in a single scan."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from tillhouse.functions.text import quoted, text_literal


def profile_columns(
    df: DataFrame, **metrics: Callable[[StructField], str]
) -> DataFrame:
    """Return one row per column with its name, position, data type, row count and non-null count.

    Each additional metric is a function that maps a column's field to a SQL aggregate expression.
    """

    def build_stats_sql(position: int, field: StructField) -> str:
        exprs = {
            "column_name": text_literal(field.name),
            "column_position": position,
            "data_type": text_literal(field.dataType.simpleString()),
            "row_count": "count(*)",
            "value_count": f"count({quoted(field.name)})",
            **{name: metric(field) for name, metric in metrics.items()},
        }
        return (
            "struct("
            + ", ".join(f"{sql} AS {name}" for name, sql in exprs.items())
            + ")"
        )

    stats_sql = ", ".join(
        build_stats_sql(position, field) for position, field in enumerate(df.schema, 1)
    )
    return df.selectExpr(f"array({stats_sql}) AS columns").selectExpr("inline(columns)")
