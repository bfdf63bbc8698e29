"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same raw tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillhouse.definitions import sql_definition

# Maps each warehouse table to the name of its SQL definition.
TABLE_DEFINITIONS = {
    "d_customer": "dim_customer",
    "d_date_dim": "dim_date",
    "d_item": "dim_item",
    "d_store": "dim_store",
    "d_item_category": "dim_item_category",
    "d_store_city": "dim_store_city",
    "d_store_country": "dim_store_country",
    "f_store_sales": "fact_store_sales",
    "d_customer_invalid": "audit_customer",
    "d_date_dim_invalid": "audit_date",
    "d_item_invalid": "audit_item",
    "d_store_invalid": "audit_store",
    "a_store_sales_store_lvl": "rollup_store_daily",
    "a_store_sales_customer_lvl": "rollup_customer_daily",
    "a_store_sales_item_lvl": "rollup_item_daily",
    "a_store_sales_store_quantity_ma": "store_quantity_ma",
}


def run_sql(location: str, query: str) -> pa.Table:
    """Run the query in DuckDB, with a view registered for each Parquet table at `location`."""
    with duckdb.connect() as connection:
        for path in Path(location).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field, actual_col, expected_col in zip(
        actual.schema, actual.columns, expected.columns
    ):
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def assert_matches_definition(actual: DataFrame, location: str, name: str) -> None:
    """Assert that `actual` matches the result of the library's SQL definition `name`."""
    assert_same_rows(actual, run_sql(location, sql_definition(name)))


def to_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, optionally selecting only `columns`."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def count_written_rows(directory: Path) -> int:
    """Count the rows in all Parquet files under `directory`, including files no longer in use."""
    return sum(pq.read_metadata(path).num_rows for path in directory.rglob("*.parquet"))


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return count_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())
