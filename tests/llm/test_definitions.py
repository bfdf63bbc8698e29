"""Test queries that have a SQL definition against that definition on the sample corpus."""

import duckdb
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tillhouse.definitions import sql_definition
from tillhouse.llm.queries import exact_copy_groups, near_copy_groups

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.mark.parametrize("query", [exact_copy_groups, near_copy_groups])
def test_query_matches_sql_definition(spark, corpus_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            query(spark, corpus_dir),
            pa.table(connection.sql(sql_definition(query.__name__))),
        )
