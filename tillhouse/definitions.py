"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each is stored in the `sql` directory next to its query's code and reads the raw tables as views named
`raw_store_sales`, `raw_item` and so on. They are written for clarity, not speed, and the tests
compare the Spark jobs' output against them. A `${name}` placeholder expands to the definition `name`.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _statement_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether `name` has a SQL definition. Approximate queries and trained models have none."""
    return name in _statement_files()


def sql_definition(name: str) -> str:
    """Return the SQL definition of `name` with its dependencies expanded recursively."""
    template = Template(_statement_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            dependency: sql_definition(dependency)
            for dependency in template.get_identifiers()
        }
    )
