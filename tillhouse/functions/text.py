"""Text helpers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(column: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters, returning null if the result is empty.

    Non-ASCII letters keep their case, so the result doesn't depend on locale or Unicode version.
    """
    return F.nullif(
        F.translate(F.trim(column), ascii_uppercase, ascii_lowercase), F.lit("")
    )


def quoted(name: str) -> str:
    """Quote a column, table or database name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote the text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
