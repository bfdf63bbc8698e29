"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names chosen to collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = "key value name place size words seed ids score kept spans start content path a.b".split()


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate `num_words` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "changed") -> str:
    """Replace the word at each given position with `prefix` followed by that position."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


# Covers null and duplicate ids, duplicate rows, and null, empty, blank, special-character and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\x0b\x0c"),
    (4, "Word"),
    (5, "naïve café ☕ 日本語のテキスト 😀 \x00 İstanbul ▁ <s> end"),
    (6, random_text(6, 40_000)),
    (7, "a row that comes twice with six more words"),
    (7, "a row that comes twice with six more words"),
    (8, "one id"),
    (8, "with two texts"),
    (None, "a text without an id"),
    (None, None),
    (-9, "x" * 30_000),
    (2**62, "1234567890 !?"),
]


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], **column_types: str
) -> DataFrame:
    """Create a multi-partition DataFrame with the given Arrow column types, adding `CLASHING_COLUMNS`."""
    rows = list(rows)
    columns = {
        name: pa.array([row[i] for row in rows], data_type)
        for i, (name, data_type) in enumerate(column_types.items())
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CLASHING_COLUMNS
        if name not in column_types
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` pairs."""
    return make_dataframe(spark, rows, doc_id="int64", text="string")


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of `to_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
