"""Test block-based exact deduplication against a brute-force grouping by full text."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparison import to_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, sort_rows, random_text
from tillhouse.llm import exact_dedup
from tillhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

pytestmark = pytest.mark.usefixtures("side_by_side")

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in set(rows):
        groups[re.sub("[ \t-\r]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return sort_rows(
        (
            member[2],
            min(members)[2],
            len(members),
            member == min(members),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, members in groups.items()
        for member in members
    )


def generate_similar_texts():
    """Generate texts from a small alphabet so they share most blocks and block pairs. A third are identical."""
    rng = random.Random(0)
    texts = ["".join(rng.choices("aé ", k=rng.randint(0, 9))) for _ in range(400)] + [
        "a éa éa é"
    ] * 200
    return list(enumerate(rng.sample(texts, len(texts))))


def test_duplicate_groups_match_brute_force(shuffling_spark):
    rows = generate_similar_texts()
    assert to_sorted_rows(
        find_exact_duplicates(make_documents(shuffling_spark, rows), block_bytes=3),
        *COLUMNS,
    ) == brute_force_duplicates(rows)


def test_hash_collisions_do_not_affect_results(shuffling_spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_sort_position", lambda value: F.xxhash64(value) % 2
    )
    rows = generate_similar_texts()
    assert to_sorted_rows(
        find_exact_duplicates(make_documents(shuffling_spark, rows), block_bytes=5),
        *COLUMNS,
    ) == brute_force_duplicates(rows)


def test_handles_edge_case_rows(spark):
    long_text = random_text(6, 40_000)
    rows = [
        *EDGE_CASE_ROWS,
        (20, long_text.replace(" ", "\n\n")),
        (21, long_text[:-1] + "?"),
        (22, "a text without an id"),
    ]
    assert to_sorted_rows(
        find_exact_duplicates(make_documents(spark, rows)), *COLUMNS
    ) == brute_force_duplicates(rows)


def test_keeps_longest_text_then_smallest_id_and_preserves_columns(spark):
    documents = make_documents(
        spark,
        [(1, "ab"), (3, "a b"), (2, "a\nb"), (2, "a\nb"), (4, "a\xa0b"), (5, "AB")],
    )
    deduplicated = drop_exact_duplicates(documents)
    assert (deduplicated.columns, to_sorted_rows(deduplicated, "doc_id")) == (
        documents.columns,
        [(2,), (4,), (5,)],
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents(spark, [])).count() == 0
