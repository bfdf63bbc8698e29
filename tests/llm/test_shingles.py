"""Tests for shingle counting with direct and relay routing."""

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, replace_words, random_text
from tillhouse.llm.shingles import ordered_shingle_sets

pytestmark = pytest.mark.usefixtures("side_by_side")


def collect_shingle_sets(documents, **routing_options):
    return sorted(
        ordered_shingle_sets(documents, 5, 75, **routing_options).collect(),
        key=lambda row: row.key,
    )


@pytest.mark.parametrize("lot_bytes", [2_000, 10**9])
def test_relay_routing_matches_direct_routing(shuffling_spark, lot_bytes):
    near_duplicates = [
        (100 + n, replace_words(random_text(n % 7, 80), [n % 80], f"copy{n}"))
        for n in range(150)
    ]
    shared_passage_rows = [
        (300 + n, f"{random_text(-1, 60)} {random_text(300 + n, n % 30)}")
        for n in range(150)
    ]
    documents = make_documents(
        shuffling_spark, [*EDGE_CASE_ROWS, *near_duplicates, *shared_passage_rows]
    )
    direct_rows = collect_shingle_sets(documents, lot_bytes=lot_bytes)
    assert 200 < sum(row.shared is not None for row in direct_rows) < 300
    assert (
        collect_shingle_sets(documents, lot_bytes=lot_bytes, direct_buckets=0)
        == direct_rows
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, random_text(1, 50)), (2, random_text(2, 50))]],
    ids=len,
)
def test_relay_routing_handles_empty_input_and_no_shared_shingles(spark, rows):
    assert [
        row.shared
        for row in collect_shingle_sets(make_documents(spark, rows), direct_buckets=0)
    ] == [None] * len(rows)
