"""Test keeping and dropping documents by key."""

import re

import pytest

from tests.comparison import to_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, sort_rows, random_text
from tillhouse.llm.corpus import (
    BLOOM_FILTER_ROWS,
    drop_documents,
    keep_documents,
    select_keyed_texts,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

ROWS = [*EDGE_CASE_ROWS, *((100 + n, random_text(n, 3)) for n in range(300))]


@pytest.mark.parametrize("filter_rows", [1, 8, BLOOM_FILTER_ROWS])
@pytest.mark.parametrize("rejected", [[], ROWS[::2]], ids=["none", "half"])
def test_drops_only_rejected_documents_regardless_of_bloom_filter_size(
    shuffling_spark, rejected, filter_rows
):
    documents = make_documents(shuffling_spark, ROWS)
    filtered = drop_documents(
        documents,
        select_keyed_texts(make_documents(shuffling_spark, rejected)),
        filter_rows,
    )
    assert filtered.dtypes == documents.dtypes
    assert to_sorted_rows(filtered, "doc_id", "text") == sort_rows(
        row for row in ROWS if row not in rejected
    )


def test_deduplicates_map_side_before_single_text_shuffle(shuffling_spark, capsys):
    documents = make_documents(shuffling_spark, [*ROWS, *[ROWS[0]] * 200])
    filtered = keep_documents(
        documents, select_keyed_texts(make_documents(shuffling_spark, ROWS[::2]))
    )
    assert to_sorted_rows(filtered, "doc_id", "text") == sort_rows(set(ROWS[::2]))
    filtered.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2 and re.search(
        r"Exchange.*\n.*partial_first", plan
    )
