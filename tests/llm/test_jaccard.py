"""Test the trie-based Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import to_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_words,
    sort_rows,
    random_text,
)
from tillhouse.llm import jaccard, set_trie
from tillhouse.llm.jaccard import drop_near_duplicates, find_jaccard_groups
from tillhouse.llm.set_trie import SetTrie
from tillhouse.llm.shingles import ordered_shingle_sets

pytestmark = pytest.mark.usefixtures("side_by_side")

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def shingles(text, shingle_size):
    words = re.findall(
        "[^ \t-\r]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def brute_force_groups(rows, words=5, percent=75):
    shingle_sets = [shingles(text, words) for _, text in rows]
    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if j != i
            and left
            and 100 * len(left & right) >= percent * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]

    def find_component_id(start):
        visited = frontier = {start}
        while (
            frontier := {neighbor for node in frontier for neighbor in adjacency[node]}
            - visited
        ):
            visited = visited | frontier
        return min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )

    return sort_rows(
        (row[0], len(shingle_sets[i]), find_component_id(i), len(adjacency[i]))
        for i, row in enumerate(rows)
    )


def generate_near_duplicates(seed):
    """Generate chained and independent edits near the threshold, exact duplicates, and texts sharing a long passage."""
    rng, texts = random.Random(seed), []
    for cluster in range(6):
        text = random_text(100 * seed + cluster, rng.choice([12, 60, 150]))
        for variant in range(rng.choice([2, 10, 40])):
            positions = rng.sample(range(len(text.split())), rng.randint(0, 3))
            texts.append(
                replace_words(text, positions, rng.choice(["common", f"own{variant}"]))
            )
            text = texts[-1] if cluster % 2 else text
    texts += [
        f"{random_text(1000 + n, rng.randint(0, 30))} {random_text(-1, 100)}"
        for n in range(60)
    ]
    return list(enumerate(rng.sample(texts, len(texts))))


small_sets = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=12,
)


@settings(deadline=None, database=None)
@given(small_sets, small_sets, st.sampled_from([30, 75, 100]))
def test_trie_search_matches_brute_force(indexed_sets, probe_sets, percent):
    def to_arrays(sets):
        # Expand each number to 20 elements so that the bitsets span multiple machine words.
        elements = [
            np.array([20 * n + offset for n in sorted(numbers) for offset in range(20)])
            for numbers, _ in sets
        ]
        return elements, np.array(
            [20 * (len(numbers) + num_unshared) for numbers, num_unshared in sets]
        )

    results = SetTrie(*to_arrays(indexed_sets)).similar(*to_arrays(probe_sets), percent)
    assert sorted(
        (set_id, probe_id) for set_id, matches in results for probe_id in matches
    ) == [
        (set_id, probe_id)
        for set_id, (left, left_unshared) in enumerate(indexed_sets)
        for probe_id, (right, right_unshared) in enumerate(probe_sets)
        if 100 * len(left & right)
        >= percent * (len(left | right) + left_unshared + right_unshared)
    ]


def test_trie_processes_probes_in_batches(monkeypatch):
    monkeypatch.setattr(set_trie, "PROBE_BYTES", 1)
    sets = [np.array([1, 2]), np.array([3]), np.array([1, 2])]
    sizes = np.array([2, 1, 2])
    results = SetTrie(sets[:1], sizes[:1]).similar(sets, sizes, 75)
    assert [probe_id for _, matches in results for probe_id in matches] == [0, 2]


@pytest.mark.parametrize("seed, cell_sets", [(1, 1024), (2, 4)])
def test_groups_and_links_match_brute_force_regardless_of_cell_size(
    shuffling_spark, seed, cell_sets
):
    rows = generate_near_duplicates(seed)
    groups = find_jaccard_groups(
        make_documents(shuffling_spark, rows), count_links=True, cell_sets=cell_sets
    )
    assert to_sorted_rows(groups, *COLUMNS) == brute_force_groups(rows)


def test_pruning_large_buckets_preserves_groups(spark):
    rows = generate_near_duplicates(5)
    groups = find_jaccard_groups(make_documents(spark, rows), cell_sets=3)
    assert to_sorted_rows(groups, *COLUMNS[:3]) == [
        row[:3] for row in brute_force_groups(rows)
    ]


@pytest.mark.parametrize(
    "places",
    [lambda n: [n % 100], lambda n: range(20 * (n % 5) + 5, 20 * (n % 5) + 14)],
    ids=["all alike", "joined only by the original"],
)
def test_comparisons_scale_linearly_for_skewed_group(spark, monkeypatch, places):
    original_compare = jaccard._compare
    comparison_counts = []

    def counting_compare(cells, cell_pairs, percent):
        comparison_counts.append(cell_pairs.count())
        return original_compare(cells, cell_pairs, percent)

    monkeypatch.setattr(jaccard, "_compare", counting_compare)
    rows = [
        (n, replace_words(random_text(0, 100), places(n), f"own{n}"))
        for n in range(999)
    ] + [(999, random_text(0, 100))]
    assert set(
        to_sorted_rows(
            find_jaccard_groups(make_documents(spark, rows), cell_sets=16),
            "component_id",
        )
    ) == {(0,)}
    assert sum(comparison_counts) <= 2 * 63


@pytest.mark.parametrize("count_links", [False, True])
def test_custom_shingle_size_and_threshold_on_overlapping_sets(spark, count_links):
    rng = random.Random(3)
    rows = [
        (n, " ".join(f"w{rng.randrange(40)}" for _ in range(rng.randint(1, 7))))
        for n in range(300)
    ]
    groups = find_jaccard_groups(
        make_documents(spark, rows), 1, 50, count_links, cell_sets=4
    )
    num_columns = 4 if count_links else 3
    assert to_sorted_rows(groups, *COLUMNS[:num_columns]) == [
        row[:num_columns] for row in brute_force_groups(rows, 1, 50)
    ]


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, replace_words(random_text(6, 40_000), range(0, 40_000, 50))),
        (21, "  WORD\n"),
        (22, "a b c d e f g"),
        (23, "a b c d e f g h"),
        (24, "É"),
        (25, "é"),
    ]
    assert to_sorted_rows(
        find_jaccard_groups(make_documents(spark, rows), count_links=True), *COLUMNS
    ) == brute_force_groups(rows)


def test_shingle_order_is_independent_of_batch_size(spark):
    documents = make_documents(spark, generate_near_duplicates(4))
    assert to_sorted_rows(
        ordered_shingle_sets(documents, 5, 75, 4000)
    ) == to_sorted_rows(ordered_shingle_sets(documents, 5, 75))


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = random_text(0, 100)
    documents = make_documents(
        spark,
        [
            (3, text),
            (2, replace_words(text, [0])),
            (2, replace_words(text, [0])),
            (5, ""),
            (6, ""),
        ],
    )
    deduplicated = drop_near_duplicates(documents)
    assert (deduplicated.columns, to_sorted_rows(deduplicated, "doc_id")) == (
        documents.columns,
        [(2,), (5,), (6,)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, rows):
    assert to_sorted_rows(
        find_jaccard_groups(make_documents(spark, rows), count_links=True), *COLUMNS
    ) == brute_force_groups(rows)
