"""Test spaced-seed decontamination against a brute-force comparison of all alignments."""

import random
import re
from itertools import combinations

import pytest

from tests.comparison import to_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_words,
    random_text,
    make_dataframe,
)
from tillhouse.llm.decontamination import (
    SEED_MASKS,
    find_benchmark_overlaps,
    contamination_report,
    drop_contaminated,
)
from tillhouse.llm.queries import benchmark_contamination

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_benchmark(spark, rows):
    return make_dataframe(spark, rows, item_id="int64", text="string")


def overlaps(doc_text, item_text):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", text.lower()) for text in (doc_text, item_text)
    )
    if len(item_words) < 8:
        return bool(item_words) and doc_words == item_words
    window = min(len(item_words), 16)
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= shift + i < len(doc_words) and doc_words[shift + i] == word
            for i, word in enumerate(item_words)
        ]
        if any(
            sum(matches[start : start + window]) >= window - (window - 7) // 3
            for start in range(len(item_words))
        ):
            return True
    return False


@pytest.mark.parametrize("window", range(8, 17))
def test_seed_masks_cover_all_allowed_substitutions(window):
    for replaced_positions in combinations(range(window), (window - 7) // 3):
        assert any(
            all(
                bit == "0" or start + offset not in replaced_positions
                for offset, bit in enumerate(mask)
            )
            for mask in SEED_MASKS
            for start in range(window - len(mask) + 1)
        )


@pytest.mark.parametrize("max_broadcast_seeds", [0, 10_000])
def test_overlaps_match_brute_force(shuffling_spark, max_broadcast_seeds):
    rng = random.Random(0)
    items = [
        (n, random_text(n, length))
        for n, length in enumerate([3, 8, 10, 14, 16, 25, 50])
    ]
    documents = []
    for doc_id in range(200):
        words = rng.choice(items)[1].split()[rng.choice([0, 0, 2]) :]
        leaked_text = replace_words(
            " ".join(words),
            [i for i in range(len(words)) if rng.random() < doc_id % 4 * 0.12],
        )
        prefix, suffix = (
            random_text(1000 * side + doc_id, rng.choice([0, 9])) for side in (1, 2)
        )
        documents.append(
            (doc_id, f"{prefix} {leaked_text.upper().replace(' ', ', ')} {suffix}")
        )
    expected = [
        (doc_id, item_id)
        for doc_id, text in documents
        for item_id, item_text in items
        if overlaps(text, item_text)
    ]
    assert 50 < len(expected) < 150
    tables = make_documents(shuffling_spark, documents), make_benchmark(
        shuffling_spark, items
    )
    assert (
        to_sorted_rows(
            find_benchmark_overlaps(*tables, max_broadcast_seeds), "doc_id", "item_id"
        )
        == expected
    )


def test_locates_passage_with_every_sixth_word_replaced(spark):
    item_text = random_text(0, 40)
    documents = make_documents(
        spark,
        [
            (
                1,
                f"{random_text(1, 100)} {replace_words(item_text, range(5, 40, 6))} {random_text(2, 9)}",
            )
        ],
    )
    matches = find_benchmark_overlaps(
        documents, make_benchmark(spark, [(7, item_text)])
    )
    assert to_sorted_rows(matches.drop("key")) == [(1, 7, 100, 139, 34)]


def test_ignores_isolated_word_matches_between_matching_spans(spark):
    item_text = random_text(0, 70)
    documents = make_documents(
        spark, [(1, replace_words(item_text, set(range(20, 50)) - {35}))]
    )
    matches = find_benchmark_overlaps(
        documents, make_benchmark(spark, [(7, item_text)])
    )
    assert to_sorted_rows(matches.drop("key")) == [(1, 7, 0, 69, 40)]


def test_plan_scans_documents_once_and_never_shuffles_text(spark, corpus_dir, capsys):
    tables = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    find_benchmark_overlaps(*tables).explain("formatted")
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert plan.count("documents.parquet") == 1 and "Python" not in plan
    assert shuffle_inputs and not re.search(
        r"\b(text|words|passage)#", " ".join(shuffle_inputs)
    )


def test_handles_edge_case_rows(spark):
    suffix = " ".join(random_text(6, 40_000).split()[-20:])
    items = [
        (1, suffix),
        (1, suffix),
        (None, suffix),
        (2, None),
        (3, ""),
        (4, "WORD!"),
        (5, "that comes twice"),
    ]
    documents = make_documents(spark, EDGE_CASE_ROWS)
    benchmark = make_benchmark(spark, items)
    report = to_sorted_rows(contamination_report(documents, benchmark))
    assert len(report) == len(EDGE_CASE_ROWS)
    assert [row for row in report if row[1]] == [(4, True, 1, 1), (6, True, 2, 20)]
    decontaminated = drop_contaminated(documents, benchmark)
    assert (decontaminated.columns, decontaminated.count()) == (
        documents.columns,
        len(EDGE_CASE_ROWS) - 2,
    )


def test_handles_empty_input(spark):
    rows = [(1, random_text(0, 30))]
    assert to_sorted_rows(
        contamination_report(make_documents(spark, rows), make_benchmark(spark, []))
    ) == [(1, False, 0, 0)]
    assert (
        contamination_report(
            make_documents(spark, []), make_benchmark(spark, rows)
        ).count()
        == 0
    )


def test_flags_corpus_documents_with_13_gram_overlap(spark, corpus_dir, corpus_rows):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(row.text)
            for row in spark.read.parquet(f"{corpus_dir}/benchmark.parquet").collect()
        )
    )
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in sorted(corpus_rows)
    ]
    assert (
        to_sorted_rows(
            benchmark_contamination(spark, corpus_dir), "doc_id", "contaminated"
        )
        == expected
    )
