"""Tests for language profiles: vector properties, held-out accuracy and edge cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import to_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    make_dataframe,
)
from tillhouse.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_profiles,
    text_profile,
)
from tillhouse.llm.queries import document_languages

pytestmark = pytest.mark.usefixtures("side_by_side")

ALPHABETS = {"front": "abcdef", "back": "uvwxyz", "greek": "αβγδεζ"}


def make_examples(spark, rows):
    return make_dataframe(spark, rows, lang="string", text="string")


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (lang, random_text(seed, 200, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for seed in range(3)
    ]
    return train_language_profiles(
        make_examples(
            spark, [*rows, (None, "unlabelled"), ("silent", None), ("digits", "123")]
        )
    )


def test_ngram_vectors_are_bipolar_and_order_sensitive():
    assert set(text_profile("a")) == {-1, 1}
    forward = text_profile("abcd")
    backward = text_profile("dcba")
    assert abs(forward @ backward) < 0.1 * (forward @ forward)
    assert np.array_equal(text_profile("Ab,  CD 12"), text_profile("ab cd"))


def test_prototype_is_normalized_sum_of_text_profiles(spark):
    texts = [random_text(seed, 50) for seed in (1, 2, 2, 3)]
    profile_sum = sum(map(text_profile, texts))
    trained_profiles = train_language_profiles(
        make_examples(spark, [("one", text) for text in texts])
    )
    np.testing.assert_allclose(
        trained_profiles.prototypes, [profile_sum / np.linalg.norm(profile_sum)]
    )


def test_held_out_accuracy(spark, corpus_dir):
    documents = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    predictions = document_languages(spark, corpus_dir).join(documents, "doc_id")
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    count, accuracy = (
        predictions.filter("held_out").agg(F.count("*"), F.avg(is_correct)).first()
    )
    assert count > 200 and accuracy > 0.98


def test_prediction_uses_full_text(spark, profiles):
    text = f"{random_text(10, 3_000, ALPHABETS['front'])} {random_text(11, 30_000, ALPHABETS['greek'])}"
    assert profiles.languages == ("back", "front", "greek")
    assert to_sorted_rows(
        identify_languages(make_documents(spark, [(1, text)]), profiles), "lang_pred"
    ) == [("greek",)]


def test_handles_edge_case_rows(spark, profiles):
    actual = to_sorted_rows(
        identify_languages(make_documents(spark, EDGE_CASE_ROWS), profiles),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for *_, score in actual
    )
    assert [doc_id for doc_id, language, _ in actual if language == "und"] == [
        None,
        1,
        2,
        3,
        2**62,
    ]


def test_ties_are_broken_alphabetically(spark):
    tied_profiles = train_language_profiles(
        make_examples(spark, [("b", "same words"), ("a", "same words")])
    )
    assert to_sorted_rows(
        identify_languages(make_documents(spark, [(1, "same")]), tied_profiles),
        "lang_pred",
    ) == [("a",)]


def test_filter_drops_non_alphabetic_and_unknown_language_texts_but_keeps_short_texts(
    spark, profiles
):
    rows = [
        (1, random_text(12, 50, ALPHABETS["back"])),
        (2, random_text(13, 50, "абвгде")),
        (3, "Hi."),
        (4, "42"),
        (5, None),
    ]
    documents = make_documents(spark, rows)
    filtered = drop_unidentified(documents, profiles)
    assert (filtered.columns, to_sorted_rows(filtered, "doc_id")) == (
        documents.columns,
        [(1,), (3,)],
    )


def test_filter_uses_single_scan_without_shuffle(spark, corpus_dir, profiles, capsys):
    drop_unidentified(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), profiles
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_handles_empty_input(spark, profiles):
    empty_profiles = train_language_profiles(make_examples(spark, []))
    documents = make_documents(spark, [(1, random_text(0, 50))])
    assert to_sorted_rows(
        identify_languages(documents, empty_profiles), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert drop_unidentified(documents, empty_profiles).count() == 1
    assert identify_languages(make_documents(spark, []), profiles).count() == 0
