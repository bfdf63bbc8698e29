"""Tests for secret candidate extraction, features and the random forest classifier. All credentials are synthetic."""

import random
from string import ascii_letters, digits

import pytest

from tests.comparison import to_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, random_text, make_dataframe
from tillhouse.llm.secret_scan import (
    SecretFilter,
    build_word_dictionary,
    dictionary_coverage,
    find_candidates,
    scan_for_secrets,
    train_secret_filter,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

WORDS = "your own value goes here shelf price store ticket basket return weekly report change this".split()


def make_source_files(spark, rows):
    return make_dataframe(spark, rows, doc_id="int64", text="string", source="string")


def generate_labeled_cases(seed, count):
    """Yield (path, before, value, is_secret) tuples. Each false positive differs from a secret in one feature type."""
    rng = random.Random(seed)
    for i in range(count):
        value = "".join(
            rng.choices(
                rng.choice([ascii_letters + digits, "0123456789abcdef"]),
                k=rng.randint(24, 48),
            )
        )
        name = rng.choice(["token", "apiKey", "DB_PASSWORD"])
        yield [
            ("app/main.py", f'{name} = "', value, True),
            ("deploy/prod.env", f"{name}=", value, True),
            ("app/main.py", f'{rng.choice(["commit", "checksum"])} = "', value, False),
            ("tests/fixtures/a.py", f'{name} = "', value, False),
            ("app/main.py", f'{name} = "', "".join(rng.sample(WORDS, 6)), False),
            ("app/main.py", f'{name} = "', "x" * len(value), False),
        ][i % 6]


def make_findings(spark, rows):
    rows = [(path, before, value, "", label) for path, before, value, label in rows]
    return make_dataframe(
        spark,
        rows,
        path="string",
        before="string",
        value="string",
        after="string",
        is_secret="bool",
    )


@pytest.fixture(scope="module")
def dictionary(spark):
    return build_word_dictionary(
        make_source_files(
            spark, [(1, " ".join(WORDS * 2) + " once", None), (2, None, None)]
        )
    )


@pytest.fixture(scope="module")
def secret_filter(spark, dictionary):
    edge_cases = [
        (None, None, None, True),
        (None, None, "", False),
        ("a", "b", "unlabelled", None),
    ]
    return train_secret_filter(
        make_findings(spark, [*generate_labeled_cases(0, 3000), *edge_cases]),
        dictionary,
        max_examples=1500,
    )


def test_candidates_include_offsets_and_context(spark):
    values = [
        "p4ss-word!",
        "A" * 20 + "==",
        "hunter2hunter2",
        "x" * 21 + "." + "y" * 12,
        "QUJD" * 16 + "\nQUJD\n",
    ]
    template = '😀 pw = "{}", short=abc {} db://me:{}@db.example.com {}. -----BEGIN PRIVATE KEY-----\n{}-----END'
    text = template.format(*values)
    candidates = to_sorted_rows(
        find_candidates(make_source_files(spark, [(1, text, "a")] * 2)),
        "start",
        "end",
        "value",
        "before",
        "after",
    )
    assert (
        [text[start:end] for start, end, *_ in candidates]
        == [row[2] for row in candidates]
        == values
    )
    assert all(
        text[:start].endswith(before) and text[end:].startswith(after)
        for start, end, _, before, after in candidates
    )


def test_builds_dictionary_and_computes_coverage(spark, dictionary):
    assert to_sorted_rows(dictionary) == [(word,) for word in sorted(WORDS)]
    values = make_dataframe(
        spark, [("Your9qzshelfxq_THIStore",), ("zq",)], value="string"
    )
    assert to_sorted_rows(dictionary_coverage(values, dictionary), "covered") == [(17,)]


def test_held_out_accuracy_per_case_type(spark, secret_filter):
    held_out = list(generate_labeled_cases(1, 600))
    rows = [
        (n, f'{random_text(n, 5)} {before}{value}" {random_text(-n, 5)}', path)
        for n, (path, before, value, _) in enumerate(held_out)
    ]
    predictions = to_sorted_rows(
        scan_for_secrets(make_source_files(spark, rows), secret_filter),
        "doc_id",
        "is_secret",
    )
    is_correct = [
        prediction == held_out[doc_id][3] for doc_id, prediction in predictions
    ]
    assert len(is_correct) == 600 and all(
        sum(is_correct[case_type::6]) >= 95 for case_type in range(6)
    )


def test_handles_edge_case_rows(spark, secret_filter):
    long_text = random_text(6, 40_000)
    value = next(generate_labeled_cases(2, 1))[2]
    rows = [
        *((*row, None) for row in EDGE_CASE_ROWS),
        (None, f'{long_text} token = "{value}"', None),
    ]
    findings = scan_for_secrets(make_source_files(spark, rows), secret_filter)
    expected = [
        (None, len(long_text) + 10, value[:3] + "…", True),
        (-9, 0, "xxx…", False),
    ]
    assert (
        to_sorted_rows(findings, "doc_id", "start", "preview", "is_secret") == expected
    )
    assert scan_for_secrets(make_source_files(spark, []), secret_filter).count() == 0


def test_flags_all_candidates_when_training_set_is_empty(spark, dictionary):
    untrained_filter = train_secret_filter(make_findings(spark, []), dictionary)
    findings = scan_for_secrets(
        make_source_files(spark, [(1, "x" * 20, "a")]), untrained_filter
    )
    assert to_sorted_rows(findings, "probability", "is_secret") == [(1.0, True)]


def test_save_preserves_predictions_and_rejects_overwrite(
    spark, secret_filter, tmp_path
):
    rows = [
        (n, f'{before}{value}"', path)
        for n, (path, before, value, _) in enumerate(generate_labeled_cases(3, 60))
    ]
    secret_filter.save(str(tmp_path))
    loaded_filter = SecretFilter.load(spark, str(tmp_path))
    documents = make_source_files(spark, rows)
    assert to_sorted_rows(scan_for_secrets(documents, loaded_filter)) == to_sorted_rows(
        scan_for_secrets(documents, secret_filter)
    )
    with pytest.raises(FileExistsError):
        secret_filter.save(str(tmp_path))
