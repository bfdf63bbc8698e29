"""Tests for the corpus pipeline and the CLI, using synthetic data."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import to_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_words,
    random_text,
    make_dataframe,
)
from tillhouse.llm.__main__ import main
from tillhouse.sources.scratch import materialize

pytestmark = pytest.mark.usefixtures("side_by_side")

LEAKED_PASSAGE = random_text(-1, 20)


def write_corpus(spark, output_dir, rows) -> str:
    language = F.when(F.col("doc_id") % 3 > 0, "en")
    make_documents(spark, rows).withColumn("lang", language).write.parquet(
        str(output_dir / "documents.parquet")
    )
    make_dataframe(
        spark, [(0, LEAKED_PASSAGE)], item_id="int64", text="string"
    ).write.parquet(str(output_dir / "benchmark.parquet"))
    return str(output_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean_rows = [(100 + n, random_text(100 + n, 150)) for n in range(20)]
    bad_rows = [
        (201, random_text(0, 40, "абвгде")),
        (202, clean_rows[0][1].replace(" ", "", 1)),
        (203, replace_words(clean_rows[1][1], [10, 90])),
        (204, f"{random_text(1, 80)} {replace_words(LEAKED_PASSAGE, [7])}"),
    ]
    corpus_path = write_corpus(
        spark,
        tmp_path,
        [*clean_rows, *bad_rows, *(row for row in EDGE_CASE_ROWS if row[0] != -9)],
    )
    docs, removed_ids = spark.read.parquet(f"{corpus_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered = materialize(stage(spark, docs, corpus_path))
        assert filtered.dtypes == docs.dtypes and set(filtered.collect()) <= set(
            docs.collect()
        )
        removed_ids.append(
            [doc_id for (doc_id,) in to_sorted_rows(docs.exceptAll(filtered), "doc_id")]
        )
        docs = filtered
    assert removed_ids == [[None, 1, 2, 3, 201, 2**62], [7, 202], [203], [204]]

    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_path).filter(
        "round_trip AND parity AND n_tokens > 0"
    )
    assert to_sorted_rows(encoded, "doc_id") == to_sorted_rows(docs, "doc_id")


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0


def test_cli_redacts_and_tokenizes_documents(spark, tmp_path):
    # The email address is synthetic test data.
    documents_path = (
        write_corpus(spark, tmp_path, [(1, "Write to jo@example.com")])
        + "/documents.parquet"
    )
    main(["redact", documents_path, str(tmp_path / "redacted")])
    main(
        [
            "token-files",
            str(tmp_path / "redacted"),
            "byte_bpe_50k.json",
            str(tmp_path / "tokens"),
        ]
    )
    main(["read-tokens", str(tmp_path / "tokens"), str(tmp_path / "ids")])
    redacted = spark.read.parquet(str(tmp_path / "redacted"))
    assert redacted.columns == spark.read.parquet(documents_path).columns
    assert to_sorted_rows(redacted, "doc_id", "text", "lang") == [
        (1, "Write to [EMAIL]", "en")
    ]
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "ids")), "doc_id", "start"
    ) == [(1, 0)]
    with pytest.raises(SystemExit):
        main(["redact", documents_path])


def test_cli_encodes_and_decodes_pieces(spark, tmp_path):
    documents_path = (
        write_corpus(spark, tmp_path, [(1, "Two tills ☕")]) + "/documents.parquet"
    )
    main(["pieces", documents_path, "piece_bpe_32k.model", str(tmp_path / "ids")])
    main(
        [
            "decode",
            str(tmp_path / "ids"),
            "piece_bpe_32k.model",
            str(tmp_path / "texts"),
        ]
    )
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "texts"))) == [
        (1, "Two tills ☕")
    ]


def test_cli_archives_pages_and_fetches_by_domain(spark, tmp_path):
    pages_path, urls_path, archives_path, records_path = (
        str(tmp_path / name) for name in ("pages", "urls", "archives", "records")
    )
    rows = [
        (1, "https://shop.example.com/a", "one"),
        (2, "https://example.org/", "two"),
    ]
    make_dataframe(
        spark, rows, page_id="int64", url="string", html="string"
    ).write.parquet(pages_path)
    make_dataframe(spark, [("example.com",)], url="string").write.parquet(urls_path)
    main(["archive", pages_path, archives_path])
    main(["fetch", urls_path, "domain", archives_path, records_path])
    assert to_sorted_rows(spark.read.parquet(records_path), "page_id", "payload") == [
        (1, b"one")
    ]
    main(["extract", archives_path, str(tmp_path / "restored")])
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "restored"))) == rows


def test_cli_trains_and_reuses_language_profiles(spark, tmp_path):
    examples_path, profiles_path, predictions_path, filtered_path = (
        str(tmp_path / name) for name in ("examples", "profiles", "found", "kept")
    )
    rows = [
        ("front", random_text(1, 300, "abcdef")),
        ("back", random_text(2, 300, "uvwxyz")),
    ]
    make_dataframe(spark, rows, lang="string", text="string").write.parquet(
        examples_path
    )
    corpus_path = write_corpus(
        spark, tmp_path, [(1, random_text(3, 50, "uvwxyz")), (2, "42")]
    )
    main(["train-languages", examples_path, profiles_path])
    main(
        [
            "languages",
            f"{corpus_path}/documents.parquet",
            profiles_path,
            predictions_path,
        ]
    )
    main(
        [
            "filter-languages",
            f"{corpus_path}/documents.parquet",
            profiles_path,
            filtered_path,
        ]
    )
    assert to_sorted_rows(
        spark.read.parquet(predictions_path), "doc_id", "lang_pred"
    ) == [(1, "back"), (2, "und")]
    assert to_sorted_rows(spark.read.parquet(filtered_path), "doc_id") == [(1,)]


def test_cli_flags_all_secret_candidates_when_training_set_is_empty(spark, tmp_path):
    findings_path, model_path, output_path = (
        str(tmp_path / name) for name in ("findings", "model", "found")
    )
    string_columns = dict.fromkeys(["path", "before", "value", "after"], "string")
    make_dataframe(spark, [], **string_columns, is_secret="bool").write.parquet(
        findings_path
    )
    documents_path = str(tmp_path / "documents")
    make_dataframe(
        spark, [(1, "x" * 20, "a")], doc_id="int64", text="string", source="string"
    ).write.parquet(documents_path)
    main(["train-secrets", documents_path, findings_path, model_path])
    main(["scan-secrets", documents_path, model_path, output_path])
    assert to_sorted_rows(spark.read.parquet(output_path), "doc_id", "is_secret") == [
        (1, True)
    ]
