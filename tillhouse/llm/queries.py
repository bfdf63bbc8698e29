"""Queries that run each operator on a folder of corpus tables and return compact results for comparison and auditing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.capture_index import find_captures, write_capture_index
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.decontamination import contamination_report
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.jaccard import find_jaccard_groups
from tillhouse.llm.language import identify_languages, train_language_profiles
from tillhouse.llm.personal_data import PII_KINDS, find_personal_data
from tillhouse.llm.pieces import encode_pieces
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.warc import fetch_records, write_archives
from tillhouse.sources.scratch import create_scratch_folder


def document_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's SentencePiece ids, checked by a round trip and against the `sentencepiece` library."""
    return encode_pieces(read_corpus_table(spark, location, "documents"), verify=True)


def near_copy_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's near-duplicate group, using 5-word shingles and a Jaccard threshold of 0.75."""
    groups = find_jaccard_groups(read_corpus_table(spark, location, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, even with some words replaced."""
    return contamination_report(
        *(
            read_corpus_table(spark, location, name)
            for name in ("documents", "benchmark")
        )
    )


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Archive and index all pages in scratch folders, then look up every URL and fetch its records."""
    pages = read_corpus_table(spark, location, "pages")
    archive_folder = create_scratch_folder(spark, "archives")
    index_folder = create_scratch_folder(spark, "index")
    write_capture_index(write_archives(pages, archive_folder), index_folder)
    records = fetch_records(find_captures(pages, index_folder), archive_folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exact_copy_groups(spark: SparkSession, location: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read_corpus_table(spark, location, "documents")).drop(
        "key"
    )


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the unobfuscated ones."""

    def format_spans(column: str) -> Column:
        return F.array_join(
            F.transform(
                column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_plain_spans(kind: str) -> Column:
        return (
            F.size(F.filter("plain", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pii_spans = find_personal_data(read_corpus_table(spark, location, "documents"))
    return pii_spans.withColumn(
        "plain", F.filter("spans", lambda span: ~span.disguised)
    ).select(
        "doc_id",
        *map(count_plain_spans, PII_KINDS),
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def stored_token_ids(spark: SparkSession, location: str) -> DataFrame:
    """Write all token ids to scratch files, then read back each document's offset, length and checksum."""
    folder = create_scratch_folder(spark, "tokens")
    write_token_files(read_corpus_table(spark, location, "documents"), folder)
    checksum = F.crc32("packed_ids").alias("ids_crc32")
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum
    )


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict every document's language, using profiles trained on all but a 25% `held_out` split."""
    documents = read_corpus_table(spark, location, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        documents, train_language_profiles(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
