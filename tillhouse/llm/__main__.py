"""Command-line interface (`python -m tillhouse.llm`) for running the corpus operators on Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.capture_index import find_captures, write_capture_index
from tillhouse.llm.chat import format_conversations, text_messages
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.language import (
    LanguageProfiles,
    drop_unidentified,
    identify_languages,
    train_language_profiles,
)
from tillhouse.llm.personal_data import redact_personal_data
from tillhouse.llm.pieces import decode_pieces, encode_pieces
from tillhouse.llm.secret_scan import (
    SecretFilter,
    build_word_dictionary,
    scan_for_secrets,
    train_secret_filter,
)
from tillhouse.llm.storage import stored
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.warc import (
    fetch_records,
    read_archives,
    restore_pages,
    write_archives,
)
from tillhouse.session import get_session
from tillhouse.sources import files

INDEX_FOLDER = "index"


def train_languages(spark: SparkSession, examples: str, output: str) -> None:
    """Train language profiles on examples with `text` and `lang` columns."""
    train_language_profiles(spark.read.parquet(examples)).save(spark, output)


def languages(spark: SparkSession, documents: str, profiles: str) -> DataFrame:
    """Predict each document's language with the profiles that `train-languages` wrote."""
    return identify_languages(
        spark.read.parquet(documents), LanguageProfiles.load(spark, profiles)
    ).drop("key")


def filter_languages(spark: SparkSession, documents: str, profiles: str) -> DataFrame:
    """Drop documents that match none of the language profiles."""
    return drop_unidentified(
        spark.read.parquet(documents), LanguageProfiles.load(spark, profiles)
    )


def exact_dedup(spark: SparkSession, documents: str) -> DataFrame:
    """Deduplicate documents that are identical after whitespace normalization."""
    return drop_exact_duplicates(spark.read.parquet(documents))


def near_dedup(spark: SparkSession, documents: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(spark.read.parquet(documents))


def decontaminate(spark: SparkSession, documents: str, benchmark: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark."""
    return drop_contaminated(
        spark.read.parquet(documents), spark.read.parquet(benchmark)
    )


def redact(spark: SparkSession, documents: str) -> DataFrame:
    """Redact PII by replacing addresses, card numbers and phone numbers with type placeholders."""
    return redact_personal_data(spark.read.parquet(documents))


def train_secrets(
    spark: SparkSession, documents: str, findings: str, output: str
) -> None:
    """Train a false-positive filter for credentials on labelled findings and the documents' common words."""
    train_secret_filter(
        spark.read.parquet(findings),
        build_word_dictionary(spark.read.parquet(documents)),
    ).save(output)


def scan_secrets(spark: SparkSession, documents: str, model: str) -> DataFrame:
    """List possible credentials, judged by the model that `train-secrets` wrote."""
    return scan_for_secrets(
        spark.read.parquet(documents), SecretFilter.load(spark, model)
    )


def format_chats(spark: SparkSession, messages: str) -> DataFrame:
    """Format messages with a `parts` or plain `text` column as conversations with loss masks."""
    messages_df = spark.read.parquet(messages)
    return format_conversations(
        messages_df if "parts" in messages_df.columns else text_messages(messages_df)
    )


def pieces(spark: SparkSession, documents: str, model: str) -> DataFrame:
    """Encode the documents with a SentencePiece model file."""
    return encode_pieces(spark.read.parquet(documents), model)


def decode(spark: SparkSession, encoded: str, model: str) -> DataFrame:
    """Decode the token IDs written by `pieces` back into text."""
    return decode_pieces(spark.read.parquet(encoded), model)


def token_files(
    spark: SparkSession, documents: str, tokenizer: str, output: str
) -> None:
    """Write the documents' token IDs as compressed binary files."""
    write_token_files(spark.read.parquet(documents), output, tokenizer)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and decode the files written by `token-files`, returning one row per document."""
    return read_token_files(spark, folder)


def archive(spark: SparkSession, pages: str, output: str) -> None:
    """Write the pages as WARC archives, with their index in the `index` subdirectory."""
    write_capture_index(
        write_archives(spark.read.parquet(pages), output),
        files.join(output, INDEX_FOLDER),
    )


def fetch(spark: SparkSession, urls: str, scope: str, archives: str) -> DataFrame:
    """Fetch the archived records for each `url`. The match scope is exact, prefix, host or domain."""
    return fetch_records(
        find_captures(
            spark.read.parquet(urls), files.join(archives, INDEX_FOLDER), scope
        ),
        archives,
    )


def extract(spark: SparkSession, archives: str) -> DataFrame:
    """Extract all pages from a directory of WARC archives, including revisit records."""
    return restore_pages(stored(read_archives(spark, archives)))


COMMANDS = (
    train_languages,
    languages,
    filter_languages,
    exact_dedup,
    near_dedup,
    decontaminate,
    redact,
    train_secrets,
    scan_secrets,
    format_chats,
    pieces,
    decode,
    token_files,
    read_tokens,
    archive,
    fetch,
    extract,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command. The last argument is a new output directory."""
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        param_names = list(inspect.signature(command).parameters)[1:]
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command, names=param_names)
        for name in dict.fromkeys([*param_names, "output"]):
            subparser.add_argument(name)

    options = parser.parse_args(argv)
    result_df = options.command(
        get_session(), *(getattr(options, name) for name in options.names)
    )
    if result_df is not None:
        result_df.write.parquet(options.output)


if __name__ == "__main__":
    main()
