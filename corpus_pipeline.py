"""Training data pipeline: filter raw documents by language, deduplicate, decontaminate and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the corpus table directory. Every stage
except the last returns a subset of its input rows with all columns unchanged. Empty input produces empty
output, and columns other than `doc_id`, `text` and `lang` are passed through.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.language import drop_unidentified, train_language_profiles
from tillhouse.llm.pieces import encode_pieces
from tillhouse.llm.storage import stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language profiles on labelled documents; drop texts that are null, have no letters or match no profile."""
    return drop_unidentified(docs, train_language_profiles(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicates. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as SentencePiece ids, with round-trip and parity checks. Null or empty text yields no ids."""
    return encode_pieces(docs, verify=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
