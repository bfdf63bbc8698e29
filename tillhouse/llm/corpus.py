"""Read corpus tables and filter documents by key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.storage import stored
from tillhouse.sources import files
from tillhouse.sources.sizes import fits_broadcast_threshold

# Maximum number of 64-bit rows in the broadcast Bloom filter of rejected keys.
BLOOM_FILTER_ROWS = 2**21


def read_corpus_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read `documents`, `pages`, `conversations` or `benchmark` from the Parquet file or directory of that name."""
    return spark.read.parquet(files.join(location, f"{name}.parquet"))


def document_key() -> Column:
    """Build a non-null `key` that distinguishes documents even when their ids are null or duplicated."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text"))
    ).alias("key")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select (`key`, `doc_id`, `text`), replacing null text with an empty string."""
    return documents.select(
        document_key(),
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def doc_id_sort_fields() -> list[Column]:
    """Return the fields that sort keyed documents by id, nulls last."""
    return [F.isnull("doc_id").alias("anonymous"), F.col("doc_id"), F.col("key")]


def keep_documents(documents: DataFrame, selected: DataFrame) -> DataFrame:
    """Return documents whose `key` is in `selected`, deduplicated by id and text, preserving all columns."""
    key = _unused_column_name(documents)
    # Duplicates are merged map-side, and the join reuses the deduplication shuffle.
    deduplicated = documents.withColumn(key, document_key()).dropDuplicates([key])
    return deduplicated.join(
        stored(selected.select("key").distinct()).toDF(key), key, "left_semi"
    ).drop(key)


def drop_documents(
    documents: DataFrame, rejected: DataFrame, filter_rows: int = BLOOM_FILTER_ROWS
) -> DataFrame:
    """Return documents whose `key` is not in `rejected`, preserving all columns.

    If there are too many keys to broadcast, a bounded-size Bloom filter is broadcast instead. Only documents
    that might match are shuffled for the exact anti join; the rest skip the shuffle.
    """
    key = _unused_column_name(documents)
    keyed = documents.withColumn(key, document_key())
    keys = stored(rejected.select("key").distinct()).toDF(key)
    if fits_broadcast_threshold(keys):
        return keyed.join(F.broadcast(keys), key, "left_anti").drop(key)

    # The low 18 bits of the key's hash select three bits within a row; the remaining bits select the row.
    row = F.pmod(F.shiftright(F.xxhash64(key), 18), F.lit(filter_rows))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom = F.broadcast(
        stored(
            keys.groupBy(row.alias(f"{key}row")).agg(F.bit_or(mask).alias(f"{key}bits"))
        )
    )
    might_contain = (row == F.col(f"{key}row")) & (
        mask.bitwiseAND(F.col(f"{key}bits")) == mask
    )
    unmatched, candidates = (
        keyed.join(bloom, might_contain, how) for how in ("left_anti", "left_semi")
    )
    return unmatched.drop(key).union(candidates.join(keys, key, "left_anti").drop(key))


def _unused_column_name(df: DataFrame) -> str:
    return "key" + "_" * max(map(len, df.columns))
