"""Detect benchmark contamination in training documents with spaced seeds, using only DataFrame operations.

A seed mask slides over the text and hashes only the words at its 1 positions, so a passage still matches
when some words are substituted. A seed shared by a document and a benchmark item defines an alignment,
which is verified by comparing the surrounding words one by one. If the benchmark can be broadcast, all of
this runs in the task that reads the document, and only verified positions are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import drop_documents, select_keyed_texts
from tillhouse.llm.storage import stored
from tillhouse.operators.lookup import lookup
from tillhouse.sources.sizes import fits_broadcast_threshold

# An overlap is a 16-word window with at most 3 substitutions. For shorter items the window is the whole item,
# with one substitution allowed per 3 words beyond 7. At least one of these masks matches every such overlap.
SEED_MASKS = ("1110111", "110100000111")
WINDOW_WORDS = 16
MIN_PASSAGE_WORDS = 8

# A window containing a seed hit starts at most this many words before the hit.
LEAD_WORDS = WINDOW_WORDS - min(map(len, SEED_MASKS))

# Kana and Chinese characters, which are written without spaces, count as one word each.
CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
WORD = rf"[{CJK_RANGES}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{CJK_RANGES}]]+"

# Each seed takes about 40 bytes. Above this count, fall back to a salted shuffle join.
MAX_BROADCAST_SEEDS = 2_000_000


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Return (`key`, `doc_id`, `item_id`, `first_word`, `last_word`, `matched_words`) for each verified alignment.

    Word positions are zero-based within the document, and matching ignores case and punctuation. Items under
    8 words could occur by chance, so they only match documents consisting of exactly those words. Null
    texts and texts without words never match. Duplicate rows in either table count once, and null ids
    are preserved.
    """
    items = stored(
        benchmark.select("item_id", _extract_words().alias("words"))
        .distinct()
        .withColumn("item", F.monotonically_increasing_id())
    )
    item_seeds = stored(
        _generate_seeds(items, "item").select(
            "item", F.col("place").alias("item_place"), "seed"
        )
    )
    texts = select_keyed_texts(documents)
    if item_seeds.count() <= max_broadcast_seeds:
        doc_seeds = _generate_seeds(
            texts.withColumn("words", _extract_words()), "key", "doc_id"
        )
        hits = doc_seeds.join(F.broadcast(item_seeds), "seed")
    else:
        hits = _shuffle_join_hits(texts, item_seeds)

    lead_words = F.least("place", "item_place", F.lit(LEAD_WORDS))
    passages = (
        hits.withColumn("lead", lead_words)
        .withColumn("passage", _context_words("place"))
        .drop("words", "seed")
    )
    return _verify_hits(
        lookup(
            passages if fits_broadcast_threshold(items) else stored(passages),
            items,
            "item",
            "inner",
        )
    )


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return (`doc_id`, `contaminated`, `n_items`, `matched_words`) for every input row.

    `matched_words` is the number of matching words in the document's longest overlap.
    """
    stats = find_benchmark_overlaps(documents, benchmark).groupBy("key")
    stats = stats.agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.max("matched_words").alias("longest"),
    )
    return (
        select_keyed_texts(documents)
        .join(stats, "key", "left")
        .select(
            "doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            F.coalesce("longest", F.lit(0)).alias("matched_words"),
        )
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    return drop_documents(documents, find_benchmark_overlaps(documents, benchmark))


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0)


def _generate_seeds(texts: DataFrame, *id_columns: str) -> DataFrame:
    """Return (*id_columns, `words`, `place`, `seed`) for every mask and word position.

    A text shorter than MIN_PASSAGE_WORDS is hashed as a single seed.
    """
    position, size = F.col("place"), F.size("words")

    def seed_hash(mask: str) -> Column:
        selected_words = [
            F.get("words", position + offset)
            for offset, bit in enumerate(mask)
            if bit == "1"
        ]
        return F.when(
            position + len(mask) <= size,
            F.xxhash64(F.lit(int(mask, 2)), *selected_words),
        )

    seeds = F.when(size < MIN_PASSAGE_WORDS, F.array(F.xxhash64("words"))).otherwise(
        F.array(*map(seed_hash, SEED_MASKS))
    )
    positions = F.when(
        size > 0,
        F.sequence(F.lit(0), F.greatest(size - min(map(len, SEED_MASKS)), F.lit(0))),
    )
    return (
        texts.select(*id_columns, "words", F.explode(positions).alias("place"))
        .withColumn("seed", F.explode(seeds))
        .filter(F.isnotnull("seed"))
    )


def _shuffle_join_hits(texts: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Return each seed hit with its document's `words`.

    Seeds are shuffled without their text, and each text is shuffled once to join all of its hits.
    """
    hits = lookup(
        _generate_seeds(texts.withColumn("words", _extract_words()), "key").drop(
            "words"
        ),
        item_seeds,
        "seed",
        "inner",
    )
    doc_hits = hits.groupBy("key").agg(
        F.collect_set(F.struct("place", "item", "item_place")).alias("hits")
    )
    return (
        texts.join(doc_hits, "key")
        .withColumn("words", _extract_words())
        .select("key", "doc_id", "words", F.inline("hits"))
    )


def _context_words(position_column: str) -> Column:
    """Slice `words` to cover every window that could contain a hit at the given position."""
    return F.slice(
        "words",
        F.col(position_column) - F.col("lead") + 1,
        F.col("lead") + WINDOW_WORDS,
    )


def _verify_hits(hits: DataFrame) -> DataFrame:
    """Compare each hit's `passage` with its item's `words` and aggregate windows within the substitution limit."""
    position, matches, min_matches, window = map(
        F.col, ("place", "equal", "needed", "window")
    )
    max_substitutions = F.floor(
        F.greatest(window - (MIN_PASSAGE_WORDS - 1), F.lit(0)) / 3
    )
    match_flags = F.zip_with(
        "passage",
        _context_words("item_place"),
        lambda word, item_word: word == item_word,
    )
    positions = F.transform(
        match_flags, lambda is_match, i: F.when(is_match, position - F.col("lead") + i)
    )
    window_starts = F.transform(
        matches,
        lambda start, i: F.when(
            F.get(matches, i + min_matches - 1) - start < window, i
        ),
    )
    first = F.array_min("openers")
    last = F.array_max("openers") + min_matches - 1
    return (
        hits.withColumn("window", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
        .withColumns(
            {
                "equal": F.array_compact(positions),
                "needed": (window - max_substitutions).cast("int"),
            }
        )
        .withColumn("openers", window_starts)
        .withColumn("matched", F.explode(F.slice(matches, first + 1, last - first + 1)))
        .groupBy(
            "key",
            "doc_id",
            "item_id",
            "item",
            (position - F.col("item_place")).alias("shift"),
        )
        .agg(
            F.min("matched").alias("first_word"),
            F.max("matched").alias("last_word"),
            F.count_distinct("matched").cast("int").alias("matched_words"),
        )
        .drop("item", "shift")
        .distinct()
    )
