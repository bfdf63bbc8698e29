"""Language identification with hyperdimensional profiles.

Each letter maps to a fixed random vector of +1 and -1. An n-gram is encoded by rotating each letter vector
by its position and multiplying them element-wise (binding). A text's profile is the sum of its n-gram
vectors, and a language's prototype is the sum of its training profiles. The predicted language is the one
whose prototype has the highest cosine similarity. Training, prediction and filtering never shuffle text.
"""

import hashlib
import sys
import unicodedata
from collections import defaultdict
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import select_keyed_texts
from tillhouse.llm.workers import (
    Batches,
    map_batches,
    ship_package,
    rebatch_by_size,
    value_counts,
)

UNDETERMINED = "und"
DIMENSIONS = 2048

# Prototypes are collected to the driver and broadcast, so their number is capped.
MAX_LANGUAGES = 2_000

# Three 21-bit code points fit in one int64.
NGRAM = 3
LETTER_BITS = 21
VECTORS_PER_STEP = 128
WORD_BREAK = ord(" ")

# Text in an unseen language scores about 1 / sqrt(DIMENSIONS). Very short text in any language can score as low.
MIN_SCORE = 0.1
MIN_LETTERS_TO_FILTER = 50


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained languages in alphabetical order, each with a unit-norm row in `prototypes`."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the profiles to a new folder, as a Parquet table of `lang` and `vector`."""
        rows = list(zip(self.languages, self.prototypes.tolist()))
        spark.createDataFrame(rows, "lang string, vector array<double>").write.parquet(
            location
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "LanguageProfiles":
        """Load profiles written by `save`."""
        return _collect_profiles(spark.read.parquet(location))

    def nearest(self, text: str) -> tuple[str, float, int]:
        """Return the nearest language, its cosine similarity to the text, and the text's letter count."""
        ngrams, letter_count = _extract_ngrams(text)
        if not (letter_count and self.languages):
            return UNDETERMINED, 0.0, letter_count
        profile = _encoder(self.prototypes.shape[1]).profile(ngrams)
        cosines = self.prototypes @ profile / max(np.linalg.norm(profile), 1)
        return (
            self.languages[cosines.argmax()],
            min(max(cosines.max(), 0.0), 1.0),
            letter_count,
        )


class _ProfileEncoder:
    """Encodes n-grams into profiles. Vectors are bit-packed (a set bit is -1), so multiplication is XOR."""

    def __init__(self, dimensions: int):
        self.dimensions = dimensions
        self._rows = np.full(sys.maxunicode + 1, -1, np.int32)
        self._rotated = np.zeros((NGRAM, 0, dimensions // 8), np.uint8)

    def _rotations(self, letter: int) -> list[np.ndarray]:
        random_bytes = hashlib.shake_128(letter.to_bytes(4)).digest(
            self.dimensions // 8
        )
        vector = np.unpackbits(np.frombuffer(random_bytes, np.uint8))
        return [np.packbits(np.roll(vector, position)) for position in range(NGRAM)]

    def _letter_vectors(self, letters: np.ndarray, position: int) -> np.ndarray:
        unseen = letters[self._rows[letters] < 0]
        if len(unseen):
            unseen = np.unique(unseen)
            self._rows[unseen] = self._rotated.shape[1] + np.arange(len(unseen))
            new_vectors = np.stack(
                [self._rotations(letter) for letter in unseen.tolist()], axis=1
            )
            self._rotated = np.concatenate([self._rotated, new_vectors], axis=1)
        return self._rotated[position].take(self._rows[letters], axis=0)

    def profile(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the sum of the n-gram vectors."""
        unique_ngrams, counts = value_counts(ngrams)
        negative_counts = np.zeros(self.dimensions)
        for start in range(0, len(unique_ngrams), 64 * VECTORS_PER_STEP):
            chunk = slice(start, start + 64 * VECTORS_PER_STEP)
            negative_counts += self._bundle(
                self._bind(unique_ngrams[chunk]), counts[chunk].astype(np.float32)
            )
        return len(ngrams) - 2 * negative_counts

    def _bind(self, ngrams: np.ndarray) -> np.ndarray:
        vectors = np.zeros((len(ngrams), self.dimensions // 8), np.uint8)
        for position in range(NGRAM):
            vectors ^= self._letter_vectors(
                (ngrams >> LETTER_BITS * position) & (2**LETTER_BITS - 1), position
            )
        return vectors

    @staticmethod
    def _bundle(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        chunks = (
            slice(start, start + VECTORS_PER_STEP)
            for start in range(0, len(vectors), VECTORS_PER_STEP)
        )
        return sum(
            weights[chunk] @ np.unpackbits(vectors[chunk], axis=1).astype(np.float32)
            for chunk in chunks
        )


@lru_cache(maxsize=2)
def _encoder(dimensions: int) -> _ProfileEncoder:
    return _ProfileEncoder(dimensions)


@cache
def _major_categories() -> np.ndarray:
    categories = "".join(
        [
            unicodedata.category(chr(code_point))[0]
            for code_point in range(sys.maxunicode + 1)
        ]
    )
    return np.frombuffer(categories.encode(), np.uint8)


def _extract_ngrams(text: str) -> tuple[np.ndarray, int]:
    """Return the character n-grams and letter count of the lowercased words, joined and padded with single spaces."""
    code_points = np.frombuffer(
        f" {text.lower()} ".encode("utf-32-le"), np.uint32
    ).astype(np.int64)
    categories = _major_categories().take(code_points)
    is_letter = categories == ord("L")
    in_word = is_letter | (categories == ord("M"))
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    keep_mask[0] = True
    letters = np.where(in_word, code_points, WORD_BREAK)[keep_mask]
    ngrams = np.zeros(max(len(letters) - NGRAM + 1, 0), np.int64)
    for position in range(NGRAM):
        ngrams = ngrams << LETTER_BITS | letters[position : position + len(ngrams)]
    return ngrams, np.count_nonzero(is_letter)


def text_profile(text: str, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Compute the hyperdimensional profile of a text."""
    return _encoder(dimensions).profile(_extract_ngrams(text)[0])


def train_language_profiles(
    examples: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Train one prototype per `lang` on the full `text` of every labelled row.

    Rows with a null language or no words are ignored, and rows are not deduplicated. Each task emits one
    partial sum per language, regardless of skew.
    """
    if dimensions < 8 or dimensions % 8:
        raise ValueError(
            f"dimensions must be a positive multiple of 8, not {dimensions}"
        )

    def compute_partial_sums(batches: Batches) -> Batches:
        sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for batch in rebatch_by_size(batches):
            ngrams_by_language = defaultdict(list)
            for language, text in zip(
                batch["lang"].to_pylist(), batch["text"].to_pylist()
            ):
                ngrams_by_language[language].append(_extract_ngrams(text)[0])
            for language, ngrams in ngrams_by_language.items():
                sums[language] += (
                    _encoder(dimensions)
                    .profile(np.concatenate(ngrams))
                    .astype(np.int64)
                )
        for language, vector in sums.items():
            if vector.any():
                yield pa.record_batch({"lang": [language], "vector": [vector]})

    labelled = examples.select(F.col("lang").cast("string"), "text").dropna()
    return _collect_profiles(
        map_batches(labelled, compute_partial_sums, "lang string, vector array<long>")
        .select("lang", F.posexplode("vector").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"].alias(
                "vector"
            )
        )
    )


def _collect_profiles(vectors: DataFrame) -> LanguageProfiles:
    rows = vectors.select("lang", "vector").orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(
            f"`lang` has more than {MAX_LANGUAGES} values; is it the right column?"
        )
    sums = (
        np.array([row.vector for row in rows], float)
        if rows
        else np.zeros((0, DIMENSIONS))
    )
    return LanguageProfiles(
        tuple(row.lang for row in rows),
        sums / np.linalg.norm(sums, axis=1, keepdims=True),
    )


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return (`key`, `doc_id`, `lang_pred`, `score`, `n_letters`) for each row, based only on its full `text`.

    The score is the cosine similarity to the nearest prototype, clipped at 0; ties are broken alphabetically.
    The result is `und` with score 0 if the text is null or has no letters, or if `profiles` is empty.
    """
    broadcast_profiles = documents.sparkSession.sparkContext.broadcast(profiles)

    def predict(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            predictions = map(
                broadcast_profiles.value.nearest, batch["text"].to_pylist()
            )
            columns = dict(zip(["lang_pred", "score", "n_letters"], zip(*predictions)))
            yield pa.record_batch(
                {"key": batch["key"], "doc_id": batch["doc_id"], **columns}
            )

    schema = "key string, doc_id long, lang_pred string, score double, n_letters long"
    return map_batches(select_keyed_texts(documents), predict, schema)


def drop_unidentified(
    documents: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Drop documents that have no letters or score below `min_score` for every trained language.

    The threshold is skipped for very short texts and when `profiles` is empty, since a low score is then
    uninformative. Rows are filtered independently, and all columns are preserved.
    """
    broadcast_profiles = documents.sparkSession.sparkContext.broadcast(profiles)

    def should_keep(text: str | None) -> bool:
        _, score, n_letters = broadcast_profiles.value.nearest(text or "")
        return bool(
            n_letters
            and (
                score >= min_score
                or n_letters < MIN_LETTERS_TO_FILTER
                or not broadcast_profiles.value.languages
            )
        )

    @F.arrow_udf("boolean")
    def is_identified(texts: pa.Array) -> pa.Array:
        return pa.array([should_keep(text.as_py()) for text in texts], pa.bool_())

    ship_package(documents.sparkSession)
    return documents.filter(is_identified("text"))
