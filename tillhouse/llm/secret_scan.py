"""Secret scanning using only DataFrame operations.

Broad regexes extract candidates. A random forest trained on manually labelled findings then filters out
false positives: checksums, identifiers, placeholders and ordinary words. Its features include a candidate's
length, character-class transitions, dictionary coverage, document path and surrounding words.
"""

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import document_key
from tillhouse.llm.storage import stored, require_empty_folder
from tillhouse.operators.lookup import lookup
from tillhouse.sources import files

PRIVATE_KEY = r"(?<=PRIVATE KEY-----\s{1,2})[A-Za-z0-9+/][A-Za-z0-9+/=\r\n]{39,}+"
ASSIGNED_VALUE = r"""(?<=[=:][ \t]{0,2}["']?)(?![=:/]|\w+://)[^\s"'`,;<>@]{8,}+(?:@[^\s"'.]*+(?=["'\s]|\z))?"""
LONG_TOKEN = r"(?<![\w+/-])[\w+/-]{20,}+(?:\.[\w-]{10,}+){0,2}+(?:={1,2}(?!\w))?"
CANDIDATE = f"{PRIVATE_KEY}|{ASSIGNED_VALUE}|{LONG_TOKEN}"

# A much cheaper pattern that matches every text containing a candidate.
CANDIDATE_PREFILTER = r"[=:]|KEY-----|[\w+/-]{20}"
CONTEXT_CHARACTERS = 48
WORDS_BEFORE, WORDS_AFTER = 3, 2

# Transitions between adjacent characters, counted as features.
TRANSITIONS = (
    "[a-z](?=[a-z])",
    "[A-Z](?=[A-Z])",
    "[0-9](?=[0-9])",
    "[a-z](?=[A-Z])",
    "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])",
    "[A-Za-z0-9](?=[^A-Za-z0-9])",
    r"(.)(?=\1)",
)

# Context and path keywords that suggest either a credential or a false positive.
CREDENTIAL_WORDS = "apikey auth authorization bearer credential credentials key pass passwd password pwd secret token"
NON_SECRET_WORDS = "checksum commit digest etag example hash id integrity md placeholder revision sample sha uuid"
SETTINGS_PATH_WORDS = (
    "conf config credentials deploy env ini pem properties secrets settings yaml yml"
)
SAMPLE_PATH_WORDS = "doc docs example examples fixture fixtures lock mock readme sample samples test tests"

# Limits on the size and word length of the dictionary, which is broadcast.
DICTIONARY_WORDS = 50_000
SHORTEST_WORD, LONGEST_WORD = 3, 12

MAX_EXAMPLES = 20_000
TREES, TREE_DEPTH = 32, 10

CANDIDATE_COLUMNS = ("path", "before", "value", "after")


@dataclass(frozen=True)
class SecretFilter:
    """A dictionary and the random forest trained with it. `forest` is None if the training data lacked either class."""

    dictionary: DataFrame
    forest: RandomForestClassificationModel | None

    def save(self, location: str) -> None:
        """Write the filter to a new folder. The dictionary is written last and serves as the completion marker."""
        folder = require_empty_folder(self.dictionary.sparkSession, location)
        if self.forest is not None:
            self.forest.save(files.join(folder, "forest"))
        self.dictionary.write.parquet(files.join(folder, "dictionary"))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "SecretFilter":
        """Load a filter written by `save`."""
        dictionary = _validate_dictionary(
            spark.read.parquet(files.join(location, "dictionary"))
        )
        if "forest" not in files.list_names(spark, location):
            return cls(dictionary, None)
        return cls(
            dictionary,
            RandomForestClassificationModel.load(files.join(location, "forest")),
        )


def build_word_dictionary(documents: DataFrame) -> DataFrame:
    """Return up to DICTIONARY_WORDS of the corpus's most frequent `word`s, excluding those that occur only once."""
    word_pattern = rf"\b[a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}+\b"
    counts = documents.select(
        F.explode(F.regexp_extract_all(F.lower("text"), F.lit(word_pattern), 0)).alias(
            "word"
        )
    )
    counts = counts.groupBy("word").count().filter(F.col("count") > 1)
    return (
        counts.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).select("word")
    )


def find_candidates(documents: DataFrame, path_column: str = "source") -> DataFrame:
    """Return (`doc_id`, `start`, `end`, `path`, `before`, `value`, `after`) for each candidate secret.

    A candidate is a private key, a value of 8+ characters after "=" or ":", or any token of 20+ characters.
    Offsets are zero-based, in code points. Null or empty text has no candidates, and duplicate rows count once.
    """

    def build_candidate(value: Column, index: Column) -> Column:
        previous_value = F.get("values", index - 1)
        next_value = F.get("values", index + 1)
        gap = F.get("gaps", index)
        next_gap = F.get("gaps", index + 1)
        return F.struct(
            index.alias("place"),
            (F.length(gap) + F.length(value)).alias("advance"),
            F.right(
                F.concat_ws("", previous_value, gap), F.lit(CONTEXT_CHARACTERS)
            ).alias("before"),
            value.alias("value"),
            F.left(
                F.concat_ws("", next_gap, next_value), F.lit(CONTEXT_CHARACTERS)
            ).alias("after"),
        )

    cumulative_window = (
        Window.partitionBy("key", "path")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        documents.select(
            document_key(), "doc_id", F.col(path_column).alias("path"), "text"
        )
        .filter(F.col("text").rlike(CANDIDATE_PREFILTER))
        .withColumns(
            {
                "values": F.regexp_extract_all("text", F.lit(CANDIDATE), 0),
                "gaps": F.split("text", CANDIDATE),
            }
        )
        .select(
            "key", "doc_id", "path", F.inline(F.transform("values", build_candidate))
        )
        .distinct()
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .select(
            "doc_id",
            (F.col("end") - F.length("value")).alias("start"),
            "end",
            *CANDIDATE_COLUMNS,
        )
    )


def train_secret_filter(
    findings: DataFrame, dictionary: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SecretFilter:
    """Fit the random forest on a sample of at most `max_examples` candidates labelled with `is_secret`.

    Findings with a null label or value are dropped, and the rest are deduplicated.
    """
    dictionary = _validate_dictionary(
        stored(dictionary.select("word").filter(F.length("word") <= LONGEST_WORD))
    )
    label = F.col("is_secret").cast("double").alias("label")
    labelled = stored(
        findings.select(*CANDIDATE_COLUMNS, label)
        .dropna(subset=["value", "label"])
        .distinct()
    )
    hash_bucket = F.pmod(
        F.xxhash64(*CANDIDATE_COLUMNS), F.lit(max(labelled.count(), 1))
    )
    sample = stored(
        labelled.filter(hash_bucket < max_examples)
        .orderBy(hash_bucket, "value")
        .limit(max_examples)
    )

    # Fix the row order so that training is deterministic.
    examples = (
        _with_features(sample, dictionary)
        .repartition(1)
        .sortWithinPartitions(*CANDIDATE_COLUMNS, "label")
    )
    examples = stored(examples.select("features", "label"))
    if examples.select("label").distinct().count() < 2:
        return SecretFilter(dictionary, None)
    classifier = RandomForestClassifier(
        numTrees=TREES, maxDepth=TREE_DEPTH, minInstancesPerNode=2, seed=0
    )
    return SecretFilter(dictionary, classifier.fit(examples))


def scan_for_secrets(
    documents: DataFrame,
    secret_filter: SecretFilter,
    path_column: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Score every candidate and return (`doc_id`, `start`, `end`, `preview`, `probability`, `is_secret`).

    The preview shows only a value's first three characters. Without a trained forest, no candidate can be
    ruled out, so all get probability 1.
    """
    candidates = stored(find_candidates(documents, path_column))
    if secret_filter.forest is None:
        scored = candidates.withColumn("probability", F.lit(1.0))
    else:
        scored = secret_filter.forest.transform(
            _with_features(candidates, secret_filter.dictionary)
        )
        scored = scored.withColumn("probability", vector_to_array("probability")[1])
    preview = F.concat(F.left("value", F.lit(3)), F.lit("…")).alias("preview")
    is_secret = (F.col("probability") >= threshold).alias("is_secret")
    return scored.select("doc_id", "start", "end", preview, "probability", is_secret)


def dictionary_coverage(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return (`digest`, `covered`), counting the characters of each distinct `value` covered by dictionary words."""
    letter_runs = F.regexp_extract_all(
        F.lower("value"), F.lit(f"[a-z]{{{SHORTEST_WORD},}}"), 0
    )
    start, letters = F.col("first"), F.col("letters")
    max_length = F.least(F.length(letters) - start + 1, F.lit(LONGEST_WORD))
    character_positions = F.explode(
        F.sequence(start, start + F.col("length") - 1)
    ).alias("character")
    return (
        candidates.select("value")
        .distinct()
        .withColumn("digest", F.md5("value"))
        .select(
            "digest",
            F.posexplode(letter_runs.cast("array<binary>")).alias("run", "letters"),
        )
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(1), F.length(letters) - SHORTEST_WORD + 1)),
        )
        .withColumn("length", F.explode(F.sequence(F.lit(SHORTEST_WORD), max_length)))
        .withColumn("word", F.substring(letters, start, F.col("length")).cast("string"))
        .join(F.broadcast(dictionary), "word", "left_semi")
        .select("digest", "run", character_positions)
        .groupBy("digest")
        .agg(F.count_distinct("run", "character").alias("covered"))
    )


def _validate_dictionary(dictionary: DataFrame) -> DataFrame:
    if dictionary.count() > DICTIONARY_WORDS:
        raise ValueError(f"The dictionary has more than {DICTIONARY_WORDS} words")
    return dictionary


def _split_words(column: str) -> Column:
    """Split a text column into lowercase words, including at camelCase boundaries as in `apiKey`."""
    spaced = F.regexp_replace(F.coalesce(column, F.lit("")), "(?<=[a-z])(?=[A-Z])", " ")
    return F.regexp_extract_all(F.lower(spaced), F.lit(r"\p{L}+"), 0)


def _with_features(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    def contains_any(words: Column, keywords: str) -> Column:
        return F.arrays_overlap(words, F.lit(keywords.split()))

    length = F.greatest(F.length("value"), F.lit(1))
    preceding_words = F.reverse(_split_words("before"))
    contexts = F.slice(preceding_words, 1, 1), F.slice(preceding_words, 1, WORDS_BEFORE)
    contexts += (F.slice(_split_words("after"), 1, WORDS_AFTER),)
    features = [
        length,
        F.size(F.array_distinct(F.split("value", ""))),
        *(
            F.regexp_count("value", F.lit(transition)) / length
            for transition in TRANSITIONS
        ),
        F.coalesce("covered", F.lit(0)) / length,
        *(
            contains_any(_split_words("path"), keywords)
            for keywords in (SETTINGS_PATH_WORDS, SAMPLE_PATH_WORDS)
        ),
        *(
            contains_any(words, keywords)
            for words in contexts
            for keywords in (CREDENTIAL_WORDS, NON_SECRET_WORDS)
        ),
        F.coalesce("before", F.lit("")).rlike(r"""[=:]\s*["']?$"""),
    ]
    coverage = dictionary_coverage(candidates, dictionary)
    with_coverage = lookup(
        candidates.withColumn("digest", F.md5("value")), coverage, "digest"
    )
    return with_coverage.withColumn(
        "features",
        array_to_vector(F.array(*(feature.cast("double") for feature in features))),
    )
