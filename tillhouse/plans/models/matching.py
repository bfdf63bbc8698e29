"""Entity resolution for customer accounts by fuzzy matching on name and birth date.

Accounts with identical match fields form one profile. Blocking pairs two profiles if they agree after
dropping one field and up to one character from each, which tolerates a typo in each name, or one in a name
and one in the birth date. Each candidate pair is then scored in bits: how unlikely two of these customers
are to share the names and birth date by chance, minus a penalty per typo. Rare names therefore tolerate
typos that common names do not.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.defaults import UNKNOWN
from tillhouse.operators.frames import spread
from tillhouse.operators.graph import connected_components
from tillhouse.operators.lookup import lookup
from tillhouse.operators.versions import deduplicate_by_max
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize

ACCOUNT = "c_customer_sk"
FIRST, LAST = NAMES = ("c_first_name", "c_last_name")
YEAR, MONTH, DAY = BIRTH = ("c_birth_year", "c_birth_month", "c_birth_day")
MATCH_COLUMNS = (*NAMES, *BIRTH)

# An account missing one of these can still be matched. The last name is required for a reliable match.
OPTIONAL_MATCH_COLUMNS = (FIRST, *BIRTH)

# Blocks with more profiles than this are split into sub-blocks by first name before pairing.
PROFILES_PER_BLOCK = 32

# Assumed number of distinct values per field, used to smooth frequencies when there are few accounts.
EXPECTED_CARDINALITY = {FIRST: 20, LAST: 20, "birth": 20_000}

# Penalties in bits. A character edit costs more in a short name, where it often produces another valid name.
SWAP_BITS = 4
SHORT_NAME_BITS = 120
BIRTH_TYPO_BITS = 14
MISSING_BIRTH_PART_BITS = 5
MIN_SCORE_BITS = 1


def match_accounts(
    customers: DataFrame, profiles_per_block: int = PROFILES_PER_BLOCK
) -> DataFrame:
    """Return accounts that resolve to the same person as another account, with their names and birth dates.

    `person_key` is the person's smallest account key, and `account_count` is their number of accounts.
    """
    accounts = customers.select(ACCOUNT, *MATCH_COLUMNS).dropna(subset=ACCOUNT)
    missing_fields = F.concat_ws(
        ",", *(F.when(F.isnull(column), column) for column in MATCH_COLUMNS)
    )
    derived_columns = {
        "lacking": missing_fields,
        "birth": _normalize_birth_date(*map(F.col, BIRTH)),
        "details": F.to_json(F.struct(*MATCH_COLUMNS)),
    }
    normalized = accounts.withColumns(
        {column: _normalize_name(column) for column in NAMES}
    ).distinct()
    normalized = materialize(
        normalized.withColumns(derived_columns).filter(
            F.col("lacking").isin("", *OPTIONAL_MATCH_COLUMNS)
        )
    )
    profiles = materialize(_build_profiles(normalized))
    account_profiles = lookup(
        normalized, profiles.select("details", "profile"), "details"
    )
    account_profiles = materialize(
        account_profiles.select(ACCOUNT, "profile", "lacking")
    )
    matches = materialize(
        _match_candidates(
            _generate_candidate_pairs(profiles, profiles_per_block),
            profiles,
            normalized.count(),
        )
    )

    # Also link complete profiles that belong to the same account.
    complete = account_profiles.filter("lacking = ''")
    same_account_edges = lookup(
        complete, complete.groupBy(ACCOUNT).agg(F.min("profile").alias("b")), ACCOUNT
    ).select("profile", "b")
    components = connected_components(
        matches.filter("lacking = ''")
        .select("a", "b")
        .union(same_account_edges.filter("profile <> b"))
    )

    def with_person_id(df: DataFrame, profile_column: str) -> DataFrame:
        labelled = lookup(df, components.toDF(profile_column, "person"), profile_column)
        return labelled.withColumn("person", F.coalesce("person", profile_column))

    # Assign an incomplete account only if it matches exactly one person. It never links two people, since
    # ambiguous accounts could otherwise chain any number of clusters together.
    person_bounds = F.min("person").alias("person"), F.max("other").alias("other")
    partial_matches = with_person_id(matches.filter("lacking <> ''"), "b").withColumn(
        "other", F.col("person")
    )
    incomplete = lookup(
        account_profiles.filter("lacking <> ''"),
        complete.select(ACCOUNT).distinct(),
        ACCOUNT,
        "left_anti",
    )
    matched_incomplete = lookup(
        incomplete,
        partial_matches.groupBy(F.col("a").alias("profile")).agg(*person_bounds),
        "profile",
        "inner",
    )
    unique_matches = (
        matched_incomplete.groupBy(ACCOUNT)
        .agg(*person_bounds)
        .filter("person = other")
        .drop("other")
    )
    assignments = materialize(
        with_person_id(complete, "profile")
        .select(ACCOUNT, "person")
        .distinct()
        .union(unique_matches)
    )

    clusters = assignments.groupBy("person").agg(
        F.min(ACCOUNT).alias("person_key"), F.count("*").alias("account_count")
    )
    duplicate_accounts = lookup(
        assignments, clusters.filter(F.col("account_count") > 1), "person", "inner"
    ).drop("person")
    return duplicate_accounts.join(
        deduplicate_by_max(accounts, [ACCOUNT], MATCH_COLUMNS), ACCOUNT
    )


def _normalize_name(column: str) -> Column:
    """Lowercase a name and strip non-alphanumeric characters. Return null if the result is empty or 'unknown'."""
    normalized = F.regexp_replace(F.lower(column), r"[^\p{L}\p{N}]", "")
    return F.when(~normalized.isin("", UNKNOWN.lower()), normalized)


def _normalize_birth_date(year: Column, month: Column, day: Column) -> Column:
    """Format a birth date as a string, sorting day and month because they are easily transposed."""
    return F.concat_ws("-", year, F.least(month, day), F.greatest(month, day))


def _deletion_variant_hashes(text: Column) -> Column:
    """Return the distinct hashes of the text and all its single-character deletions."""
    positions = F.sequence(F.lit(1), F.length(text) + 1)
    return F.array_distinct(
        F.transform(
            positions, lambda pos: F.xxhash64(F.overlay(text, F.lit(""), pos, 1))
        )
    )


def _build_profiles(accounts: DataFrame) -> DataFrame:
    """Deduplicate accounts into profiles, adding a `profile` ID and the account count for each field value."""
    profiles = accounts.drop(ACCOUNT).distinct()
    for field in EXPECTED_CARDINALITY:
        profiles = lookup(
            profiles,
            accounts.groupBy(field).agg(F.count("*").alias(f"{field}_holders")),
            field,
        )
    return profiles.withColumn("profile", F.monotonically_increasing_id())


def _generate_candidate_pairs(
    profiles: DataFrame, profiles_per_block: int
) -> DataFrame:
    """Return pairs of a profile `a` and a complete profile `b` that share a blocking key.

    Only blocks that omit the first name can be large. Splitting them by first name loses no matches, since
    first names with no deletion variant in common cannot match.
    """
    first_name, last_name, year, month, day = (
        F.when(F.col("ignored") != column, F.col(column)) for column in MATCH_COLUMNS
    )
    ignored_fields = F.when(
        F.col("lacking") == "", F.lit(list(OPTIONAL_MATCH_COLUMNS))
    ).otherwise(F.array("lacking"))
    block_index = (
        spread(profiles, "profile")
        .withColumn("ignored", F.explode(ignored_fields))
        .withColumn(
            "name",
            F.explode(
                _deletion_variant_hashes(F.concat_ws(" ", first_name, last_name))
            ),
        )
        .select(
            F.xxhash64(
                "ignored", "name", _normalize_birth_date(year, month, day)
            ).alias("block"),
            "profile",
            "lacking",
        )
    )
    block_index = materialize(block_index)
    block_sizes = block_index.groupBy("block").count().filter(F.col("count") > 1)
    block_index = materialize(
        lookup(block_index, block_sizes, "block", "inner").join(
            profiles.select("profile", FIRST), "profile"
        )
    )

    complete = block_index.filter("lacking = ''")
    sub_block_keys = F.when(
        F.col("count") > profiles_per_block, _deletion_variant_hashes(F.col(FIRST))
    ).otherwise(F.array(F.lit(0)))
    sub_blocks = complete.select(
        "block", F.explode(sub_block_keys).alias("part"), "profile"
    )
    left, right = (sub_blocks.withColumnRenamed("profile", side) for side in "ab")
    complete_pairs = left.join(right, ["block", "part"]).filter("a < b")
    incomplete = block_index.filter("lacking <> ''").select(
        "block", F.col("profile").alias("a")
    )
    incomplete_pairs = lookup(
        complete.select("block", F.col("profile").alias("b")),
        incomplete,
        "block",
        "inner",
    )
    return materialize(
        complete_pairs.select("a", "b")
        .union(incomplete_pairs.select("a", "b"))
        .distinct()
    )


def _match_candidates(
    candidates: DataFrame, profiles: DataFrame, account_count: int
) -> DataFrame:
    """Return the pairs (`a`, `b`) that meet the score threshold, with `lacking` naming any field missing from `a`."""
    for side in "ab":
        profile_details = profiles.select(
            F.col("profile").alias(side),
            F.struct(*profiles.columns).alias(f"{side}_details"),
        )
        candidates = lookup(candidates, profile_details, side)
    a, b = F.col("a_details"), F.col("b_details")

    def score_rarity(field: str) -> Column:
        frequency = F.greatest(a[f"{field}_holders"], b[f"{field}_holders"])
        return F.log2((account_count + EXPECTED_CARDINALITY[field]) / frequency)

    def is_transposition(left: Column, right: Column) -> Column:
        is_anagram = F.sort_array(F.split(left, "")) == F.sort_array(F.split(right, ""))
        return (F.levenshtein(left, right, 2) == 2) & is_anagram

    def score_name(field: str) -> Column:
        edit_penalty = SWAP_BITS + SHORT_NAME_BITS / F.pow(
            F.greatest(F.length(a[field]), F.length(b[field])), 2
        )
        penalty = F.when(is_transposition(a[field], b[field]), SWAP_BITS).otherwise(
            F.levenshtein(a[field], b[field], 2) * edit_penalty
        )
        is_similar = F.arrays_overlap(
            _deletion_variant_hashes(a[field]), _deletion_variant_hashes(b[field])
        )
        return F.when(a[field].isNull(), 0).when(
            is_similar, score_rarity(field) - penalty
        )

    birth_dates = [
        F.format_string("%04d%02d%02d", *(side[part] for part in BIRTH))
        for side in (a, b)
    ]
    birth_penalty = (
        F.when(a["lacking"].isin(*BIRTH), MISSING_BIRTH_PART_BITS)
        .when(a["birth"] == b["birth"], 0)
        .when(
            (F.levenshtein(*birth_dates) == 1) | is_transposition(*birth_dates),
            BIRTH_TYPO_BITS,
        )
    )
    score = (
        score_name(FIRST)
        + score_name(LAST)
        + score_rarity("birth")
        - birth_penalty
        - F.log2(F.lit(account_count))
    )
    return candidates.filter(score >= MIN_SCORE_BITS).select(
        "a", "b", a["lacking"].alias("lacking")
    )


def customer_fuzzy_match(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate customer accounts using only fuzzy matches on name and birth date."""
    return match_accounts(RawLayer(spark, location).customers)
