"""Tests for the reusable operators against brute-force Python reference implementations."""

import datetime
import hashlib
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import accumulate, count, pairwise
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import day
from tests.comparison import assert_same_rows, to_sorted_rows
from tillhouse.functions.hashing import HASH_RANGE, stable_hash
from tillhouse.functions.measures import MONEY, weighted_sum_money
from tillhouse.functions.text import folded, quoted, text_literal
from tillhouse.operators.cleaning import fill_nulls
from tillhouse.operators.frames import NUMBERS_PER_BLOCK, explode_range
from tillhouse.operators.keys import assign_surrogate_keys, extend_surrogate_keys
from tillhouse.operators.lookup import LOOKUP_JOIN_TYPES, lookup
from tillhouse.operators.ranking import quantile_scores, running_totals, with_next_value
from tillhouse.operators.rollup import RollupSpec, roll_up
from tillhouse.operators.sampling import drop_one_in, keep_one_in
from tillhouse.operators.series import (
    exponential_averages,
    fill_gaps,
    moving_averages,
    trailing_unions,
)
from tillhouse.operators.versions import as_of_join


def md5_prefix(value) -> int:
    return int(hashlib.md5(str(value).encode()).hexdigest()[:8], 16)


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_stable_hash_matches_md5_prefix(spark):
    texts = ["", " a", "A", "café", "-17"]
    hashed_df = spark.createDataFrame(zip(texts), "text string").select(
        "text", stable_hash("text")
    )
    assert dict(hashed_df.collect()) == {text: md5_prefix(text) for text in texts}


def test_text_normalization_only_trims_spaces_and_lowercases_ascii(spark):
    df = spark.createDataFrame(zip([" Ab C ", "É\t", "  ", None]), "text string")
    assert [row[0] for row in df.select(folded("text")).collect()] == [
        "ab c",
        "É\t",
        None,
        None,
    ]


def test_sql_literals_and_identifiers_escape_special_characters(spark):
    text = "it's `7d` \\n"
    assert spark.sql(
        f"SELECT {text_literal(text)} AS {quoted(text)}"
    ).first().asDict() == {text: text}


def test_fill_nulls_uses_key_and_data_type_defaults(spark):
    fillable_schema = "key bigint, other int, price decimal(7,2), weight float, `a name` string, opened date"
    df = spark.createDataFrame(
        [(None,) * 9], f"{fillable_schema}, ratio double, flag boolean, seen timestamp"
    )
    filled_df = fill_nulls(df, ["key"])
    assert to_sorted_rows(filled_df) == [
        (-1, 0, 0, 0, "UNKNOWN", datetime.date(1990, 1, 1), None, None, None)
    ]
    assert filled_df.dtypes == df.dtypes
    with pytest.raises(ValueError, match="typo"):
        fill_nulls(df, ["typo"])


def test_hash_sampling_splits_rows_into_complementary_sets(spark):
    values = [*range(-50, 50), *range(20), None]
    df = spark.createDataFrame(zip(values), "ticket bigint")
    sample_counts = Counter(
        row.ticket for row in keep_one_in(df, "ticket", 4).collect()
    )
    complement_counts = Counter(
        row.ticket for row in drop_one_in(df, "ticket", 4).collect()
    )
    assert sample_counts == Counter(
        value for value in values if value is not None and md5_prefix(value) % 4 == 0
    )
    assert sample_counts + complement_counts == Counter(values)


@pytest.fixture(scope="module")
def skewed(shuffling_spark):
    """Return a skewed DataFrame (1/3 key 7, 1/6 null keys) and a lookup table with two rows for key 7."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id % 500 END AS key"
    fact_df = shuffling_spark.range(0, 60_000, numPartitions=16).selectExpr(
        "id", key_expr, "id % 2 AS side"
    )
    lookup_rows = [
        (7, 0, -1),
        (None, 0, -2),
        *((key, key % 2, key) for key in range(400)),
    ]
    return fact_df, shuffling_spark.createDataFrame(
        lookup_rows, "key int, side bigint, member int"
    )


@pytest.mark.parametrize("how", LOOKUP_JOIN_TYPES)
def test_salted_lookup_matches_unsalted_join(skewed, how):
    fact_df, lookup_df = skewed
    assert_same_rows(
        lookup(fact_df, lookup_df.drop("side"), "key", how),
        fact_df.join(lookup_df.drop("side"), "key", how),
    )
    assert_same_rows(
        lookup(fact_df, lookup_df, ["key", "side"], how),
        fact_df.join(lookup_df, ["key", "side"], how),
    )


def test_lookup_distributes_hot_key_across_partitions(skewed):
    fact_df, lookup_df = skewed
    assert largest_partition_share(fact_df.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_partition_share(lookup(fact_df, lookup_df, "key")) < 1 / 4


def test_lookup_rejects_join_types_incompatible_with_salting(skewed):
    with pytest.raises(ValueError, match="right"):
        lookup(*skewed, "key", "right")


def test_explode_range_distributes_large_range_across_partitions(spark):
    upper_bounds = [-1, 0, 1, NUMBERS_PER_BLOCK, 20 * NUMBERS_PER_BLOCK + 1]
    exploded_df = explode_range(
        spark.createDataFrame(zip(upper_bounds), "last bigint"), F.col("last"), "number"
    )
    summary_df = exploded_df.groupBy("last").agg(F.count("*"), F.sum("number"))
    assert to_sorted_rows(summary_df) == [
        (n, n, n * (n + 1) // 2) for n in upper_bounds[2:]
    ]
    assert largest_partition_share(exploded_df) < 1 / 2


def test_surrogate_keys_are_unique_and_stable_on_hash_collision(spark):
    name_by_hash = {}
    colliding_name = next(
        name
        for name in map(str, count())
        if name_by_hash.setdefault(md5_prefix(name), name) != name
    )
    bucket, (smaller, larger) = md5_prefix(colliding_name), sorted(
        [colliding_name, name_by_hash[md5_prefix(colliding_name)]]
    )

    def make_names_df(*values):
        return spark.createDataFrame(zip(values), "name string")

    keys_df = assign_surrogate_keys(
        make_names_df(larger, smaller, larger, None, "UNKNOWN"), "name", "key"
    )
    assert dict(keys_df.collect()) == {
        smaller: bucket,
        larger: bucket + HASH_RANGE,
        "UNKNOWN": -1,
    }

    new_keys_df = extend_surrogate_keys(
        assign_surrogate_keys(make_names_df(larger, None), "name", "key"),
        make_names_df(smaller, larger, None),
        "name",
        "key",
    )
    assert to_sorted_rows(new_keys_df) == [(smaller, bucket + HASH_RANGE)]


def test_rollup_applies_row_weights_and_rounds_ties_away_from_zero(spark):
    rng, cent = Random(0), Decimal("0.01")
    rows = [
        (rng.randrange(5), rng.randrange(9), rng.randrange(-999, 999) * cent, 2)
        for _ in range(60)
    ]
    rows += [
        (5, 1, cent, 1),
        (5, 1, 0 * cent, 31),
        (6, 1, -cent, 1),
        (6, 2, 0 * cent, 31),
    ]
    rows += [(7, 1, Decimal("99999.99"), 10**9), (7, 2, cent, 7), (8, 1, -cent, 1)]
    df = spark.createDataFrame(
        rows, "shop int, item int, paid decimal(7,2), copies bigint"
    )

    expected = []
    for shop in range(9):
        _, items, amounts, weights = zip(*(row for row in rows if row[0] == shop))
        total_paid = sum(amount * weight for amount, weight in zip(amounts, weights))
        mean = (total_paid / sum(weights)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
        expected.append((shop, sum(weights), len(set(items)), total_paid, mean))
    spec = RollupSpec(
        group=("shop",), counted="item", distinct=("item",), measures=("paid",)
    )
    rollup_df = roll_up(df, spec, "copies")
    assert to_sorted_rows(rollup_df) == expected
    assert dict(rollup_df.dtypes) == spec.schema(dict(df.dtypes))


def test_weighted_sum_money_is_exact_over_full_decimal_range(spark):
    amounts_df = spark.range(1 - 10**7, 10**7).selectExpr(
        "id DIV 100 AS units", f"CAST(id * 0.01 AS {MONEY}) AS paid"
    )
    errors_df = amounts_df.groupBy("units").agg(
        (weighted_sum_money("paid", "1") - F.sum("paid")).alias("error")
    )
    assert errors_df.where("error != 0").isEmpty()


def test_running_totals_accumulate_across_range_partitions(shuffling_spark):
    amounts = [Decimal(Random(n).randrange(-500, 900)) / 100 for n in range(300)]
    df = shuffling_spark.createDataFrame(
        list(enumerate(amounts)), "position int, paid decimal(7,2)"
    )
    ranked_df, totals = running_totals(
        df, [F.desc("position")], {"place": F.lit(1), "so_far": F.col("paid")}
    )
    assert len(ranked_df.inputFiles()) > 1
    assert to_sorted_rows(ranked_df, "place", "so_far") == list(
        enumerate(accumulate(reversed(amounts)), 1)
    )
    assert totals == {"place": 300, "so_far": sum(amounts)}


def test_equal_values_get_equal_quantile_scores(shuffling_spark):
    rows = [(n, 0 if n % 3 else n % 7) for n in range(103)]
    df = shuffling_spark.createDataFrame(rows, "spread int, lumpy int")
    scored_df = quantile_scores(
        df, {"first": F.col("spread"), "second": F.col("lumpy")}, 5
    )
    assert to_sorted_rows(scored_df) == [
        (
            *row,
            *(
                1 + 5 * sum(other[i] < row[i] for other in rows) // len(rows)
                for i in (0, 1)
            ),
        )
        for row in rows
    ]


def test_next_value_is_found_across_range_partitions(shuffling_spark):
    values = {"a": [3], "hot": [n**3 for n in range(200)], "z": [1, 2]}
    rows = [(key, value) for key in values for value in values[key]]
    df = shuffling_spark.createDataFrame(rows, "key string, value int")
    assert to_sorted_rows(with_next_value(df, "key", F.col("value"), "next")) == [
        (key, *pair) for key in values for pair in pairwise([*values[key], None])
    ]


def test_as_of_join_treats_version_start_as_inclusive(spark):
    events_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("a", 6), ("a", 7), ("b", 7)], "key string, day int"
    )
    version_rows = [("a", 2, "old"), ("a", 7, "new"), ("c", 0, "other")]
    versions_df = spark.createDataFrame(
        version_rows, "key string, day int, name string"
    )
    joined_df = as_of_join(events_df, versions_df, ["key"], "day", "name")
    assert [name for *_, name in to_sorted_rows(joined_df)] == [
        None,
        "old",
        "old",
        "new",
        None,
    ]


@pytest.fixture(scope="module")
def series(spark):
    """Return a gap-filled 700-day series with a large early outlier and a long run of zeros, in Spark and pandas."""
    rng = Random(0)
    points = {0: 1 / 3, 1: 2e9, 699: 1.0} | {
        n: rng.uniform(-9, 9) for n in rng.sample(range(150, 699), 200)
    }
    df = spark.createDataFrame(
        [(1, day(n), x) for n, x in points.items()], "key int, ss_d_date date, x double"
    )
    return fill_gaps(df, "key", "x"), pd.Series(points).reindex(
        range(700), fill_value=0.0
    )


def values_by_date(df, column: str) -> list:
    return [value for _, value in to_sorted_rows(df, "ss_d_date", column)]


def test_moving_average_is_unaffected_by_values_outside_window(series):
    df, values = series
    means = values_by_date(moving_averages(df, "key", "x", {"mean": 31}), "mean")
    assert means == pytest.approx(
        [values[max(n - 30, 0) : n + 1].mean() for n in range(700)],
        rel=1e-12,
        abs=1e-12,
    )
    assert means[0] == 1 / 3
    assert set(means[32:150]) == {0.0}


@pytest.mark.parametrize("span", [2, 7, 500])
def test_exponential_average_matches_pandas_ewm(series, span):
    df, values = series
    smoothed = values_by_date(
        exponential_averages(df, "key", "x", {"mean": span}), "mean"
    )
    assert smoothed == pytest.approx(
        list(values.ewm(span=span, adjust=False).mean()), rel=1e-9, abs=0
    )


def test_trailing_unions_cover_exactly_their_window(series):
    df, values = series
    window_sizes = {"one": 1, "eight": 8, "month": 31}
    rolling_max_df = trailing_unions(df, "key", "x", window_sizes, F.greatest)
    for name, window_size in window_sizes.items():
        assert values_by_date(rolling_max_df, name) == list(
            values.rolling(window_size, min_periods=1).max()
        )
