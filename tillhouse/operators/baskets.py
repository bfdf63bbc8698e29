"""Frequent itemset mining with exact support counts, for baskets of any size.

The `basket_items` argument must hold distinct, non-null (`basket`, `item`) rows and be materialized,
as it is read several times. No basket is ever collected into one row or expanded by a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import spread, union_all
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.session import map_concurrently
from tillhouse.sources.scratch import materialize

# Baskets with more items than this are processed in slices of about this size.
ITEMS_PER_SLICE = 64

# Baskets with more items than this can be deferred during pair generation, up to MAX_DEFERRED_BASKETS per item.
LARGE_BASKET_THRESHOLD = 1000
MAX_DEFERRED_BASKETS = 8


def materialize_basket_items(
    df: DataFrame, basket_col: str, item_col: str
) -> DataFrame:
    """Materialize the distinct (`basket`, `item`) pairs, dropping rows where either is null."""
    return materialize(
        df.select(F.col(basket_col).alias("basket"), F.col(item_col).alias("item"))
        .dropna()
        .distinct()
    )


def basket_count(basket_items: DataFrame) -> int:
    """Count the non-empty baskets."""
    return basket_items.select("basket").distinct().count()


def frequent_items(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return (`item`, `baskets`) for items that occur in at least `min_baskets` baskets."""
    counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    return counts.filter(F.col("baskets") >= min_baskets)


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, size_cutoff: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that co-occur in at least `min_baskets` baskets.

    `pair_baskets` is the support count of the pair; `a_baskets` and `b_baskets` are those of its items.

    Pair generation is quadratic in basket size, so each item defers baskets larger than `size_cutoff`
    and generates candidates only from the rest. An item defers fewer than `min_baskets` baskets, so
    every frequent pair is still found in a non-deferred basket. Its count then misses only the baskets
    that both items deferred, which are added by intersecting the two short lists.
    """
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    sliced = materialize(sizes.filter(F.col("size") > ITEMS_PER_SLICE))
    limit = min(min_baskets - 1, MAX_DEFERRED_BASKETS)
    deferred = materialize(
        _select_deferred_baskets(
            basket_items, sliced.filter(F.col("size") > size_cutoff), limit
        )
    )

    pair_counts = _count_pairs(
        lookup(lookup(basket_items, sliced, "basket"), deferred, "item"), limit
    )
    frequent_dfs = [
        pair_counts.filter(F.col("pair_baskets") >= min_baskets),
        frequent_items(basket_items, min_baskets),
    ]
    pairs, items = map_concurrently(
        basket_items.sparkSession, materialize, frequent_dfs
    )
    for side in "ab":
        pairs = lookup(
            pairs, items.toDF(f"item_{side}", f"{side}_baskets"), f"item_{side}"
        )
    return pairs.select("item_a", "item_b", "pair_baskets", "a_baskets", "b_baskets")


def _select_deferred_baskets(
    basket_items: DataFrame, sizes: DataFrame, k: int
) -> DataFrame:
    largest = top_k_per_group(
        lookup(basket_items, sizes, "basket", "inner"),
        ["item"],
        [F.desc("size"), "basket"],
        k,
    )
    return largest.groupBy("item").agg(F.collect_list("basket").alias("set_aside"))


def _count_pairs(basket_items: DataFrame, max_deferred: int) -> DataFrame:
    """Compute `pair_baskets` for each pair that co-occurs in at least one basket not deferred by both items."""
    num_slices = F.coalesce(F.ceil(F.col("size") / ITEMS_PER_SLICE), F.lit(1))
    is_deferred = F.coalesce(
        F.array_contains("set_aside", F.col("basket")), F.lit(False)
    )
    left_df = basket_items.filter(~is_deferred).select(
        "basket",
        F.explode(F.sequence(F.lit(0), num_slices - 1)).alias("slice"),
        "item",
        "set_aside",
    )
    right_df = basket_items.select(
        "basket",
        F.pmod(F.xxhash64("item"), num_slices).alias("slice"),
        F.col("item").alias("partner"),
        F.col("set_aside").alias("partner_aside"),
        is_deferred.alias("is_aside"),
    )
    overlaps = (
        F.expr(f"int(array_contains(partner_aside, get(set_aside, {i})) IS TRUE)")
        for i in range(max_deferred)
    )
    return (
        spread(left_df, "basket", "slice")
        .join(spread(right_df, "basket", "slice"), ["basket", "slice"])
        .filter(F.col("is_aside") | (F.col("item") < F.col("partner")))
        .groupBy(
            F.least("item", "partner").alias("item_a"),
            F.greatest("item", "partner").alias("item_b"),
        )
        .agg((F.count("*") + F.max(sum(overlaps, F.lit(0)))).alias("pair_baskets"))
    )


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_items: int
) -> DataFrame:
    """Return (`items`, `baskets`) for itemsets of up to `max_items` items found in at least `min_baskets` baskets.

    Itemsets are extended one item at a time, in ascending order of item support. As in Apriori, a candidate
    is counted only if all its subsets are frequent. Only baskets that contain its prefix are checked.
    """
    items = materialize(frequent_items(basket_items, min_baskets))
    levels = [items.select(F.array("item").alias("items"), "baskets")]
    if max_items >= 2:
        basket_items = materialize(lookup(basket_items, items, "item", "left_semi"))
        pairs = materialize(
            _order_items_by_support(frequent_pairs(basket_items, min_baskets))
        )
        levels.append(pairs)
        occurrences = _holders(
            pairs,
            basket_items.select("basket", F.array("item").alias("items")),
            basket_items,
        )
        for size in range(3, max_items + 1):
            occurrences = _holders(
                _generate_candidate_itemsets(levels[-1], pairs, size),
                occurrences,
                basket_items,
            )
            if size < max_items:
                occurrences = materialize(occurrences)
            counts = occurrences.groupBy("items").agg(F.count("*").alias("baskets"))
            levels.append(materialize(counts.filter(F.col("baskets") >= min_baskets)))
    return union_all(levels).withColumn("items", F.sort_array("items"))


def _order_items_by_support(pairs: DataFrame) -> DataFrame:
    is_ascending = F.col("a_baskets") <= F.col("b_baskets")
    items = F.when(is_ascending, F.array("item_a", "item_b")).otherwise(
        F.array("item_b", "item_a")
    )
    return pairs.select(items.alias("items"), F.col("pair_baskets").alias("baskets"))


def _generate_candidate_itemsets(
    prev_level: DataFrame, pairs: DataFrame, size: int
) -> DataFrame:
    """Generate itemsets of `size` items whose immediate subsets are all frequent itemsets in `prev_level`."""
    extensions = pairs.select(
        F.col("items")[0].alias("last"), F.col("items")[1].alias("next")
    )
    extended = lookup(
        prev_level.select("items", F.element_at("items", -1).alias("last")),
        extensions,
        "last",
        "inner",
    )
    subsets = (
        extended.select(F.array_append("items", F.col("next")).alias("candidate"))
        .withColumn("left_out", F.explode("candidate"))
        .select(
            "candidate", F.array_remove("candidate", F.col("left_out")).alias("items")
        )
    )
    subset_counts = (
        subsets.join(prev_level, "items", "left_semi").groupBy("candidate").count()
    )
    return subset_counts.filter(F.col("count") == size).select(
        F.col("candidate").alias("items")
    )


def _holders(
    itemsets: DataFrame, prefix_occurrences: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return (`basket`, `items`) for each occurrence of an itemset, extending `prefix_occurrences` by one item."""
    extensions = itemsets.select(
        F.slice("items", 1, F.size("items") - 1).alias("items"),
        F.element_at("items", -1).alias("item"),
    )
    return (
        lookup(prefix_occurrences, extensions, "items", "inner")
        .join(basket_items, ["basket", "item"], "left_semi")
        .select("basket", F.array_append("items", F.col("item")).alias("items"))
    )
