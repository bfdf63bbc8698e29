"""Exact top-k item recommendations from weighted rules, without joining purchases to rules.

A popular item has many buyers and many rules, so the join would be far larger than either input. Instead, rules
are hash-partitioned into slices by recommended item, and buyers into lots. Each task holds one slice in memory,
streams one lot of buyers against it, and emits only each buyer's top k items.

Heavy (high-weight) rules are summed first. The largest light weight of each owned item bounds what the light rules
can add, so they are looked up only for candidates that can still reach the buyer's minimum score. No rule is dropped.
"""

import math
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-task memory limits: the number of rules held, and the number of score terms summed at once.
RULES_PER_SLICE = 3_000_000
TERMS_PER_STEP = 100_000

# A rule is heavy if its weight is at least this fraction of the buyer's minimum score. Affects performance only.
HEAVY_SHARE = 0.75
ROUNDING_TOLERANCE = 1e-9

RULE_COLUMNS = ("owned", "item", "weight", "base")

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def recommend_top_items(
    buyers: DataFrame,
    rules: DataFrame,
    count: int,
    rules_per_slice: int = RULES_PER_SLICE,
) -> DataFrame:
    """Return (`buyer`, `item`, `score`) for each buyer's top `count` unowned items per slice, ties by smaller key.

    `buyers` has a non-null `buyer`, their sorted distinct `items`, and their minimum score, `floor`.
    `rules` must be materialized, and has a positive `weight` from an `owned` item to an `item` with a `base` score.
    An item's score is base + (sum of its rule weights from the buyer's items) / (number of the buyer's items).
    """
    parallelism = rules.sparkSession.sparkContext.defaultParallelism
    num_slices = max(
        math.ceil(rules.count() / rules_per_slice), math.isqrt(parallelism)
    )
    bucket_counts = {"slice": num_slices, "lot": math.ceil(parallelism / num_slices)}

    def bucket_and_replicate(
        df: DataFrame, key: str, bucket_col: str, replica_col: str
    ) -> DataFrame:
        bucket = (
            F.pmod(F.xxhash64(key), F.lit(bucket_counts[bucket_col]))
            .cast("int")
            .alias(bucket_col)
        )
        return df.select(
            "*",
            bucket,
            F.explode(
                F.sequence(F.lit(0), F.lit(bucket_counts[replica_col] - 1))
            ).alias(replica_col),
        )

    return (
        bucket_and_replicate(rules.select(*RULE_COLUMNS), "item", "slice", "lot")
        .unionByName(
            bucket_and_replicate(buyers, "buyer", "lot", "slice"),
            allowMissingColumns=True,
        )
        .repartitionById(
            num_slices * bucket_counts["lot"],
            F.col("lot") * num_slices + F.col("slice"),
        )
        .drop(*bucket_counts)
        .sortWithinPartitions(F.asc_nulls_first("buyer"))
        .mapInArrow(
            lambda batches: _score_partition(batches, count),
            "buyer bigint, item bigint, score double",
        )
    )


def _score_partition(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Score the buyers in a partition. Rule rows must be sorted before buyer rows."""
    rule_chunks, rule_index = [], None
    for batch in batches:
        if num_rule_rows := batch["buyer"].null_count:
            rule_chunks.append(
                [np.array(batch[name][:num_rule_rows]) for name in RULE_COLUMNS]
            )
        if num_rule_rows < len(batch):
            if rule_chunks:
                rule_index = _RuleIndex(*map(np.concatenate, zip(*rule_chunks)))
                rule_chunks = []
            if rule_index:
                yield from _score_top_items(
                    rule_index, batch.slice(num_rule_rows), count
                )


class _RuleIndex:
    """Rules indexed by owned item (in descending weight) and by item pair. Items are encoded as array indices."""

    def __init__(
        self, owned: np.ndarray, item: np.ndarray, weight: np.ndarray, base: np.ndarray
    ):
        self.sources, source_idx = np.unique(owned, return_inverse=True)
        self.items, first_idx, target_idx = np.unique(
            item, return_index=True, return_inverse=True
        )
        self.base = base[first_idx]
        self.by_base = np.argsort(-self.base)

        by_weight_desc = np.argsort(-weight)
        self._negated_weights = -weight[by_weight_desc]
        self._places = np.sort(
            source_idx[by_weight_desc] * len(weight) + np.arange(len(weight))
        )
        order = by_weight_desc[self._places % len(weight)]
        self.targets = target_idx[order]
        self.weights = weight[order]
        self.starts = np.searchsorted(
            self._places, np.arange(len(self.sources) + 1) * len(weight)
        )

        pair_keys = target_idx * len(self.sources) + source_idx
        order = np.argsort(pair_keys)
        self._pairs = pair_keys[order]
        self._pair_weights = weight[order]

    def ends(self, source_idx: np.ndarray, min_weight: np.ndarray) -> np.ndarray:
        """Return the exclusive end offset of each source's rules with a weight of at least `min_weight`."""
        rank_cutoff = np.searchsorted(self._negated_weights, -min_weight, "right")
        return np.searchsorted(
            self._places, source_idx * len(self.weights) + rank_cutoff
        )

    def weight(self, source_idx: np.ndarray, target_idx: np.ndarray) -> np.ndarray:
        """Return the rule weight for each (source, target) pair, or 0 if there is no rule."""
        found, positions = _search_sorted(
            self._pairs, target_idx * len(self.sources) + source_idx
        )
        return self._pair_weights[positions] * found


def _score_top_items(
    rules: _RuleIndex, buyers: pa.RecordBatch, count: int
) -> Iterator[pa.RecordBatch]:
    buyer_ids = np.array(buyers["buyer"])
    owned_items = np.array(buyers["items"].flatten())
    num_targets = len(rules.items)
    item_counts = np.array(buyers["items"].value_lengths())
    min_score = np.array(buyers["floor"]) * (1 - ROUNDING_TOLERANCE)
    owner_idx = np.repeat(np.arange(len(buyer_ids)), item_counts)
    heavy_threshold = min_score * HEAVY_SHARE
    found, positions = _search_sorted(rules.items, owned_items)
    owned_pair_keys = np.append(-1, owner_idx[found] * num_targets + positions[found])
    found, positions = _search_sorted(rules.sources, owned_items)
    owner_idx = owner_idx[found]
    source_idx = positions[found]

    # Light rules add at most `light_bound`, so without a heavy rule only the most popular items can reach `min_score`.
    start = rules.starts[source_idx]
    end = rules.ends(source_idx, heavy_threshold[owner_idx])
    has_light = end < rules.starts[source_idx + 1]
    light_bound = (
        np.bincount(owner_idx[has_light], rules.weights[end[has_light]], len(buyer_ids))
        / item_counts
    )
    popular_counts = np.searchsorted(
        -rules.base[rules.by_base], light_bound - min_score, "right"
    )
    light_sources = source_idx[has_light]
    light_counts = np.bincount(owner_idx[has_light], minlength=len(buyer_ids))
    light_starts = np.cumsum(light_counts) - light_counts
    min_partial_score = min_score - light_bound

    for buyer_chunk in _split_into_chunks(
        np.bincount(owner_idx, end - start, len(buyer_ids)) + popular_counts
    ):
        purchases = slice(
            *np.searchsorted(owner_idx, [buyer_chunk.start, buyer_chunk.stop])
        )
        rule_idx, purchase_idx = _expand_ranges(
            start[purchases], end[purchases] - start[purchases]
        )
        rank, buyer_idx = _expand_ranges(0, popular_counts[buyer_chunk])
        term_keys = (owner_idx[purchases] * num_targets)[purchase_idx] + rules.targets[
            rule_idx
        ], (buyer_idx + buyer_chunk.start) * num_targets + rules.by_base[rank]
        pair_keys, pair_idx = np.unique(np.concatenate(term_keys), return_inverse=True)
        weight_sums = np.bincount(
            pair_idx[: len(rule_idx)], rules.weights[rule_idx], len(pair_keys)
        )
        buyer_idx, target_idx = np.divmod(pair_keys, num_targets)
        candidates = np.flatnonzero(
            rules.base[target_idx] + weight_sums / item_counts[buyer_idx]
            >= min_partial_score[buyer_idx]
        )
        candidates = candidates[
            ~_search_sorted(owned_pair_keys, pair_keys[candidates])[0]
        ]
        buyer_idx = buyer_idx[candidates]
        target_idx = target_idx[candidates]
        weight_sums = weight_sums[candidates].astype(float)

        for chunk in _split_into_chunks(light_counts[buyer_idx]):
            positions, pair_idx = _expand_ranges(
                light_starts[buyer_idx[chunk]], light_counts[buyer_idx[chunk]]
            )
            weight = rules.weight(light_sources[positions], target_idx[chunk][pair_idx])
            weight_sums[chunk] += np.bincount(
                pair_idx,
                weight * (weight < heavy_threshold[buyer_idx[chunk]][pair_idx]),
                chunk.stop - chunk.start,
            )

        score = rules.base[target_idx] + weight_sums / item_counts[buyer_idx]
        top_k = np.lexsort((target_idx, -score, buyer_idx))[
            np.arange(len(buyer_idx)) - np.searchsorted(buyer_idx, buyer_idx) < count
        ]
        top_k = top_k[score[top_k] >= min_score[buyer_idx[top_k]]]
        yield pa.record_batch(
            {
                "buyer": buyer_ids[buyer_idx[top_k]],
                "item": rules.items[target_idx[top_k]],
                "score": score[top_k],
            }
        )


def _search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted, non-empty array for `values`, returning a found mask and their positions."""
    positions = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return sorted_array[positions] == values, positions


def _expand_ranges(
    starts: np.ndarray | int, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every position in the given ranges, along with the index of the range it belongs to."""
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        np.arange(len(range_idx)) + (starts + lengths - np.cumsum(lengths))[range_idx],
        range_idx,
    )


def _split_into_chunks(term_counts: np.ndarray) -> list[slice]:
    """Return contiguous slices that each total fewer than TERMS_PER_STEP terms, excluding their last element."""
    chunk_starts = np.unique(
        (np.cumsum(term_counts) - term_counts) // TERMS_PER_STEP, return_index=True
    )[1]
    return [slice(*bounds) for bounds in pairwise([*chunk_starts, len(term_counts)])]
