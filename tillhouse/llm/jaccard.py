"""Near-duplicate detection with a trie-based Jaccard similarity self-join on word shingles.

1. Order shingles by rarity. Prune documents with too many unique shingles, and deduplicate identical
   sets, recording their number of copies.
2. Apply prefix filtering: similar sets must share one of their first shingles. The prefixes group sets into
   candidate clusters (the `crowd` column) and identify the cluster pairs that could contain a match.
3. Split clusters into bounded-size blocks (the `cell` column). For each candidate block pair, a task
   indexes one block in a trie and probes it with the sets of the other.
4. Emit each set's link (match) count and a spanning forest instead of the matching pairs, and merge the
   forests into connected components.

Large clusters get an initial pass: each block is compared with the cluster's representative set and one
other block, which connects most near duplicates. The largest resulting component (the `core`) needs no
further internal comparisons, and the rest of the cluster is compared with all of it. Runtime is therefore
linear in the size of a near-duplicate group, unless link counts are requested.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import keep_documents, doc_id_sort_fields
from tillhouse.llm.set_trie import SetTrie
from tillhouse.llm.shingles import HASH_BITS, ordered_shingle_sets
from tillhouse.llm.storage import stored
from tillhouse.llm.workers import Batches, map_batches, lengths_to_offsets
from tillhouse.operators.frames import spread, union_all
from tillhouse.operators.graph import connected_components
from tillhouse.operators.lookup import lookup

SHINGLE_WORDS = 5
MIN_PERCENT = 75

# Approximate block size limits. The set limit applies when the sets are small.
MAX_BLOCK_SHINGLES = 2**20
MAX_BLOCK_SETS = 256

# Clusters with more blocks than this are treated as large.
SMALL_CLUSTER_BLOCKS = 3

MATCH_SCHEMA = pa.schema({"set": pa.int64(), "root": pa.int64(), "links": pa.int64()})


def find_jaccard_groups(
    documents: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    count_links: bool = False,
    cell_sets: int = MAX_BLOCK_SETS,
) -> DataFrame:
    """Return (`key`, `doc_id`, `n_shingles`, `component_id`, `kept`) per row, plus `n_links` if `count_links` is set.

    Two documents are linked if their sets of `words`-word shingles have a Jaccard similarity of at least
    `percent`. `component_id` is the smallest id in the connected component, and `kept` marks that document.
    A text with fewer words forms one shingle; null texts and texts without words have no links. Repeated
    rows count as duplicates of each other, and null ids sort last. Counting links does not change the
    groups, but takes time quadratic in the number of distinct texts per group.
    """
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs at least one word, and the similarity must be from 1 to 100 percent"
        )
    shingled = stored(ordered_shingle_sets(documents, words, percent))
    first_doc = F.min(F.struct(*doc_id_sort_fields())).alias("first")
    sets = stored(
        shingled.filter(F.isnotnull("set_digest"))
        .groupBy("set_digest", "size")
        .agg(F.first("shared").alias("shared"), F.count("*").alias("copies"), first_doc)
        .withColumn("set", F.monotonically_increasing_id())
    )
    clusters, pairs = _find_candidate_clusters(sets, percent)
    forests = []
    block_counts = _count_cluster_blocks(sets, clusters, cell_sets)
    if not (
        count_links
        or block_counts.filter(F.col("parts") > SMALL_CLUSTER_BLOCKS).isEmpty()
    ):
        blocks = _build_blocks(
            sets,
            _with_representatives(
                _places(clusters, block_counts).filter(
                    F.col("parts") > SMALL_CLUSTER_BLOCKS
                ),
                sets,
            ),
        )
        initial_components = _merge_components(
            _compare(blocks, _initial_block_pairs(blocks, pairs), percent)
        )
        clusters, pairs = _split_largest_components(clusters, pairs, initial_components)
        block_counts = _count_cluster_blocks(sets, clusters, cell_sets)
        forests.append(initial_components.toDF("set", "root"))
    blocks = _build_blocks(sets, _places(clusters, block_counts))
    matches = _compare(blocks, _all_block_pairs(blocks, pairs), percent)

    components = _merge_components(union_all([matches.select("set", "root"), *forests]))
    linked = stored(
        sets.join(
            matches.groupBy("set").agg(F.sum("links").alias("links")), "set", "left"
        )
        .join(components, "set", "left")
        .select(
            "set_digest",
            "first",
            F.coalesce("component", "set").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    canonical = lookup(
        linked,
        linked.groupBy("component").agg(F.min("first").alias("head")),
        "component",
    )
    candidates = lookup(
        shingled.drop("shared").dropna(subset="set_digest"),
        canonical.drop("first"),
        "set_digest",
    )
    singletons = (
        shingled.drop("shared")
        .filter(F.isnull("set_digest"))
        .withColumn("head", F.struct(*doc_id_sort_fields()))
    )
    return candidates.unionByName(singletons, allowMissingColumns=True).select(
        "key",
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("head.doc_id").alias("component_id"),
        (F.col("head.key") == F.col("key")).alias("kept"),
        *([F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id and preserving all columns."""
    return keep_documents(
        documents, find_jaccard_groups(documents, words, percent).filter("kept")
    )


def _find_candidate_clusters(
    sets: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return cluster assignments (`set`, `crowd`) for candidate sets, and candidate cluster pairs (`crowd`, `other`).

    The overlap of two sets is bounded by their remaining lengths from the first shared shingle. This gives
    `reach`, the maximum size of a matching set, for each shingle in a set's prefix.
    """
    prefix_length = F.expr(
        f"CAST(size(shared) - ({percent} * size + 99) DIV 100 + 1 AS int)"
    )
    prefix = F.posexplode(
        F.slice("shared", 1, F.greatest(prefix_length, F.lit(0)))
    ).alias("place", "shingle")
    max_match_size = F.expr(
        f"{100 + percent}L * (length - place) DIV {percent} - size"
    ).alias("reach")
    prefixes = sets.select(
        "set", "size", F.size("shared").alias("length"), prefix
    ).select("shingle", "set", "size", max_match_size)
    size_bounds = F.min("size").alias("smallest"), F.max("reach").alias("farthest")
    min_set_hash = F.min(F.xxhash64("set")).alias("leader")
    shingle_stats = prefixes.groupBy("shingle").agg(
        min_set_hash, F.count("*").alias("n"), *size_bounds
    )
    candidates = stored(
        lookup(
            prefixes,
            stored(shingle_stats.filter(F.col("n") > 1).drop("n")),
            "shingle",
            "inner",
        )
        .filter(
            (F.col("smallest") <= F.col("reach")) & (F.col("size") <= F.col("farthest"))
        )
        .drop("smallest", "farthest")
    )

    # Cluster each set by the minimum `leader` hash of its shingles, so a common shingle spans few clusters.
    clusters = stored(candidates.groupBy("set").agg(F.min("leader").alias("crowd")))
    cluster_bounds = (
        candidates.join(clusters, "set").groupBy("shingle", "crowd").agg(*size_bounds)
    )
    pairs = (
        cluster_bounds.join(
            cluster_bounds.toDF("shingle", "other", "other_smallest", "other_farthest"),
            "shingle",
        )
        .filter(
            "crowd <= other AND smallest <= other_farthest AND other_smallest <= farthest"
        )
        .select("crowd", "other")
        .distinct()
    )
    return clusters, stored(pairs)


def _count_cluster_blocks(
    sets: DataFrame, clusters: DataFrame, cell_sets: int
) -> DataFrame:
    """Return block counts (`crowd`, `parts`) for clusters that need more than one block."""
    block_fraction = F.greatest(
        F.col("size") / MAX_BLOCK_SHINGLES, F.lit(1 / cell_sets)
    )
    counts = (
        sets.join(clusters, "set")
        .groupBy("crowd")
        .agg(F.ceil(F.sum(block_fraction)).alias("parts"))
    )
    return stored(counts.filter(F.col("parts") > 1))


def _places(clusters: DataFrame, parts: DataFrame) -> DataFrame:
    """Hash each `set` to one of its cluster's `parts` blocks, adding the block index as `part`."""
    return (
        lookup(clusters, parts, "crowd")
        .fillna({"parts": 1})
        .withColumn("part", F.pmod(F.xxhash64("set"), "parts"))
    )


def _with_representatives(assignments: DataFrame, sets: DataFrame) -> DataFrame:
    """Add each cluster's representative set to all of its blocks.

    The representative is the likely original: the set with the fewest unique and the least rare shingles.
    """
    score = F.struct(
        F.size("shared") - F.col("size"),
        F.shiftright(F.col("shared")[0], HASH_BITS),
        "size",
        "set",
    )
    representatives = (
        sets.join(assignments, "set")
        .groupBy("crowd")
        .agg(F.max(score)["set"].alias("set"))
    )
    return stored(
        assignments.unionByName(
            lookup(assignments.drop("set").distinct(), representatives, "crowd")
        )
    )


def _build_blocks(sets: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return (`crowd`, `part`, `parts`, `cell`), with each block's sets serialized into `cell`."""
    members = lookup(
        assignments, sets.select("set", "size", "copies", "shared"), "set", "inner"
    )
    schema = "crowd long, part long, parts long, cell binary"
    return stored(members.groupBy("crowd", "part").applyInArrow(_pack_block, schema))


def _initial_block_pairs(cells: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pair each block with itself and its binary tree parent, and pair the root blocks of candidate cluster pairs."""
    tree_pairs = cells.selectExpr(
        "crowd",
        "part",
        "crowd AS other",
        "explode(array(part, part DIV 2)) AS other_part",
    )
    return tree_pairs.union(pairs.selectExpr("crowd", "0L", "other", "0L")).distinct()


def _all_block_pairs(cells: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return (`crowd`, `part`, `other`, `other_part`) for every block pair in the candidate cluster pairs."""
    counts = cells.select(F.col("crowd").alias("other"), "parts").distinct()
    last_block = F.when(F.col("crowd") == F.col("other"), F.col("part")).otherwise(
        F.col("parts") - 1
    )
    candidates = spread(
        pairs.join(counts, "other").join(cells.select("crowd", "part"), "crowd"),
        "crowd",
        "part",
    )
    return candidates.select(
        "crowd",
        "part",
        "other",
        F.explode(F.sequence(F.lit(0), last_block)).alias("other_part"),
    )


def _split_largest_components(
    clusters: DataFrame, pairs: DataFrame, components: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Move each cluster's largest component into a new cluster that is not paired with itself."""
    labeled = clusters.join(components, "set", "left")
    sizes = labeled.dropna().groupBy("crowd", "component").count()
    largest = sizes.groupBy("crowd").agg(
        F.max(F.struct("count", "component"))["component"].alias("component")
    )
    cores = stored(largest.withColumn("core", F.xxhash64(F.lit("core"), "component")))
    reassigned = lookup(labeled, cores, ["crowd", "component"]).select(
        "set", F.coalesce("core", "crowd").alias("crowd")
    )
    for side in ("crowd", "other"):
        pairs = pairs.join(
            cores.select(F.col("crowd").alias(side), "core"), side, "left"
        )
        split_cluster_ids = F.explode(F.array_compact(F.array(side, "core")))
        pairs = pairs.withColumn(side, split_cluster_ids).withColumnRenamed(
            "core", f"{side}_core"
        )
    remaining_pairs = pairs.filter("NOT (crowd = other AND crowd <=> crowd_core)")
    normalized_pairs = remaining_pairs.selectExpr(
        "least(crowd, other) AS crowd", "greatest(crowd, other) AS other"
    )
    return stored(reassigned), normalized_pairs.distinct()


def _merge_components(forests: DataFrame) -> DataFrame:
    edges = forests.select(F.col("set").alias("a"), F.col("root").alias("b"))
    return connected_components(edges).toDF("set", "component")


def _compare(cells: DataFrame, meetings: DataFrame, percent: int) -> DataFrame:
    """Compare the block pairs in `meetings` and return (`set`, `root`, `links`) per linked set and block pair."""
    cells = cells.select("crowd", "part", "cell")
    pairs = meetings.join(cells, ["crowd", "part"]).join(
        cells.toDF("other", "other_part", "other_cell"), ["other", "other_part"]
    )
    pairs = spread(pairs, "crowd", "part", "other", "other_part").select(
        "cell", "other_cell"
    )
    return stored(
        map_batches(
            pairs,
            partial(_join_blocks, percent=percent),
            "set long, root long, links long",
        )
    )


class _Block(NamedTuple):
    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    sets: list[np.ndarray]


def _pack_block(members: pa.Table) -> pa.Table:
    """Serialize a block into one row. Near duplicates compress well, which makes blocks cheap to shuffle."""
    shared = members["shared"].combine_chunks()
    columns = [
        members["set"],
        members["size"],
        members["copies"],
        shared.value_lengths(),
        shared.flatten(),
    ]
    payload = np.concatenate(
        [[len(members)], *(column.to_numpy() for column in columns)], dtype="<i8"
    )
    return members.select(["crowd", "part", "parts"])[:1].append_column(
        "cell", [[zstandard.compress(payload.data)]]
    )


def _unpack_block(packed: bytes) -> _Block:
    payload = np.frombuffer(zstandard.decompress(packed), "<i8")
    ids, sizes, copies, lengths, shingles = np.split(
        payload[1:], payload[0] * np.arange(1, 5)
    )
    return _Block(
        ids, sizes, copies, np.split(shingles, lengths_to_offsets(lengths)[1:-1])
    )


def _join_blocks(batches: Batches, percent: int) -> Batches:
    for batch in batches:
        matches = [
            columns
            for block, other_block in zip(batch["cell"], batch["other_cell"])
            for columns in _join_block_pair(block.as_py(), other_block.as_py(), percent)
        ]
        if matches:
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*matches)],
                schema=MATCH_SCHEMA,
            )


def _join_block_pair(
    packed: bytes, other_packed: bytes, percent: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Join two blocks, or self-join one, and yield the linked sets' ids, component roots and link counts."""
    is_self_join = packed == other_packed
    indexed = _unpack_block(packed)
    probes = indexed if is_self_join else _unpack_block(other_packed)
    ids = indexed.ids if is_self_join else np.concatenate([indexed.ids, probes.ids])
    probe_offset = len(ids) - len(probes.ids)

    roots = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    for set_index, matches in SetTrie(indexed.sets, indexed.sizes).similar(
        probes.sets, probes.sizes, percent
    ):
        matches = matches[matches < set_index] if is_self_join else matches
        link_counts[set_index] += probes.copies[matches].sum()
        link_counts[probe_offset + matches] += indexed.copies[set_index]
        linked_roots = np.append(roots[probe_offset + matches], roots[set_index])
        if linked_roots.min() != linked_roots.max():
            roots[np.isin(roots, linked_roots[linked_roots != linked_roots.min()])] = (
                linked_roots.min()
            )
    if link_counts.any():
        yield ids[link_counts > 0], roots[link_counts > 0], link_counts[link_counts > 0]
