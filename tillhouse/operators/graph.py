"""Algorithms on undirected graphs, represented as edge lists with node columns `a` and `b`.

Intermediate results are materialized in the shared scratch folder, which truncates query plans and
lets a job recover from executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

ITERATIONS_PER_CHECKPOINT = 5
ORDERED_PASSES = 2


def _symmetrize_edges(edges: DataFrame, *columns: str) -> DataFrame:
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(F.inline(F.array(*directions)), *columns)


def page_rank(
    edges: DataFrame, iterations: int, damping: float = 0.85, slice_links: int = 1024
) -> DataFrame:
    """Compute weighted PageRank and return (`node`, `link_count`, `link_weight`, `score`).

    Each node's adjacency list is split into slices of about `slice_links` edges. Iterations join scores to
    slices rather than individual edges, and the slices of a high-degree node are distributed across tasks.
    `edges` must have a positive `weight` and is read twice.
    """
    directed_edges = _symmetrize_edges(edges, "weight")
    nodes = materialize(
        directed_edges.groupBy("node")
        .agg(F.count("*").alias("link_count"), F.sum("weight").alias("link_weight"))
        .withColumn("slices", F.ceil(F.col("link_count") / slice_links))
    )
    node_count = max(nodes.count(), 1)

    # Store the target's slice count on each edge to avoid looking it up in every iteration.
    targets = nodes.select(
        F.col("node").alias("neighbour"), F.col("slices").alias("neighbour_slices")
    )
    transition_prob = (F.col("weight") / F.col("link_weight")).alias("share")
    target = F.struct(
        F.col("neighbour").alias("node"),
        F.col("neighbour_slices").alias("slices"),
        transition_prob,
    )
    adjacency = materialize(
        lookup(lookup(directed_edges, nodes, "node"), targets, "neighbour")
        .groupBy("node", F.pmod(F.xxhash64("neighbour"), "slices").alias("slice"))
        .agg(F.collect_list(target).alias("targets"))
    )

    scores = nodes.select("node", "slices", F.lit(1 / node_count).alias("score"))
    slice_id = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    new_score = (1 - damping) / node_count + damping * F.sum(
        F.col("score") * F.col("share")
    )
    for iteration in range(1, iterations + 1):
        scores = (
            scores.withColumn("slice", slice_id)
            .join(adjacency, ["node", "slice"])
            .select("score", F.inline("targets"))
            .groupBy("node", "slices")
            .agg(new_score.alias("score"))
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
            scores = materialize(scores)
    return nodes.join(scores, "node").select(
        "node", "link_count", "link_weight", "score"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for every node in `edges`, labelling each component by one of its nodes.

    Each pass contracts the graph by merging every node into the minimum of itself and its neighbours.
    Early passes order by node ID, which immediately collapses stars centred on their smallest node. Each
    later pass orders by a new hash, which shrinks any graph, even a long path, by a constant factor on average.
    """
    edges = materialize(edges.select("a", "b"))
    mappings = []
    for iteration in count():
        mappings.append(materialize(_select_merge_targets(edges, iteration)))
        edges = materialize(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined_df = lookup(mapping, components.toDF("component", "final"), "component")
        components = materialize(
            joined_df.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        )
    return components


def _select_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    candidates = _symmetrize_edges(edges).select(
        "node", F.explode(F.array("node", "neighbour")).alias("choice")
    )
    sort_key = (
        F.col("choice")
        if iteration < ORDERED_PASSES
        else F.xxhash64(F.lit(iteration), "choice")
    )
    return candidates.groupBy("node").agg(
        F.min_by("choice", sort_key).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = lookup(
        lookup(edges, mapping.toDF("a", "new_a"), "a"), mapping.toDF("b", "new_b"), "b"
    )
    return (
        relabelled.filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
