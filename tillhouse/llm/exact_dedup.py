"""Exact deduplication by deterministic block labeling.

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer label
(the `name` column). Adjacent labels are then paired and relabeled, level by level, until each text has a
single label. Two texts get the same final label if and only if they are equal: values are compared
directly, and hashes only determine partitioning and sort order.
"""

from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import keep_documents, select_keyed_texts, doc_id_sort_fields
from tillhouse.llm.storage import stored
from tillhouse.llm.workers import Batches, map_batches
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import lookup

WHITE_SPACE = " \t\n\v\f\r"
BLOCK_BYTES = 2048

# A label packs the level, the range partition id and the rank within that partition.
RANK_BITS = 34
RANGE_BITS = 24

LABELED_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "place": pa.int32(),
        "width": pa.int32(),
        "name": pa.int64(),
        "border": pa.binary(),
    }
)


def remove_whitespace(text: Column) -> Column:
    """Remove ASCII whitespace and return the UTF-8 bytes used for comparison."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text
    ).cast("binary")


def find_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return (`key`, `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`) for every document.

    Texts are duplicates if they are identical after removing ASCII whitespace; null counts as empty. Each
    group keeps the text with the most code points, breaking ties by smallest id (nulls last). Rows with the
    same id and text count as one document. The digest is informational and is not used for matching.
    """
    texts = select_keyed_texts(documents).withColumn(
        "content", remove_whitespace(F.col("text"))
    )
    n_blocks = (
        F.greatest(F.ceil(F.length("content") / block_bytes), F.lit(1))
        .cast("int")
        .alias("width")
    )
    digest = F.sha2("content", 256).alias("text_sha256")
    metadata = stored(
        texts.select(
            "key", "doc_id", F.length("text").alias("length"), n_blocks, digest
        ).distinct()
    )

    slices = F.transform(
        F.sequence(F.lit(0), F.col("width") - 1),
        lambda i: F.substring("content", i * block_bytes + 1, block_bytes),
    )
    blocks = texts.select("key", "content", n_blocks).select(
        "key", "width", F.posexplode(slices).alias("place", "value")
    )
    labeled = stored(
        metadata.join(
            _label_sequences(blocks, metadata.agg(F.max("width")).first()[0] or 1),
            "key",
        )
    )

    canonical = F.min(F.struct(-F.col("length"), *doc_id_sort_fields())).alias("best")
    groups = (
        labeled.groupBy("name")
        .agg(canonical, F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    return lookup(labeled, groups, "name").select(
        "key",
        "doc_id",
        F.when(F.isnull("best"), F.col("doc_id"))
        .otherwise(F.col("best.doc_id"))
        .alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.coalesce("best.key", "key") == F.col("key")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per document marked `kept` by `find_exact_duplicates`, preserving all columns."""
    return keep_documents(
        documents, find_exact_duplicates(documents, block_bytes).filter("kept")
    )


def _label_sequences(values: DataFrame, max_width: int) -> DataFrame:
    """Reduce each sequence to a single label and return (`key`, `name`).

    The input has one row per `value`, with its index in `place` and the sequence length in `width`.
    """
    final_labels = []
    for level in count():
        labels = _label_values(values, level)
        final_labels.append(labels.filter(F.col("width") == 1).select("key", "name"))
        if 2**level >= max_width:
            return (
                union_all(final_labels).groupBy("key").agg(F.min("name").alias("name"))
            )
        values = _pair_adjacent_labels(labels.filter(F.col("width") > 1))


def _pair_adjacent_labels(names: DataFrame) -> DataFrame:
    left, right = (
        F.max(F.when(F.col("place") % 2 == parity, F.col("name"))) for parity in (0, 1)
    )
    pair_keys = F.shiftright("place", 1).alias("place"), F.shiftright(
        F.col("width") + 1, 1
    ).alias("width")
    return names.groupBy("key", *pair_keys).agg(
        F.concat_ws(",", left, right).cast("binary").alias("value")
    )


def _sort_position(value: str) -> Column:
    return F.xxhash64(value)


def _label_values(values: DataFrame, level: int) -> DataFrame:
    """Replace each row's `value` with an integer label in `name`.

    The range partitioning includes the document key, so a skewed value can span multiple partitions. It gets
    a label in each, and those labels are then merged. This affects about two values per partition.
    """
    sorted_values = (
        values.withColumn("position", _sort_position("value"))
        .repartitionByRange("position", "key", "place")
        .sortWithinPartitions("position", "value")
    )
    schema = "key string, place int, width int, name long, border binary"
    labeled = stored(
        map_batches(sorted_values, partial(_label_partition, level=level), schema)
    )
    merged_label = F.min("name").over(Window.partitionBy("border")).alias("shared_name")
    boundaries = labeled.filter(F.isnotnull("border")).select("name", merged_label)
    return labeled.join(F.broadcast(boundaries), "name", "left").select(
        "key", "place", "width", F.coalesce("shared_name", "name").alias("name")
    )


def _label_partition(batches: Batches, level: int) -> Batches:
    """Label a sorted partition's distinct values, then emit boundary values that may occur in other partitions."""
    label = (level << RANGE_BITS | TaskContext.get().partitionId()) << RANK_BITS
    previous, first_position, boundaries = None, None, []
    for batch in filter(len, batches):
        values, positions = batch["value"], batch["position"].to_numpy()
        differs = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
        is_new = np.concatenate([[values[0].as_py() != previous], differs])
        labels = label + np.cumsum(is_new)
        label, previous = labels[-1], values[-1].as_py()

        first_position = positions[0] if first_position is None else first_position
        boundary_positions = (first_position, positions[-1])
        boundaries = [
            boundary
            for boundary in boundaries
            if boundary["position"] in boundary_positions
        ] + [
            {
                "position": positions[row],
                "name": labels[row],
                "border": values[row].as_py(),
            }
            for row in np.flatnonzero(is_new & np.isin(positions, boundary_positions))
        ]
        columns = [
            batch["key"],
            batch["place"],
            batch["width"],
            labels,
            pa.nulls(len(labels), pa.binary()),
        ]
        yield pa.record_batch(columns, schema=LABELED_SCHEMA)
    yield pa.RecordBatch.from_pylist(boundaries, schema=LABELED_SCHEMA)
