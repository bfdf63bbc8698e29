"""Build each document's word shingles, sorted by ascending document frequency across the corpus.

Documents are hash-partitioned into batches (`lot`) of a few megabytes. Each batch pre-aggregates its
shingle counts, shuffles them to the buckets that sum them, and receives ranks for the shingles that occur
in more than one document. Entries are packed into six bytes each, and even a shingle found in a third of
all documents costs at most one entry per batch. Buckets count by a short fingerprint, so collisions can
only overestimate a shingle's frequency; the sets themselves keep 56 bits of each shingle's hash.

With very many buckets, a batch has too few shingles per bucket to pack efficiently, so aggregation runs
in two stages. A combiner sums the counts of one group of batches (`crew`) for one range of buckets
(`band`), forwards them as if they were a single batch, and routes the responses back. This limits each
task's fan-in to about the square root of the number of senders.
"""

from collections.abc import Callable
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import select_keyed_texts
from tillhouse.llm.workers import (
    HASH_MULTIPLIER,
    SLICE_BYTES,
    bytes_and_offsets,
    lengths_to_offsets,
    find_run_boundaries,
    ship_package,
    value_counts,
)

BATCHES_PER_BUCKET = 4
MAX_DIRECT_BUCKETS = 4096
HASH_BITS = 56
RARITY_STEPS_PER_DOUBLING = 4

# Between a batch and a combiner, `bucket` holds the band id, and each fingerprint has four extra bytes for its bucket.
PACKED_SCHEMA = "lot long, bucket long, fingerprints binary, amounts binary"


def ordered_shingle_sets(
    documents: DataFrame,
    words: int,
    percent: int,
    lot_bytes: int = SLICE_BYTES,
    direct_buckets: int = MAX_DIRECT_BUCKETS,
) -> DataFrame:
    """Return (`key`, `doc_id`, `size`, `shared`, `set_digest`) for every row.

    `size` is the number of distinct shingles. `shared` lists, in global order, those that also occur in
    another document; the rest would sort first and cannot contribute to any overlap. `set_digest` is the
    same for identical sets. Both are null unless shared shingles make up at least `percent` of the set.
    With more than `direct_buckets` buckets, counts are aggregated in two stages, with the same result.
    """
    spark = documents.sparkSession
    ship_package(spark)
    num_batches = (
        documents.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[
            0
        ]
        or 0
    ) // lot_bytes + 1
    buckets = num_batches // BATCHES_PER_BUCKET + 1
    band = 1 if buckets <= direct_buckets else isqrt(buckets) + 1

    # Both passes over the texts reuse the same shuffle.
    texts = (
        select_keyed_texts(documents)
        .withColumn("lot", F.pmod(F.xxhash64("key"), F.lit(num_batches)))
        .repartition("lot")
    )
    counts = texts.groupBy("lot").applyInArrow(
        lambda lot: _count_batch_shingles(lot, words, buckets, band), PACKED_SCHEMA
    )
    ranks = (
        _compute_ranks(counts) if band == 1 else _compute_ranks_two_stage(counts, band)
    )
    order_batch = partial(
        _order_batch_shingles, words=words, buckets=buckets, band=band, percent=percent
    )
    return (
        texts.groupBy("lot")
        .cogroup(ranks.groupBy("lot"))
        .applyInArrow(
            lambda lot, answers: order_batch(lot, answers),
            "key string, doc_id long, size long, shared array<long>, set_digest binary",
        )
    )


def _compute_ranks(counts: DataFrame) -> DataFrame:
    return counts.groupBy("bucket").applyInArrow(_rank_bucket, PACKED_SCHEMA)


def _compute_ranks_two_stage(counts: DataFrame, band: int) -> DataFrame:
    """Like `_compute_ranks`, for counts packed in ranges of `band` buckets. Each batch group has `band` batches."""
    grouped_counts = counts.withColumn("crew", F.expr(f"lot DIV {band}"))
    requests = grouped_counts.repartition("crew", "bucket").groupBy("crew", "bucket")
    responses = _compute_ranks(
        requests.applyInArrow(_merge_requests, PACKED_SCHEMA)
    ).withColumn("band", F.expr(f"bucket DIV {band}"))
    return requests.cogroup(responses.groupBy("lot", "band")).applyInArrow(
        _route_responses, PACKED_SCHEMA
    )


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return the hashes of each text's distinct shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with too few words yields one shingle,
    and a text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    encoded = (
        tokens.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )

    # Zero-pad each text so that shingles never span two texts.
    lengths = np.bincount(text_indices, minlength=len(texts))
    starts = lengths_to_offsets(lengths + words)
    padded = np.zeros(starts[-1] + words, np.uint64)
    padded[np.arange(len(text_indices)) + text_indices * words] = word_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(words):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    ends = starts[:-1] + np.maximum(lengths - words + 1, lengths > 0)
    return [value_counts(hashes[start:end])[0] for start, end in zip(starts, ends)]


def _slots(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map shingle hashes to aggregation keys (slots): bucket in the upper 32 bits, fingerprint in the lower."""
    return ((hashes >> 32) * buckets >> 32 << 32 | hashes & 0xFFFFFFFF).astype(np.int64)


def _pack_entries(
    batch_ids,
    buckets,
    bounds: np.ndarray,
    fingerprints: np.ndarray,
    amounts: np.ndarray,
) -> pa.Table:
    """Pack the entries between consecutive `bounds` into rows. `batch_ids` and `buckets` are per-row or scalar."""

    def to_binary_array(values: np.ndarray) -> pa.Array:
        offsets = (bounds * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(bounds) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(values)],
        )

    return pa.table(
        {
            "lot": np.full(len(bounds) - 1, batch_ids, np.int64),
            "bucket": np.full(len(bounds) - 1, buckets, np.int64),
            "fingerprints": to_binary_array(fingerprints),
            "amounts": to_binary_array(np.minimum(amounts, 0xFFFF).astype("<u2")),
        }
    )


def _fingerprint_type(band: int) -> str:
    return "<u4" if band == 1 else "<i8"


def _unpack_entries(
    packed: pa.Table, fingerprint_dtype: str = "<u4"
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack rows into their bounds, fingerprints and amounts."""
    fingerprints, _ = bytes_and_offsets(packed["fingerprints"].combine_chunks())
    amounts, offsets = bytes_and_offsets(packed["amounts"].combine_chunks())
    return offsets // 2, fingerprints.view(fingerprint_dtype), amounts.view("<u2")


def _build_requests(
    sender_id: int, slots: np.ndarray, counts: np.ndarray, band: int = 1
) -> pa.Table:
    """Pack ascending slots and their counts into one row per range of `band` buckets."""
    band_ids = (slots >> 32) // band
    bounds = find_run_boundaries(band_ids)
    return _pack_entries(
        sender_id,
        band_ids[bounds[:-1]],
        bounds,
        slots.astype(_fingerprint_type(band)),
        counts,
    )


def _build_responses(
    requests: pa.Table, bounds: np.ndarray, fingerprints: np.ndarray, ranks: np.ndarray
) -> pa.Table:
    """Pack a response for each sender with its fingerprints of nonzero rank, dropping empty responses."""
    shared = np.flatnonzero(ranks)
    sender_ids = requests["lot"].to_numpy()
    bucket_id = requests["bucket"][0].as_py()
    responses = _pack_entries(
        sender_ids,
        bucket_id,
        shared.searchsorted(bounds),
        fingerprints[shared],
        ranks[shared],
    )
    return responses.filter(pc.not_equal(responses["amounts"], b""))


def _make_rank_lookup(
    answers: pa.Table, band: int = 1
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that looks up each slot's rank in the responses, defaulting to 0."""
    answers = answers.sort_by("bucket")
    bounds, ranked_slots, ranks = _unpack_entries(answers, _fingerprint_type(band))
    if band == 1:
        ranked_slots = (
            answers["bucket"].to_numpy().repeat(np.diff(bounds)) << 32 | ranked_slots
        )
    # Append a sentinel larger than any slot so that the binary search stays in bounds.
    ranked_slots, ranks = np.append(ranked_slots, 2**63 - 1), np.append(
        ranks.astype(np.int64), 0
    )

    def lookup_ranks(slots: np.ndarray) -> np.ndarray:
        indices = ranked_slots.searchsorted(slots)
        return np.where(ranked_slots[indices] == slots, ranks[indices], 0)

    return lookup_ranks


def _count_batch_shingles(
    lot: pa.Table, words: int, buckets: int, band: int
) -> pa.Table:
    """Count each fingerprint's document frequency within a batch, returning one row per band of buckets."""
    slots, counts = value_counts(
        _slots(
            np.concatenate(shingle_sets(lot["text"].combine_chunks(), words)), buckets
        )
    )
    return _build_requests(lot["lot"][0].as_py(), slots, counts, band)


def _merge_requests(requests: pa.Table) -> pa.Table:
    """Sum a batch group's counts, returning one row per bucket in the combiner's band."""
    _, slots, counts = _unpack_entries(requests, "<i8")
    unique_slots, inverse = np.unique(slots, return_inverse=True)
    return _build_requests(
        requests["crew"][0].as_py(), unique_slots, np.bincount(inverse, counts)
    )


def _route_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    """Route the buckets' responses back to the requesting batches in a combiner's group."""
    bounds, slots, _ = _unpack_entries(requests, "<i8")
    return _build_responses(requests, bounds, slots, _make_rank_lookup(answers)(slots))


def _rank_bucket(bucket: pa.Table) -> pa.Table:
    """Return each batch's fingerprints that occur in multiple documents, ranked by log document frequency."""
    bounds, fingerprints, counts = _unpack_entries(bucket)
    entries = np.sort(
        fingerprints.astype(np.uint64) << 32
        | np.arange(len(fingerprints), dtype=np.uint64)
    )
    order = entries.astype(np.uint32)
    runs = find_run_boundaries(entries >> 32)
    totals = np.add.reduceat(counts[order], runs[:-1], dtype=np.int64)
    ranks = np.empty(len(order), np.int32)
    ranks[order] = (
        np.minimum(RARITY_STEPS_PER_DOUBLING * np.log2(totals), 127)
        .astype(np.int8)
        .repeat(np.diff(runs))
    )
    return _build_responses(bucket, bounds, fingerprints, ranks)


def _order_batch_shingles(
    lot: pa.Table, answers: pa.Table, words: int, buckets: int, band: int, percent: int
) -> pa.Table:
    lookup_ranks = _make_rank_lookup(answers, band)
    sets = shingle_sets(lot["text"].combine_chunks(), words)
    shared_lists, digests = [], []
    for hashes in sets:
        ranks = lookup_ranks(_slots(hashes, buckets))
        is_shared = ranks > 0
        if 100 * np.count_nonzero(is_shared) >= percent * len(hashes) > 0:
            shared = ranks[is_shared] << HASH_BITS | hashes[is_shared].astype(
                np.int64
            ) & (2**HASH_BITS - 1)
            shared_lists.append(value_counts(shared)[0])
            digests.append(xxhash.xxh3_128_digest(hashes))
        else:
            shared_lists.append(None)
            digests.append(None)
    return pa.table(
        {
            "key": lot["key"],
            "doc_id": lot["doc_id"],
            "size": pa.array(map(len, sets), pa.int64()),
            "shared": pa.array(shared_lists, pa.list_(pa.int64())),
            "set_digest": pa.array(digests, pa.binary()),
        }
    )
