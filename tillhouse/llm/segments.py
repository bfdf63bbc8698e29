"""Batch tokenization that splits texts at safe token boundaries and encodes each distinct segment once."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.workers import HASH_MULTIPLIER, bytes_and_offsets, lengths_to_offsets

CACHE_BYTES = 48 * 2**20
SLOT_BITS = 22

# The tokenizer's per-text overhead far exceeds the cost of encoding a word, so segments are concatenated
# into one text, each followed by a separator that encodes to a single token.
SEPARATOR = " ~"
SEGMENTS_PER_TEXT = 64
TEXTS_PER_CALL = 128

# Tokenizer threads per task. Executors run several tasks concurrently, so no task should use every core.
THREADS = 2


def read_tokenizer_file(path: str) -> bytes:
    """Read a local vocabulary file, falling back to `$TOKENIZER_DIR` if a relative path is not found."""
    return (
        Path(path)
        if Path(path).exists()
        else Path(os.environ.get("TOKENIZER_DIR", ""), path)
    ).read_bytes()


class SegmentEncoder:
    """Caching encoder that produces the same token ids as tokenizing each text whole.

    `split_table[a, b]` is true if a text can be split between bytes `a` and `b` without changing its tokens.
    """

    def __init__(self, tokenizer: Tokenizer, split_table: np.ndarray):
        os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
        self._tokenizer = tokenizer
        self._cuts = split_table
        self._separator = tokenizer.encode(SEPARATOR, add_special_tokens=False).ids

        # Each slot holds the cache row of the last segment that hashed to it. Row 0 is a sentinel that never matches.
        self._slots = np.zeros(2**SLOT_BITS, np.int32)
        self._segments = pa.array([""], pa.string())
        self._ids = pa.array([[]], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null."""
        data, offsets = bytes_and_offsets(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self._cuts.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        segments = pa.StringArray.from_buffers(
            len(starts) - 1, *map(pa.py_buffer, (starts.astype(np.int32), data))
        )
        ids = self._look_up(segments, _hash_segments(data, starts))
        return pa.ListArray.from_arrays(
            ids.offsets.take(starts.searchsorted(offsets)), ids.values
        )

    def _look_up(self, segments: pa.Array, slots: np.ndarray) -> pa.ListArray:
        # Evict the newer half of the cache, since frequent segments tend to be cached early.
        while self._segments.nbytes + self._ids.nbytes > CACHE_BYTES:
            num_retained = (len(self._ids) + 1) // 2
            self._segments, self._ids = (
                self._segments[:num_retained],
                self._ids[:num_retained],
            )
            self._slots[self._slots >= num_retained] = 0
        rows = self._slots.take(slots)
        misses = np.flatnonzero(pc.not_equal(self._segments.take(rows), segments))
        if len(misses):
            uncached = segments.take(misses).dictionary_encode()
            self._slots[slots[misses]] = rows[misses] = (
                len(self._segments) + uncached.indices.to_numpy()
            )
            self._segments = pa.concat_arrays([self._segments, uncached.dictionary])
            self._ids = pa.concat_arrays(
                [self._ids, self._tokenize(uncached.dictionary)]
            )
        return self._ids.take(rows)

    def _tokenize(self, segments: pa.Array) -> pa.ListArray:
        data, offsets = bytes_and_offsets(segments)
        sep_first, sep_last = SEPARATOR.encode()
        joinable = (
            self._cuts[sep_last, data[offsets[:-1]]]
            & self._cuts[data[offsets[1:] - 1], sep_first]
        )
        joinable &= np.asarray(
            pc.invert(pc.match_substring(segments, SEPARATOR[-1]))
        ) & (len(self._separator) == 1)
        parts = [
            self._tokenize_joined(segments.filter(joinable)),
            self._tokenize_each(segments.filter(~joinable)),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(~joinable, stable=True))
        )

    def _tokenize_joined(self, segments: pa.Array) -> pa.ListArray:
        groups = pa.ListArray.from_arrays(
            [*range(0, len(segments), SEGMENTS_PER_TEXT), len(segments)], segments
        )
        texts = pc.binary_join_element_wise(
            pc.binary_join(groups, SEPARATOR), "", SEPARATOR
        )
        ids = self._tokenize_each(texts).values.to_numpy()
        ends = np.flatnonzero(np.isin(ids, self._separator))
        if len(ends) != len(segments):
            return self._tokenize_each(segments)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.diff(ends, prepend=-1) - 1), np.delete(ids, ends)
        )

    def _tokenize_each(self, texts: pa.Array) -> pa.ListArray:
        batches = (
            texts[start : start + TEXTS_PER_CALL].to_pylist()
            for start in range(0, len(texts), TEXTS_PER_CALL)
        )
        encoded = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [encoding.ids for encodings in encoded for encoding in encodings],
            self._ids.type,
        )


def _hash_segments(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash the first 16 bytes of each segment to a cache slot."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    windows = np.ndarray(len(data) + 8, "<u8", padded, strides=1)
    masks = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
    lengths = np.diff(starts)
    hashes = np.zeros(len(lengths), np.uint64)
    for offset in (0, 8):
        hashes ^= hashes >> 29 ^ windows[starts[:-1] + offset] & masks.take(
            lengths - offset, mode="clip"
        )
        hashes *= HASH_MULTIPLIER
    return (hashes >> 64 - SLOT_BITS).view(np.int64)
