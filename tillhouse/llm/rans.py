"""A static range asymmetric numeral system (rANS) coder for blocks of token ids.

A block's ids are assigned round-robin to interleaved coder states (lanes) that share one stream of 32-bit
words. Each step advances all lanes at once. A block starts with its final states, so it decodes independently.
"""

import numpy as np

STATE_LOWER_BOUND = 2**31
MAX_LANES = 1024

# Each lane's state costs eight bytes, so amortize it over at least this many ids.
MIN_IDS_PER_LANE = 256

MIN_SCALE_BITS = 18


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to a power of two. Every nonzero count gets a nonzero frequency."""
    is_present = counts > 0
    if not is_present.any():
        return np.array([2**MIN_SCALE_BITS], np.uint32)
    n_distinct = int(is_present.sum())
    scale = 2 ** max(MIN_SCALE_BITS, n_distinct.bit_length() + 4)
    frequencies = (counts / counts.sum() * (scale - n_distinct)).astype(
        np.int64
    ) + is_present
    frequencies[counts.argmax()] += scale - frequencies.sum()
    return frequencies.astype(np.uint32)


def _lane_count(n_ids: int) -> int:
    return min(n_ids // MIN_IDS_PER_LANE + 1, MAX_LANES)


class RansCoder:
    """Encodes and decodes blocks using a frequency table from `normalize_frequencies`."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        self._ids_by_slot = np.arange(len(frequencies), dtype=np.int32).repeat(
            frequencies
        )
        self._scale_bits = len(self._ids_by_slot).bit_length() - 1

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode a block as its final states followed by its words. Ids are encoded in reverse so they decode in order."""
        frequencies = self._frequencies[ids]
        starts = self._starts[ids]
        if not frequencies.all():
            raise ValueError("The frequency table lacks an id of this block")
        limits = frequencies << 63 - self._scale_bits
        n_lanes = _lane_count(len(ids))
        states = np.full(n_lanes, STATE_LOWER_BOUND, "<u8")
        words = []
        for offset in reversed(range(0, len(ids), n_lanes)):
            chunk = slice(offset, offset + n_lanes)
            active_states = states[: len(ids) - offset]
            renorm_lanes = (active_states >= limits[chunk]).nonzero()
            renorm_states = active_states[renorm_lanes]
            words.append(renorm_states.astype("<u4").tobytes())
            active_states[renorm_lanes] = renorm_states >> 32
            quotients, remainders = np.divmod(active_states, frequencies[chunk])
            active_states[:] = (
                (quotients << self._scale_bits) + remainders + starts[chunk]
            )
        return b"".join([states.tobytes(), *reversed(words)])

    def decode(self, block: bytes, n_ids: int) -> np.ndarray:
        """Decode `n_ids` ids. Raises ValueError if words remain or the states do not return to their initial value."""
        n_lanes = _lane_count(n_ids)
        states = np.frombuffer(block, "<i8", n_lanes).copy()
        words = np.frombuffer(block, "<u4", offset=8 * n_lanes)
        frequencies = self._frequencies.view(np.int64)
        starts = self._starts.view(np.int64)
        ids, words_read = np.empty(n_ids, np.int32), 0
        for offset in range(0, n_ids, n_lanes):
            active_states = states[: n_ids - offset]
            slots = active_states & len(self._ids_by_slot) - 1
            ids[offset : offset + n_lanes] = symbols = self._ids_by_slot.take(
                slots
            ).astype(np.intp)
            active_states[:] = (
                frequencies.take(symbols) * (active_states >> self._scale_bits)
                + slots
                - starts.take(symbols)
            )
            (renorm_lanes,) = (active_states < STATE_LOWER_BOUND).nonzero()
            active_states[renorm_lanes] = (
                active_states[renorm_lanes] << 32
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        if words_read != len(words) or (states != STATE_LOWER_BOUND).any():
            raise ValueError(
                "The block is damaged, or was written with another frequency table"
            )
        return ids
