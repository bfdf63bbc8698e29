"""A prefix tree of sorted sets for batched Jaccard similarity search."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np

from tillhouse.llm.workers import lengths_to_offsets, find_run_boundaries, value_counts

# Memory limit for each batch of probe bitsets that traverses the trie.
PROBE_BYTES = 16 * 2**20

Matches = Iterator[tuple[int, np.ndarray]]


@dataclass
class _Node:
    """A run of elements shared by all sets in a subtree, stored as `masks` for the bitset words at `columns`."""

    columns: np.ndarray
    masks: np.ndarray
    last_element: int
    smallest_size: int
    longest_rest: int
    members: list[int]
    children: list["_Node"] = field(default_factory=list)


class SetTrie:
    """An index of sets, given as ascending arrays, in which a common prefix is compared only once.

    A set's size may exceed the length of its array, because elements unique to that set can be omitted.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self._alphabet = value_counts(np.concatenate(sets))[0]
        self._paths = [
            self._alphabet.searchsorted(elements).astype(np.int32) for elements in sets
        ]
        self._sizes = sizes
        self._roots: list[_Node] = []

        sorted_ids = sorted(
            range(len(sets)),
            key=lambda set_id: self._paths[set_id].astype(">u4").tobytes(),
        )
        stack = [(self._roots, sorted_ids, 0)]
        while stack:
            siblings, set_ids, depth = stack.pop()
            for _, branch in groupby(
                set_ids, lambda set_id: self._paths[set_id][depth]
            ):
                branch = list(branch)
                node, end = self._node(branch, depth)
                siblings.append(node)
                stack.append((node.children, branch[len(node.members) :], end))

    def _node(self, branch: list[int], depth: int) -> tuple[_Node, int]:
        """Build the node for sorted sets that share a prefix through `depth`; return it with its end depth."""
        first = self._paths[branch[0]]
        last = self._paths[branch[-1]]
        end = min(len(first), len(last))
        mismatches = np.flatnonzero(first[depth:end] != last[depth:end])
        end = depth + mismatches[0] if len(mismatches) else end
        lengths = [len(self._paths[set_id]) for set_id in branch]
        columns, masks = _to_bitset(first[depth:end])
        terminal_ids = branch[: lengths.count(end)]
        return (
            _Node(
                columns,
                masks,
                first[end - 1],
                self._sizes[branch].min(),
                max(lengths) - end,
                terminal_ids,
            ),
            end,
        )

    def similar(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, percent: int
    ) -> Matches:
        """Yield (stored set index, probe indices) for matches with a Jaccard similarity of at least `percent`."""
        step = max(PROBE_BYTES // (len(self._alphabet) // 8 + 8), 1)
        for start in range(0, len(probes), step):
            for set_id, probe_ids in self._search(
                probes[start : start + step], sizes[start : start + step], percent
            ):
                yield set_id, start + probe_ids

    def _search(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, percent: int
    ) -> Matches:
        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return (100 + percent) * overlap >= percent * size_sum

        alphabet_size = len(self._alphabet)
        paths = [self._known_elements(probe) for probe in probes]
        bits = np.zeros((len(probes), alphabet_size // 64 + 1), np.uint64)
        for row, path in zip(bits, paths):
            columns, masks = _to_bitset(path)
            row[columns] = masks
        flat_paths = np.concatenate(
            [probe_id * alphabet_size + path for probe_id, path in enumerate(paths)]
        )
        ends = lengths_to_offsets([len(path) for path in paths])[1:]

        stack = [
            (root, np.arange(len(probes)), np.zeros(len(probes), np.int64))
            for root in self._roots
        ]
        while stack:
            node, active, overlap = stack.pop()
            overlap = overlap + np.bitwise_count(
                bits[active[:, None], node.columns] & node.masks
            ).sum(1, np.int64)
            for set_id in node.members:
                yield set_id, active[
                    meets_threshold(overlap, sizes[active] + self._sizes[set_id])
                ]
            if node.children:
                remaining = ends[active] - flat_paths.searchsorted(
                    active * alphabet_size + node.last_element, "right"
                )
                can_match = meets_threshold(
                    overlap + np.minimum(remaining, node.longest_rest),
                    sizes[active] + node.smallest_size,
                )
                if can_match.any():
                    active, overlap = active[can_match], overlap[can_match]
                    stack.extend((child, active, overlap) for child in node.children)

    def _known_elements(self, probe: np.ndarray) -> np.ndarray:
        indices = self._alphabet.searchsorted(probe).clip(max=len(self._alphabet) - 1)
        return indices[self._alphabet[indices] == probe]


def _to_bitset(path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert ascending bit positions to a sparse bitset of 64-bit word indices and their masks."""
    starts = find_run_boundaries(path >> 6)[:-1]
    return path[starts] >> 6, np.bitwise_or.reduceat(
        np.uint64(1) << (path & 63).astype(np.uint64), starts
    )
