"""Jaccard similarity join within one tile, using a path-compressed trie of ordered sets and batched probes.

Sets with a common prefix share a path, so a probe's overlap with that prefix is computed once for all of them. A
subtree is pruned for a probe as soon as the remaining elements of the probe, or of the subtree's longest set, are too
few to reach the required overlap.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from menuledger.llm.tasks import sizes_to_offsets


def _to_bitset(elements: np.ndarray, first_word: int, end_word: int) -> np.ndarray:
    is_present = np.zeros(64 * (end_word - first_word), bool)
    is_present[elements - 64 * first_word] = True
    return np.packbits(is_present).view(np.uint64)


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    min_length = min(len(a), len(b))
    return int(np.append(a[:min_length] != b[:min_length], True).argmax())


class OrderedSets:
    """Sets represented as ``paths`` of element IDs in ascending order.

    A path may omit elements that occur in no other set, so the true ``sizes`` are passed separately.
    """

    def __init__(
        self, paths: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> None:
        self._paths = paths
        self._sizes = sizes
        self._threshold = threshold
        self._lengths = np.array([len(path) for path in paths])
        self._ends = sizes_to_offsets(self._lengths)[1:]
        elements = np.concatenate(paths)
        n_words = int(elements.max(initial=0)) // 64 + 1
        self._bits = np.stack([_to_bitset(path, 0, n_words) for path in paths])
        self._span = 64 * n_words
        self._sorted_keys = (
            np.repeat(np.arange(len(paths)) * self._span, self._lengths) + elements
        )

    def _overlaps(self, probes: np.ndarray, edge: np.ndarray) -> np.ndarray:
        first_word = edge[0] // 64
        end_word = edge[-1] // 64 + 1
        return np.bitwise_count(
            self._bits[probes, first_word:end_word]
            & _to_bitset(edge, first_word, end_word)
        ).sum(axis=1, dtype=int)

    def _remaining(self, probes: np.ndarray, element: int) -> np.ndarray:
        return self._ends[probes] - np.searchsorted(
            self._sorted_keys, probes * self._span + element, "right"
        )

    def _suffices(
        self, overlaps: np.ndarray, probes: np.ndarray, size: int
    ) -> np.ndarray:
        union_sizes = self._sizes[probes] + size - overlaps
        return (
            overlaps * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )

    def links(
        self, indexed_ids: np.ndarray, probes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each matched set in ``indexed_ids`` with the higher-ID ``probes`` that meet the Jaccard threshold."""
        non_empty_ids = indexed_ids[self._lengths[indexed_ids] > 0].tolist()
        leaves = sorted(
            non_empty_ids,
            key=lambda set_id: self._paths[set_id].astype(">u4").tobytes(),
        )
        if not leaves:
            return
        # The trie is implicit: a node is a range of sorted leaves, and it branches where adjacent leaves have the
        # shortest common prefix.
        prefix_lengths = np.array(
            [
                _common_prefix_length(self._paths[a], self._paths[b])
                for a, b in zip(leaves, leaves[1:])
            ],
            int,
        )
        leaves = np.array(leaves)
        stack = [(0, len(leaves), 0, probes, np.zeros(len(probes), int))]
        while stack:
            start, end, depth, probes, overlaps = stack.pop()
            subtree_leaves = leaves[start:end]
            has_higher_id = probes > subtree_leaves.min()
            probes, overlaps = probes[has_higher_id], overlaps[has_higher_id]
            path = self._paths[subtree_leaves[0]]
            branch_depth = int(prefix_lengths[start : end - 1].min(initial=len(path)))
            if branch_depth > depth:
                overlaps = overlaps + self._overlaps(probes, path[depth:branch_depth])
            remaining_in_probe = (
                self._remaining(probes, path[branch_depth - 1])
                if branch_depth
                else self._lengths[probes]
            )
            max_overlaps = overlaps + np.minimum(
                remaining_in_probe, self._lengths[subtree_leaves].max() - branch_depth
            )
            is_candidate = self._suffices(
                max_overlaps, probes, self._sizes[subtree_leaves].min()
            )
            if not is_candidate.any():
                continue
            probes, overlaps = probes[is_candidate], overlaps[is_candidate]
            if len(subtree_leaves) == 1:
                yield int(subtree_leaves[0]), probes
            else:
                bounds = [
                    start,
                    *(
                        np.flatnonzero(prefix_lengths[start : end - 1] == branch_depth)
                        + start
                        + 1
                    ).tolist(),
                    end,
                ]
                stack += [
                    (a, b, branch_depth, probes, overlaps)
                    for a, b in zip(bounds, bounds[1:])
                ]
