"""A hierarchical index of fingerprints in Gray code order, for Hamming distance search.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries
Over MapReduce" (2015).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from daylake.llm.hashing import expand_ranges

_FANOUT = 4
_VISITS_PER_STEP = 1 << 16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each 64-bit code in the reflected Gray code sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> shift
    return ranks


class _Level(NamedTuple):
    """The nodes at one tree depth, with the child index range of each parent node."""

    first_child: np.ndarray
    n_children: np.ndarray
    masks: np.ndarray
    patterns: np.ndarray
    last_leaf: np.ndarray


class GrayIndex:
    """An index with one tree per cell, whose leaves are its fingerprints sorted by Gray rank.

    Adjacent fingerprints share many bits. Each node stores the bits common to all its leaves that
    no ancestor already covers, so each bit is compared once on the path to a leaf.
    """

    def __init__(self, fingerprints: np.ndarray, cells: np.ndarray):
        order = np.lexsort((gray_rank(fingerprints), cells))
        self.leaves = fingerprints[order]
        cells = cells[order]
        self._trees = np.unique(cells, return_inverse=True)[1]
        self._levels: list[_Level] = []
        ones = self.leaves
        zeros = ~self.leaves
        last_leaf = np.arange(len(cells))
        while not self._levels or (cells[1:] == cells[:-1]).any():
            offsets = np.arange(len(cells)) - np.searchsorted(cells, cells)
            starts = np.flatnonzero(offsets % _FANOUT == 0)
            counts = np.diff(starts, append=len(cells))
            shared_ones = np.bitwise_and.reduceat(ones, starts)
            shared_zeros = np.bitwise_and.reduceat(zeros, starts)
            masks = (ones | zeros) & ~np.repeat(shared_ones | shared_zeros, counts)
            self._levels.insert(0, _Level(starts, counts, masks, ones, last_leaf))
            ones, zeros = shared_ones, shared_zeros
            cells = cells[starts]
            last_leaf = last_leaf[starts + counts - 1]

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of same-cell leaves within ``max_distance`` bits, in bounded batches.

        Each leaf is used as a query against its tree, accumulating Hamming distance at each node.
        A subtree is pruned once the distance exceeds ``max_distance``.
        """
        stack = [
            (
                0,
                np.arange(len(self.leaves)),
                self._trees,
                np.zeros(len(self.leaves), "u1"),
            )
        ]
        while stack:
            depth, queries, nodes, distances = stack.pop()
            if depth == len(self._levels):
                yield queries, nodes
                continue
            level = self._levels[depth]
            parent_indices, nodes = expand_ranges(
                level.first_child[nodes], level.n_children[nodes]
            )
            queries = queries[parent_indices]
            diff_bits = (self.leaves[queries] ^ level.patterns[nodes]) & level.masks[
                nodes
            ]
            distances = distances[parent_indices] + np.bitwise_count(diff_bits)
            has_later_leaf = level.last_leaf[nodes] > queries
            candidates = np.flatnonzero(has_later_leaf & (distances <= max_distance))
            for start in range(0, len(candidates), _VISITS_PER_STEP):
                batch = candidates[start : start + _VISITS_PER_STEP]
                stack.append(
                    (depth + 1, queries[batch], nodes[batch], distances[batch])
                )

    def links(self, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Return fingerprint edges with the same connected components as :meth:`close_pairs`.

        Uses union-find to link each leaf to its root, so there are fewer edges than leaves.
        """
        roots = np.arange(len(self.leaves))
        for left, right in self.close_pairs(max_distance):
            while (unmerged := roots[left] != roots[right]).any():
                left = roots[left[unmerged]]
                right = roots[right[unmerged]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(roots, grandparents := roots[roots]):
                    roots = grandparents
        has_edge = self.leaves != self.leaves[roots]
        return self.leaves[has_edge], self.leaves[roots[has_edge]]
