"""Vectorized 64-bit hash functions that are deterministic across processes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to each value."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def top_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Return each hash's high bits as an index into a table of ``2 ** n_bits`` entries."""
    return (hashes >> (64 - n_bits)).view(np.int64)


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, returning the range index and value of each element."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    offsets = starts - (np.cumsum(counts) - counts)
    return range_indices, np.arange(len(range_indices)) + offsets[range_indices]


def window_hashes(values: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the unsigned values at the given ascending ``offsets`` from each position.

    Windows that extend past the end are omitted. Only the high bits are well distributed.
    """
    hashes = np.zeros(max(len(values) - offsets[-1], 0), np.uint64)
    for offset in offsets:
        hashes += values[offset : offset + len(hashes)]
        hashes *= _BASE
    return hashes


def hash_segments(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash each segment of unsigned values delimited by ``starts``, ignoring trailing zeros."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(values))
    offsets = np.arange(starts[0], len(values)) - np.repeat(starts, lengths)
    terms = np.cumprod(np.full(lengths.max(), _BASE))[offsets]
    terms *= values[starts[0] :]
    return mix64(np.add.reduceat(terms, starts - starts[0]))


class HashIndex:
    """The build side of a task-local hash join. A bitmap prefilter rejects most misses early."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable").astype(np.int32)
        self._sorted = hashes[self._order]
        self._n_bits = min(len(hashes).bit_length() + 6, 26)
        self._taken = np.zeros(1 << self._n_bits, bool)
        self._taken[top_bits(hashes, self._n_bits)] = True

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidate indices into ``hashes``, with the start and count of their matches."""
        candidates = np.flatnonzero(self._taken[top_bits(hashes, self._n_bits)])
        starts = np.searchsorted(self._sorted, hashes[candidates], "left")
        return (
            candidates,
            starts,
            np.searchsorted(self._sorted, hashes[candidates], "right") - starts,
        )

    def pairs(
        self, candidates: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe-side and build-side indices of each match found by :meth:`probe`."""
        probes, entries = expand_ranges(starts, counts)
        return candidates[probes], self._order[entries]
