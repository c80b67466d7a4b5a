"""A minimal perfect hash (Limasset et al., "Fast and Scalable Minimal Perfect Hashing", 2017)."""

from __future__ import annotations

import numpy as np

from daylake.llm.hashing import mix64


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return mix64(keys + np.uint64(level)) % np.uint64(64 * n_words)


class PerfectHash:
    """Maps ``n`` distinct 64-bit keys to indices from 0 to ``n - 1`` without storing the keys.

    Each level is a bitmap of the positions that exactly one key hashes to. Colliding keys fall
    through to the next level. A key's index is its rank: the number of set bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        if len(np.unique(keys)) != len(keys):
            raise ValueError("The keys of a perfect hash must be distinct")
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        n_assigned = 0
        while len(keys):
            n_words = len(keys) // 32 + 1
            positions = _bit_positions(keys, len(self._levels), n_words).view(np.int64)
            is_singleton = np.bincount(positions, minlength=64 * n_words) == 1
            words = np.packbits(is_singleton, bitorder="little").view("<u8")
            counts = np.bitwise_count(words).astype(np.int64)
            self._levels.append((words, n_assigned + np.cumsum(counts) - counts))
            n_assigned += counts.sum()
            keys = keys[~is_singleton[positions]]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index.

        An unknown key gets the index of an arbitrary known key, so callers must verify matches.
        """
        indices = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        for level, (words, rank_offsets) in enumerate(self._levels):
            word, bit = np.divmod(_bit_positions(keys[pending], level, len(words)), 64)
            found = (words[word] >> bit) & 1 == 1
            rank_in_word = np.bitwise_count(words[word] & ((np.uint64(1) << bit) - 1))
            indices[pending[found]] = (rank_offsets[word] + rank_in_word)[found]
            pending = pending[~found]
        return indices
