"""Static binary fuse filters (Graf and Lemire, "Binary Fuse Filters", 2022)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from daylake.llm.hashing import mix64


@dataclass(frozen=True)
class FuseFilter:
    """An immutable membership filter for 64-bit keys, using about 18 bits per key for large sets.

    Each key maps to one slot in each of three adjacent table segments, and the XOR of those slots
    is its fingerprint. There are no false negatives, and the false-positive rate is 1 in 65,536.
    """

    seed: int
    segment_length: int
    table: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys)
        # Use the sizing parameters that the paper recommends for three slots per key.
        size = max(len(keys), 2)
        segment_length = 1 << min(int(math.log(size, 3.33) + 2.25), 18)
        n_slots = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        n_segments = max(3, math.ceil(n_slots / segment_length))
        for seed in count():
            fuse = cls(
                seed, segment_length, np.zeros(n_segments * segment_length, "<u2")
            )
            if fuse._fill(keys):
                return fuse

    def contains(self, keys: np.ndarray) -> np.ndarray:
        slots, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.table[slots], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's three slot indices and its fingerprint."""
        hashes = mix64(keys + np.uint64(self.seed))
        slot_hashes = mix64(hashes)[:, None]
        offsets = np.arange(3, dtype=np.uint64)
        segments = (hashes >> 16)[:, None] % (
            len(self.table) // self.segment_length - 2
        ) + offsets
        slots = (
            segments * self.segment_length
            + (slot_hashes >> (20 * offsets)) % self.segment_length
        )
        return slots.view(np.int64), hashes.astype(np.uint16)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots, then assign those slots in reverse order.

        Returns False if some keys cannot be peeled.
        """
        slots, fingerprints = self._locate(keys)
        degrees = np.bincount(slots.ravel(), minlength=len(self.table))
        key_index_sums = np.zeros(len(self.table), np.int64)
        np.add.at(key_index_sums, slots.ravel(), np.repeat(np.arange(len(keys)), 3))
        rounds = []
        singletons = np.flatnonzero(degrees == 1)
        while len(singletons):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            rounds.append((peeled, singletons[first_indices]))
            affected_slots = slots[peeled].ravel()
            np.subtract.at(degrees, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, np.repeat(peeled, 3))
            singletons = affected_slots[degrees[affected_slots] == 1]
        if degrees.any():
            return False
        for peeled, assigned_slots in reversed(rounds):
            slot_xor = np.bitwise_xor.reduce(self.table[slots[peeled]], axis=1)
            self.table[assigned_slots] = fingerprints[peeled] ^ slot_xor
        return True
