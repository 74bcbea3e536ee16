"""Minimal perfect hashes: each of ``n`` known keys has its own slot from 0 to ``n - 1``.

Keys are thrown into a bit array about twice their number; those that land alone
stay and the others go on to a smaller array behind it. A key's slot is the
number of bits set before its own. The keys are stored by slot, so a string that
isn't one of them is told apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def key_hashes(keys: list[bytes], seed: int = 0) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(k, seed) for k in keys), np.uint64, len(keys))


class PerfectHash:
    def __init__(self, keys: list[bytes]):
        """``keys`` must be distinct."""
        self.seed = 0
        hashes = key_hashes(keys)
        while len(np.unique(hashes)) < len(keys):  # two keys with one hash would never part
            self.seed += 1
            hashes = key_hashes(keys, self.seed)
        self.sizes, levels, left = [], [], hashes
        while len(left):
            size = 64 * (2 * len(left) // 64 + 1)
            place = self._place(left, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            self.sizes.append(size)
            levels.append(alone)
            left = left[~alone[place]]
        self.bits = np.packbits(np.concatenate([*levels, np.zeros(64, bool)]), bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])
        order = np.argsort(self._slots(hashes))
        self.keys = pa.array(keys, pa.large_binary()).take(pa.array(order))

    @staticmethod
    def _place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        x = (hashes + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
        return ((x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(20)).astype(np.int64) % size

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each known hash; any slot, or -1, for others."""
        slots, left, start = np.full(len(hashes), -1, np.int64), np.arange(len(hashes)), 0
        for level, size in enumerate(self.sizes):
            place = start + self._place(hashes[left], level, size)
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            held = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & (np.uint64(1) << bit) - np.uint64(1))
            slots[left[held]] = (self.before[place >> 6] + below)[held]
            left, start = left[~held], start + size
        return slots

    def slots(self, keys: list[bytes]) -> np.ndarray:
        """The slot of each key; -1 for strings that aren't keys."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int64)
        slots = self._slots(key_hashes(keys, self.seed))
        stored = self.keys.take(pa.array(np.maximum(slots, 0)))
        same = pc.equal(stored, pa.array(keys, pa.large_binary())).to_numpy(zero_copy_only=False)
        return np.where(same, slots, -1)
