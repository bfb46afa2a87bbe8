"""Minimal perfect hashing: map n distinct keys to slots 0 to n - 1 using 3.3 bits per key.

Keys are hashed into a bit array, and colliding keys are rehashed into a smaller array at the next
level. A key's slot is the rank of its bit (Limasset, Rizk, Chikhi and Peterlongo, *Fast and
scalable minimal perfect hashing for massive key sets*, 2017).
"""

import numpy as np

from groupmix.llm.arrays import offsets, mix64

_BITS_PER_KEY = 2


class PerfectHash:
    """A minimal perfect hash serialized in ``words`` as level count, level sizes and bit arrays."""

    def __init__(self, words: np.ndarray):
        self.words = words
        sizes, self._bits = np.split(words[1:], [int(words[0])])
        self._level_sizes = sizes.tolist()
        self._ranks = offsets(np.bitwise_count(self._bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash over distinct 64-bit ``keys``."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("The keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            size = -(-_BITS_PER_KEY * len(keys) // 64) * 64
            positions = _hash_to_slots(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        header = np.array([len(levels), *map(len, levels)], "<u8")
        bits = [np.packbits(level, bitorder="little").view("<u8") for level in levels]
        return cls(np.concatenate([header, *bits]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. Keys outside the build set get -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending, level_offset = np.arange(len(keys)), 0
        for level, size in enumerate(self._level_sizes):
            word, bit = np.divmod(
                level_offset + _hash_to_slots(keys[pending], level, size), 64
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = self._bits[word] & mask != 0
            rank = self._ranks[word] + np.bitwise_count(
                self._bits[word] & (mask - np.uint64(1))
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + size
            if not len(pending):
                break
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = mix64(mix64(keys.view(np.uint64)) + np.uint64(level))
    return (hashes % np.uint64(size)).astype(np.int64)
