"""Minimal perfect hashing of whole numbers."""

from __future__ import annotations

import numpy as np


class PerfectHash:
    """Numbers distinct keys 0 to n - 1 without gaps, and tells whether a key is one of them.

    Keys are hashed into slots. Those alone in their slot are placed there; the others go on to a
    next, smaller level. A key's number is the number of taken slots before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.keys = np.empty(len(keys), np.int64)
        left, placed = np.asarray(keys, np.int64), 0
        while len(left):
            size = 2 * len(left)
            slot = self._slots(left, len(self.levels), size)
            alone = np.bincount(slot, minlength=size) == 1
            number = np.where(alone, placed + np.cumsum(alone) - 1, -1).astype(np.int32)
            self.levels.append(number)
            here = alone[slot]
            self.keys[number[slot[here]]] = left[here]
            left, placed = left[~here], placed + int(here.sum())

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 where it isn't in the set: the key kept under a number is compared."""
        keys = np.asarray(keys, np.int64)
        found = np.full(len(keys), -1, np.int64)
        for level, numbers in enumerate(self.levels):
            number = numbers[self._slots(keys, level, len(numbers))]
            found = np.where((found < 0) & (number >= 0), number, found)
        return np.where((found >= 0) & (self.keys[found] == keys), found, -1) if len(self.keys) else found
