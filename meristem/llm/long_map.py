"""A hash table with vectorized lookups and inserts."""

import numpy as np

from meristem.llm.arrays import GOLDEN_MULTIPLIER

ABSENT = -1


class LongMap:
    """A hash map of non-negative 64-bit integers, using open addressing with linear probing."""

    def __init__(self):
        self._keys, self._values = np.full((2, 2), ABSENT)
        self._size = 0

    def __len__(self) -> int:
        return self._size

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``ABSENT`` if the key is missing."""
        return self._values[self._slots(keys)]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert new keys and their values, resizing to keep the load factor at or below 0.5."""
        self._size += len(keys)
        if 2 * self._size > len(self._keys):
            occupied = self._keys != ABSENT
            keys = np.append(keys, self._keys[occupied])
            values = np.append(values, self._values[occupied])
            self._keys, self._values = np.full(
                (2, 2 << self._size.bit_length()), ABSENT
            )
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot holding each key, or the empty slot where it would be inserted."""
        slot_mask = len(self._keys) - 1
        hashes = keys.view(np.uint64) * GOLDEN_MULTIPLIER
        slots = (hashes >> (64 - slot_mask.bit_length())).view(np.int64)
        pending = np.flatnonzero(self._keys[slots] != keys)
        while len(pending):
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != ABSENT) & (slot_keys != keys[pending])]
            slots[pending] = (slots[pending] + 1) & slot_mask
        return slots
