"""A hash index from 64-bit keys to row numbers, probed for whole arrays at once."""

from __future__ import annotations

import numpy as np


class HashIndex:
    """Finds the position of each key in ``keys`` (distinct 64-bit values)."""

    def __init__(self, keys: np.ndarray):
        keys = keys.astype(np.uint64)
        bits = max(4, int(2 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.rows = np.full(1 << bits, -1, np.int32)
        self.keys = np.zeros(1 << bits, np.uint64)
        slot, waiting = self._home(keys), np.arange(len(keys), dtype=np.int32)
        while len(waiting):
            free = waiting[self.rows[slot[waiting]] < 0]
            self.rows[slot[free]] = free
            waiting = waiting[self.rows[slot[waiting]] != waiting]
            slot[waiting] = (slot[waiting] + 1) & self.mask
        self.keys[slot] = keys

    def __getstate__(self) -> dict:
        """Without the free slots, which are most of the index, as every task gets a copy."""
        taken = np.flatnonzero(self.rows >= 0)
        slot = np.empty(len(taken), np.int32)
        slot[self.rows[taken]] = taken
        return {"shift": self.shift, "mask": self.mask, "slot": slot, "taken": self.keys[slot]}

    def __setstate__(self, state: dict) -> None:
        self.shift, self.mask = state["shift"], state["mask"]
        self.rows = np.full(self.mask + 1, -1, np.int32)
        self.keys = np.zeros(self.mask + 1, np.uint64)
        self.rows[state["slot"]] = np.arange(len(state["slot"]), dtype=np.int32)
        self.keys[state["slot"]] = state["taken"]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row number of each key, -1 where it is unknown."""
        slot = self._home(keys)
        rows = self.rows[slot]
        other = np.flatnonzero((rows >= 0) & (self.keys[slot] != keys))
        while len(other):
            slot[other] = (slot[other] + 1) & self.mask
            rows[other] = self.rows[slot[other]]
            other = other[(rows[other] >= 0) & (self.keys[slot[other]] != keys[other])]
        return rows
