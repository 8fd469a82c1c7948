"""Ranks of frequent names, and a table that finds the ranks of whole arrays of names at once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Odd factors, one for each probe; more probes go through them again with a shift.
_FACTORS = [np.uint64(x | 1) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


class KeyTable:
    """Positions of distinct keys. Keys that come first are found with the first probe most often."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys.astype(np.uint64)
        self.bits = max(4, (3 * len(keys)).bit_length())
        self.slots = np.full(1 << self.bits, -1, np.int32)
        self.probes = 0
        left = np.arange(len(keys), dtype=np.int32)
        while len(left):
            at = self._slot(self.keys[left], self.probes)
            free = np.flatnonzero(self.slots[at] < 0)
            _, first = np.unique(at[free], return_index=True)
            placed = free[first]
            self.slots[at[placed]] = left[placed]
            left = np.delete(left, placed)
            self.probes += 1

    def _slot(self, keys: np.ndarray, probe: int) -> np.ndarray:
        turned = keys ^ (keys >> np.uint64(29 + probe // len(_FACTORS)))
        return (turned * _FACTORS[probe % len(_FACTORS)]) >> np.uint64(64 - self.bits)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each wanted key, or -1."""
        out = self.slots[self._slot(wanted, 0)] if self.probes else np.full(len(wanted), -1, np.int32)
        if not self.probes:
            return out
        # A key went past a slot only if that was taken, so an empty slot ends the search.
        todo = np.flatnonzero((out >= 0) & (self.keys[out] != wanted))
        for probe in range(1, self.probes):
            if not len(todo):
                break
            found = self.slots[self._slot(wanted[todo], probe)]
            out[todo] = found
            todo = todo[(found >= 0) & (self.keys[found] != wanted[todo])]
        out[todo] = -1
        return out


def most_frequent(units: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Names and counts ``n`` of the most frequent units, by rank: all of them, or somewhat fewer than ``most``.

    Units with about the same count stay together, so no task has to sort them all.
    """
    # Counts in sixteen steps for each doubling: under a thousand rows.
    level = F.floor(16 * F.log2("n"))
    left, least = most, None
    for row in units.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        left -= row["count"]
        if left < 0:
            break
        least = row["level"]
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    found = units.where(level >= least).select("name", "n").toPandas()
    names, n = found["name"].to_numpy(np.int64), found["n"].to_numpy(np.int64)
    order = np.lexsort((names, -n))
    return names[order].view(np.uint64), n[order]
