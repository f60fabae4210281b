"""A cuckoo filter: approximate set membership that also supports removal."""

from __future__ import annotations

import numpy as np

SLOTS = 4
_SPREAD = 0x5BD1E9955BD1E995


class CuckooFilter:
    """Holds a 16-bit fingerprint per key in one of two buckets; no key that was added is ever missed.

    ``lookup`` answers for a whole array of 64-bit keys.  About one foreign
    key in 8,000 is taken for a member.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(2, int(np.ceil(keys / (SLOTS * 0.8))).bit_length())
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def loads(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, "<u2").reshape(-1, SLOTS).copy())

    def dumps(self) -> bytes:
        return self.table.astype("<u2").tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = np.uint64(len(self.table) - 1)
        marks = np.maximum(keys >> np.uint64(48), np.uint64(1))
        first = keys & mask
        return marks.astype(np.uint16), first.astype(np.int64), (first ^ self._jump(marks)).astype(np.int64)

    def _jump(self, marks: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return ((marks.astype(np.uint64) * np.uint64(_SPREAD)) >> np.uint64(16)) & np.uint64(len(self.table) - 1)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(keys)
        return (self.table[first] == marks[:, None]).any(1) | (self.table[second] == marks[:, None]).any(1)

    def add(self, keys: np.ndarray) -> bool:
        """Add keys; False when the filter is too full, which leaves it unusable."""
        for mark, *places in zip(*(x.tolist() for x in self._places(keys))):
            for at in places:
                free = np.flatnonzero(self.table[at] == 0)
                if len(free):
                    self.table[at, free[0]] = mark
                    break
            else:
                at = places[1]
                for turn in range(500):
                    slot = turn % SLOTS
                    self.table[at, slot], mark = mark, int(self.table[at, slot])
                    at ^= int(self._jump(np.array([mark]))[0])
                    free = np.flatnonzero(self.table[at] == 0)
                    if len(free):
                        self.table[at, free[0]] = mark
                        break
                else:
                    return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys that were added before."""
        for mark, *places in zip(*(x.tolist() for x in self._places(keys))):
            for at in places:
                held = np.flatnonzero(self.table[at] == mark)
                if len(held):
                    self.table[at, held[0]] = 0
                    break
