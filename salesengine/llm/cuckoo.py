"""A cuckoo filter: a compact set of 64-bit hashes that also forgets."""

from __future__ import annotations

import numpy as np

from salesengine.llm.words import mix

SLOTS = 4
MAX_MOVES = 500


class CuckooFilter:
    """Each hash leaves a 16-bit fingerprint in one of two buckets of four slots.

    ``contains`` never misses a hash that was added; it is wrong about roughly one other hash in
    8,000. Remove only hashes that were added before.
    """

    def __init__(self, table: np.ndarray) -> None:
        self.table = table

    @classmethod
    def sized(cls, n: int) -> CuckooFilter:
        """A filter with room for about ``n`` hashes."""
        buckets = 1 << max(4, int(np.ceil(np.log2(max(n, 1) / SLOTS / 0.8))))
        return cls(np.zeros((buckets, SLOTS), dtype=np.uint16))

    @classmethod
    def from_bytes(cls, table: bytes) -> CuckooFilter:
        return cls(np.frombuffer(table, dtype=np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mixed = mix(hashes.astype(np.uint64))
        prints = (mixed >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1  # 0 marks a free slot
        first = mixed & np.uint64(len(self.table) - 1)
        return prints, first.astype(np.int64), self._other(first, prints).astype(np.int64)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return bucket.astype(np.uint64) ^ (mix(prints.astype(np.uint64)) & np.uint64(len(self.table) - 1))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may have been added."""
        prints, first, second = self._places(hashes)
        same = (self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])
        return same.any(axis=1)

    def add(self, hashes: np.ndarray) -> np.ndarray:
        """Add hashes and return those for which there was no room."""
        left = []
        for h, fingerprint, *buckets in zip(hashes, *self._places(hashes), strict=True):
            if not self._put(fingerprint, buckets):
                left.append(h)
        return np.array(left, dtype=hashes.dtype)

    def _put(self, fingerprint: np.uint16, buckets: list[int]) -> bool:
        moved = []
        bucket = buckets[0] if (self.table[buckets[0]] == 0).any() else buckets[1]
        for move in range(MAX_MOVES):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = fingerprint
                return True
            slot = move % SLOTS
            moved.append((bucket, slot))
            fingerprint, self.table[bucket, slot] = self.table[bucket, slot], fingerprint
            bucket = int(self._other(np.array([bucket]), np.array([fingerprint]))[0])
        for bucket, slot in reversed(moved):  # put everything back where it was
            fingerprint, self.table[bucket, slot] = self.table[bucket, slot], fingerprint
        return False

    def remove(self, hashes: np.ndarray) -> np.ndarray:
        """Take out one fingerprint for each hash, and return the hashes that had none."""
        left = []
        for h, fingerprint, *buckets in zip(hashes, *self._places(hashes), strict=True):
            for bucket in buckets:
                found = np.flatnonzero(self.table[bucket] == fingerprint)
                if len(found):
                    self.table[bucket, found[0]] = 0
                    break
            else:
                left.append(h)
        return np.array(left, dtype=hashes.dtype)
