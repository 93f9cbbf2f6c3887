"""Cuckoo filters over 64-bit keys: approximate sets that also support deletion."""

from __future__ import annotations

import numpy as np

from marquee.llm.text_hashing import mixed

BUCKETS, SLOTS = 1024, 4


class CuckooFilter:
    """Tables of 1,024 buckets with four 16-bit fingerprints each; a key has two possible buckets.

    Fingerprints that find no place go to a further table, so the filter grows
    without knowing its old keys. Insert a key only once, and delete only keys
    that were inserted.
    """

    def __init__(self, tables: np.ndarray | None = None):
        self.tables = np.zeros((0, BUCKETS, SLOTS), dtype=np.uint16) if tables is None else tables

    @staticmethod
    def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = mixed(keys.view(np.uint64))
        return np.maximum(h & np.uint64(0xFFFF), np.uint64(1)).astype(np.uint16), (h >> np.uint64(54)).astype(np.int64)

    @staticmethod
    def _other(bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return bucket ^ (mixed(prints.astype(np.uint64)) >> np.uint64(54)).astype(np.int64)

    def insert(self, keys: np.ndarray) -> None:
        prints, bucket = self._places(keys)
        if len(self.tables):
            prints, bucket = self._fill(self.tables[-1], prints, bucket)
        while len(prints):
            self.tables = np.concatenate((self.tables, np.zeros((1, BUCKETS, SLOTS), dtype=np.uint16)))
            prints, bucket = self._fill(self.tables[-1], prints, bucket)

    def _fill(self, table: np.ndarray, prints: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put fingerprints into a table, moving others to their second bucket; returns those left over."""
        for turn in range(40):
            for _ in range(2):
                order = np.argsort(bucket, kind="stable")
                prints, bucket = prints[order], bucket[order]
                rank = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
                free = np.argsort(table[bucket] != 0, axis=1, kind="stable")
                fits = rank < (table[bucket] == 0).sum(axis=1)
                table[bucket[fits], free[fits, rank[fits]]] = prints[fits]
                prints, bucket = prints[~fits], bucket[~fits]
                bucket = self._other(bucket, prints)
            if not len(prints):
                break
            first = np.unique(bucket, return_index=True)[1]
            at, slot = bucket[first], turn % SLOTS
            prints[first], table[at, slot] = table[at, slot], prints[first]
            bucket[first] = self._other(at, prints[first])
        return prints, bucket

    def delete(self, keys: np.ndarray) -> None:
        """Clear one matching fingerprint of each key."""
        for one, bucket in zip(*self._places(keys), strict=True):
            second = self._other(np.array([bucket]), np.array([one]))[0]
            found = np.argwhere(self.tables[:, [bucket, second]] == one)
            if len(found):
                table, which, slot = found[0]
                self.tables[table, (bucket, second)[which], slot] = 0

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """False where a key is certainly not in the filter."""
        prints, bucket = self._places(keys)
        second, held = self._other(bucket, prints), np.zeros(len(keys), dtype=bool)
        for table in self.tables:
            held |= (table[bucket] == prints[:, None]).any(axis=1) | (table[second] == prints[:, None]).any(axis=1)
        return held
