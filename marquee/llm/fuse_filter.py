"""Binary fuse filters (Graf and Lemire): static sets of 64-bit keys at about nine bits a key."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from marquee.llm.text_hashing import mixed


@dataclass
class FuseFilters:
    """Filters of equal size side by side; a key belongs to the filter that the caller names.

    A key is held where the bytes in its three slots and its fingerprint cancel out.
    """

    segment: int
    seeds: np.ndarray
    slots: np.ndarray

    @staticmethod
    def sized(most_keys: int) -> tuple[int, int]:
        """Segment length and number of slots that suit up to ``most_keys`` keys."""
        n = max(most_keys, 2)
        segment = 1 << max(2, int(math.floor(math.log(n) / math.log(3.33) + 2.25)))
        room = int(n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))) + 8
        return segment, (max(1, -(-room // segment)) + 2) * segment

    @staticmethod
    def of(keys: np.ndarray, most_keys: int | None = None) -> FuseFilters:
        """One filter of some 64-bit keys; repeated keys count once.

        Slots that a single remaining key touches are peeled off round by
        round; fingerprints are then set in reverse. A seed that leaves keys
        over is replaced by the next.
        """
        keys = np.unique(keys.view(np.uint64))
        segment, size = FuseFilters.sized(most_keys or len(keys))
        seed = 0
        while True:
            seed += 1
            out = FuseFilters(segment, np.array([seed], dtype=np.uint64), np.zeros((1, size), dtype=np.uint8))
            if out._fill(keys):
                return out

    def _places(self, keys: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's three slots, in neighbouring segments of its filter, and its fingerprint."""
        size = self.slots.shape[1]
        h = mixed(keys ^ mixed(self.seeds[which]))
        mask, starts = np.uint64(self.segment - 1), size // self.segment - 2
        first = (h >> np.uint64(32)) * np.uint64(starts) >> np.uint64(32)
        more = mixed(h)
        places = [(first + np.uint64(i)) * np.uint64(self.segment) + ((more >> np.uint64(20 * i)) & mask) for i in range(3)]
        return np.stack(places, axis=1).astype(np.int64) + (which * size)[:, None], (h & np.uint64(255)).astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        places, prints = self._places(keys, np.zeros(len(keys), dtype=np.int64))
        slots = self.slots[0]
        count = np.bincount(places.ravel(), minlength=len(slots))
        last = np.zeros(len(slots), dtype=np.int64)  # of a slot with one key left: that key
        np.bitwise_xor.at(last, places.ravel(), np.repeat(np.arange(len(keys)), 3))
        rounds, alone = [], np.flatnonzero(count == 1)
        while len(alone):
            own, at = np.unique(last[alone], return_index=True)
            rounds.append((own, alone[at]))
            touched = places[own].ravel()
            np.subtract.at(count, touched, 1)
            np.bitwise_xor.at(last, touched, np.repeat(own, 3))
            touched = np.unique(touched)
            alone = touched[count[touched] == 1]
        if sum(len(own) for own, _ in rounds) < len(keys):
            return False
        for own, slot in reversed(rounds):
            slots[slot] = 0
            slots[slot] = prints[own] ^ np.bitwise_xor.reduce(slots[places[own]], axis=1)
        return True

    def may_hold(self, keys: np.ndarray, which: np.ndarray) -> np.ndarray:
        """False where a key is certainly not in its filter; wrongly true for one other key in 256."""
        places, prints = self._places(keys.view(np.uint64), which.astype(np.int64))
        return np.bitwise_xor.reduce(self.slots.ravel()[places], axis=1) == prints
