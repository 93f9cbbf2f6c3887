"""Hashing of words and character runs in Arrow text columns, whole arrays at a time.

The texts of a slice are laid end to end. Prefix sums of ``code[byte] * BASE**i``
(modulo 2**64) give the hash of any substring as a difference, so words, word
shingles and character n-grams all cost a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 19


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base**0 ... base**(n-1)`` modulo 2**64, kept for the next slice."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = np.cumprod(steps)
        if len(have) <= 4 * SLICE_BYTES:
            _POWERS[base] = have
    return have[:n]


def byte_class(separators: str) -> np.ndarray:
    """For each byte value whether it belongs to a word; ``separators`` are ASCII characters."""
    inside = np.ones(256, dtype=bool)
    inside[np.frombuffer(separators.encode("ascii"), dtype=np.uint8)] = False
    return inside


ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


class TextSlice:
    """Some consecutive texts: their bytes, where each text starts, and substring hashes."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int):
        self.data, self.bounds, self.first = data, bounds, first
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * _powers(BASE, len(data)), out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte ranges; equal ranges hash equally in every slice."""
        inverse = _powers(pow(BASE, -1, 1 << 64), len(self.data) + 1)
        return mixed((self._sums[ends] - self._sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every run of bytes of a class, and each text's first run.

        Runs never cross from one text to the next.
        """
        part = inside[self.data]
        edge = np.zeros(len(part) + 1, dtype=bool)
        edge[self.bounds] = True
        before = np.concatenate(([False], part[:-1])) if len(part) else part
        after = np.concatenate((part[1:], [False])) if len(part) else part
        starts = np.flatnonzero(part & (~before | edge[:-1]))
        ends = np.flatnonzero(part & (~after | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)


def slices(texts: pa.Array, lower: bool = True) -> Iterator[TextSlice]:
    """Cut a text column into slices of about ``SLICE_BYTES``; null texts count as empty.

    A single longer text makes a slice of its own, so memory follows the
    longest text, not the size of the Arrow batch. ``lower`` folds A-Z.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
        to = min(to, len(texts))
        part = data[offsets[at]:offsets[to]]
        yield TextSlice(ASCII_LOWER[part] if lower else part, offsets[at:to + 1] - offsets[at], at)
        at = to
