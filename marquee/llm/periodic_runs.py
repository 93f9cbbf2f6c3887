"""Finding stretches of text that repeat themselves with a fixed period of words.

String synchronising sets (Kempa and Kociumaka) pick positions by the hashes of
the words around them, so that equal surroundings are picked alike. At every
scale, picked positions with equal surroundings propose their distance as a
period, which is then extended to the longest stretch that keeps it. Regions
with a very small period have no picked positions: their periods are found
directly, and where two such regions meet, their common rhythm proposes the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.llm.text_hashing import byte_class, mixed, slices

SPACE = " \t\n\v\f\r"
#: Fewest words of a run.
SHORTEST = 12
#: Periods up to this are found by comparing every word with the one so many places on.
DIRECT = 10
PRIMES = (2147483647, 2147483629)
NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


class WordSums:
    """Prefix sums that tell how far the words from two positions on, or back from them, agree."""

    def __init__(self, words: np.ndarray):
        self.n, self.sums, self.powers = len(words), [], []
        for prime in PRIMES:
            power = np.ones(1, dtype=np.int64)
            step = 1_000_003
            while len(power) <= self.n:
                power = np.concatenate((power, power * step % prime))
                step = step * step % prime
            codes = (words % np.uint64(prime)).astype(np.int64)
            self.powers.append(power)
            self.sums.append(np.concatenate(([0], np.cumsum(codes * power[:self.n] % prime))) % prime)

    def _equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches at ``a`` and, further on, at ``b`` agree."""
        same = np.ones(len(a), dtype=bool)
        for prime, power, sums in zip(PRIMES, self.powers, self.sums, strict=True):
            same &= (sums[a + length] - sums[a]) % prime * power[b - a] % prime == (sums[b + length] - sums[b]) % prime
        return same

    def agreement(self, a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
        """Number of equal words from ``a`` and ``b > a`` on, or just before them."""
        most = a if back else self.n - b
        length = np.zeros(len(a), dtype=np.int64)
        step = 1 << int(most.max(initial=1)).bit_length()
        while step:
            longer = length + step
            fits = np.flatnonzero(longer <= most)
            shift = longer[fits] if back else 0
            good = fits[self._equal(a[fits] - shift, b[fits] - shift, longer[fits])]
            length[good] = longer[good]
            step >>= 1
        return length


def _extended(sums: WordSums, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Rows ``(start, end, period)`` of the longest stretches around ``at`` that keep a period at least twice."""
    before = sums.agreement(at, at + period, back=True)
    after = sums.agreement(at, at + period, back=False)
    runs = np.stack((at - before, at + period + after, period), axis=1)
    return np.unique(runs[before + after >= period], axis=0)


def _direct(words: np.ndarray) -> Iterator[np.ndarray]:
    """Runs with small periods that count, or that hide positions from the scales above."""
    for period in range(1, min(DIRECT, len(words) - 1) + 1):
        same = np.concatenate(([False], words[period:] == words[:-period], [False]))
        edge = np.flatnonzero(same[1:] != same[:-1])
        start, end = edge[::2], edge[1::2] + period
        long = end - start >= max(2 * period, min(SHORTEST, 4 * period))
        yield np.stack((start[long], end[long], np.full(long.sum(), period)), axis=1)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours; ``width`` is a power of two."""
    span = 1
    while span < width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return values


def _picked(names: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """Positions whose stretch of ``scale`` words, or the one right after it, has the smallest name around them."""
    hidden = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= scale)]
    if len(hidden):
        change = np.zeros(len(names) + 1, dtype=np.int64)
        np.add.at(change, hidden[:, 0], 1)
        np.add.at(change, hidden[:, 1] - scale + 1, -1)
        names = np.where(np.cumsum(change[:-1]) > 0, NEVER, names)
    least = _smallest(names, scale)
    least = np.minimum(least[:-1], least[1:])
    first, last = names[:len(least)], names[scale:scale + len(least)]
    return np.flatnonzero((least != NEVER) & ((first == least) | (last == least)))


def _proposed(context: np.ndarray, at: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions with equal surroundings, at the distances that this scale is for."""
    order = np.lexsort((at, context))
    context, at = context[order], at[order]
    left, right = [at[:0]], [at[:0]]
    near = np.arange(len(at))
    skip = 1
    while len(near):
        near = near[near + skip < len(at)]
        near = near[(context[near] == context[near + skip]) & (at[near + skip] - at[near] <= 6 * scale - 2)]
        far = near[at[near + skip] - at[near] >= 3 * scale - 1]
        left.append(at[far])
        right.append(at[far + skip])
        skip += 1
    return np.concatenate(left), np.concatenate(right)


def _meeting(words: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Periods proposed where two regions of the same small period meet: ``x x`` with ``x`` periodic but not ``x x``."""
    at, period = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    regions = runs[runs[:, 1] - runs[:, 0] >= 4 * runs[:, 2]]
    regions = regions[np.lexsort((regions[:, 0], regions[:, 2]))]
    for i in np.flatnonzero((regions[1:, 2] == regions[:-1, 2]) & (regions[1:, 0] <= regions[:-1, 1])):
        (start, end, p), (next_start, next_end, _) = regions[i], regions[i + 1]
        again = words[next_start:next_start + p]
        for turn in range(p):
            if np.array_equal(words[start + turn:start + turn + p], again):
                gaps = np.arange((next_start - start - turn) % p, min(end - start, next_end - next_start) + 1, p)
                gaps = gaps[gaps > 2 * p]
                at.append(np.maximum(start, next_start - gaps))
                period.append(gaps)
                break
    at, period = np.concatenate(at), np.concatenate(period)
    inside = at + period < len(words)
    return at[inside], period[inside]


def runs_of(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs of a word sequence as rows ``(start, end, period)``, by start, then period.

    ``words`` are 64-bit hashes and ``longest`` bounds the length of a run. Each
    run has its smallest period, keeps it at least twice, and can't be extended.
    """
    runs = np.concatenate([np.zeros((0, 3), dtype=np.int64), *_direct(words)])
    sums = WordSums(words)
    names, scale = words, 1
    while 6 * scale - 2 <= longest and len(names) > 2 * scale:
        twice = mixed(names[:-scale] * np.uint64(3) + mixed(names[scale:]))  # names of stretches of 2 * scale words
        if scale >= 4:
            at = _picked(names, scale, runs)
            at = at[at < len(twice)]
            left, right = _proposed(twice[at], at, scale)
            runs = np.concatenate((runs, _extended(sums, left, right - left)))
        names, scale = twice, 2 * scale
    runs = np.concatenate((runs, _extended(sums, *_meeting(words, runs))))
    runs = runs[runs[:, 1] - runs[:, 0] >= SHORTEST]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = np.zeros(len(runs), dtype=bool)  # a multiple of the smallest period gives the same stretch
    again[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[~again]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _without_repeats(part, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the kept words of a slice's texts, joined by one space within each text, and where each text starts."""
    text = np.repeat(np.arange(len(part)), np.diff(first))[kept]
    starts, ends = starts[kept], ends[kept]
    joined = np.append(text[1:] == text[:-1], False)[:len(text)]  # words with another one after them
    change = np.zeros(len(part.data) + 2, dtype=np.int32)
    change[starts] = 1
    np.subtract.at(change, ends + joined, 1)
    stays = np.cumsum(change[:-2]) > 0
    data = part.data.copy()
    data[ends[joined]] = 32
    sizes = np.concatenate(([0], np.cumsum(stays)))
    return data[stays], sizes[part.bounds]


RUNS = "struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


def _slice_result(part) -> pa.Array:
    starts, ends, first = part.runs(byte_class(SPACE))
    counts = np.diff(first)
    # one sequence, with a word of its own between any two texts, so that no run crosses
    place = np.arange(len(starts)) + np.repeat(np.arange(len(part)), counts)
    words = mixed(np.arange(len(starts) + len(part), dtype=np.uint64) ^ np.uint64(0x5DEECE66D1234567))
    words[place] = part.hashes(starts, ends)
    found = runs_of(words, int(counts.max(initial=0)))
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 1], -1)
    kept = (np.cumsum(change)[:-1] == 0)[place]
    data, bounds = _without_repeats(part, starts, ends, first, kept)
    origin = first[:-1] + np.arange(len(part))
    text = np.searchsorted(origin, found[:, 0], side="right") - 1
    offsets = np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)
    rows = pa.StructArray.from_arrays([pa.array(found[:, 0] - origin[text]), pa.array(found[:, 1] - found[:, 0]), pa.array(found[:, 2])],
                                      names=["start", "length", "period"])
    collapsed = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), rows), collapsed], names=["runs", "collapsed"])


def repeated_stretches(text: Column) -> Column:
    """Runs of a text column, and the text without their repetitions.

    A run is a stretch of at least twelve words that repeats its first
    ``period`` words at least twice (the last time perhaps in part) and can't be
    extended. ``runs`` lists all of them by start and period, ``start`` counting
    words from 0; ``collapsed`` drops every word that a run contains after its
    first period and joins the others by one space. Words are separated by ASCII
    white space and compared exactly. Null and empty texts have no runs and an
    empty ``collapsed``.
    """
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [_slice_result(part) for part in slices(texts, lower=False)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
                {"runs": pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})), "collapsed": pa.string()}))

    return F.arrow_udf(find, RUNS)(text)
