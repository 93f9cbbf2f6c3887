"""Periodic stretches of words against a direct comparison at every distance."""

import random
import re

import numpy as np

from marquee.llm.periodic_runs import repeated_stretches, runs_of
from marquee.llm.text_hashing import mixed


def _expected(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(12, 2 * period):
                found.setdefault((start, i + period), period)
            i += i == start
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _sequences(rng, n):
    """Words over few symbols: random ones, repeated blocks, blocks of repeated blocks, and Fibonacci words."""
    for k in range(n):
        some = rng.choices(range(rng.choice([1, 2, 3, 40])), k=rng.randrange(1, 120))
        inner = rng.choices(range(2), k=rng.randrange(1, 4)) * 30
        a, b = [0], [0, 1]
        while len(b) < 200:
            a, b = b, b + a
        yield [some, some[:5] + some[5:60] * 3 + some[:9], inner[:rng.randrange(12, 60)] * 2 + some[:3], b[rng.randrange(9):]][k % 4]


def test_runs_of_sequences():
    for words in _sequences(random.Random(6), 600):
        got = runs_of(mixed(np.array(words, dtype=np.uint64) + np.uint64(9)), len(words))
        assert [(s, e - s, p) for s, e, p in got.tolist()] == _expected(words), words


def test_texts(spark):
    rng = random.Random(7)
    texts = [None, "", " \n", "one", "a " * 12, "a " * 11, "a" + " a" * 11, " b " * 20, "A a " * 9, "\n".join(["one line that repeats"] * 5),
             " ".join(map(str, range(20_000))) + " x y z" * 5000]
    texts += [rng.choice(["", " "]) + rng.choice([" ", "\t\n"]).join(f"w{w}" for w in words) + rng.choice(["", "\n"]) for words in _sequences(rng, 80)]
    texts += texts[:20]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = docs.select("doc_id", repeated_stretches(docs.text).alias("found")).select("doc_id", "found.*").collect()
    assert len(got) == len(texts)
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = [tuple(r) for r in row.runs]
        if len(words) < 5000:
            assert runs == _expected(words), texts[row.doc_id]
        else:
            assert runs == [(20_000, 15_000, 3)]
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(repeated_stretches("text")).count() == 0
