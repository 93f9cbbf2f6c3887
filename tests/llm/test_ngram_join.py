"""The shingle join against comparing every pair."""

import random

import pytest

from marquee.llm import ngram_join
from marquee.llm.ngram_join import near_copies


def _shingles(text, width):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _expected(rows, width, percent):
    sets = {i: _shingles(t, width) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in sets:
        for j in sets:
            shared = len(sets[i] & sets[j])
            if i < j and shared and 100 * shared >= percent * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(s), find(i)) for i, s in sets.items()}


def _rows(seed):
    """Made-up texts: families of edited copies, a passage many share, and odd cases."""
    rng = random.Random(seed)
    vocabulary = [f"W{i}" for i in range(4000)]
    passage = rng.choices(vocabulary, k=40)
    texts = []
    for size in (60, 12, 3, 2):
        base = rng.choices(vocabulary, k=rng.randrange(60, 120))
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [" ".join(rng.choices(vocabulary, k=rng.randrange(5, 80)) + passage) for _ in range(80)]
    texts += ["", None, " \t\n", "one", "ONE", "one two", "one  two\n", "a b c d e", "é É", "é é", "x " * 20_000, "x " * 900]
    texts += texts[:9]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("width", "percent", "common"), [(4, 85, 24), (5, 80, 3)])
def test_matches_all_pairs(spark, monkeypatch, width, percent, common):
    monkeypatch.setattr(ngram_join, "COMMON", common)
    monkeypatch.setattr(ngram_join, "BLOCK", 16)
    rows = _rows(width)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs, width, percent).collect()}
    assert got == _expected(rows, width, percent)


def test_empty_null_and_repeated_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_copies(none).count() == 0
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (2, "a b c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_copies(docs).collect()) == [(0, 0), (2, 2), (4, 2), (4, 2)]


def test_driver_holds_nothing_per_token(spark, monkeypatch):
    """Filters built on the driver are made of documents, never of the tokens that these share."""
    sizes = []
    build = ngram_join.BlockedBloom.of
    monkeypatch.setattr(ngram_join.BlockedBloom, "of", staticmethod(lambda keys: sizes.append(keys.count()) or build(keys)))
    rows = _rows(4)
    near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).count()
    assert sizes and max(sizes) <= len(rows)
