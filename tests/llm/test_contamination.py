"""Benchmark passages in documents, against a direct search of every window."""

import random
import re

from marquee.llm.contamination import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(text, items, length=10):
    words, hit, found = _words(text), set(), set()
    for item, passage in items:
        own = _words(passage)
        n = min(length, len(own))
        for window in {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else ():
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) == window:
                    hit |= set(range(i, i + n))
                    found |= {str(item)} - {"None"}
    return len(words), hit, sorted(found)


def _check(spark, texts, items):
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, start int, window string")
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, tokens string")
    got = {r.doc_id: r for r in find_passages(documents, benchmark).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n, hit, found = _expected(text, items)
        assert got[i].n_words == n and got[i]["items"] == found, text
        assert {w for s in got[i].spans for w in range(s.start, s.end)} == hit, text


def test_matches_direct_search(spark):
    rng = random.Random(4)
    passages = [" ".join(rng.choices("ab cd ef Gh ïj".split(), k=n)) for n in (10, 11, 25, 40, 12)]
    items = [*enumerate(passages), (7, passages[0]), (7, "seven words are too few for one"), (None, passages[1]), (9, None), (10, "?")]
    texts = [None, "", "...", "short", passages[2], passages[2], "Seven, words are TOO few for one!",
             "seven words are too few for two", "x " * 3000 + passages[3].upper() + " y" * 50,
             *[" ".join(rng.choices("ab cd ef gh ïj".split(), k=200)) for _ in range(12)]]
    for _ in range(30):
        one, cut = rng.choice(passages).split(), rng.randrange(12)
        texts.append("before, " * rng.randrange(4) + "-".join(one[cut:cut + rng.randrange(8, 13)]) + " after")
    _check(spark, texts, items)


def test_without_items_or_documents(spark):
    _check(spark, ["some text", None], [])
    _check(spark, [], [(1, "an item of a benchmark")])
