"""Line deduplication against a direct version, with insertions and deletions."""

import random
from collections import defaultdict

import numpy as np

from marquee.llm.cuckoo_filter import CuckooFilter
from marquee.llm.line_dedup import LineIndex, drop_repeated_lines


def _expected(rows, indexed):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i in indexed and len(key(line)) >= 10:
                holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 2 or i <= min(holders[key(x)])]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def _cleaned(documents, index):
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(documents, index).collect()}


def test_add_and_remove_documents(spark):
    rng = random.Random(8)
    lines = ["", "short", "a line that many hold", " A LINE that many hold\t", "ÉÉÉÉÉÉÉÉÉÉ", "éééééééééé", "123456789", "1234567890",
             *[f"common line {i % 40}" for i in range(60)]]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(1, 9)) + [f"own line number {i}"])) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "\n"), (303, "a line that many hold\n" * 9000)]
    docs = spark.createDataFrame([(i, t, b"") for i, t in rows], "doc_id long, text string, key binary")
    first = LineIndex.empty(spark, 5).add(docs.filter("doc_id % 3 > 0"))
    everything = first.add(docs)
    assert _cleaned(docs, everything) == _expected(rows, set(range(304)))
    fewer = everything.remove(docs.filter("doc_id < 120"))
    assert _cleaned(docs.filter("doc_id >= 120"), fewer) == _expected(rows[120:], set(range(120, 304)))
    none = docs.limit(0)
    assert _cleaned(none, LineIndex.empty(spark).add(none)) == {}


def test_shards_grow_with_the_lines(spark):
    rows = [(i, "\n".join(f"line number {k} of many" for k in range(i % 2, 7000))) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = LineIndex.empty(spark).add(docs.filter("doc_id = 0"))
    assert index.shards == 1
    index = index.add(docs)
    assert index.shards == 4
    assert _cleaned(docs, index) == _expected(rows, {0, 1, 2})


def test_cuckoo_filter():
    rng = np.random.default_rng(1)
    keys, others = rng.integers(0, 1 << 63, 9000), rng.integers(0, 1 << 63, 50_000)
    one = CuckooFilter()
    one.insert(keys[:10])
    one.insert(keys[10:])
    assert one.may_hold(keys).all() and one.may_hold(others).mean() < 0.002
    one.delete(keys[:5000])
    assert one.may_hold(keys[5000:]).all() and one.may_hold(keys[:5000]).mean() < 0.01
