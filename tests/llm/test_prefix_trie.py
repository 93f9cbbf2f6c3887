"""The conversation trie against prefixes counted one by one; all chat turns here are made up for the test."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from marquee.llm.prefix_trie import PrefixTrie, id_lists, with_turns

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, path int"


def _expected(conversations):
    members = defaultdict(list)
    for conv_id, turns, *_ in conversations:
        said = [(role or "", text or "") for role, text in turns or []]
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append((conv_id, depth == len(said)))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])

    def first(node):
        return min((i for i, _ in members[node] if i is not None), default=None)

    out = []
    for node, own in members.items():
        ends = ",".join(str(i) for i in sorted(i for i, end in own if end and i is not None))
        out.append((first(node), len(node), first(node[:-1]) if node else None, len(own), len(children[node]), leaves[node], saved[node],
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def _rows(trie):
    nodes = trie.expanded()
    above = nodes.select(F.col("beginning").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(above, "parent", "left").join(id_lists(trie.ends), F.col("beginning") == F.col("end"), "left")
    none = hashlib.sha256(b"").hexdigest()
    return sorted(((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256 or none)
                   for r in found.collect()), key=repr)


def _conversations(rng, ids):
    out = []
    for i in ids:
        turns = [(rng.choice(["user", "user", None]), rng.choice(["hi", "hé", "", None])) for _ in range(rng.randrange(9))]
        out.append((i, ([("user", "the same start")] if i % 3 else []) + turns, 1))
    return out


def test_batches_match_counted_prefixes(spark):
    rng = random.Random(3)
    old, new = _conversations(rng, range(0, 90)), _conversations(rng, range(50, 140))
    old += [(500, [], 1), (501, None, 1), (502, [("user", "long")] * 20, 1), (503, [("user", "long")] * 20, 1)]
    new += [(504, [("user", "long")] * 11 + [("user", "other")], 1), (505, [("user", "long")] * 9, 1)]
    trie = PrefixTrie().insert(spark.createDataFrame(old, SCHEMA))
    assert _rows(trie) == _expected(old)
    assert _rows(trie.insert(spark.createDataFrame(new, SCHEMA))) == _expected(old + new)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    trie = PrefixTrie().insert(none)
    assert _rows(trie) == []
    some = [(None, [("user", "a")], 1), (4, [("user", "a")], 1)]
    assert _rows(trie.insert(spark.createDataFrame(some, SCHEMA))) == _expected(some)


def test_turn_order(spark):
    turns = [(1, 2, "b", "x"), (1, None, None, "first"), (1, 1, "a", None), (2, 1, "a", "y"), (2, 1, "a", "y")]
    got = with_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got.collect()} == {
        1: [("", "first"), ("a", ""), ("b", "x")], 2: [("a", "y"), ("a", "y")]}
