"""Connected components against a union-find on small graphs."""

import random

from marquee.functions.graph import connected_components


def _expected(pairs):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_paths_stars_and_random_edges(spark):
    rng = random.Random(3)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 260)]
    pairs += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(110)]
    pairs = [(a, b) for a, b in pairs if a != b]
    got = connected_components(spark.createDataFrame(pairs + pairs[:5] + [(7, 7), (None, 3)], "u long, v long"))
    assert {r.node: r.component for r in got.collect()} == _expected(pairs)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0
