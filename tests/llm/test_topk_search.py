"""Exact search against brute force."""

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import topk_search
from marquee.llm.topk_search import quantized, top_k


def _expected(rows, k):
    good = [(i, np.floor(1024 * np.array(v, dtype=float)).astype(int)) for i, v in rows
            if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = {}
    for q, a in {i: (i, v) for i, v in good if i % 10 == 0}.values():
        scored = sorted((-int(a @ b), i) for i, b in good if i != q and len(b) == len(a))
        out[q] = [(i, -s) for s, i in scored[:k]]
    return {q: found for q, found in out.items() if found}


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "SHARD_VECTORS", 300)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in np.float32(centres[i % 6] + rng.normal(size=8) * 0.1)]) for i in range(1200)]
    rows += [(1200 + i, rows[0][1]) for i in range(150)]
    rows += [(5000, None), (5010, [1.0, None]), (5020, [float("nan")] * 8), (5030, []), (5040, [1.0, 2.0]),
             (5041, [0.5, -2.0]), (5050, [3.0, 1.0, 2.0]), (None, rows[3][1]), (5060, [0.0] * 8), (5070, [float("inf")] * 8)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "id long, embedding array<float>, score int").repartition(4)
    got = {}
    for r in top_k(frame.select("id", quantized(F.col("embedding")).alias("vector")), F.col("id") % 10 == 0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert {q: [f[i] for i in sorted(f)] for q, f in got.items()} == _expected(rows, 10)
    assert all(sorted(f) == list(range(1, len(f) + 1)) for f in got.values())


def test_empty_table(spark):
    assert top_k(spark.createDataFrame([], "id long, vector array<long>"), F.col("id") % 10 == 0).count() == 0
