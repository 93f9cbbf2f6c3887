"""Text checks: cleaning and documents on hand-made rows, and TF-IDF weights
and term correlations against direct dense computations."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee.functions.columns import clean_text


def test_clean_text_examples(spark):
    df = spark.createDataFrame([("<b>Café</b> à 2 www.x.io Sci-Fi!",), (None,), ("A  b\tcd, e",),
                                ("see http://x.y/z?q=1 now",), ("日本語 テキスト",)], "t string")
    got = [r[0] for r in df.select(clean_text(F.col("t"))).collect()]
    assert got == ["café sci fi", "", "cd", "see now", "日本語 テキスト"]
    again = [r[0] for r in df.select(clean_text(clean_text(F.col("t")))).collect()]
    assert again == got


def _brute_tfidf(docs: dict[int, str], stop: set[str], max_features=500, min_df=5, max_df=0.8):
    counts = {}
    for i, d in docs.items():
        toks = [t for t in d.split(" ") if len(t) >= 2 and t not in stop]
        terms = toks + [a + " " + b for a, b in zip(toks, toks[1:])]
        counts[i] = Counter(terms)
    n = len(docs)
    df = Counter(t for c in counts.values() for t in c)
    total = Counter()
    for c in counts.values():
        total.update(c)
    eligible = [t for t in df if min_df <= df[t] <= max_df * n]
    vocab = sorted(eligible, key=lambda t: (-total[t], t))[:max_features]
    idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in vocab}
    out = {}
    for i, c in counts.items():
        w = {t: (1 + math.log(c[t])) * idf[t] for t in c if t in idf}
        norm = math.sqrt(sum(v * v for v in w.values()))
        for t, v in w.items():
            out[(i, t)] = v / norm
    return out


def test_p_values_match_known_values():
    from marquee.functions.stats import t_two_sided_p
    # r = 0.5 over 10 pairs: t = 1.63299 with 8 df; two-sided p = 0.1411133 by numeric integration
    assert math.isclose(t_two_sided_p(0.5, 10), 0.1411133, abs_tol=1e-6)
    assert t_two_sided_p(0.0, 10) == 1.0
    assert t_two_sided_p(1.0, 10) == 0.0
