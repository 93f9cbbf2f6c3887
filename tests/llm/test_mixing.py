"""Soft-membership mixing: the fitted totals, and the classifier on made-up labelled texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import mixing


def _members(spark, n=3000):
    rng = np.random.default_rng(6)
    rows = [(i, int(rng.integers(0, 900)), [float(x) for x in rng.dirichlet([2.0, 0.3, 0.1])]) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, tokens long, posteriors array<double>"), rows


def test_expected_totals_match_targets(spark):
    members, rows = _members(spark)
    have = np.array([[t * p[k] for k in range(3)] for _, t, p in rows]).sum(axis=0)
    targets = have * [1.0, 0.4, 1.5]
    steps = mixing.fit_rates(members, targets)
    got = members.withColumn("rate", mixing.rate_of(F.col("posteriors"), steps)).collect()
    totals = np.array([[r.rate * r.tokens * p for p in r.posteriors] for r in got]).sum(axis=0)
    assert min(r.rate for r in got) >= 0 and np.abs(totals - targets).max() < 1e-3 * targets.sum()


def test_unreachable_and_empty_targets_end(spark):
    members, _ = _members(spark, 50)
    mixing.fit_rates(members, np.array([0.0, 1e9, 0.0]))
    assert mixing.fit_rates(members.limit(0), np.zeros(3)) == []
    assert mixing.reachable_targets(members.limit(0), {"a": 1.0}, ["a", "b", "c"]).tolist() == [0, 0, 0]


def test_scarce_bad_text_leaves_clean_text_whole(spark):
    kinds = [[1.0, 0.0, 0.0]] * 1995 + [[0.0, 1.0, 0.0]] * 4 + [[0.0, 0.0, 1.0]]
    members = spark.createDataFrame([(i, 100, p) for i, p in enumerate(kinds)], "doc_id long, tokens long, posteriors array<double>")
    weights, domains = {"clean": 0.94, "poor": 0.04, "toxic": 0.02}, ["clean", "poor", "toxic"]
    targets = mixing.reachable_targets(members, weights, domains)
    assert targets.tolist() == [199_500, 400, 100]
    rate = mixing.rate_of(F.col("posteriors"), mixing.fit_rates(members, targets))
    assert members.filter(mixing.copies(rate, F.col("doc_id")) != 1).count() == 0
    # much poor text is held to its share of what is left, though toxic text is scarce
    poor = members.withColumn("tokens", F.when(F.get("posteriors", F.lit(1)) == 1, 100_000).otherwise(F.col("tokens")))
    clean, poor, toxic = mixing.reachable_targets(poor, weights, domains)
    assert (clean, toxic) == (199_500, 100) and poor == pytest.approx(0.04 * (clean + poor + toxic))


def test_copies_keep_totals(spark):
    frame = spark.range(40_000).withColumn("rate", F.lit(1.6)).select(mixing.copies(F.col("rate"), F.col("id")).alias("c"))
    assert frame.agg(F.avg("c")).first()[0] == pytest.approx(1.6, abs=0.02)


@pytest.mark.parametrize("wanted", [[0.8, 0.8, 0.8], [1.0, 0.7, 0.6], [1.2, 1.2, 1.2]])
def test_tokens_of_the_copies_match_targets(spark, wanted):
    members, rows = _members(spark)
    targets = np.array([[t * p[k] for k in range(3)] for _, t, p in rows]).sum(axis=0) * wanted
    rate = mixing.rate_of(F.col("posteriors"), mixing.fit_rates(members, targets))
    got = members.withColumn("copies", mixing.copies(rate, F.col("doc_id"))).collect()
    totals = np.array([[r.copies * r.tokens * p for p in r.posteriors] for r in got]).sum(axis=0)
    assert np.abs(totals - targets).max() < 0.015 * targets.sum()


def test_classifier_on_made_up_texts(spark):
    rng = random.Random(3)
    common = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)]
    rows = []
    for i in range(900):
        own = {0: [], 1: ["rude", "nasty"], 2: ["BUY", "!!"]}[i % 3]
        rows.append((i, " ".join(rng.choices(common, k=60) + own * 2), ["clean", "rude", "advert"][i % 3]))
    labelled = spark.createDataFrame([*rows, (900, None, "clean"), (901, "", "rude"), (902, "x", None)],
                                     "doc_id long, text string, domain string")
    model = mixing.train(labelled)
    texts = [("clean", " ".join(common[:50])), ("rude", "wordaa nasty rude"), ("advert", "BUY wordcc !!"), (None, None), (None, ""),
             ("rude", "wordab " * 50_000 + "nasty rude")]
    docs = spark.createDataFrame(texts, "tokens string, text string")
    for r in docs.select("*", mixing.membership(F.col("text"), model, docs).alias("m")).collect():
        assert sum(r.m.posteriors) == pytest.approx(1)
        assert r.m.tokens == len([w for w in (r.text or "").split() if w != "!!"])
        if r.tokens:
            assert model.domains[int(np.argmax(r.m.posteriors))] == r.tokens
    assert mixing.train(labelled.limit(0)).domains == ["all"]
