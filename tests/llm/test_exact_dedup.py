"""Exact deduplication against grouping in memory, and the fuse filter on its own."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm.exact_dedup import SnapshotFilters, group_copies, in_two_loads
from marquee.llm.fuse_filter import FuseFilters


@pytest.mark.parametrize("n", [0, 1, 2, 7, 500, 40_000])
def test_fuse_filter_holds_its_keys(n):
    rng = np.random.default_rng(n)
    keys, others = rng.integers(0, 1 << 63, n), rng.integers(0, 1 << 63, 50_000)
    one = FuseFilters.of(np.concatenate((keys, keys)))
    assert one.may_hold(keys, np.zeros(n, dtype=int)).all()
    assert one.may_hold(others, np.zeros(50_000, dtype=int)).mean() < 0.006


def test_groups_equal_texts(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["", None, "same", "Same", "same ", "é", f"own {i}", f"pair {i // 2}", "z" * 300_000]), "x")
            for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(5)
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[text or ""].append(i)
    got = {r.doc_id: r for r in group_copies(*in_two_loads(docs)).collect()}
    assert len(got) == 900
    for text, ids in groups.items():
        for i in ids:
            r = got[i]
            assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), i == max(ids))
            assert bytes(r.digest) == hashlib.sha256(text.encode()).digest()


def test_different_texts_under_one_digest_are_an_error(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    with pytest.raises(ValueError, match="different bytes"):
        group_copies(docs, docs.limit(0), digest=lambda text: F.lit(b"0"))


def test_empty_and_null_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert group_copies(none, none).count() == 0
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    assert sorted((r.keep_id is None, r.group_size, r.kept) for r in group_copies(none, docs).collect()) == [
        (False, 2, False), (False, 2, True), (True, 1, True)]


def test_snapshot_filters_screen_by_bucket(spark):
    digests = spark.range(60_000).select(F.unhex(F.sha2(F.col("id").cast("string").cast("binary"), 256)).alias("digest"), "id")
    filters = SnapshotFilters.of(digests.filter("id < 40000"))
    assert filters.filters.count() == filters.buckets == 2
    got = filters.screen(digests)
    assert got.filter("id < 40000 and possible").count() == 40_000
    assert got.filter("id >= 40000").count() == 20_000 and got.filter("id >= 40000 and possible").count() < 200
