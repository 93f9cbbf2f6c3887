"""URL verdicts against a direct search of the rules."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from marquee.llm.url_filter import BlockedBloom, judge_urls

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es", "block"),
         ("com/", "allow")]


def _expected(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fit = [(len(r), r, v) for r, v in RULES
           if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    best = max(fit, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_every_kind_of_url(spark):
    hosts = ["example.com", "WWW.Example.COM", "a.www.example.com", "notexample.com", "com", "x.net", "É.net", "org", ""]
    tails = ["", "/", "/en", "/en/", "/en/a?b#c", "/es/x", "/essay", "?q=/en/", "#/en/", "/en\n/x"]
    urls = [f"http://{h}{t}" for h, t in itertools.product(hosts, tails)]
    urls += [None, "", "example.com/en/", "a://b://example.com/en/", "http://" + "a." * 3000 + "com/en/"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls + urls)], "page_id long, url string, verdict string")
    got = judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string")).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == _expected(r.url), r.url


def test_bloom_filter_never_misses_and_rarely_errs(spark):
    bloom = BlockedBloom.of(spark.range(20_000).select(F.xxhash64("id").alias("hash")))
    hashes = spark.range(40_000).select(F.xxhash64("id").alias("hash")).toArrow()["hash"].to_numpy()
    held = bloom.may_hold(np.asarray(hashes))
    assert held[:20_000].all() and held[20_000:].mean() < 0.03


def test_empty_tables(spark):
    none = spark.createDataFrame([], "rule string, verdict string")
    page = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(page, none).collect()] == ["allow"]
    assert judge_urls(page.limit(0), none).count() == 0
