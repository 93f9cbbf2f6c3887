"""URL filtering by a list of canonical URLs.

A blocked Bloom filter of the list, one cache line per key, lets most URLs pass
without a join; possible hits are looked up exactly, which removes the filter's
false positives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORDS = 8


class BlockedBloom:
    """512-bit blocks; a key sets one bit in each of the eight words of one block."""

    def __init__(self, blocks: np.ndarray):
        self.blocks = blocks

    @staticmethod
    def of(keys: DataFrame, bits_per_key: int = 12, max_bytes: int = 32 << 20) -> BlockedBloom:
        """The filter of ``keys(hash)``. Its size follows the number of keys up to ``max_bytes``.

        Beyond that it fills up and passes more keys, which only makes the exact
        look-up larger. The bits are set by an aggregation over blocks.
        """
        wanted = keys.count() * bits_per_key / 512
        size = 1
        while size < wanted and size * 64 < max_bytes:
            size *= 2
        block = F.shiftrightunsigned("hash", 40).bitwiseAND(size - 1)
        bits = [F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {5 * i}) & 63 as int))")).alias(f"w{i}")
                for i in range(WORDS)]
        rows = keys.groupBy(block.alias("block")).agg(*bits).toArrow()
        blocks = np.zeros((size, WORDS), dtype=np.int64)
        for i in range(WORDS):
            blocks[rows["block"].to_numpy(), i] = rows[f"w{i}"].to_numpy()
        return BlockedBloom(blocks)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """False where a key is certainly not in the filter."""
        raw = hashes.view(np.uint64)
        block = self.blocks[((raw >> np.uint64(40)) & np.uint64(len(self.blocks) - 1)).astype(np.int64)]
        held = np.ones(len(raw), dtype=bool)
        for i in range(WORDS):
            bit = ((raw >> np.uint64(5 * i)) & np.uint64(63)).astype(np.int64)
            held &= (block[:, i] >> bit) & 1 == 1
        return held


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    whole = F.coalesce(url, F.lit(""))
    rest = F.regexp_extract(whole, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, listing: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages(url, ...)``; no row is dropped.

    ``listing(rule, verdict)`` holds canonical URLs without scheme, like
    ``example.com/en/``. An entry covers its host and all subdomains where the
    page's path starts with the entry's path. The longest entry wins, of equally
    long ones the one with the longer host. Pages that no entry covers, also
    those with a null or malformed URL, get ``otherwise`` and a null rule.
    Columns of ``pages`` with the names added here are replaced. Repeated list
    entries count once; of contradicting ones ``block`` wins.
    """
    listing = (listing.dropna(subset=["rule"]).groupBy("rule").agg(F.max("verdict").alias("verdict"))
               .withColumn("list_host", F.substring_index("rule", "/", 1)))
    shapes = listing.select(F.collect_set(F.size(F.split("list_host", r"\."))).alias("labels"),
                            F.collect_set(F.length("rule") - F.length("list_host")).alias("lengths")).first()
    host, path = host_and_path(F.col("url"))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})

    labels = F.split("host", r"\.")
    hosts = F.array_compact(F.array(*[
        F.when(F.size(labels) >= n, F.array_join(F.slice(labels, -n, n), ".")) for n in sorted(shapes["labels"])]))
    paths = F.array_compact(F.array(*[
        F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(shapes["lengths"])]))
    forms = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    bloom = pages.sparkSession.sparkContext.broadcast(BlockedBloom.of(listing.select(F.xxhash64("rule").alias("hash"))))

    def screen(hashes: pa.Array) -> pa.Array:
        held = bloom.value.may_hold(hashes.flatten().to_numpy(zero_copy_only=False))
        return pa.ListArray.from_arrays(pc.subtract(hashes.offsets, hashes.offsets[0]), pa.array(held))

    possible = F.arrow_udf(screen, "array<boolean>")(F.transform("forms", lambda x: F.xxhash64(x)))
    hits = (pages.filter("host != ''").select("host", "path", forms.cast("array<string>").alias("forms"))
            .withColumn("possible", possible)
            .select("host", "path", F.explode(F.filter("forms", lambda x, i: F.get("possible", i))).alias("rule"))
            .join(listing, "rule"))
    best = hits.groupBy("host", "path").agg(F.max(F.struct(
        F.length("rule").alias("size"), F.length("list_host").alias("host_size"), "rule", "verdict")).alias("best"))
    return (pages.join(best, ["host", "path"], "left")
            .withColumns({"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(otherwise))})
            .drop("best"))
