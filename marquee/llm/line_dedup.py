"""Line deduplication that can be undone.

An exact table holds which documents contain each line; reference counts follow
from it. Sharded cuckoo filters hold the lines that at least two documents
contain; the lines of documents to be cleaned meet them shard by shard, and only
those that a filter may hold are looked up exactly. Documents can be added and
deleted at any time: the result is always that of an index built from the
documents that remain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.cuckoo_filter import CuckooFilter
from marquee.session import stored

SPACE = " \t\n\v\f\r"
SHORTEST = 10
#: Most repeated and most different lines per shard, on average. A filter table has room for 4,096.
REPEATED_PER_SHARD, LINES_PER_SHARD = 3000, 50_000


def _keys(text: str | None) -> list[bytes | None]:
    """128-bit key of each line, with outer white space and the case of A-Z ignored; null for lines that never count."""
    lines = [line.strip(SPACE) for line in (text or "").split("\n")]
    return [hashlib.blake2b(x.encode().lower(), digest_size=16).digest() if len(x) >= SHORTEST else None for x in lines]


def _as_array(keys: list[list[bytes | None]]) -> pa.Array:
    return pa.array(keys, pa.list_(pa.binary()))


@dataclass
class LineIndex:
    """``holders(key, doc_id)`` once per line and document, ``counts(key, documents, first)``, and filters by shard."""

    holders: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int

    @staticmethod
    def empty(spark: SparkSession, shards: int = 1) -> LineIndex:
        """An index without documents. Its filter shards double as lines are added."""
        return LineIndex(spark.createDataFrame([], "key binary, doc_id long"),
                         spark.createDataFrame([], "key binary, documents long, first long"),
                         spark.createDataFrame([], "shard int, tables binary"), shards)

    def add(self, documents: DataFrame) -> LineIndex:
        """The index with more documents; those it has already change nothing."""
        return self._with(self.holders.unionByName(_holders(documents)).distinct())

    def remove(self, documents: DataFrame) -> LineIndex:
        """The index without some documents, by id."""
        return self._with(self.holders.join(documents.select("doc_id").distinct(), "doc_id", "left_anti").select("key", "doc_id"))

    def _with(self, holders: DataFrame) -> LineIndex:
        """New counts, and the filters changed by the lines that became repeated or ceased to be."""
        holders = stored(holders, "line_holders")
        counts = stored(holders.groupBy("key").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first")), "line_counts")
        lines, repeated = counts.agg(F.count("*"), F.count_if(F.col("documents") > 1)).first()
        shards, last = self.shards, self
        while repeated > shards * REPEATED_PER_SHARD or lines > shards * LINES_PER_SHARD:
            shards *= 2
            last = LineIndex.empty(counts.sparkSession)  # all filters are filled anew from the exact counts
        now = counts.filter("documents > 1").select("key", F.lit(1).alias("now"))
        before = last.counts.filter("documents > 1").select("key", F.lit(1).alias("before"))
        changes = (now.join(before, "key", "full_outer").filter("now is null or before is null")
                   .select(_shard(shards).alias("shard"), "key", F.col("now").isNotNull().alias("added"),
                           F.lit(None).cast("binary").alias("tables")))
        old = last.filters.select("shard", F.lit(None).cast("binary").alias("key"), F.lit(None).cast("boolean").alias("added"), "tables")
        filters = changes.unionByName(old).groupBy("shard").applyInPandas(_changed_filter, "shard int, tables binary")
        return LineIndex(holders, counts, stored(filters, "line_filters"), shards)

    def repeated(self, lines: DataFrame) -> DataFrame:
        """``(key, first)`` of those among distinct ``lines(key)`` that several documents hold, and the first of these."""
        possible = (self.filters.groupBy("shard").cogroup(lines.select(_shard(self.shards).alias("shard"), "key").groupBy("shard"))
                    .applyInArrow(_possible, "key binary"))
        return possible.join(self.counts.filter("documents > 1").select("key", "first"), "key")


def _shard(shards: int) -> Column:
    return F.pmod(F.conv(F.hex(F.substring("key", 9, 4)), 16, 10).cast("long"), F.lit(shards)).cast("int")


def _possible(filters: pa.Table, lines: pa.Table) -> pa.Table:
    """Lines of one shard that its filter may hold."""
    if not len(filters) or not len(lines):
        return lines.select(["key"]).slice(0, 0)
    held = CuckooFilter(_tables(filters["tables"][0].as_py())).may_hold(_prints(lines["key"].to_pylist()))
    return lines.select(["key"]).filter(pa.array(held))


def _prints(keys: list[bytes]) -> np.ndarray:
    """The part of each line's key that the filters hold."""
    return np.frombuffer(b"".join(keys), dtype=np.int64)[::2].copy()


def _tables(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint16).reshape(-1, *CuckooFilter().tables.shape[1:]).copy()


def _changed_filter(group: pd.DataFrame) -> pd.DataFrame:
    old = group["tables"].dropna()
    changed = CuckooFilter(_tables(old.iloc[0]) if len(old) else None)
    lines = group[group["tables"].isna()]
    added = lines["added"].to_numpy(dtype=bool)
    keys = _prints(lines["key"].to_list())
    changed.delete(keys[~added])
    changed.insert(keys[added])
    return pd.DataFrame({"shard": group["shard"][:1], "tables": [changed.tables.tobytes()]})


def _holders(documents: DataFrame) -> DataFrame:
    """Once per document and line that counts."""
    keys = F.arrow_udf(lambda texts: _as_array([list({k for k in _keys(t.as_py()) if k}) for t in texts]), "array<binary>")
    return documents.filter("doc_id is not null").select(F.explode(keys("text")).alias("key"), "doc_id").distinct()


def drop_repeated_lines(documents: DataFrame, index: LineIndex) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)``: every document without the lines that an earlier one holds.

    A line of at least ten characters that two or more indexed documents
    contain stays only in the one with the smallest id, there with all its
    repeats. The other lines stay in order. A null text becomes an empty one,
    and documents with a null id keep all lines.
    """
    lines = stored(_holders(documents), "document_lines")
    repeated = index.repeated(lines.select("key").distinct())
    found = (lines.join(repeated, "key").filter(F.col("doc_id") > F.col("first"))
             .groupBy("doc_id").agg(F.collect_set("key").alias("drop")))
    return (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(found, "doc_id", "left")
            .mapInPandas(_without_lines, "doc_id long, text string, n_lines long, n_dropped long"))


def _without_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, lines, dropped = [], [], []
        for text, drop in zip(batch["text"], batch["drop"], strict=True):
            drop = set() if drop is None else {bytes(k) for k in drop}
            kept = [line for line, key in zip(text.split("\n"), _keys(text), strict=True) if key not in drop]
            texts.append("\n".join(kept))
            lines.append(text.count("\n") + 1)
            dropped.append(lines[-1] - len(kept))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "text": texts, "n_lines": lines, "n_dropped": dropped})
