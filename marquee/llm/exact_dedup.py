"""Exact deduplication of texts against immutable snapshots.

A snapshot keeps the digests of its texts in buckets, each with a static binary
fuse filter. Incoming digests that no filter holds can't occur in the snapshot
and are only grouped among themselves; the rest join the snapshot exactly.
Wherever several rows share a digest, their bytes are compared.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from marquee.llm.fuse_filter import FuseFilters
from marquee.llm.url_filter import BlockedBloom
from marquee.session import stored

KEYS_PER_BUCKET = 16_384


def text_digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes, as 32 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


@dataclass
class SnapshotFilters:
    """``filters(bucket, segment, seed, slots)``: a fuse filter for every bucket of a snapshot's digests."""

    filters: DataFrame
    buckets: int

    @staticmethod
    def of(digests: DataFrame) -> SnapshotFilters:
        """Build the filters of ``digests(digest)``, each in a task of its own."""
        buckets = max(1, digests.count() // KEYS_PER_BUCKET)

        def build(keys: pa.Table) -> pa.Table:
            one = FuseFilters.of(keys["key"].to_numpy())
            return pa.table({"bucket": keys["bucket"][:1], "segment": [one.segment], "seed": [int(one.seeds[0])], "slots": [one.slots.tobytes()]})

        keys = digests.select(_bucket(buckets).alias("bucket"), F.xxhash64("digest").alias("key"))
        return SnapshotFilters(stored(keys.groupBy("bucket").applyInArrow(build, "bucket int, segment long, seed long, slots binary"),
                                      "snapshot_filters"), buckets)

    def screen(self, batch: DataFrame) -> DataFrame:
        """Add ``possible`` to ``batch(digest, ...)``: false where the snapshot can't hold a digest.

        Digests meet the filter of their bucket in one task, so neither side is
        ever broadcast or held whole. The digests should be distinct.
        """
        schema = StructType([*batch.schema.fields, StructField("possible", BooleanType())])

        def test(filters: pa.Table, rows: pa.Table) -> pa.Table:
            held = np.zeros(len(rows), dtype=bool)
            if len(filters):
                slots = np.frombuffer(filters["slots"][0].as_py(), dtype=np.uint8)[None, :]
                one = FuseFilters(filters["segment"][0].as_py(), filters["seed"].to_numpy().astype(np.uint64), slots)
                held = one.may_hold(rows["key"].to_numpy(), held.astype(np.int64))
            return rows.drop_columns(["bucket", "key"]).append_column("possible", pa.array(held))

        keyed = batch.select("*", _bucket(self.buckets).alias("bucket"), F.xxhash64("digest").alias("key"))
        return self.filters.groupBy("bucket").cogroup(keyed.groupBy("bucket")).applyInArrow(test, schema)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest", F.lit("bucket")), F.lit(buckets)).cast("int")


def _groups(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(F.max("doc_id").alias("last"), F.count("*").alias("n"))


def _check_bytes(documents: DataFrame, digest: Callable[[Column], Column], shared: DataFrame) -> None:
    """Compare the texts behind every digest that several rows share.

    A Bloom filter of bounded size keeps most other texts out of the shuffle.
    """
    bloom = documents.sparkSession.sparkContext.broadcast(BlockedBloom.of(shared.select(F.xxhash64("digest").alias("hash"))))
    may_share = F.arrow_udf(lambda hashes: pa.array(bloom.value.may_hold(hashes.to_numpy())), "boolean")
    texts = (documents.select(digest(F.col("text")).alias("digest"), F.coalesce("text", F.lit("")).alias("text"))
             .filter(may_share(F.xxhash64("digest"))))
    differing = (texts.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b"))
                 .filter("a != b").join(shared, "digest", "left_semi").count())
    if differing:
        raise ValueError(f"{differing} digests stand for texts with different bytes")


def group_copies(stored_documents: DataFrame, new_documents: DataFrame,
                 digest: Callable[[Column], Column] = text_digest) -> DataFrame:
    """Group equal texts of a stored snapshot and a new batch: one row for every row of either.

    ``keep_id`` is the group's largest ``doc_id`` and ``kept`` marks its row.
    A null text equals an empty one. Null ids never win over others; rows that
    repeat an id with the same text are marked alike. A digest shared by
    different texts raises an error, so no text is ever dropped unseen.
    """
    rows = stored(stored_documents.select("doc_id", digest(F.col("text")).alias("digest"), F.lit(False).alias("new"))
                  .unionByName(new_documents.select("doc_id", digest(F.col("text")).alias("digest"),
                                                    F.lit(True).alias("new"))), "text_digests")
    snapshot, batch = stored(_groups(rows.filter("!new")), "snapshot"), _groups(rows.filter("new"))
    batch = stored(SnapshotFilters.of(snapshot.select("digest")).screen(batch), "screened_batch")
    known = batch.filter("possible").select("digest", F.col("last").alias("new_last"), F.col("n").alias("more"))
    groups = (snapshot.join(known, "digest", "full_outer")
              .select("digest", F.greatest("last", "new_last").alias("keep_id"),
                      (F.coalesce("n", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("group_size"))
              .unionByName(batch.filter("!possible")
                           .select("digest", F.col("last").alias("keep_id"), F.col("n").alias("group_size"))))
    groups = stored(groups, "copy_groups")
    _check_bytes(stored_documents.select("text").unionByName(new_documents.select("text")), digest,
                 groups.filter("group_size > 1").select("digest"))
    return rows.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def in_two_loads(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a table evenly, by a hash of the id, into a snapshot and a batch to screen against it."""
    late = F.pmod(F.xxhash64("doc_id", F.lit("load")), F.lit(2)) == 1
    return documents.filter(~late), documents.filter(late)
