"""The trie of all conversation beginnings, as Spark tables.

A z-fast trie (Belazzougui, Boldi, Pagh and Vigna): only depths at which
conversations part ways end a node, so a node covers a whole edge of turns. It
is stored under the hash of the beginning at its handle, the depth on its edge
that is divisible by the highest power of two. The edge at which a conversation
leaves the trie is then found by a binary search over depths, one join each.
Conversations are inserted in batches; those that leave at the same place with
the same next turn are led by one of them, and the others are compared with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import stored

#: A node: hashes of the beginnings at depths 0 to its own, bytes of each depth's last text, depth of the node above.
NODE = "path array<binary>, sizes array<long>, above int"


def with_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` from a table of single turns, ordered by ``turn`` with null first; a null role or text is empty."""
    said = F.struct(*[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ordered = F.array_sort(F.collect_list(F.struct("turn", said.alias("said"))))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda x: x["said"]).alias("turns"))


def _beginnings(turns: pa.Array) -> pa.Array:
    """128-bit hashes of the first 0, 1, 2, ... turns of every conversation."""
    out = []
    for said in turns.to_pylist():
        hashes = [b"\0" * 16]
        for turn in said or []:
            role, text = (turn["role"] or "").encode(), (turn["text"] or "").encode()
            hashes.append(hashlib.blake2b(hashes[-1] + len(role).to_bytes(8) + role + text, digest_size=16).digest())
        out.append(hashes)
    return pa.array(out, pa.list_(pa.binary()))


def _depth(path: str = "path") -> Column:
    return F.size(path) - 1


def _roundest(low: Column, high: Column) -> Column:
    """The depth in ``(low, high]`` that is divisible by the highest power of two."""
    low, high = low.cast("long"), high.cast("long")
    bit = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return F.call_function("shiftleft", F.lit(-1).cast("long"), bit).bitwiseAND(high).cast("int")


def _shared(a: str, b: str) -> Column:
    """Depth of the longest common beginning of two paths, -1 if there is none."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) - 1


@dataclass
class PrefixTrie:
    """``nodes`` by NODE's columns, and ``ends(end, conv_id)``: the beginning with which each conversation ends."""

    nodes: DataFrame | None = None
    ends: DataFrame | None = None

    def insert(self, conversations: DataFrame) -> PrefixTrie:
        """The trie with more ``conversations(conv_id, turns array<struct<role, text>>)``; equal ones are inserted once."""
        sizes = F.transform(F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>")),
                            lambda t: F.coalesce(F.octet_length(t["text"]), F.lit(0)).cast("long"))
        hashed = stored(conversations.select(
            "conv_id", F.arrow_udf(_beginnings, "array<binary>")("turns").alias("path"),
            F.concat(F.array(F.lit(0).cast("long")), sizes).alias("sizes")), "conversation_paths")
        ends = hashed.select(F.element_at("path", -1).alias("end"), "conv_id")
        paths = hashed.groupBy(F.element_at("path", -1).alias("end")).agg(F.first(F.struct("path", "sizes")).alias("p")).select("p.*")
        waiting = self._leaving(paths) if self.nodes else paths.withColumn("matched", F.lit(-1))
        edges = [self.nodes.select("path", "sizes", "above")] if self.nodes else []
        while not (waiting := stored(waiting.filter(F.col("matched") < _depth()), "waiting_paths")).isEmpty():
            way = F.get("path", F.col("matched") + 1)
            leaders = stored(waiting.groupBy(way.alias("way")).agg(
                F.max_by(F.struct("path", "sizes", F.col("matched").alias("above")), F.struct(F.size("path"), F.element_at("path", -1)))
                .alias("leader")), "leading_paths")
            edges.append(leaders.select("leader.*"))
            waiting = (waiting.withColumn("way", way).join(leaders, "way").withColumn("led_by", F.col("leader.path"))
                       .select("path", "sizes", _shared("path", "led_by").alias("matched")))
        if self.ends:
            ends = self.ends.unionByName(ends)
        together = edges[0] if edges else hashed.select("path", "sizes", F.lit(-1).alias("above"))
        for more in edges[1:]:
            together = together.unionByName(more)
        return PrefixTrie(_cut(stored(together, "trie_edges")), stored(ends, "conversation_ends"))

    def _leaving(self, paths: DataFrame) -> DataFrame:
        """Each path with the depth up to which the trie holds it, by binary search over the nodes' handles."""
        handles = self.nodes.select(F.get("path", _roundest(F.col("above"), _depth())).alias("handle"), _depth().alias("depth"),
                                    F.element_at("path", -1).alias("last"), F.get("path", F.col("above") + 1).alias("first"))
        longest = paths.agg(F.max(_depth())).first()[0] or 0
        none = F.lit(None).cast("binary")
        found = paths.select("path", "sizes", F.lit(-1).alias("low"), _depth().alias("high"), none.alias("in_last"), none.alias("in_first"))
        for _ in range(longest.bit_length() + 1):
            found = (found.withColumn("probe", F.when(F.col("low") < F.col("high"), _roundest(F.col("low"), F.col("high"))))
                     .join(handles, F.get("path", F.col("probe")) == F.col("handle"), "left")
                     .select("path", "sizes", F.coalesce("depth", "low").alias("low"),
                             F.when(F.col("handle").isNull() & F.col("probe").isNotNull(), F.col("probe") - 1).otherwise(F.col("high")).alias("high"),
                             F.coalesce("last", "in_last").alias("in_last"), F.coalesce("first", "in_first").alias("in_first")))
        whole = F.col("in_last").isNull() | F.coalesce(F.get("path", F.col("low")) == F.col("in_last"), F.lit(False))
        edge = F.when(whole, F.get("path", F.col("low") + 1)).otherwise(F.col("in_first"))
        edges = self.nodes.select(F.get("path", F.col("above") + 1).alias("edge"), F.col("path").alias("held"))
        return (found.withColumn("edge", edge).join(edges, "edge", "left")
                .select("path", "sizes", F.when(F.col("held").isNull(), F.col("low")).otherwise(_shared("path", "held")).alias("matched")))

    def expanded(self) -> DataFrame:
        """One row for every distinct beginning, with what lies below it.

        ``beginning`` is its hash and ``parent`` that of one turn less. ``n_convs``
        conversations start with it, ``conv_id`` being the smallest; ``n_leaves``
        of the beginnings that continue it, itself included, are continued by
        none. ``saved_tokens`` are the bytes that needn't be read again when
        shared turns are stored once. Null ids count, but are never the smallest.
        """
        own = self.ends.groupBy("end").agg(F.count("*").alias("ending"), F.min("conv_id").alias("first_ending"))
        turn = F.posexplode(F.slice("path", F.col("above") + 2, F.size("path")))
        turns = (self.nodes.select("path", "sizes", "above", F.element_at("path", -1).alias("node"), turn.alias("i", "beginning"))
                 .withColumn("depth", F.col("above") + 1 + F.col("i"))
                 .select("node", "beginning", "depth", F.get("path", F.col("depth") - 1).alias("parent"), F.get("sizes", F.col("depth")).alias("size"),
                         (F.col("depth") == _depth()).alias("last"))
                 .join(own, F.col("beginning") == F.col("end"), "left").drop("end"))
        turns = stored(turns.fillna(0, ["ending"]), "trie_turns")
        above = self.nodes.filter("above >= 0").select(F.element_at("path", -1).alias("node"), F.posexplode(F.slice("path", 1, F.col("above") + 1)).alias("i", "beginning"),
                                                       (F.col("i") == F.col("above")).alias("child"))
        branching = above.filter("child").select("beginning").distinct()
        leaves = self.nodes.select(F.element_at("path", -1).alias("beginning")).join(branching, "beginning", "left_anti").withColumn("leaf", F.lit(1))
        turns = turns.join(leaves, "beginning", "left").fillna(0, ["leaf"])
        below = Window.partitionBy("node").orderBy(F.desc("depth"))

        totals = turns.groupBy("node").agg(F.sum("ending").alias("ending"), F.min("first_ending").alias("first_ending"), F.sum("leaf").alias("leaf"))
        under = above.join(totals, "node").groupBy("beginning").agg(
            F.sum("ending").alias("more"), F.min("first_ending").alias("first_more"), F.sum("leaf").alias("more_leaves"), F.count_if("child").alias("branches"))
        counted = stored(
            turns.select("*", F.sum("ending").over(below).alias("n"), F.min("first_ending").over(below).alias("first"), F.sum("leaf").over(below).alias("leaves"))
            .join(under, "beginning", "left").fillna(0, ["more", "more_leaves", "branches"])
            .select("node", "beginning", "parent", "depth", F.least("first", "first_more").alias("conv_id"), (F.col("n") + F.col("more")).alias("n_convs"),
                    (F.when(F.col("last"), 0).otherwise(1) + F.col("branches")).alias("n_children"), (F.col("leaves") + F.col("more_leaves")).alias("n_leaves"),
                    ((F.col("n") + F.col("more") - 1) * F.col("size")).alias("saved")), "trie_counts")
        saved = (above.join(counted.groupBy("node").agg(F.sum("saved").alias("saved")), "node")
                 .groupBy("beginning").agg(F.sum("saved").alias("more_saved")))
        return (counted.withColumn("saved_tokens", F.sum("saved").over(below)).join(saved, "beginning", "left")
                .select("beginning", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves",
                        (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens")))


def _cut(edges: DataFrame) -> DataFrame:
    """Cut edges wherever another one branches off, so that nodes part only at their ends."""
    forks = edges.filter("above >= 0").select(F.get("path", F.col("above")).alias("beginning")).distinct()
    inner = F.posexplode(F.slice("path", F.col("above") + 2, _depth() - F.col("above") - 1))
    cuts = (edges.select(F.element_at("path", -1).alias("node"), "above", inner.alias("i", "beginning")).join(forks, "beginning", "left_semi")
            .groupBy("node").agg(F.array_sort(F.collect_list(F.col("above") + 1 + F.col("i"))).alias("cuts")))
    ends = F.concat(F.coalesce("cuts", F.array().cast("array<int>")), F.array(_depth()))
    starts = F.concat(F.array("above"), F.coalesce("cuts", F.array().cast("array<int>")))
    return stored(edges.withColumn("node", F.element_at("path", -1)).join(cuts, "node", "left")
                  .select("path", "sizes", F.explode(F.arrays_zip(starts.alias("a"), ends.alias("b"))).alias("part"))
                  .select(F.slice("path", 1, F.col("part.b") + 1).alias("path"), F.slice("sizes", 1, F.col("part.b") + 1).alias("sizes"),
                          F.col("part.a").alias("above")), "trie_nodes")


def id_lists(ends: DataFrame) -> DataFrame:
    """``(end, ends_sha256)``: checksum of the ascending, comma-joined ids of the conversations with each end.

    The ids of one end pass through one task in order, as SHA-256 asks for, but
    one Arrow batch at a time and without their texts. Null ids are left out.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            ends, ids = batch.column("end"), batch.column("conv_id").to_numpy(zero_copy_only=False)
            hashes = np.frombuffer(b"".join(ends.to_pylist()), dtype="V16")
            bounds = [0, *(np.flatnonzero(hashes[1:] != hashes[:-1]) + 1).tolist(), len(ids)] if len(ids) else [0]
            for start, stop in zip(bounds, bounds[1:], strict=False):
                text = ",".join(map(str, ids[start:stop].tolist())).encode()
                if hashes[start].tobytes() == current:
                    running.update(b"," + text)
                    continue
                if current:
                    done.append((current, running.hexdigest()))
                current, running = hashes[start].tobytes(), hashlib.sha256(text)
            yield _digests(done)
        if current:
            yield _digests([(current, running.hexdigest())])

    ordered = ends.filter("conv_id is not null").repartition("end").sortWithinPartitions("end", "conv_id")
    return ordered.mapInArrow(digest, "end binary, ends_sha256 string")


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      names=["end", "ends_sha256"])
