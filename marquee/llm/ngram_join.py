"""Near copies by Jaccard similarity of word shingles: an exact set-similarity join.

Two sets that are similar enough share a token within the first few of each, in
any one order of all tokens (the prefix filter). The order used puts tokens that
many documents hold last. A document whose prefix still holds such tokens is
costly: its prefix is lengthened, and a candidate must then share more prefix
tokens before the whole sets are compared (adaptive multi-match prefixes).

Equal sets are joined first. Of the documents under one token, each is compared
with the smallest id; only documents that this leaves in different components
are compared with each other, those of very common tokens block by block. So the
pairs compared follow the number of documents, not the square of a group's size,
while no link that connects two components is missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.graph import connected_components
from marquee.llm.text_hashing import BASE, byte_class, mixed, slices
from marquee.llm.url_filter import BlockedBloom
from marquee.session import small_batches, stored

INSIDE = byte_class(" \t\n\v\f\r")
#: A token in the prefixes of this many documents is common; the most common ones, up to a bound, go last.
COMMON, MOST_COMMON = 24, 1 << 18
#: Documents of one block in a comparison of whole sets, and shingles they may have together.
BLOCK, BLOCK_SHINGLES = 512, 300_000


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text with fewer than ``width`` words is one shingle; one without words, none.
    """
    weights = np.array([pow(BASE, 2 * j + 1, 1 << 64) for j in range(width)], dtype=np.uint64)
    out = []
    for part in slices(texts):
        starts, ends, first = part.runs(INSIDE)
        words = part.hashes(starts, ends)
        whole = sum(words[j:len(words) - width + 1 + j] * weights[j] for j in range(width)) if len(words) >= width else words
        whole = mixed(whole).view(np.int64)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= width:
                out.append(np.unique(whole[a:b - width + 1]))
            elif b > a:
                few = (words[a:b] * weights[:b - a]).sum(keepdims=True) + np.uint64(b - a)
                out.append(mixed(few).view(np.int64))
            else:
                out.append(np.zeros(0, dtype=np.int64))
    return out


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*arrays, np.zeros(0, dtype=np.int64)])))


def _prefix_length(n, percent: int):
    """Tokens of a set of ``n`` of which a similar set must hold at least one."""
    return n - (percent * n + 99) // 100 + 1


def _set_keys(text: Column, width: int) -> Column:
    """Size and 128-bit key of a text's shingle set; equal sets have equal keys."""
    def run(texts: pa.Array) -> pa.Array:
        sets = [s.view(np.uint64) for s in shingle_sets(texts, width)]
        keys = [np.array([mixed(s).sum(), mixed(s ^ np.uint64(BASE)).sum()], dtype=np.uint64).view(np.int64) for s in sets]
        keys = np.array(keys, dtype=np.int64).reshape(-1, 2)
        return pa.StructArray.from_arrays(
            [pa.array([len(s) for s in sets], pa.int64()), pa.array(keys[:, 0].copy()), pa.array(keys[:, 1].copy())],
            ["n", "key_a", "key_b"])

    return F.arrow_udf(run, "n long, key_a long, key_b long")(text)


def _common_tokens(documents: DataFrame, width: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common tokens of all documents' plain prefixes, by hash, with their numbers of documents."""
    def run(texts: pa.Array) -> pa.Array:
        return _lists([s[:_prefix_length(len(s), percent) * 5 // 4] for s in shingle_sets(texts, width)])

    counts = (documents.select(F.explode(F.arrow_udf(run, "array<long>")("text")).alias("token"))
              .groupBy("token").count().filter(F.col("count") >= COMMON))
    most = counts.orderBy(F.desc("count"), "token").limit(MOST_COMMON).toArrow().sort_by("token")
    return most["token"].to_numpy(), most["count"].to_numpy()


def _prefixes(text: Column, width: int, percent: int, common) -> Column:
    """Prefix tokens with common ones last, and how many of them a candidate must share.

    A prefix is lengthened by a quarter, and by one more token for each doubling
    of the documents expected under its common tokens; a candidate must share as
    many tokens as the extension has, and one.
    """
    def run(texts: pa.Array) -> pa.Array:
        tokens, counts = common.value
        tops, needs = [], []
        for s in shingle_sets(texts, width):
            at = np.minimum(np.searchsorted(tokens, s), max(len(tokens) - 1, 0))
            held = np.where(tokens[at] == s, counts[at], 0) if len(tokens) else np.zeros(len(s), dtype=np.int64)
            order, k = np.argsort(held, kind="stable"), _prefix_length(len(s), percent)
            cost = int(held[order[:k]].sum()) // COMMON
            need = max(1, min(1 + k // 4 + cost.bit_length(), len(s) - k + 1))
            tops.append(s[order[:k + need - 1]])
            needs.append(need)
        return pa.StructArray.from_arrays([_lists(tops), pa.array(needs, pa.int32())], ["prefix", "need"])

    return F.arrow_udf(run, "prefix array<long>, need int")(text)


class _Join:
    """State of one join: the texts, and one row per distinct set with its prefix."""

    def __init__(self, documents: DataFrame, sets: DataFrame, width: int, percent: int):
        self.documents, self.width, self.percent = documents, width, percent
        common = documents.sparkSession.sparkContext.broadcast(_common_tokens(documents, width, percent))
        self.sets = stored(
            documents.select("doc_id", _prefixes(F.col("text"), width, percent, common).alias("p"))
            .join(sets.select("doc_id", "n"), "doc_id").select("doc_id", "n", "p.prefix", "p.need"), "shingle_prefixes")
        common.destroy()

    def postings(self) -> DataFrame:
        """``(token, doc_id, n, place)`` for every prefix token that at least two documents hold.

        Tokens outnumber documents by far, so they are counted and matched by shuffles and never reach the driver.
        """
        indexed = F.slice("prefix", 1, (F.col("n") - F.ceil(F.col("n") * self.percent / 100) + 1).cast("int"))
        held = self.sets.select("doc_id", "n", F.posexplode(indexed).alias("place", "token"))
        repeated = held.groupBy("token").count().filter("count > 1").select("token")
        return stored(held.join(repeated, "token", "left_semi").select("token", "doc_id", "n", "place"), "shingle_postings")

    def may_link(self, u: str, v: str) -> Column:
        """Whether two documents' sizes, and the tokens left from their first shared one on, allow a link."""
        left = F.least(F.col(f"{u}.n") - F.col(f"{u}.place"), F.col(f"{v}.n") - F.col(f"{v}.place"))
        return left * (100 + self.percent) >= (F.col(f"{u}.n") + F.col(f"{v}.n")) * self.percent

    def linked(self, pairs: DataFrame) -> DataFrame:
        """Those of some distinct pairs ``(u, v)`` whose sets are similar enough."""
        u = self.sets.select(F.col("doc_id").alias("u"), F.col("prefix").alias("pu"), F.col("need").alias("mu"))
        v = self.sets.select(F.col("doc_id").alias("v"), F.col("prefix").alias("pv"), F.col("need").alias("mv"))
        candidates = stored(pairs.join(v, "v").join(u, "u")
                            .filter(F.size(F.array_intersect("pu", "pv")) >= F.least("mu", "mv")).select("u", "v"), "candidates")
        sets = self.whole_sets(candidates.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct())
        both = (candidates.join(sets.withColumnsRenamed({"doc_id": "v", "tokens": "tv"}), "v")
                .join(sets.withColumnsRenamed({"doc_id": "u", "tokens": "tu"}), "u"))
        shared = F.size(F.array_intersect("tu", "tv"))
        return both.filter(shared * 100 >= (F.size("tu") + F.size("tv") - shared) * self.percent).select("u", "v")

    def whole_sets(self, wanted: DataFrame) -> DataFrame:
        """``(doc_id, tokens)`` of some documents; a filter spares most other texts the work and the shuffle."""
        wanted, width = stored(wanted, "compared_documents"), self.width
        bloom = self.sets.sparkSession.sparkContext.broadcast(
            BlockedBloom.of(wanted.select(F.xxhash64("doc_id").alias("hash"))))

        def run(texts: pa.Array, hashes: pa.Array) -> pa.Array:
            held = bloom.value.may_hold(hashes.to_numpy())
            return _lists(shingle_sets(pc.if_else(pa.array(held), texts, None), width))

        tokens = F.arrow_udf(run, "array<long>").asNondeterministic()("text", F.xxhash64("doc_id"))  # else the filter hashes all texts again
        sets = stored(self.documents.select("doc_id", tokens.alias("tokens"))
                      .filter(F.size("tokens") > 0).join(wanted, "doc_id", "left_semi"), "shingle_sets")
        bloom.destroy()
        return sets

    def linked_in_blocks(self, members: DataFrame) -> DataFrame:
        """Links between components among ``members(family, component, doc_id, n)``, comparing whole sets.

        A family's largest component is never compared with itself. Its
        documents and the others are dealt into blocks of bounded size, and
        each task compares two blocks.
        """
        sizes = members.groupBy("family", "component").agg(F.count("*").alias("documents"), F.sum("n").alias("shingles"))
        total, largest = F.struct(F.sum("documents").alias("documents"), F.sum("shingles").alias("shingles")), F.max(
            F.struct("documents", "shingles", "component"))

        def blocks(documents: Column, shingles: Column) -> Column:
            return F.greatest(F.ceil(documents / BLOCK), F.ceil(shingles / BLOCK_SHINGLES))

        cores = sizes.groupBy("family").agg(total.alias("all"), largest.alias("core")).select(
            "family", "core.component", blocks(F.col("core.documents"), F.col("core.shingles")).alias("cores"),
            blocks(F.col("all.documents") - F.col("core.documents"), F.col("all.shingles") - F.col("core.shingles")).alias("others"))
        dealt = (members.join(cores.withColumnRenamed("component", "core"), "family")
                 .withColumn("is_core", F.col("component") == F.col("core"))
                 .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.when(F.col("is_core"), F.col("cores")).otherwise(F.col("others")))))
        tasks = F.expr("""if(is_core,
            transform(sequence(1, others), j -> struct(-1 - block as a, j - 1 as b)),
            concat(transform(sequence(1, cores), i -> struct(-i as a, block as b)),
                   transform(sequence(1, others), j -> struct(least(j - 1, block) as a, greatest(j - 1, block) as b))))""")
        rows = (dealt.filter("others > 0").select("family", "component", "doc_id", F.explode(tasks).alias("task"))
                .join(self.whole_sets(members.select("doc_id").distinct()), "doc_id")
                .select("family", "task.a", "task.b", "component", "doc_id", "tokens"))
        percent = self.percent
        return rows.groupBy("family", "a", "b").applyInPandas(lambda group: _compare(group, percent), "u long, v long")


def _compare(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Enough of a block's links to join all its components that have one."""
    ids, component = group["doc_id"].to_numpy(), np.unique(group["component"], return_inverse=True)[1]
    sizes = group["tokens"].map(len).to_numpy()
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, token, count = np.unique(np.concatenate(group["tokens"].to_list()), return_inverse=True, return_counts=True)
    owner, token = owner[count[token] > 1], token[count[token] > 1]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], np.unique(token[order], return_inverse=True)[1]
    shared = np.zeros((len(ids), len(ids)), dtype=np.float32)
    for low in range(0, int(token.max(initial=-1)) + 1, 4096):
        a, b = np.searchsorted(token, (low, low + 4096))
        part = np.zeros((len(ids), 4096), dtype=np.float32)
        part[owner[a:b], token[a:b] - low] = 1
        shared += part @ part.T
    similar = shared * 100 >= (sizes[:, None] + sizes - shared) * percent
    links = []
    for i, j in zip(*np.nonzero(np.triu(similar & (component[:, None] != component), 1)), strict=True):
        if component[i] != component[j]:
            links.append((ids[i], ids[j]))
            component[component == component[j]] = component[i]
    return pd.DataFrame(links, columns=["u", "v"], dtype="int64")


def near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents(doc_id, text)``.

    Two documents are linked where their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` per cent; ``component_id`` is the
    smallest id that links lead to. A null, empty or blank text has no shingles
    and no links. Rows that repeat an id count as one document; a row with a
    null id is returned without a component.
    """
    with small_batches(documents.sparkSession):
        return _near_copies(documents, width, percent)


def _near_copies(documents: DataFrame, width: int, percent: int) -> DataFrame:
    keyed = stored(documents.select("doc_id", _set_keys(F.col("text"), width).alias("s")).select("doc_id", "s.*"), "set_keys")
    full = keyed.filter("n > 0 and doc_id is not null")
    classes = stored(full.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("first"), F.first("n").alias("n")), "set_classes")
    join = _Join(documents.select("doc_id", "text"), classes.select(F.col("first").alias("doc_id"), "n"), width, percent)

    postings = join.postings()
    tokens = postings.groupBy("token").agg(F.min(F.struct("doc_id", "n", "place")).alias("a"), F.count("*").alias("holders"))
    stars = (postings.select("token", F.struct("doc_id", "n", "place").alias("b"))
             .join(tokens.filter("holders > 1").drop("holders"), "token").filter("a.doc_id != b.doc_id")
             .filter(join.may_link("a", "b")).select(F.col("a.doc_id").alias("u"), F.col("b.doc_id").alias("v")).distinct())
    links = stored(join.linked(stars), "shingle_links")

    found = connected_components(links)
    labelled = stored(
        postings.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id")), "labelled_postings")
    open_tokens = stored(
        labelled.groupBy("token").agg(F.min("doc_id").alias("first"), F.count("*").alias("holders"),
                                      F.min("component").alias("low"), F.max("component").alias("high"))
        .filter("low != high").select("token", "first", "holders"), "open_tokens")
    rare = labelled.join(open_tokens.filter(F.col("holders") <= COMMON), "token")
    rare = rare.select("token", F.struct("doc_id", "component", "n", "place").alias("a"))
    pairs = (rare.join(rare.withColumnRenamed("a", "b"), "token")
             .filter("a.doc_id < b.doc_id and a.component != b.component").filter(join.may_link("a", "b"))
             .select(F.col("a.doc_id").alias("u"), F.col("b.doc_id").alias("v")).distinct())
    wide = stored(labelled.join(open_tokens.filter(F.col("holders") > COMMON), "token")
                  .select("first", "doc_id", "component", "n").distinct(), "wide_postings")
    families = connected_components(wide.select(F.col("first").alias("u"), F.col("doc_id").alias("v")))
    members = (wide.select("doc_id", "component", "n").distinct()
               .join(families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")), "doc_id"))
    links = links.unionByName(join.linked(pairs)).unionByName(join.linked_in_blocks(stored(members, "families")))

    components = connected_components(links).withColumnRenamed("node", "first")
    named = (classes.join(components, "first", "left")
             .select("key_a", "key_b", F.coalesce("component", "first").alias("component_id")))
    linked = full.join(named, ["key_a", "key_b"]).select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    alone = keyed.filter("n = 0 or doc_id is null").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone)
