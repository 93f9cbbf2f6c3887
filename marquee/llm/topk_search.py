"""Exact top-k search by inner product, with a ball tree per shard.

Every shard splits its vectors into a binary tree of balls. No vector of a ball
can score above ``query . centre + |query| * radius`` for a query; balls are
visited from the highest bound down, and a query leaves out every ball whose
bound is below its current k-th best score. A first pass over each shard's most
promising ball gives the queries a k-th score that all shards then start from.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import stored

LEAF = 64
SHARD_VECTORS = 4096
QUERY_BLOCK = 256
NONE = np.iinfo(np.int64).min


def quantized(embedding: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component; null for a vector that is null or holds null, NaN or infinity."""
    x = F.transform(embedding, lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), F.lit(False)))
    return F.when(finite, F.transform(x, lambda v: F.floor(v * scale)))


class BallTree:
    """Vectors ordered so that every ball is a range ``a:b``; a ball without children is a leaf."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        self.balls, todo = [], [(0, len(ids), None)]
        while todo:
            a, b, parent = todo.pop()
            part = vectors[order[a:b]].astype(float)
            centre = part.mean(axis=0)
            apart = ((part - centre) ** 2).sum(axis=1)
            if parent is not None:
                self.balls[parent][4].append(len(self.balls))
            if b - a > LEAF:
                one = part[apart.argmax()]
                other = part[((part - one) ** 2).sum(axis=1).argmax()]
                middle = (b - a) // 2
                order[a:b] = order[a:b][np.argpartition(part @ (other - one), middle)]
                todo += [(a, a + middle, len(self.balls)), (a + middle, b, len(self.balls))]
            self.balls.append((a, b, centre, float(np.sqrt(apart.max())), []))
        self.ids, self.vectors = ids[order], vectors[order]
        self.exact_floats = float(np.abs(vectors.astype(float)).max(initial=0)) ** 2 * vectors.shape[1] < 2**50

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, floors: np.ndarray,
               first_only: bool) -> tuple[np.ndarray, np.ndarray]:
        """Best ``k`` scores and ids of each query among other ids, at or above its floor.

        Missing places hold ``NONE``. ``first_only`` stops at each query's most promising leaf.
        """
        floats = self.exact_floats and float(np.abs(queries.astype(float)).max(initial=0)) ** 2 * queries.shape[1] < 2**50
        kind = float if floats else np.int64
        exact, lengths = queries.astype(kind), np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        scores, found = np.full((len(ids), k), NONE), np.full((len(ids), k), NONE)
        floors = floors.copy()

        def bounds(ball: int, who: np.ndarray) -> np.ndarray:
            _, _, centre, radius, _ = self.balls[ball]
            return (queries[who] @ centre + lengths[who] * radius) * (1 + 1e-9 * np.sign(queries[who] @ centre)) + 1

        everyone = np.arange(len(ids))
        heap = [(-np.inf, 0, everyone, bounds(0, everyone))]
        while heap:
            _, ball, who, bound = heapq.heappop(heap)
            live = bound >= floors[who]
            who = who[live]
            if not len(who):
                continue
            a, b, _, _, children = self.balls[ball]
            if children:
                below = [bounds(c, who) for c in children]
                for i, c in enumerate(children):
                    mine = below[i] >= below[1 - i] if i == 0 else below[1] > below[0]
                    if not first_only:
                        mine = np.ones(len(who), dtype=bool)
                    if mine.any():
                        heapq.heappush(heap, (-float(below[i][mine].max()), c, who[mine], below[i][mine]))
                continue
            got = (exact[who] @ self.vectors[a:b].astype(kind).T).astype(np.int64)
            got[(self.ids[a:b] == ids[who][:, None]) | (got < floors[who][:, None])] = NONE
            better = (got != NONE).any(axis=1)
            who, got = who[better], got[better]
            near = np.where(got == NONE, NONE, np.broadcast_to(self.ids[a:b], got.shape))
            all_scores, all_ids = np.hstack((scores[who], got)), np.hstack((found[who], near))
            best = np.lexsort((all_ids, -all_scores.astype(float) if floats else ~all_scores))[:, :k]
            scores[who], found[who] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)
            floors[who] = np.maximum(floors[who], scores[who, -1])
        return scores, found


def _build(group: pd.DataFrame) -> pd.DataFrame:
    tree = BallTree(group["id"].to_numpy(), np.stack(group["vector"].to_numpy()))
    return pd.DataFrame({"dim": group["dim"][:1], "shard": group["shard"][:1], "tree": [pickle.dumps(tree)]})


def build_index(vectors: DataFrame) -> DataFrame:
    """``(dim, shard, tree)``: ball trees over ``vectors(id, vector, dim)``, some thousand vectors each."""
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    placed = vectors.withColumn("shard", F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int"))
    return stored(placed.groupBy("dim", "shard").applyInPandas(_build, "dim int, shard int, tree binary"), "ball_trees")


def _search(index: DataFrame, queries: DataFrame, k: int, first_only: bool) -> DataFrame:
    """Per query and shard, the best ``k`` candidates at or above the query's floor."""
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    packed = (queries.groupBy("dim", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
              .agg(F.collect_list(F.struct("id", "floor", "vector")).alias("queries")))
    pairs = index.join(packed.join(F.broadcast(index.groupBy("dim").agg(F.collect_list("shard").alias("shards"))), "dim")
                       .select("dim", F.explode("shards").alias("shard"), "queries"), ["dim", "shard"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree, rows in zip(batch["tree"], batch["queries"], strict=True):
                ids = np.array([r["id"] for r in rows])
                scores, found = pickle.loads(tree).search(
                    ids, np.stack([r["vector"] for r in rows]), k, np.array([r["floor"] for r in rows]), first_only)
                held = scores != NONE
                yield pd.DataFrame({"query_id": np.repeat(ids, k)[held.ravel()], "vec_id": found[held], "score": scores[held]})

    return pairs.select("tree", "queries").mapInPandas(run, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best other vectors of every query, by integer inner product.

    ``vectors(id, vector)`` holds integer vectors; ``is_query`` picks the rows
    that are also queries. Ties go to the smaller id, and a query with fewer
    than ``k`` other vectors gets them all. Rows with a null id or vector take
    no part; vectors of different lengths are never compared. A repeated row
    counts as often as it occurs, but as a query only once.
    """
    usable = stored(vectors.dropna(subset=["id", "vector"]).filter(F.size("vector") > 0)
                    .select("id", "vector", F.size("vector").alias("dim")), "search_vectors")
    index = build_index(usable)
    queries = usable.filter(is_query).dropDuplicates(["id", "dim"])
    by_score = Window.partitionBy("query_id")
    first = _search(index, queries.withColumn("floor", F.lit(NONE + 1)), k, True)
    floors = (first.withColumn("rank", F.row_number().over(by_score.orderBy(F.desc("score")))).filter(F.col("rank") == k)
              .select(F.col("query_id").alias("id"), F.col("score").alias("floor")))
    started = (queries.join(stored(floors, "search_floors"), "id", "left")
               .withColumn("floor", F.coalesce("floor", F.lit(NONE + 1))))
    return (_search(index, started, k, False)
            .withColumn("rank", F.row_number().over(by_score.orderBy(F.desc("score"), "vec_id"))).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
