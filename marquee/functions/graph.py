"""Connected components of an edge table, at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import stored


#: Edges that one task handles; a small graph takes few tasks a round, whatever the session's shuffle partitions.
EDGES_PER_TASK = 500_000


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(u, v)``; the component is its smallest node.

    Alternates the two star operations of Kiveris et al. ("Connected Components
    in MapReduce and Beyond"): each node's larger neighbours, then its smaller
    ones, are re-attached to the smallest node around it. Edges never grow in
    number, a node with very many edges is only ever aggregated to a minimum,
    and the loop ends when no edge changes. Self-loops and rows with a null end
    are ignored; an empty table gives an empty result.
    """
    edges = stored(
        edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .filter(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v"))).distinct(),
        "components")
    before = _signature(edges)
    while before[0]:
        tasks = -(-before[0] // EDGES_PER_TASK)
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.filter(F.col("v") > F.col("u")).join(lowest, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).coalesce(tasks).distinct().coalesce(tasks))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").filter(F.col("v") != F.col("m"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(lowest.select("u", F.col("m").alias("v"))).coalesce(tasks).distinct().coalesce(tasks))
        edges = stored(small, "components")
        after = _signature(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct())
