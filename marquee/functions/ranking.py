"""Global running totals, positions and average ranks without a one-partition window.

A window with no ``partitionBy`` moves every row into one task. Instead Spark
range-partitions the rows by the whole sort key, tie-breaker included, so even
a value shared by a third of the rows is spread over several ranges. Each row's
range number is written once; each range is then ranked by its own window and
shifted by the total of the ranges before it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import stored

ROWS_PER_RANGE = 2_000_000


def running_total(df: DataFrame, order_cols: list[str], weight: str | None = None,
                  by: list[str] | None = None, name: str = "running",
                  rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``name`` = the sum of ``weight`` (1 when None) over rows up to and
    including this one in ``order_cols`` order, within each ``by`` group.

    ``order_cols`` must identify rows uniquely within a group, and must not
    contain NULLs.
    """
    by = by or []
    w_col = F.col(weight) if weight else F.lit(1)
    ranges = max(1, math.ceil(df.count() / rows_per_range))
    if ranges == 1:
        ranged = df.withColumn("_range", F.lit(0))
    else:
        ranged = stored(df.repartitionByRange(ranges, *order_cols).withColumn("_range", F.spark_partition_id()), "ranges")
    within = Window.partitionBy(*by, "_range").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("_local", F.sum(w_col).over(within))
    if ranges == 1:
        return ranged.withColumnRenamed("_local", name).drop("_range")
    totals = ranged.groupBy(*by, "_range").agg(F.sum(w_col).alias("_size"))
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    return (ranged.join(offsets, [*by, "_range"])
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_range", "_local", "_offset"))


def average_ranks(df: DataFrame, value: str, by: list[str] | None = None,
                  name: str = "avg_rank", rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Attach the average rank (ties share the mean of their ranks, from 1) of
    ``value`` within each ``by`` group.

    Ties are first collapsed to one row per distinct value with its count, so
    a hot value costs one row; ranks of those rows then come from
    :func:`running_total` weighted by the counts.
    """
    by = by or []
    distinct = df.groupBy(*by, value).agg(F.count("*").alias("_c"))
    cum = running_total(distinct, [value], "_c", by, "_cum", rows_per_range)
    ranks = cum.select(*by, value, (F.col("_cum") - (F.col("_c") - 1) / 2.0).alias(name))
    return df.join(ranks, [*by, value])


def exact_quantiles(df: DataFrame, value: str, probs: list[float], by: list[str] | None = None,
                    name: str = "quantiles") -> DataFrame:
    """Exact quantiles with linear interpolation at rank p * (n - 1), per group.

    Values are first collapsed to (value, count); running counts over the
    distinct values come from :func:`running_total`, so no task holds a
    group's values. Each group then needs only the few order statistics around
    its target ranks. Returns (*by, ``name`` array<double> aligned with probs).
    """
    by = by or []
    v = df.select(*by, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    counts = v.groupBy(*by, "_v").agg(F.count("*").alias("_c"))
    cum = running_total(counts, ["_v"], "_c", by, "_cum")
    n = counts.groupBy(*by).agg(F.sum("_c").alias("_n"))
    hs = F.array(*[F.lit(float(p)) * (F.col("_n") - 1) for p in probs])
    targets = n.select(*by, hs.alias("_hs"))
    key = "_qkey"
    if by:
        joined = cum.join(targets, by)
    else:
        joined = (cum.withColumn(key, F.lit(1))
                  .join(F.broadcast(targets.withColumn(key, F.lit(1))), key).drop(key))
    # keep the distinct values holding a needed order statistic (floor or ceil of a target rank)
    lo_rank = F.col("_cum") - F.col("_c")

    def holds(r):
        return (r >= lo_rank) & (r < F.col("_cum"))

    needed = F.filter(F.transform("_hs", lambda h: F.array(F.floor(h), F.ceil(h))),
                      lambda pair: holds(pair[0]) | holds(pair[1]))
    hits = joined.filter(F.size(needed) > 0).select(*by, "_v", "_c", "_cum", "_hs")
    per = hits.select(*by, "_v", "_c", "_cum", F.posexplode("_hs").alias("_i", "_h"))
    lo_val = F.min_by("_v", F.when(holds(F.floor("_h")), F.col("_v")))
    hi_val = F.min_by("_v", F.when(holds(F.ceil("_h")), F.col("_v")))
    q = (per.groupBy(*by, "_i").agg(lo_val.alias("_lo"), hi_val.alias("_hi"), F.first("_h").alias("_h"))
         .withColumn("_q", F.col("_lo") + (F.col("_h") - F.floor("_h")) * (F.col("_hi") - F.col("_lo"))))
    return (q.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("_i", "_q"))).alias("_qs"))
            .select(*by, F.transform("_qs", lambda s: s["_q"]).alias(name)))
