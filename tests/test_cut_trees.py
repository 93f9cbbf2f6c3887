"""A forest cut at a depth against forests that were trained to it."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import models as M


def test_grid_search_trains_each_fold_and_leaf_size_once(spark, monkeypatch):
    """Candidates that differ only in depth, or in how many trees they have, share trees."""
    estimator, grown = M.forest_estimator, []

    def counted(kind, *args, **params):
        grown.append(params["numTrees"])
        return estimator(kind, *args, **params)

    monkeypatch.setattr(M, "forest_estimator", counted)
    films = spark.range(0, 300, 1, 4).select(  # made-up films for the test
        "id", (F.col("id") * 7919 % 1000 * 50_000 + 200_000).alias("budget"), (F.col("id") % 70 + 80).cast("int").alias("runtime"),
        F.lit(False).alias("adult"), F.lit("en").alias("original_language"), F.lit("Peru").alias("main_country"),
        F.array(F.lit("Drama")).alias("genre_list"), (F.col("id") % 70 / 20).alias("roi"))
    rows, best, model = M.grid_search(M.with_split(films), trees=(2, 5), depths=(1, 6), leaves=(1, 3), n_folds=2)
    assert len(rows) == 8 and best in rows and best[3] == max(r[3] for r in rows) > 0.5
    assert sum(grown) == 5 * 2 * 2 + best[0]
    assert model.info.params["num_trees"] == str(best[0])
