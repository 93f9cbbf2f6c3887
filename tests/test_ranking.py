"""Range-split positions and average ranks agree with a single sorted pass."""

from __future__ import annotations

import numpy as np
import pandas as pd

from marquee.functions.ranking import average_ranks, running_total
from marquee.operators import evaluation, models


def _table(n=4000):
    rng = np.random.default_rng(5)
    # made-up values for the test: a third of them share one value
    values = np.concatenate([np.full(n // 3, 2.5), rng.integers(0, 3000, n - n // 3).astype(float)])
    return pd.DataFrame({"id": np.arange(n), "g": rng.integers(0, 3, n), "v": values})


def test_more_than_a_thousand_ranges(spark):
    table = _table()
    frame = spark.createDataFrame(table)
    got = running_total(frame, ["v", "id"], by=["g"], name="pos", rows_per_range=4).toPandas().set_index("id")["pos"]
    expected = table.sort_values(["g", "v", "id"]).groupby("g").cumcount() + 1
    assert (got.loc[expected.index] == expected).all()
    ranks = average_ranks(frame, "v", ["g"], "r", rows_per_range=2).toPandas().set_index("id")["r"]
    assert np.allclose(ranks.loc[table.index], table.groupby("g")["v"].rank(method="average"))


def test_callers_that_order_by_whole_numbers(spark):
    table = _table(600)
    frame = spark.createDataFrame(table)
    ranked = evaluation.residual_qq(frame, "v", "id", rows_per_range=50).toPandas().sort_values("rank")
    assert ranked["id"].tolist() == table.sort_values(["v", "id"])["id"].tolist()
    folds = models.stratified_folds(frame, 4, frame["g"], rows_per_range=50).groupBy("g", "fold").count().toPandas()
    assert (folds.groupby("g")["count"].agg(np.ptp) <= 1).all()
