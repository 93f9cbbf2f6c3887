"""The stored vector index: appended batches, replaced films, and cells read."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.operators.vector_index import VectorIndex

SCHEMA = "movie_id long, embedding array<float>"


def _rows(spark, m, first=0):
    return spark.createDataFrame([(first + i, v) for i, v in enumerate(m.tolist())], SCHEMA)


@pytest.mark.parametrize("first", [0, 1500])
def test_appended_films_find_their_neighbours(spark, tmp_path, first):
    m = np.random.default_rng(5).normal(size=(2000, 24)).astype("float32")
    index = VectorIndex.create(_rows(spark, m[:first]) if first else spark.createDataFrame([], SCHEMA), str(tmp_path / "index"))
    for start in range(first, 2000, 250 if first else 1000):
        index.add(_rows(spark, m[start:start + (250 if first else 1000)], start))
    found = VectorIndex(spark, index.path).search(_rows(spark, m[1800:], 1800)).toPandas()
    unit = m / np.linalg.norm(m, axis=1, keepdims=True)
    sims = unit[1800:].astype(float) @ unit.T.astype(float)
    sims[np.arange(200), np.arange(1800, 2000)] = -np.inf
    exact = {(1800 + i, j) for i, row in enumerate(np.argsort(-sims, axis=1)[:, :10]) for j in row}
    assert len(exact & set(zip(found["movie_id"], found["neighbor_id"]))) / len(exact) >= 0.9
    assert np.allclose(found["similarity"], sims[found["movie_id"] - 1800, found["neighbor_id"]], atol=1e-6)
    assert (found.groupby("movie_id")["rank"].apply(sorted).map(lambda r: r == list(range(1, 11)))).all()


def test_a_replaced_vector_is_not_found_again(spark, tmp_path):
    axes = np.eye(4, dtype="float32")
    index = VectorIndex.create(_rows(spark, axes), str(tmp_path / "index"))
    index.add(spark.createDataFrame([(0, axes[3].tolist()), (9, None), (None, axes[0].tolist())], SCHEMA))
    found = index.search(_rows(spark, axes[:1], first=7), k=4).toPandas()
    assert sorted(found["neighbor_id"]) == [0, 1, 2, 3] and found["similarity"].max() == 0


def test_a_search_reads_only_its_cells(spark, tmp_path):
    m = np.random.default_rng(6).normal(size=(400, 8)).astype("float32")
    index = VectorIndex.create(_rows(spark, m), str(tmp_path / "index"))
    plan = index.search(_rows(spark, m[:1]), n_probe=2)._jdf.queryExecution().executedPlan().toString()
    assert "cell#" in plan.split("PartitionFilters: [")[1]


def test_an_empty_index_finds_nothing(spark, tmp_path):
    index = VectorIndex.create(spark.createDataFrame([], SCHEMA), str(tmp_path / "index"))
    assert index.search(_rows(spark, np.eye(3))).count() == 0
