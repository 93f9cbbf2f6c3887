"""Vector and model checks against direct NumPy computations and stated laws."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from marquee.operators.prepare import money_population, usable_vectors
from marquee.plans import forests
from marquee.sources.catalog import Catalog
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def money_vectors(spark):
    cat = Catalog(spark, sf_dir("0.01"))
    vec = usable_vectors(cat.overview_vectors)
    films = money_population(cat.movies).select(F.col("id").alias("movie_id"), "roi")
    pdf = vec.join(films, "movie_id").orderBy("movie_id").toPandas()
    return pdf


def test_reloaded_model_predicts_the_same(spark):
    rows = {r["name"]: r["value"] for r in forests.model_store_roundtrip(spark, sf_dir("0.01")).collect()}
    assert rows["target"] == "roi" and rows["transform"] == "raw"
    assert rows["num_trees"] == "100" and rows["max_depth"] == "10"
    assert rows["reload_mismatches"] == "0"


def test_forest_learns_a_planted_signal(spark):
    # made-up films for the test: revenue is three times the budget plus small noise
    rng = np.random.default_rng(7)
    n = 400
    budget = rng.integers(200_000, 50_000_000, n)
    revenue = (budget * 3 + rng.normal(0, 1e5, n)).astype(np.int64)
    pdf = pd.DataFrame({"id": np.arange(n), "budget": budget, "revenue": revenue,
                        "runtime": rng.integers(80, 150, n).astype(np.int32), "adult": False,
                        "original_language": "en", "main_country": "Peru",
                        "genre_list": [["Drama"]] * n})
    frame = spark.createDataFrame(pdf).withColumn("roi", (F.col("revenue") - F.col("budget")) / F.col("budget"))
    from marquee.operators import models as M
    model, scored = M.fit_forest(M.with_split(frame), "regressor", "revenue", numTrees=20)
    q = {r["split"]: r["r2"] for r in M.regression_quality(scored).collect()}
    assert q["test"] > 0.9
    top = sorted(M.importances(model), key=lambda t: -t[1])[0][0]
    assert top in ("budget_log", "budget_per_minute")


def test_forest_ignores_how_few_films_are_partitioned(spark):
    """Few films are trained on in one partition, so scattering them changes neither the forest nor what it shuffles."""
    from marquee.operators import models as M
    predicted = []
    for partitions in (1, 32):  # made-up films for the test
        films = spark.range(0, 300, 1, partitions).select(
            "id", (F.col("id") * 7919 % 1000 * 50_000 + 200_000).alias("budget"), (F.col("id") * 104_729 % 997 * 90_000).alias("revenue"),
            (F.col("id") % 70 + 80).cast("int").alias("runtime"), F.lit(False).alias("adult"), F.lit("en").alias("original_language"),
            F.lit("Peru").alias("main_country"), F.array(F.lit("Drama")).alias("genre_list"))
        films = films.withColumn("roi", (F.col("revenue") - F.col("budget")) / F.col("budget"))
        scored = M.fit_forest(M.with_split(films), "regressor", "revenue", numTrees=5)[1]
        predicted.append([r["prediction"] for r in scored.orderBy("id").select("prediction").collect()])
    assert predicted[0] == pytest.approx(predicted[1])


def test_folds_are_read_in_few_tasks(spark, monkeypatch):
    """Each forest passes over the films many times, so scattered films must not keep a task for every partition."""
    from marquee.operators import models as M
    fit, partitions = M.fit_forest, []

    def counted(frame, *args, **params):
        partitions.append(frame.rdd.getNumPartitions())
        return fit(frame, *args, **params)

    monkeypatch.setattr(M, "fit_forest", counted)
    films = spark.range(0, 300, 1, 64).select(  # made-up films for the test
        "id", (F.col("id") * 7919 % 1000 * 50_000 + 200_000).alias("budget"), (F.col("id") % 70 + 80).cast("int").alias("runtime"),
        F.lit(False).alias("adult"), F.lit("en").alias("original_language"), F.lit("Peru").alias("main_country"),
        F.array(F.lit("Drama")).alias("genre_list"), (F.col("id") % 7 / 2).alias("roi"))
    assert len(M.cross_validate(M.with_split(films), "regressor", 2, numTrees=2)) == 2
    assert max(partitions) <= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("kind", ["regressor", "classifier"])
def test_forests_cache_places_in_trees(kind):
    """Otherwise every level of a deep forest sends all trees grown so far to its tasks."""
    from marquee.operators import models as M
    assert M.forest_estimator(kind, maxDepth=30).getCacheNodeIds()


def test_what_if_sweeps_have_their_grids(spark):
    numeric = forests.what_if_numeric_sweep(spark, sf_dir("0.01")).toPandas()
    assert sorted(numeric.groupby("sweep").size().items()) == [("budget", 100), ("runtime", 50)]
    runtime = numeric[numeric["sweep"] == "runtime"].sort_values("step")["value"].tolist()
    assert runtime[0] == 60 and runtime[-1] == 270 and all(float(v).is_integer() for v in runtime)
    for _, part in numeric.groupby("sweep"):
        assert math.isclose(part["pred_range"].iloc[0], part["predicted_roi"].max() - part["predicted_roi"].min())
    budget = numeric[numeric["sweep"] == "budget"]
    assert np.allclose(budget["predicted_revenue"], budget["value"].astype(np.int64) * (1 + budget["predicted_roi"]))
    cats = forests.what_if_category_sweep(spark, sf_dir("0.01")).toPandas()
    for _, part in cats.groupby("sweep"):
        assert sorted(part["rank"]) == list(range(1, len(part) + 1))
        top = part.sort_values("rank")["predicted_roi"].to_numpy()
        assert (np.diff(top) <= 1e-12).all()
