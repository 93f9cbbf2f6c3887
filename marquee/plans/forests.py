"""Forest jobs: training, evaluation, importances, scoring, what-if sweeps,
cross-validation, grid search and the model store.

A trained model is kept for the session under a checksum of its training
frame, so jobs that score or probe it don't retrain it, and changed tables do.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import main_country
from marquee.operators import features as X
from marquee.operators import models as M
from marquee.operators.prepare import modelling_population
from marquee.session import stored, work_dir
from marquee.sources.catalog import Catalog

_TRAINED: dict = {}


#: What the features, targets and splits read of a film.
FRAME_COLUMNS = ["id", "budget", "revenue", "runtime", "adult", "original_language", "main_country", "genre_list", "roi"]


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling population as a feature frame with its train/test split.

    It is stored, so that the many passes over it take a task for each file and not for each shuffle partition.
    """
    cat = Catalog(spark, data_dir)
    frame = X.feature_frame(modelling_population(cat.movies), cat.movie_genres, cat.genres)
    return stored(M.with_split(frame.select(*FRAME_COLUMNS)), "model_frame")


def trained(spark: SparkSession, data_dir: str, kind: str, target: str = "roi"):
    """(model, scored frame, quality frame) for one of the three standard models."""
    frame = model_frame(spark, data_dir)
    checksum = frame.agg(F.count("*"), F.sum(F.xxhash64(*frame.columns).cast("decimal(38,0)"))).first()
    key = (spark.sparkContext.applicationId, tuple(checksum), kind, target)
    if key not in _TRAINED:
        model, scored = M.fit_forest(frame, kind, target)
        scored = stored(scored.drop("features", "rawPrediction", "probability"), f"scored_{kind}_{target}")
        quality = (M.classification_quality(scored) if kind == "classifier" else M.regression_quality(scored))
        quality = spark.createDataFrame(quality.collect(), quality.schema)
        model.info.metrics = M.metrics_dict(quality)
        model.save(work_dir(spark, f"model_{kind}_{target}"))
        _TRAINED[key] = (model, scored, quality)
    return _TRAINED[key]


def train_roi_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    return trained(spark, data_dir, "regressor", "roi")[2]


def train_revenue_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the revenue model; its feature importances are written beside the model."""
    model, _, quality = trained(spark, data_dir, "regressor", "revenue")
    (spark.createDataFrame(M.importances(model), "feature string, importance double")
     .write.parquet(work_dir(spark, "revenue_importances")))
    return quality


def train_profitability_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return trained(spark, data_dir, "classifier", "roi")[2]


def feature_importance(spark: SparkSession, data_dir: str, top_n: int = 20, coverage: float = 0.8) -> DataFrame:
    model = trained(spark, data_dir, "regressor", "roi")[0]
    ranked = sorted(M.importances(model), key=lambda t: (-t[1], t[0]))
    cum, rows = 0.0, []
    for i, (name, imp) in enumerate(ranked):
        cum += imp
        rows.append((i + 1, name, imp, cum))
    n_for_80 = sum(1 for r in rows if r[3] <= coverage) + 1
    out = [(r[0], r[1], r[2], r[3], n_for_80) for r in rows[:top_n]]
    return spark.createDataFrame(out, "rank int, feature string, importance double, cumulative double, n_for_80 int")


def _scoring_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    films = cat.movies.filter(F.col("budget") >= 100_000)
    return X.feature_frame(films, cat.movie_genres, cat.genres)


def predict_movie_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    model = trained(spark, data_dir, "regressor", "roi")[0]
    return M.financials(model.predict(_scoring_frame(spark, data_dir)))


def predict_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    model = trained(spark, data_dir, "classifier", "roi")[0]
    scored = model.predict(_scoring_frame(spark, data_dir))
    return scored.select("id", F.col("probability_1").alias("probability"),
                         F.when(F.col("probability_1") >= 0.5, 1).otherwise(0).alias("label"))


BASELINE = {"budget": 10_000_000, "runtime": 120, "original_language": "en", "adult": False, "genres": ["Drama"]}


def baseline_frame(spark: SparkSession, model: M.ForestModel, n: int) -> DataFrame:
    """``n`` copies (step 1..n) of the what-if baseline film."""
    state = model.state
    country = state.countries[0] if state.countries else "Unknown"
    return spark.range(1, n + 1).select(
        F.col("id").cast("int").alias("step"), F.lit(0).cast("long").alias("id"),
        F.lit(BASELINE["budget"]).cast("long").alias("budget"), F.lit(BASELINE["runtime"]).cast("int").alias("runtime"),
        F.lit(BASELINE["original_language"]).alias("original_language"), F.lit(country).alias("main_country"),
        F.lit(BASELINE["adult"]).alias("adult"),
        F.array(*[F.lit(g) for g in BASELINE["genres"]]).alias("genre_list"))


def what_if_numeric_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ROI and revenue as budget, then runtime, vary over an even grid."""
    model = trained(spark, data_dir, "regressor", "roi")[0]
    budgets = np.linspace(100_000, 100_000_000, 100)
    runtimes = np.linspace(60, 270, 50)
    b = baseline_frame(spark, model, 100)
    b = b.withColumn("value", F.element_at(F.array(*[F.lit(float(v)) for v in budgets]), F.col("step")))
    b = b.withColumn("budget", F.col("value").cast("long")).withColumn("sweep", F.lit("budget"))
    r = baseline_frame(spark, model, 50)
    r = r.withColumn("value", F.element_at(F.array(*[F.lit(float(int(v))) for v in runtimes]), F.col("step")))
    r = r.withColumn("runtime", F.col("value").cast("int")).withColumn("sweep", F.lit("runtime"))
    scored = model.predict(b.unionByName(r))
    out = scored.select("sweep", "step", "value", F.col("prediction").alias("predicted_roi"),
                        (F.col("budget") * (1 + F.col("prediction"))).alias("predicted_revenue"))
    w = Window.partitionBy("sweep")
    return (out.withColumn("pred_min", F.min("predicted_roi").over(w))
            .withColumn("pred_max", F.max("predicted_roi").over(w))
            .withColumn("pred_range", F.col("pred_max") - F.col("pred_min")))


def what_if_category_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ROI of the baseline film with each top country, language or single genre."""
    model = trained(spark, data_dir, "regressor", "roi")[0]
    state = model.state
    parts = []
    for sweep, levels in (("country", state.countries), ("language", state.languages), ("genre", state.genres)):
        if not levels:
            continue
        base = baseline_frame(spark, model, len(levels))
        level = F.element_at(F.array(*[F.lit(v) for v in levels]), F.col("step"))
        base = base.withColumn("level", level).withColumn("sweep", F.lit(sweep))
        if sweep == "country":
            base = base.withColumn("main_country", F.col("level"))
        elif sweep == "language":
            base = base.withColumn("original_language", F.col("level"))
        else:
            base = base.withColumn("genre_list", F.array(F.col("level")))
        parts.append(base)
    grid = parts[0]
    for p in parts[1:]:
        grid = grid.unionByName(p)
    scored = model.predict(grid).select("sweep", "level", F.col("prediction").alias("predicted_roi"))
    w = Window.partitionBy("sweep").orderBy(F.col("predicted_roi").desc(), "level")
    return scored.withColumn("rank", F.row_number().over(w))


def what_if_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a baseline film is profitable as one of its attributes varies."""
    model, cat = trained(spark, data_dir, "classifier", "roi")[0], Catalog(spark, data_dir)
    films = modelling_population(cat.movies).select("original_language", main_country("production_countries").alias("country"))
    countries, languages = X.top_values(films, F.col("country")), X.top_values(films, F.col("original_language"))
    links = cat.genres.join(cat.movie_genres.groupBy(F.col("genre_id").alias("id")).count(), "id", "left")
    named = links.groupBy("name").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n")).collect()
    genres = sorted(r["name"] for r in named)
    commonest = min(named, key=lambda r: (-r["n"], r["name"]))["name"] if named else None
    sweeps = {"budget": [float(v) for v in np.linspace(1_000_000, 100_000_000, 100)],
              "runtime": [float(int(v)) for v in np.linspace(60, 240, 50)],
              "country": countries, "language": languages, "genre": genres}
    rows = []
    for sweep, levels in sweeps.items():
        for step, level in enumerate(levels, 1):
            own = {sweep: level}
            numeric = sweep in ("budget", "runtime")
            rows.append((sweep, step, level if numeric else None, None if numeric else level, 0,
                         int(own.get("budget", 10_000_000)), int(own.get("runtime", 120)), own.get("language", "en"),
                         own.get("country", countries[0] if countries else "Unknown"), False,
                         [g for g in [own.get("genre", commonest)] if g]))
    grid = spark.createDataFrame(rows, "sweep string, step int, value double, level string, id long, budget long, runtime int, "
                                       "original_language string, main_country string, adult boolean, genre_list array<string>")
    every = Window.partitionBy("sweep")
    return (model.predict(grid).select("sweep", "step", "value", "level", F.col("probability_1").alias("probability"))
            .withColumn("prob_min", F.min("probability").over(every)).withColumn("prob_max", F.max("probability").over(every))
            .withColumn("prob_range", F.col("prob_max") - F.col("prob_min")))


def cross_validate_revenue(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Fold scores of the revenue model on the training split, with their mean and spread."""
    frame = model_frame(spark, data_dir)
    scores = spark.createDataFrame(M.cross_validate(frame, "regressor", n_folds, "revenue"), "fold int, score double")
    sizes = (frame.filter("split = 'train'").groupBy((X.fold_column(n_folds) + 1).alias("fold")).agg(F.count("*").alias("n")))
    every = Window.partitionBy()
    return (scores.join(sizes, "fold").withColumn("mean", F.avg("score").over(every))
            .withColumn("std", F.stddev_pop("score").over(every)).select("fold", "n", "score", "mean", "std"))


def cross_validate_forest(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    frame = model_frame(spark, data_dir)
    kinds = {"roi_regressor": "regressor", "profitability_classifier": "classifier"}
    found = M.side_by_side(spark, [partial(M.cross_validate, frame, kind, n_folds) for kind in kinds.values()])
    rows = [(name, fold, score) for name, scores in zip(kinds, found) for fold, score in scores]
    scores = spark.createDataFrame(rows, "model string, fold int, score double")
    stats = scores.groupBy("model").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("std"))
    return scores.join(stats, "model").select("model", "fold", "score", "mean", "std")


def tune_profitability_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search by three-fold area under the ROC curve; the best candidate is refit and saved."""
    return _tuned(spark, data_dir, "classifier")


def _tuned(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    rows, best, model = M.grid_search(model_frame(spark, data_dir), kind=kind)
    model.save(work_dir(spark, f"tuned_{kind}"))
    out = [(t, d, leaf, m, s, (t, d, leaf) == best[:3]) for t, d, leaf, m, s in rows]
    return spark.createDataFrame(out, "num_trees int, max_depth int, min_leaf int, mean_score double, "
                                      "std_score double, is_best boolean")


def tune_forest_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search by three-fold R²; the best candidate is refit and saved."""
    return _tuned(spark, data_dir, "regressor")


def model_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ROI model with its state, reload it and summarise it; the
    reloaded model must score every film exactly as the saved one."""
    model = trained(spark, data_dir, "regressor", "roi")[0]
    path = work_dir(spark, "model_store")
    model.save(path)
    loaded = M.ForestModel.load(path)
    frame = _scoring_frame(spark, data_dir)
    a = model.predict(frame).select("id", F.col("prediction").alias("a"))
    b = loaded.predict(frame).select("id", F.col("prediction").alias("b"))
    mismatches = a.join(b, "id", "full_outer").filter(~F.col("a").eqNullSafe(F.col("b"))).count()
    rows = loaded.summary() + [("path", path), ("reload_mismatches", str(mismatches))]
    return spark.createDataFrame(rows, "name string, value string")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the three models with their cross-validation mean and spread."""
    models = [partial(trained, spark, data_dir, *kind) for kind in (("regressor", "roi"), ("regressor", "revenue"), ("classifier", "roi"))]
    (_, _, roi_q), (_, _, rev_q), (_, _, cls_q), folds, revenue = M.side_by_side(
        spark, [*models, partial(cross_validate_forest, spark, data_dir), partial(cross_validate_revenue, spark, data_dir)])
    cv = folds.groupBy("model").agg(F.first("mean").alias("cv_mean"), F.first("std").alias("cv_std"))
    revenue = revenue.limit(1)
    cv = cv.unionByName(revenue.select(F.lit("revenue_regressor").alias("model"), F.col("mean").alias("cv_mean"),
                                       F.col("std").alias("cv_std")))
    def test_row(q, name, metric):
        return q.filter(F.col("split") == "test").select(
            F.lit(name).alias("model"), F.lit(metric).alias("metric"), F.col(metric).alias("test_score"), "n")
    rows = (test_row(roi_q, "roi_regressor", "r2").unionByName(test_row(rev_q, "revenue_regressor", "r2"))
            .unionByName(test_row(cls_q, "profitability_classifier", "auc")))
    return rows.join(cv, "model", "left")
