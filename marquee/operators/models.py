"""Random-forest models of ROI, revenue and profitability.

A :class:`ForestModel` bundles a Spark ML ``PipelineModel`` (feature assembly
plus forest) with the fitted feature state, the target, its transform and
clip bounds, the profitability threshold and the metrics. Fitting, scoring and
evaluation are distributed; only the fitted state and metrics reach the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from itertools import product
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.ranking import ROWS_PER_RANGE, running_total
from marquee.operators import evaluation as E
from marquee.operators import features as X
from marquee.operators.cut_trees import depth_col, summed_predictions
from marquee.session import stored

FOREST_DEFAULTS = {"numTrees": 100, "maxDepth": 10, "minInstancesPerNode": 2, "seed": 42}
#: Fewest films worth a training partition of their own.
FILMS_PER_PARTITION = 65_536


@dataclass
class ModelInfo:
    kind: str                      # 'regressor' or 'classifier'
    target: str                    # 'roi' or 'revenue'
    transform: str = "raw"
    shift: float = 0.0
    clip_lo: float | None = None
    clip_hi: float | None = None
    threshold: float = 2.0
    features: list[str] = field(default_factory=list)
    state: str = "{}"
    metrics: dict = field(default_factory=dict)
    params: dict = field(default_factory=dict)


@dataclass
class ForestModel:
    pipeline: PipelineModel
    info: ModelInfo

    @property
    def state(self) -> X.FeatureState:
        return X.FeatureState.from_json(self.info.state)

    def featurize(self, frame: DataFrame) -> DataFrame:
        """Add the named feature columns (in model order) to a feature frame."""
        return frame.select("*", *[c.alias(feature_col(n)) for n, c in self.state.features()])

    def predict(self, frame: DataFrame) -> DataFrame:
        """Add ``prediction`` in target units (transform undone) and, for a
        classifier, ``probability`` of the positive class."""
        out = self.pipeline.transform(self.featurize(frame))
        if self.info.kind == "classifier":
            return out.withColumn("probability_1", F.get(vector_to_array("probability"), 1))
        return out.withColumn("prediction", X.inverse_target(F.col("prediction"), self.info.transform,
                                                             self.info.shift))

    # ---------------------------------------------------------- persistence

    def save(self, path: str) -> None:
        """Spark ML persistence for the pipeline, JSON text for the rest."""
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps(asdict(self.info), sort_keys=True),)], "value string") \
            .coalesce(1).write.mode("overwrite").text(f"{path}/info")

    @classmethod
    def load(cls, path: str) -> "ForestModel":
        spark = SparkSession.getActiveSession()
        info = json.loads(spark.read.text(f"{path}/info").first()["value"])
        return cls(PipelineModel.load(f"{path}/pipeline"), ModelInfo(**info))

    def summary(self) -> list[tuple[str, str]]:
        """(name, value) text pairs describing the model and its metrics."""
        i = self.info
        rows = [("kind", i.kind), ("target", i.target), ("transform", i.transform), ("shift", repr(i.shift)),
                ("clip_lo", repr(i.clip_lo)), ("clip_hi", repr(i.clip_hi)), ("threshold", repr(i.threshold)),
                ("n_features", str(len(i.features)))]
        rows += [(k, str(v)) for k, v in sorted(i.params.items())]
        st = json.loads(i.state)
        rows += [(f"vocabulary_{k}", json.dumps(v)) for k, v in sorted(st.items()) if isinstance(v, list)]
        rows += [(f"runtime_max", repr(st.get("runtime_max")))]
        rows += [(f"metric_{k}", repr(v)) for k, v in sorted(i.metrics.items())]
        return rows


def feature_col(name: str) -> str:
    """Column holding a model feature; prefixed so it never shadows an input column."""
    return f"f__{name}"


def forest_estimator(kind: str, label: str = "label", **params):
    """An unfitted forest. While it grows, each film's place in every tree is cached,
    so that the trees grown so far aren't sent to every task of every level."""
    p = {**FOREST_DEFAULTS, "cacheNodeIds": True, **params}
    if kind == "classifier":
        return RandomForestClassifier(featuresCol="features", labelCol=label, featureSubsetStrategy="sqrt", **p)
    return RandomForestRegressor(featuresCol="features", labelCol=label, featureSubsetStrategy="all", **p)


def _pipeline(names: list[str], kind: str, **params) -> Pipeline:
    return Pipeline(stages=[VectorAssembler(inputCols=[feature_col(n) for n in names], outputCol="features"),
                            forest_estimator(kind, **params)])


def training_rows(rows: DataFrame) -> DataFrame:
    """``rows`` in few partitions, at most one for each core.

    While a forest grows, every partition sends the statistics of every tree
    node, so what is shuffled follows the partitions and not the films.
    """
    most = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(1, min(most, -(-rows.count() // FILMS_PER_PARTITION))))


def side_by_side(spark: SparkSession, calls: list[Callable], at_once: int | None = None) -> list:
    """The results of some calls that run at the same time, ``at_once`` or all, since one forest leaves most cores idle."""
    with ThreadPool(min(len(calls), at_once or len(calls))) as pool:
        return pool.map(inheritable_thread_target(spark)(lambda call: call()), calls, chunksize=1)


def with_split(frame: DataFrame, seed: int = 42, test_size: float = 0.2) -> DataFrame:
    return frame.withColumn("split", X.split_column(seed, test_size))


def label_column(info: ModelInfo):
    if info.kind == "classifier":
        return F.when(F.col("roi") >= info.threshold, 1.0).otherwise(0.0)
    y = F.col(info.target).cast("double")
    return X.transform_target(X.clip(y, info.clip_lo, info.clip_hi), info.transform, info.shift)


def fit_forest(frame: DataFrame, kind: str = "regressor", target: str = "roi", transform: str = "raw",
               clip: tuple[float, float] | None = (0.0, 95.0), threshold: float = 2.0,
               bounds: tuple[float, float] | None = None, **params) -> tuple[ForestModel, DataFrame]:
    """Fit on the 'train' rows of a split feature frame; return the model and
    the frame scored with ``label`` (the clipped target or class) and predictions.

    A regressor's target is clipped to ``bounds``, by default the ``clip`` percentiles of the training rows."""
    train = frame.filter(F.col("split") == "train")
    state = X.FeatureState.fit(train)
    info = ModelInfo(kind=kind, target=target, transform=transform, threshold=threshold,
                     features=state.feature_names(), state=state.to_json(),
                     params={"num_trees": str(params.get("numTrees", FOREST_DEFAULTS["numTrees"])),
                             "max_depth": str(params.get("maxDepth", FOREST_DEFAULTS["maxDepth"])),
                             "min_leaf": str(params.get("minInstancesPerNode", FOREST_DEFAULTS["minInstancesPerNode"])),
                             "seed": str(params.get("seed", FOREST_DEFAULTS["seed"]))})
    if kind == "regressor" and (bounds or clip):
        info.clip_lo, info.clip_hi = bounds or X.percentile_bounds(train.filter(F.col(target).isNotNull()), target, *clip)
    if kind == "regressor" and transform == "log_plus_shift":
        lo = train.agg(F.min(F.col(target))).first()[0]
        info.shift = X.default_shift(lo)
    model = ForestModel(None, info)
    feats = model.featurize(frame).withColumn("label", label_column(info))
    pipe = _pipeline(info.features, kind, **params).fit(training_rows(feats.filter(F.col("split") == "train")))
    model.pipeline = pipe
    scored = pipe.transform(feats)
    if kind == "classifier":
        scored = scored.withColumn("probability_1", F.get(vector_to_array("probability"), 1))
    else:
        scored = scored.withColumn("label", X.inverse_target(F.col("label"), transform, info.shift)) \
                       .withColumn("prediction", X.inverse_target(F.col("prediction"), transform, info.shift))
    return model, scored


def regression_quality(scored: DataFrame) -> DataFrame:
    """n, R², RMSE and MAE per split against the clipped target."""
    m = E.regression_metrics(scored.select("split", F.col("label").alias("y"), F.col("prediction").alias("p")))
    return m.select("split", "n", "r2", "rmse", "mae")


def classification_quality(scored: DataFrame, cut: float = 0.5) -> DataFrame:
    """n, accuracy, precision, recall, F1 at probability >= cut, and AUC, per split."""
    s = scored.select("split", F.col("label").cast("int").alias("y"),
                      F.when(F.col("probability_1") >= cut, 1).otherwise(0).alias("p"),
                      F.col("probability_1").alias("s"))
    base = E.classification_metrics(s).select(
        "split", (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n"),
        "accuracy", "precision", "recall", "f1")
    aucs = []
    for split in ("train", "test"):
        part = s.filter(F.col("split") == split)
        aucs.append((split, E.auc_of(part, "y", "s")))
    spark = scored.sparkSession
    auc = spark.createDataFrame(aucs, "split string, auc double")
    return base.join(auc, "split", "left")


def metrics_dict(quality: DataFrame) -> dict:
    out = {}
    for r in quality.collect():
        for k, v in r.asDict().items():
            if k != "split":
                out[f"{r['split']}_{k}"] = v
    return out


def importances(model: ForestModel) -> list[tuple[str, float]]:
    forest = model.pipeline.stages[-1]
    vals = forest.featureImportances.toArray()
    return list(zip(model.info.features, [float(v) for v in vals]))


def stratified_folds(frame: DataFrame, n_folds: int, label, seed: int = 42,
                     rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Fold numbers from a seeded hash of the id, dealt round-robin within each
    class so that every fold's class counts are within one of each other."""
    keyed = (frame.withColumn("_cls", label)
             .withColumn("_h", F.xxhash64(F.lit(seed), F.col("id"))))
    ranked = running_total(keyed, ["_h", "id"], by=["_cls"], name="_pos", rows_per_range=rows_per_range)
    return ranked.withColumn("fold", F.pmod(F.col("_pos") - 1, F.lit(n_folds)).cast("int")).drop("_cls", "_h", "_pos")


def cross_validate(frame: DataFrame, kind: str, n_folds: int = 5, target: str = "roi",
                   threshold: float = 2.0, seed: int = 42, **params) -> list[tuple[int, float]]:
    """Per-fold scores on the training split: R² of the clipped target, or AUC.

    All folds clip the target at the percentiles of the whole training split.
    They are trained side by side on films kept in few partitions.
    """
    train = frame.filter(F.col("split") == "train")
    bounds = None
    if kind == "classifier":
        folded = stratified_folds(train, n_folds, F.col("roi") >= threshold, seed)
    else:
        folded = train.withColumn("fold", X.fold_column(n_folds, seed))
        bounds = X.percentile_bounds(train.filter(F.col(target).isNotNull()), target, 0.0, 95.0)
    folded = training_rows(folded).persist()

    def score(k: int) -> tuple[int, float]:
        part = folded.withColumn("split", F.when(F.col("fold") == k, "test").otherwise("train"))
        model, scored = fit_forest(part, kind, target, threshold=threshold, bounds=bounds, **params)
        test = scored.filter(F.col("split") == "test")
        if kind == "classifier":
            return k + 1, E.auc_of(test.select(F.col("label").cast("int").alias("y"), F.col("probability_1").alias("s")))
        row = E.regression_metrics(test.select("split", F.col("label").alias("y"), F.col("prediction").alias("p"))).first()
        return k + 1, row["r2"] if row else None

    scores = side_by_side(frame.sparkSession, [partial(score, k) for k in range(n_folds)])
    folded.unpersist()
    return scores


def grid_search(frame: DataFrame, trees=(50, 100, 200), depths=(5, 10, 15, 30), leaves=(1, 2, 4),
                n_folds: int = 3, seed: int = 42, parallelism: int | None = None, kind: str = "regressor", threshold: float = 2.0):
    """Exhaustive grid by k-fold cross-validation on the training split: R² of
    the clipped ROI, or for a classifier the area under the ROC curve.

    Candidates share trees: a smaller forest is the beginning of a larger one, and a shallower one is the
    larger one cut at its depth. So each fold and leaf size is trained once, at the greatest depth and size.
    As many forests are trained at a time as there are cores, unless ``parallelism`` is named.

    Returns (rows of (trees, depth, leaf, mean, std), best candidate, its ForestModel refit on
    the whole training split).
    """
    spark = frame.sparkSession
    at_once = parallelism or spark.sparkContext.defaultParallelism
    train = frame.filter(F.col("split") == "train")
    state = X.FeatureState.fit(train)
    if kind == "classifier":
        reached = F.col("roi") >= threshold
        folded = stratified_folds(train, n_folds, reached, seed).withColumn("label", reached.cast("double"))
        evaluator = BinaryClassificationEvaluator(metricName="areaUnderROC", rawPredictionCol="prediction")
    else:
        lo, hi = X.percentile_bounds(train, "roi", 0.0, 95.0)
        folded = (train.withColumn("fold", X.fold_column(n_folds, seed))
                  .withColumn("label", X.clip(F.col("roi").cast("double"), lo, hi)))
        evaluator = RegressionEvaluator(metricName="r2")
    feats = folded.select("label", "fold", *[c.alias(feature_col(n)) for n, c in state.features()])
    assembler = VectorAssembler(inputCols=[feature_col(n) for n in state.feature_names()], outputCol="features")
    films = assembler.transform(feats).select(F.monotonically_increasing_id().alias("row"), "features", "label", "fold")
    data = training_rows(stored(films, "grid_films")).persist()
    sizes = sorted(set(trees))

    def grown(leaf: int, fold: int, first: int, last: int) -> DataFrame:
        """Summed predictions, for the films of ``fold``, of the trees from ``first`` up to ``last``."""
        forest = forest_estimator(kind, seed=seed + first, numTrees=last - first, maxDepth=max(depths),
                                  minInstancesPerNode=leaf).fit(data.filter(F.col("fold") != fold))
        sums = summed_predictions(forest, data.filter(F.col("fold") == fold), depths)
        return stored(sums.withColumn("leaf", F.lit(leaf)).withColumn("first", F.lit(first)), "grid_sums")

    parts = [partial(grown, leaf, fold, first, last) for leaf in sorted(leaves)
             for first, last in sorted(zip([0, *sizes], sizes), key=lambda p: p[0] - p[1]) for fold in range(n_folds)]
    sums = reduce(DataFrame.unionByName, side_by_side(spark, parts, at_once))
    means = [(F.sum(F.when(F.col("first") < n, F.col(depth_col(d)))) / n).alias(f"p_{n}_{d}") for n in sizes for d in depths]
    scored = stored(sums.groupBy("leaf", "row").agg(*means).join(data.select("row", "fold", "label"), "row"), "grid_scores")
    data.unpersist()
    scored = training_rows(scored).persist()
    grid = list(product(trees, depths, leaves))

    def score(candidate: tuple[int, int, int], fold: int) -> float:
        n, depth, leaf = candidate
        held = scored.filter((F.col("leaf") == leaf) & (F.col("fold") == fold))
        return evaluator.evaluate(held.select("label", F.col(f"p_{n}_{depth}").alias("prediction")))

    scores = np.reshape(side_by_side(spark, [partial(score, c, k) for c in grid for k in range(n_folds)], at_once), (-1, n_folds))
    scored.unpersist()
    rows = [(*c, float(s.mean()), float(s.std())) for c, s in zip(grid, scores)]
    best = sorted(rows, key=lambda r: (-r[3], r[0], r[1], r[2]))[0]
    model, _ = fit_forest(frame, kind, "roi", threshold=threshold, numTrees=best[0], maxDepth=best[1],
                          minInstancesPerNode=best[2], seed=seed)
    return rows, best, model


def financials(scored: DataFrame, roi_col: str = "prediction") -> DataFrame:
    """Predicted ROI with revenue = budget x (1 + ROI), profit and a +-20% band, ends ordered."""
    r = F.col(roi_col)
    revenue = F.col("budget") * (1 + r)
    return scored.select("id", "budget", r.alias("predicted_roi"), revenue.alias("predicted_revenue"),
                         (revenue - F.col("budget")).alias("profit"),
                         F.least(r * 0.8, r * 1.2).alias("roi_low"), F.greatest(r * 0.8, r * 1.2).alias("roi_high"))
