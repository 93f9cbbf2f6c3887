"""Feature and evaluation jobs over the modelling population.

The evaluation jobs here score simple, fixed rules (a budget multiple for
revenue, a rating cut for profitability) so that the metric code can be
checked exactly; the forest jobs in :mod:`marquee.plans.forests` reuse the
same metric operators on model predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.ranking import exact_quantiles
from marquee.operators import evaluation as E
from marquee.operators import features as X
from marquee.operators.prepare import attach, modelling_population
from marquee.sources.catalog import Catalog


def _pop(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling_population(Catalog(spark, data_dir).movies)


def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return X.feature_frame(modelling_population(cat.movies), cat.movie_genres, cat.genres)


def scalar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.scalar_features(_pop(spark, data_dir))


def top_n_encode(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Multi-hot top genres and one-hot top main countries and languages."""
    frame = _frame(spark, data_dir)
    state = X.FeatureState.fit(frame, top_n)
    return X.long_features(frame, state.indicator_columns(), "int").select("id", "feature", "value")


def cut_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.cut_categories(_pop(spark, data_dir))


def runtime_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    pop = _pop(spark, data_dir)
    state = X.FeatureState(runtime_max=pop.agg(F.max("runtime")).first()[0])
    return X.long_features(pop, state.runtime_windows(), "int").select("id", "feature", "value")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pre-release feature matrix in long form with the ROI target."""
    frame = _frame(spark, data_dir)
    state = X.FeatureState.fit(frame)
    return (X.long_features(frame, state.features(), "double", keep=["roi"])
            .select("id", "position", "feature", "value", F.col("roi").alias("target")))


def train_test_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    return _pop(spark, data_dir).select("id", X.split_column(seed, test_size).alias("split"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    pop = _pop(spark, data_dir).select(
        "id", F.log1p(F.col("budget").cast("double")).alias("budget_log"),
        X.budget_per_minute().alias("budget_per_minute"),
        F.coalesce(F.col("runtime").cast("double"), F.lit(0.0)).alias("runtime"))
    return X.standardize(pop, ["budget_log", "budget_per_minute", "runtime"])


def winsorize_target(spark: SparkSession, data_dir: str, lower: float = 0, upper: float = 95) -> DataFrame:
    """Clip ROI at fitted percentiles and count the clipped films on each side."""
    pop = _pop(spark, data_dir).select("id", "roi")
    band = exact_quantiles(pop, "roi", [lower / 100.0, upper / 100.0])
    band = band.select(F.get("quantiles", 0).alias("p_lo"), F.get("quantiles", 1).alias("p_hi"))
    out = attach(pop, band)
    counts = out.agg(F.count_if(F.col("roi") < F.col("p_lo")).alias("n_low"),
                     F.count_if(F.col("roi") > F.col("p_hi")).alias("n_high"))
    return (attach(out, counts)
            .withColumn("clipped", F.when(F.col("roi").isNotNull(),
                                          F.least(F.greatest("roi", "p_lo"), "p_hi")))
            .select("id", "roi", "clipped", "p_lo", "p_hi", "n_low", "n_high"))


def target_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    pop = _pop(spark, data_dir).select("id", "roi")
    shift = pop.agg(F.when(F.min("roi") <= 0, F.lit(1e-6) - F.min("roi")).otherwise(F.lit(0.0)).alias("shift"))
    out = attach(pop, shift)
    r = F.col("roi")
    return out.select("id", "roi",
                      (F.signum(r) * F.log1p(F.abs(r))).alias("signed_log1p"),
                      F.asinh(r).alias("asinh"),
                      F.log(r + F.col("shift")).alias("log_shift"), "shift")


def _rule_split(pop: DataFrame) -> DataFrame:
    return pop.withColumn("split", F.when(F.col("id") % 5 == 0, "test").otherwise("train"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the rule "revenue = 2.5 x budget" on a fixed id split."""
    scored = _rule_split(_pop(spark, data_dir)).select(
        "split", F.col("revenue").alias("y"), (F.col("budget") * 2.5).alias("p"))
    return E.regression_metrics(scored)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the rule "rating >= 6.5 means ROI >= 2" on a fixed id split."""
    scored = _rule_split(_pop(spark, data_dir)).select(
        "split", F.when(F.col("roi") >= 2, 1).otherwise(0).alias("y"),
        F.when(F.coalesce(F.col("vote_average"), F.lit(0.0)) >= 6.5, 1).otherwise(0).alias("p"))
    return E.classification_metrics(scored)


def roc_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC of the rating (scaled to [0, 1]) as a score for ROI >= 2 on test films."""
    test = _rule_split(_pop(spark, data_dir)).filter(F.col("split") == "test")
    scored = test.select(F.when(F.col("roi") >= 2, 1).otherwise(0).alias("y"),
                         (F.coalesce(F.col("vote_average"), F.lit(0.0)) / 10.0).alias("s"))
    return E.roc_points(scored)


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    test = _rule_split(_pop(spark, data_dir)).filter(F.col("split") == "test")
    res = test.select("id", (F.col("revenue") - F.col("budget") * 2.5).alias("residual"))
    return E.residual_qq(res).select("id", "residual", "rank", "theoretical")


def residual_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    from marquee.operators.profile import histogram
    test = _rule_split(_pop(spark, data_dir)).filter(F.col("split") == "test")
    return histogram(test.select((F.col("revenue") - F.col("budget") * 2.5).alias("residual")), "residual", bins)
