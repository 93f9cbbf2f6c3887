"""Model evaluation as aggregates: regression and classification metrics, ROC
curves, residual diagnostics and cross-validation summaries.

Each metric is one grouped aggregate over (split, label, prediction) rows, so
evaluation scales with the scored table and never collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.ranking import ROWS_PER_RANGE, running_total
from marquee.functions.stats import normal_quantile
from marquee.operators.prepare import attach


def regression_metrics(scored: DataFrame, y: str = "y", p: str = "p", split: str = "split") -> DataFrame:
    """n, R² = 1 - SSE/SST, RMSE, MAE and MAE as a share of the mean, per split,
    and the train-minus-test R² gap."""
    err = F.col(y).cast("double") - F.col(p).cast("double")
    per = scored.groupBy(split).agg(
        F.count("*").alias("n"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(F.col(y).cast("double")) * F.count("*")).alias("sst"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.col(y).cast("double")).alias("mean_y"))
    per = (per.withColumn("r2", F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")))
           .withColumn("rmse", F.sqrt(F.col("sse") / F.col("n")))
           .withColumn("mae_share", F.try_divide(F.col("mae"), F.col("mean_y"))))
    gap = per.agg((F.max(F.when(F.col(split) == "train", F.col("r2")))
                   - F.max(F.when(F.col(split) == "test", F.col("r2")))).alias("r2_gap"))
    return attach(per, gap).select(split, "n", "r2", "rmse", "mae", "mae_share", "r2_gap")


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def classification_metrics(scored: DataFrame, y: str = "y", p: str = "p", split: str = "split") -> DataFrame:
    """Confusion matrix, accuracy, class-1 precision, recall and F1, specificity,
    negative predictive value and class balance per split (0 on a zero divisor)."""
    yy, pp = F.col(y) == 1, F.col(p) == 1
    c = scored.groupBy(split).agg(
        F.count_if(yy & pp).alias("tp"), F.count_if(~yy & pp).alias("fp"),
        F.count_if(yy & ~pp).alias("fn"), F.count_if(~yy & ~pp).alias("tn"))
    tp, fp, fn, tn = (F.col(k).cast("double") for k in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return c.select(
        split, "tp", "fp", "fn", "tn",
        _ratio(tp + tn, n).alias("accuracy"), precision.alias("precision"), recall.alias("recall"),
        _ratio(2 * precision * recall, precision + recall).alias("f1"),
        _ratio(tn, tn + fp).alias("specificity"), _ratio(tn, tn + fn).alias("npv"),
        _ratio(tp + fn, n).alias("positive_rate"))


def roc_points(scored: DataFrame, y: str = "y", s: str = "s") -> DataFrame:
    """ROC points per distinct score (descending), the trapezoid AUC through (0, 0),
    and the threshold maximising TPR - FPR (ties to the highest threshold).

    Scores are first grouped, so the running sums run over distinct scores;
    :func:`running_total` keeps that ordering off a single partition.
    """
    per = (scored.groupBy(F.col(s).alias("threshold"))
           .agg(F.count_if(F.col(y) == 1).alias("pos"), F.count_if(F.col(y) != 1).alias("neg"))
           .withColumn("neg_threshold", -F.col("threshold")))
    totals = scored.agg(F.count_if(F.col(y) == 1).alias("P"), F.count_if(F.col(y) != 1).alias("N"))
    cum = running_total(per, ["neg_threshold"], "pos", name="cum_pos")
    cum = running_total(cum, ["neg_threshold"], "neg", name="cum_neg")
    pts = (attach(cum, totals)
           .withColumn("tpr", F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")))
           .withColumn("fpr", F.when(F.col("N") > 0, F.col("cum_neg") / F.col("N")))
           .withColumn("tpr_prev", F.when(F.col("P") > 0, (F.col("cum_pos") - F.col("pos")) / F.col("P")))
           .withColumn("fpr_prev", F.when(F.col("N") > 0, (F.col("cum_neg") - F.col("neg")) / F.col("N"))))
    summary = pts.agg(
        F.sum((F.col("fpr") - F.col("fpr_prev")) * (F.col("tpr") + F.col("tpr_prev")) / 2).alias("auc"),
        F.max_by("threshold", F.struct(F.col("tpr") - F.col("fpr"), F.col("threshold"))).alias("best_threshold"))
    summary = summary.select(
        "auc", F.when(F.col("auc").isNotNull(), F.col("best_threshold")).alias("best_threshold"))
    return attach(pts, summary).select("threshold", "tpr", "fpr", "auc", "best_threshold")


def auc_of(scored: DataFrame, y: str = "y", s: str = "s") -> float | None:
    row = roc_points(scored, y, s).select("auc").first()
    return None if row is None else row["auc"]


def residual_qq(residuals: DataFrame, value: str = "residual", key: str = "id",
                rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Rank residuals (ties by key) and attach normal Q-Q positions at Filliben's plotting positions."""
    ranked = running_total(residuals, [value, key], name="rank", rows_per_range=rows_per_range)
    n = residuals.agg(F.count("*").alias("n"))
    r, nn = F.col("rank").cast("double"), F.col("n").cast("double")
    last = F.pow(F.lit(0.5), 1.0 / nn)
    m = (F.when(F.col("rank") == F.col("n"), last)
         .when(F.col("rank") == 1, 1 - last)
         .otherwise((r - 0.3175) / (nn + 0.365)))
    return (attach(ranked, n).withColumn("rank", F.col("rank").cast("int"))
            .withColumn("theoretical", normal_quantile(m)).drop("n"))
