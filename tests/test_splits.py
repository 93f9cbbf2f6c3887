"""Properties of the seeded sample and the train/test split."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators import features as X
from marquee.operators.prepare import sample_rows


def _ids(spark, n, parts):
    return spark.range(n, numPartitions=parts).select(F.col("id"), F.col("id").cast("string").alias("title"))


def test_sample_is_exact_and_independent_of_partitioning(spark):
    a = {r["id"] for r in sample_rows(_ids(spark, 5000, 3), 100, seed=42).collect()}
    b = {r["id"] for r in sample_rows(_ids(spark, 5000, 17).orderBy(F.rand(1)), 100, seed=42).collect()}
    c = {r["id"] for r in sample_rows(_ids(spark, 5000, 3), 100, seed=7).collect()}
    assert len(a) == 100 and a == b and a != c
    assert len(sample_rows(_ids(spark, 50, 2), 100).collect()) == 50


def test_split_share_stability_and_order_independence(spark):
    small = {r["id"]: r["s"] for r in _ids(spark, 5000, 4).select("id", X.split_column(42, 0.2).alias("s")).collect()}
    shuffled = {r["id"]: r["s"] for r in _ids(spark, 5000, 9).orderBy(F.rand(3))
                .select("id", X.split_column(42, 0.2).alias("s")).collect()}
    grown = {r["id"]: r["s"] for r in _ids(spark, 8000, 5).select("id", X.split_column(42, 0.2).alias("s")).collect()}
    assert small == shuffled
    assert all(grown[i] == s for i, s in small.items())
    share = sum(1 for s in small.values() if s == "test") / len(small)
    assert 0.18 <= share <= 0.22


def test_stratified_folds_balance_classes(spark):
    from marquee.operators.models import stratified_folds
    # made-up rows for the test: a rare positive class (about 13%)
    df = spark.range(0, 997, numPartitions=5).withColumn("roi", F.when(F.col("id") % 8 == 0, 3.0).otherwise(0.0))
    folded = stratified_folds(df, 5, F.col("roi") >= 2).groupBy("fold", (F.col("roi") >= 2).alias("pos")).count()
    counts = {}
    for r in folded.collect():
        counts.setdefault(r["pos"], []).append(r["count"])
    for per_class in counts.values():
        assert len(per_class) == 5 and max(per_class) - min(per_class) <= 1
