"""Quartiles and film counts of landed film details, kept current month by month.

Each month is summarised once by mergeable sketches: KLL for the order of the
values and HyperLogLog for the distinct films. The profile up to a month merges
the summaries of all months so far, so earlier responses are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ingest import good

#: Sizes of the sketches: ranks within about 0.1% of the values, counts within about 1% of the films.
VALUE_SKETCH, FILM_SKETCH = 4096, 14
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def month_summaries(judged: DataFrame, columns: list[str]) -> DataFrame:
    """``(month, column_name, n, values, films)`` of the good responses by month of landing.

    Rows that share a ``payload_id`` count once, and those that never landed not at all.
    """
    rows = good(judged).filter("landed_at is not null").select(
        "payload_id", F.trunc("landed_at", "month").alias("month"), F.col("p.id").alias("film"),
        *[F.col(f"p.{c}").cast("double").alias(c) for c in columns]).dropDuplicates(["payload_id"])
    summaries = [F.struct(F.count(c).alias("n"), F.kll_sketch_agg_double(c, VALUE_SKETCH).alias("values"),
                          F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.col("film")), FILM_SKETCH).alias("films")).alias(c) for c in columns]
    named = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}.{part}").alias(part) for part in ("n", "values", "films")])
                               for c in columns]))
    return rows.groupBy("month").agg(*summaries).select("month", named)


def running_profile(summaries: DataFrame) -> DataFrame:
    """Per month and column: values, distinct films and quartiles of everything landed up to the month's end."""
    until = summaries.select(F.col("month").alias("until"), "column_name")
    merged = (until.join(summaries, "column_name").filter("month <= until").groupBy("until", "column_name")
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("values")), VALUE_SKETCH).alias("values"),
                   F.hll_sketch_estimate(F.hll_union_agg("films")).alias("n_movies")))
    quartiles = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("values", F.lit(p))).alias(q) for q, p in QUARTILES.items()]
    return merged.select(F.col("until").alias("month"), "column_name", "n", "n_movies", *quartiles)
