"""Jobs of the nightly refresh: apply what has landed, then see what changed, what is missing and what is new."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.ranking import running_total
from marquee.operators import features as X
from marquee.operators import ingest as I
from marquee.operators.prepare import modelling_population
from marquee.plans import forests
from marquee.plans import ingest
from marquee.session import work_dir
from marquee.sources.catalog import Catalog, read_table


def _roi_by_genre(movies: DataFrame, links: DataFrame, when: str) -> DataFrame:
    films = modelling_population(movies).select(F.col("id").alias("movie_id"), "roi")
    return (films.join(links.select("movie_id", "genre_id").distinct(), "movie_id")
            .groupBy("genre_id").agg(F.count("*").alias(f"n_{when}"), F.avg("roi").alias(f"mean_roi_{when}")))


def refresh_catalogue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply landed genre lists and film details, then compare each genre's films and ROI before and after.

    The updated tables are written under ``out_dir`` for ``Catalog`` to read;
    refreshing them again changes nothing.
    """
    out = out_dir or work_dir(spark, "refresh")
    genres = ingest.synced_genres(spark, data_dir)
    movies = ingest.ingest_catalogue(spark, data_dir, out, genres)
    before = Catalog(spark, data_dir)
    counts = (genres.select(F.col("id").alias("genre_id"), F.col("api_id").alias("genre_api_id"), F.col("name").alias("genre"))
              .join(_roi_by_genre(before.movies, before.movie_genres, "before"), "genre_id", "left")
              .join(_roi_by_genre(movies, read_table(spark, out, "movie_genres"), "after"), "genre_id", "left"))
    return counts.select("genre_api_id", "genre", F.coalesce("n_before", F.lit(0)).alias("n_before"), "mean_roi_before",
                         F.coalesce("n_after", F.lit(0)).alias("n_after"), "mean_roi_after")


def details_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films that runs listed but that no usable response describes, with the attempts so far."""
    cat = Catalog(spark, data_dir)
    listed = (ingest.collect_listing_ids(spark, data_dir).groupBy("api_id")
              .agg(F.countDistinct("run_id").alias("n_runs")))
    judged = I.judge(cat.movie_payloads).select("payload_id", "requested_id", "fetched_at", "reason",
                                                F.col("p.id").alias("delivered"))
    delivered = judged.filter("reason is null").select(F.col("delivered").alias("api_id")).distinct()
    attempts = (judged.drop("delivered").dropDuplicates(["payload_id"]).groupBy(F.col("requested_id").alias("api_id"))
                .agg(F.count("*").alias("attempts"),
                     F.max_by("reason", F.struct("fetched_at", "payload_id")).alias("last_reason")))
    known = cat.movies.select("api_id", F.lit(True).alias("stored"))
    return (listed.join(delivered, "api_id", "left_anti").join(known, "api_id", "left").join(attempts, "api_id", "left")
            .select("api_id", "n_runs", F.coalesce("stored", F.lit(False)).alias("stored"),
                    F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_reason"))


def score_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ROI, revenue and probability of profit of every film that landed responses add."""
    out = work_dir(spark, "scored")
    films = ingest.ingest_catalogue(spark, data_dir, out).filter("change = 'new' and budget >= 100000")
    cat = Catalog(spark, out)
    frame = X.feature_frame(films, cat.movie_genres, cat.genres)
    value = forests.trained(spark, data_dir, "regressor", "roi")[0].predict(frame)
    chance = forests.trained(spark, data_dir, "classifier", "roi")[0].predict(frame)
    scored = (value.select("api_id", "title", "budget", F.col("prediction").alias("predicted_roi"))
              .join(chance.select("api_id", F.col("probability_1").alias("probability")), "api_id")
              .withColumn("worst_first", -F.col("predicted_roi")))
    return running_total(scored, ["worst_first", "api_id"], name="rank").select(
        F.col("rank").cast("int").alias("rank"), "api_id", "title", "budget", "predicted_roi",
        (F.col("budget") * (1 + F.col("predicted_roi"))).alias("predicted_revenue"), "probability",
        (F.col("probability") >= 0.5).cast("int").alias("label"))
