"""Embedding, density clustering, layout and the report jobs that combine
several analyses (catalogue report, ROI page, clustering page).

Report jobs return one long table ``(section, item, payload)`` where
``payload`` is the JSON of one row of a section's result; every section is a
Spark job of its own, unioned without collecting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.ranking import running_total
from marquee.operators import clustering as C
from marquee.operators import density as D
from marquee.operators import embedding as EM
from marquee.operators.merge_tree import clusters_at
from marquee.operators.prepare import VECTOR_MODEL, attach, film_genre_names, money_population, usable_vectors
from marquee.plans import catalogue as cat_jobs
from marquee.session import stored, work_dir
from marquee.sources.catalog import Catalog


def embed_overviews(spark: SparkSession, data_dir: str, dim: int = 384) -> DataFrame:
    """A vector for every stored synopsis with the default encoder; zeros for blank text."""
    movies = Catalog(spark, data_dir).movies
    return movies.select(F.col("id").alias("movie_id"), EM.embed_column("overview", dim=dim).alias("embedding"))


def backfill_overview_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Select films with text and no vector, embed them and write the extended vector table."""
    cat = Catalog(spark, data_dir)
    todo, new = EM.backfill(cat.movies, cat.overview_vectors, VECTOR_MODEL)
    path = out_dir or work_dir(spark, "overview_vectors")
    cat.overview_vectors.unionByName(new).write.mode("errorifexists").parquet(path)
    return todo


def _cluster_points(cat: Catalog) -> DataFrame:
    vec = usable_vectors(cat.overview_vectors)
    films = money_population(cat.movies).select(F.col("id").alias("movie_id"))
    return vec.join(films, "movie_id")


def density_clusters(spark: SparkSession, data_dir: str, min_cluster_size: int = 10,
                     min_samples: int | None = None, epsilon: float = 0.0) -> DataFrame:
    """Density clusters of the money-bearing films' synopsis vectors; -1 is noise.

    Clusters that separate only at distances below ``epsilon`` stay one.
    """
    points = stored(_cluster_points(Catalog(spark, data_dir)), "cluster_points")
    return D.density_clusters(points, min_cluster_size, min_samples, epsilon=epsilon)


def cluster_threshold_sweep(spark: SparkSession, data_dir: str, min_cluster_size: int = 10) -> DataFrame:
    """Number and size of the density clusters, and the noise, for merging distances from 0 to 0.5.

    The merge tree is built once and read at every threshold.
    """
    points = stored(_cluster_points(Catalog(spark, data_dir)), "cluster_points")
    _, nodes = D.density_tree(points, min_cluster_size, metric="cosine")
    steps = spark.range(11).select(F.col("id").cast("int").alias("step"), (F.col("id") * 0.05).alias("threshold"))
    found = clusters_at(nodes, [step * 0.05 for step in range(11)])
    return (attach(steps, points.agg(F.count("*").alias("n_movies"))).join(found, "threshold", "left").groupBy("step", "threshold", "n_movies")
            .agg(F.count("node").alias("n_clusters"), F.coalesce(F.sum("size"), F.lit(0)).alias("clustered"), F.coalesce(F.max("size"), F.lit(0)).alias("largest"))
            .select("step", "threshold", "n_movies", "n_clusters", (F.col("n_movies") - F.col("clustered")).alias("n_noise"), "largest"))


def manifold_layout(spark: SparkSession, data_dir: str, n_components: int = 2, n_neighbors: int = 15,
                    min_dist: float = 0.1) -> DataFrame:
    points = _cluster_points(Catalog(spark, data_dir)).persist()
    return D.manifold_layout(points, n_components, n_neighbors, min_dist)


def as_section(name: str, df: DataFrame, order: list[str]) -> DataFrame:
    """Rows of a small report table as (section, item, payload JSON), numbered in ``order``."""
    w = Window.orderBy(*order)
    return df.select(F.lit(name).alias("section"), F.row_number().over(w).alias("item"),
                     F.to_json(F.struct(*df.columns)).alias("payload"))


def cluster_overviews(spark: SparkSession, data_dir: str, min_cluster_size: int = 10) -> DataFrame:
    """Vectors to a layout to density clusters, then each cluster's profile,
    profitability and representatives, and a summary."""
    cat = Catalog(spark, data_dir)
    points = _cluster_points(cat).persist()
    layout = D.manifold_layout(points, 2, 15, 0.1, n_epochs=30)
    labels = D.density_clusters(layout.select("movie_id", F.col("layout").alias("embedding")), min_cluster_size)
    films = (money_population(cat.movies).join(points.withColumnRenamed("movie_id", "id"), "id")
             .join(labels.withColumnRenamed("movie_id", "id"), "id")).persist()
    genre_names = film_genre_names(cat.movie_genres, cat.genres)
    labelled = running_total(films.select(F.col("id").alias("movie_id"), "cluster"), ["movie_id"], name="item")
    parts = [labelled.select(F.lit("labels").alias("section"), F.col("item").cast("int").alias("item"),
                             F.to_json(F.struct("movie_id", "cluster")).alias("payload")),
             as_section("profile", C.cluster_profile(films, genre_names), ["cluster"]),
             as_section("profitability", C.cluster_profitability(films), ["cluster"]),
             as_section("representatives", C.cluster_representatives(films), ["cluster", "rank"]),
             as_section("summary", C.clustering_summary(films), ["n_clusters"])]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalogue_eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data quality, distributions, outliers, correlations, top titles and keyword findings."""
    parts = [as_section("quality_profile", cat_jobs.quality_profile(spark, data_dir), ["rank"]),
             as_section("completeness", cat_jobs.completeness(spark, data_dir), ["rule"]),
             as_section("describe_numeric", cat_jobs.describe_numeric(spark, data_dir), ["column_name"]),
             as_section("budget_histogram", cat_jobs.budget_histogram(spark, data_dir), ["bin"]),
             as_section("popularity_buckets", cat_jobs.popularity_buckets(spark, data_dir), ["lower"]),
             as_section("iqr_outliers", cat_jobs.iqr_outliers(spark, data_dir), ["column_name"]),
             as_section("correlation_matrix", cat_jobs.correlation_matrix(spark, data_dir), ["col_a", "col_b"]),
             as_section("genre_counts", cat_jobs.genre_counts(spark, data_dir), ["genre_id"]),
             as_section("genre_share", cat_jobs.genre_share_with_other(spark, data_dir), ["label"]),
             as_section("top_values", cat_jobs.top_values(spark, data_dir), ["kind", "rank"]),
             as_section("top_per_country", cat_jobs.top_per_country(spark, data_dir), ["country", "rank_in_country"]),
             as_section("keyword_genre_lift", cat_jobs.keyword_genre_lift(spark, data_dir), ["rank"]),
             as_section("keyword_roi_delta", cat_jobs.keyword_roi_delta(spark, data_dir), ["rank"])]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def roi_dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline summary, ROI by genre, by country and over time."""
    parts = [as_section("summary", cat_jobs.dataset_summary(spark, data_dir), ["n_movies"]),
             as_section("roi_by_genre", cat_jobs.roi_by_genre(spark, data_dir), ["rank"]),
             as_section("roi_by_country", cat_jobs.roi_by_country(spark, data_dir), ["rank"]),
             as_section("temporal_trend", cat_jobs.temporal_trend(spark, data_dir), ["grain", "period"]),
             as_section("top_movies", cat_jobs.top_movies(spark, data_dir), ["rank"])]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
