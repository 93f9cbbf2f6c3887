"""Catalogue jobs: populations, lookups, profiles and ROI breakdowns.

Each job takes ``(spark, data_dir)``, reads the catalogue tables under
``data_dir`` and returns a lazy DataFrame; nothing is collected here except
bounded scalars that parametrise a later stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import known_main_country, main_country, production_countries
from marquee.operators import prepare as P
from marquee.operators import profile as A
from marquee.operators.talent import track_record
from marquee.session import work_dir
from marquee.sources.catalog import MOVIE_COLUMNS, NUMERIC_MOVIE_COLUMNS, Catalog


def _pop(cat: Catalog) -> DataFrame:
    return P.modelling_population(cat.movies)


def derive_roi(spark: SparkSession, data_dir: str, threshold: float = 0.0,
               inclusive: bool = False) -> DataFrame:
    """ROI and profitability flag of every stored film."""
    return P.derive_roi(Catalog(spark, data_dir).movies, threshold, inclusive)


def main_country_of_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """First production country of every stored film, or 'Unknown'."""
    m = Catalog(spark, data_dir).movies
    return m.select("id", main_country("production_countries").alias("main_country"))


def clean_movies(spark: SparkSession, data_dir: str, min_budget: int = P.MIN_BUDGET) -> DataFrame:
    """The modelling population with ROI and release year.

    The count of suspicious small budgets is logged with the plan's metadata via
    :func:`suspect_budgets`.
    """
    return (P.modelling_population(Catalog(spark, data_dir).movies, min_budget)
            .select("id", "title", "budget", "revenue", "roi", "release_year"))


def suspect_budgets(spark: SparkSession, data_dir: str, min_budget: int = P.MIN_BUDGET) -> DataFrame:
    """Number of films with 0 < budget < min_budget."""
    return P.suspect_budget_count(Catalog(spark, data_dir).movies, min_budget)


def title_lookup(spark: SparkSession, data_dir: str, query: str = "the") -> DataFrame:
    """Films whose title equals the query ignoring case, else contains it."""
    return P.title_lookup(Catalog(spark, data_dir).movies, query)


def discover_movies(spark: SparkSession, data_dir: str, year: int | None = None,
                    genre_ids: list[int] | None = None, page: int = 1) -> DataFrame:
    """One page of a year's films having all given genres, by popularity.

    Without arguments the year is the catalogue's commonest release year and
    the genre the commonest linked genre, both derived from the tables.
    """
    cat = Catalog(spark, data_dir)
    movies, mg, genres = cat.movies, cat.movie_genres, cat.genres
    if year is None:
        row = (movies.filter(F.col("release_date").isNotNull())
               .groupBy(F.year("release_date").alias("y")).count()
               .orderBy(F.col("count").desc(), "y").first())
        year = int(row["y"]) if row else 2000
    if genre_ids is None:
        row = (mg.groupBy("genre_id").count().join(genres.select(F.col("id").alias("genre_id"), "api_id"), "genre_id")
               .orderBy(F.col("count").desc(), "api_id").first())
        genre_ids = [int(row["api_id"])] if row else []
    return P.discover(movies, mg, genres, year, genre_ids, page)


def sample_movies(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """A repeatable sample of n films for a seed."""
    return P.sample_rows(Catalog(spark, data_dir).movies, n, seed).select("id", "title")


def movies_with_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return P.movies_with_genres(cat.movies, cat.movie_genres, cat.genres)


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return P.genre_counts(cat.movie_genres, cat.genres)


def movies_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return P.movies_with_text(cat.movies, cat.movie_genres, cat.genres, cat.movie_keywords)


def keyword_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return (P.keyword_genre_pairs(cat.movie_keywords, cat.movie_genres, cat.genres)
            .select("movie_id", "keyword", "genre", "n_keywords"))


def movies_with_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return P.movies_with_vectors(cat.movies, cat.overview_vectors, cat.movie_genres, cat.genres)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    pop = P.with_main_country(_pop(cat))
    return A.dataset_summary(pop, P.film_genre_names(cat.movie_genres, cat.genres))


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Catalog(spark, data_dir).movies.select(*MOVIE_COLUMNS)
    return A.quality_profile(m, NUMERIC_MOVIE_COLUMNS)


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return A.completeness(cat.movies, cat.overview_vectors)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.describe_numeric(Catalog(spark, data_dir).movies, NUMERIC_MOVIE_COLUMNS)


def budget_histogram(spark: SparkSession, data_dir: str, bins: int = 30,
                     drop_zero: bool = True) -> DataFrame:
    m = Catalog(spark, data_dir).movies.filter(F.col("budget").isNotNull())
    if drop_zero:
        m = m.filter(F.col("budget") > 0)
    return A.histogram(m, "budget", bins)


def popularity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.range_buckets(Catalog(spark, data_dir).movies, "popularity", 100, 700)


def popularity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.density_curve(Catalog(spark, data_dir).movies, "popularity", 0.0, 99.0, 100)


def iqr_outliers(spark: SparkSession, data_dir: str, k: float = 1.5, drop_zero: bool = False) -> DataFrame:
    return (A.iqr_outliers(Catalog(spark, data_dir).movies, ["runtime", "budget", "revenue"], k, drop_zero)
            .select("column_name", "n", "q1", "median", "q3", "iqr", "lower", "upper", "n_outliers", "pct"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.correlation_matrix(Catalog(spark, data_dir).movies, NUMERIC_MOVIE_COLUMNS)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commonest genres, production countries, languages (top 10) and keywords (top 30)."""
    cat = Catalog(spark, data_dir)
    genre = (cat.movie_genres.join(P.bounded_broadcast(cat.genres.select(F.col("id").alias("genre_id"), "name")),
                                   "genre_id").select(F.col("name").alias("value")))
    countries = (cat.movies.select(F.explode(production_countries()).alias("c")).select(F.col("c.name").alias("value")))
    language = cat.movies.select(F.col("original_language").alias("value"))
    keyword = cat.movie_keywords.filter(F.trim("name") != "").select(F.col("name").alias("value"))
    return (A.value_counts(genre, "genre", 10)
            .unionByName(A.value_counts(countries, "country", 10))
            .unionByName(A.value_counts(language, "language", 10))
            .unionByName(A.value_counts(keyword, "keyword", 30)))


def genre_share_with_other(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    links = cat.movie_genres.groupBy("genre_id").agg(F.count("*").alias("links"))
    counts = (cat.genres.select(F.col("id").alias("genre_id"), F.col("name").alias("label"))
              .join(links, "genre_id", "left")
              .select("label", F.coalesce("links", F.lit(0)).cast("long").alias("links")))
    return A.share_with_other(counts)


def roi_by_genre(spark: SparkSession, data_dir: str, top_n: int = 15, min_count: int = 10) -> DataFrame:
    """Mean ROI of the commonest genres of the modelling population."""
    cat = Catalog(spark, data_dir)
    pop = _pop(cat).select(F.col("id").alias("movie_id"), "roi")
    per = A.target_by_group(pop.join(P.film_genre_names(cat.movie_genres, cat.genres), "movie_id"), "genre")
    top = A.ranked_top(per, [F.col("n_movies").desc(), "genre"], top_n)
    return top.filter(F.col("n_movies") >= min_count).select("rank", "genre", "n_movies", "mean_roi")


def roi_by_country(spark: SparkSession, data_dir: str, min_count: int = 20, top_n: int = 15) -> DataFrame:
    """Countries with the best mean ROI among those with enough films."""
    pop = P.with_main_country(_pop(Catalog(spark, data_dir)), "country")
    per = A.target_by_group(pop, "country").filter(F.col("n_movies") >= min_count)
    return (A.ranked_top(per, [F.col("mean_roi").desc(), "country"], top_n)
            .select("rank", "country", "n_movies", "mean_roi"))


def temporal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.temporal_trend(_pop(Catalog(spark, data_dir)))


def keyword_genre_lift(spark: SparkSession, data_dir: str, min_support: float = 0.002,
                       top_n: int = 25) -> DataFrame:
    cat = Catalog(spark, data_dir)
    pairs = P.keyword_genre_pairs(cat.movie_keywords, cat.movie_genres, cat.genres).select(
        "movie_id", "keyword", "genre")
    n_films = cat.movies.agg(F.countDistinct("id").alias("n_films"))
    return A.keyword_genre_lift(pairs, n_films, min_support, top_n)


def keyword_roi_delta(spark: SparkSession, data_dir: str, min_movies: int = 30, top_n: int = 25) -> DataFrame:
    cat = Catalog(spark, data_dir)
    films = (cat.movies.filter((F.col("budget") > P.MIN_BUDGET) & F.col("revenue").isNotNull())
             .select("id", ((F.col("revenue") - F.col("budget")) / F.col("budget")).alias("roi")))
    fk = (cat.movie_keywords.filter(F.trim("name") != "")
          .select("movie_id", F.col("name").alias("keyword")).distinct())
    return A.keyword_target_delta(fk, films, min_movies, top_n)


def top_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    pop = _pop(Catalog(spark, data_dir)).filter(F.col("roi").isNotNull())
    return (A.ranked_top(pop, [F.col("roi").desc(), "id"], k)
            .select("rank", "id", "title", "budget", "revenue", "roi"))


def top_per_country(spark: SparkSession, data_dir: str, pool: int = 50, k: int = 3) -> DataFrame:
    m = Catalog(spark, data_dir).movies
    films = (m.filter((F.col("budget") > P.MIN_BUDGET) & (F.col("revenue") > 0))
             .withColumn("country", known_main_country("production_countries"))
             .filter(F.col("country").isNotNull())
             .withColumn("roi", (F.col("revenue") - F.col("budget")) / F.col("budget"))
             .withColumn("release_year", F.year("release_date").cast("int")))
    top = films.orderBy(F.col("roi").desc(), "id").limit(pool)
    return (A.per_group_top(top, ["country"], [F.col("roi").desc(), "id"], k, "rank_in_country")
            .select("country", "rank_in_country", "id", "title", "release_year", "budget", "revenue", "roi"))


def cluster_mean_per_movie(spark: SparkSession, data_dir: str, lower: float = 5, upper: float = 95) -> DataFrame:
    """Each film's cluster mean ROI clipped to the 5th-95th percentile band.

    Clusters here are genre groups (the film's smallest linked genre id, -1
    without a link), which stand in for density clusters.
    """
    cat = Catalog(spark, data_dir)
    films = genre_group_films(cat)
    return (A.group_stat_per_row(films, "cluster", "roi", lower, upper)
            .select("id", "cluster", "roi", "group_mean", "clipped"))


def genre_group_films(cat: Catalog) -> DataFrame:
    """Films with a usable vector and positive money, grouped by smallest linked genre id."""
    vec = P.usable_vectors(cat.overview_vectors)
    base = P.money_population(cat.movies).join(vec, F.col("id") == F.col("movie_id")).drop("movie_id")
    first_genre = cat.movie_genres.groupBy("movie_id").agg(F.min("genre_id").alias("g"))
    return (base.join(first_genre, base["id"] == first_genre["movie_id"], "left")
            .withColumn("cluster", F.coalesce(F.col("g"), F.lit(-1)).cast("int"))
            .drop("movie_id", "g"))


def approx_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    return A.approx_quantiles(Catalog(spark, data_dir).movies, NUMERIC_MOVIE_COLUMNS, accuracy)


def approx_distinct_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of people, keywords and requested films."""
    cat = Catalog(spark, data_dir)
    parts = [("credits.person_id", cat.credits, "person_id"),
             ("movie_keywords.keyword_id", cat.movie_keywords, "keyword_id"),
             ("movie_payloads.requested_id", cat.movie_payloads, "requested_id")]
    out = None
    for name, df, col in parts:
        one = df.agg(F.approx_count_distinct(col, rsd).cast("long").alias("estimate")).select(
            F.lit(name).alias("column_name"), "estimate")
        out = one if out is None else out.unionByName(one)
    return out


def talent_track_record(spark: SparkSession, data_dir: str, min_budget: int = 100_000) -> DataFrame:
    """How earlier films with the same cast or crew did, for every dated film: a feature known before its release."""
    cat = Catalog(spark, data_dir)
    roi = F.when((F.col("budget") >= min_budget) & F.col("revenue").isNotNull(), (F.col("revenue") - F.col("budget")) / F.col("budget"))
    return track_record(cat.movies.select(F.col("id").alias("movie_id"), "release_date", roi.alias("value")), cat.credits)


def fill_unknown_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budgets, revenues and runtimes of all films, unknown ones taken from comparable films."""
    return P.fill_unknown(Catalog(spark, data_dir).movies, ["budget", "revenue", "runtime"])


def publish_discover_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all discover pages, a folder per release year, sorted so that a list's rows lie together."""
    cat, path = Catalog(spark, data_dir), out_dir or work_dir(spark, "discover_pages")
    pages = P.discover_pages(cat.movies, cat.movie_genres, cat.genres)
    (pages.hint("rebalance", "release_year").sortWithinPartitions("release_year", "genre_api_id", "sort_by", "position")
     .write.partitionBy("release_year").parquet(path))
    return spark.read.schema(pages.schema).parquet(path).select(pages.columns)
