"""Populations, lookups and the catalogue joins.

These operators turn the stored tables into the frames that the analyses use:
films with ROI, films with their genre names, text and vectors. Joins are
written aggregate-first (one row per film before joining to ``movies``) so the
join never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import is_profitable, main_country, roi
from marquee.functions.ranking import exact_quantiles, running_total

MIN_BUDGET = 100_000
VECTOR_MODEL = "text-encoder-mini-384"
VECTOR_DIM = 384


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only when it provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; beyond the bound the frame is
    returned unchanged and the planner picks a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df``.

    The one-row side is broadcast and joined on a constant key, so this is a
    hash join against a single row, never a cross product.
    """
    key = "_attach_key"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key, "left")
            .drop(key))


def derive_roi(movies: DataFrame, threshold: float = 0.0, inclusive: bool = False) -> DataFrame:
    """ROI and a 0/1 profitability flag for every film."""
    return (movies.select("id", "budget", "revenue")
            .withColumn("roi", roi())
            .withColumn("is_profitable", is_profitable("roi", threshold, inclusive)))


def with_main_country(movies: DataFrame, name: str = "main_country") -> DataFrame:
    return movies.withColumn(name, main_country("production_countries"))


def modelling_population(movies: DataFrame, min_budget: int = MIN_BUDGET) -> DataFrame:
    """Films used for modelling: a real budget, a known revenue and a release date.

    A zero revenue stays in with ROI -1.
    """
    return (movies
            .filter((F.col("budget") >= min_budget) & F.col("revenue").isNotNull()
                    & F.col("release_date").isNotNull())
            .withColumn("roi", roi())
            .withColumn("release_year", F.year("release_date").cast("int")))


def suspect_budget_count(movies: DataFrame, min_budget: int = MIN_BUDGET) -> DataFrame:
    """Number of films whose budget is positive but below ``min_budget`` (often typed in millions)."""
    return movies.agg(F.count_if((F.col("budget") > 0) & (F.col("budget") < min_budget))
                      .alias("suspect_budgets"))


def money_population(movies: DataFrame) -> DataFrame:
    """Films with positive budget and revenue (the clustering population)."""
    return (movies.filter((F.col("budget") > 0) & (F.col("revenue") > 0))
            .withColumn("roi", roi()))


def film_genre_names(movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """(movie_id, genre) pairs, one per distinct linked genre name."""
    g = bounded_broadcast(genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre")))
    return movie_genres.join(g, "genre_id").select("movie_id", "genre").distinct()


def genre_lists(movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """One row per linked film: its distinct genre names, sorted by code point."""
    return (film_genre_names(movie_genres, genres)
            .groupBy("movie_id")
            .agg(F.sort_array(F.collect_set("genre")).alias("genre_list")))


def movies_with_genres(movies: DataFrame, movie_genres: DataFrame, genres: DataFrame,
                       sep: str = ", ") -> DataFrame:
    """Every film with its sorted genre names joined by ``sep``; NULL without links."""
    lists = genre_lists(movie_genres, genres)
    return (movies.select("id", "title", "popularity")
            .join(lists, movies["id"] == lists["movie_id"], "left")
            .select("id", "title", "popularity",
                    F.when(F.size("genre_list") > 0, F.array_join("genre_list", sep)).alias("genres")))


def genre_counts(movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Films per genre (genres without films give 0) with the count's mean and median."""
    links = movie_genres.groupBy("genre_id").agg(F.count("*").alias("links"))
    per = (genres.select(F.col("id").alias("genre_id"), "name")
           .join(links, "genre_id", "left")
           .select("genre_id", "name", F.coalesce("links", F.lit(0)).cast("long").alias("movie_count")))
    stats = per.agg(F.count("*").alias("n_genres"), F.avg("movie_count").alias("mean_count"),
                    F.median("movie_count").cast("double").alias("median_count"))
    return attach(per, stats)


def keyword_texts(movie_keywords: DataFrame) -> DataFrame:
    """One row per film with keywords: the non-blank names, sorted, repeats kept."""
    return (movie_keywords.filter(F.trim("name") != "")
            .groupBy("movie_id")
            .agg(F.sort_array(F.collect_list("name")).alias("keyword_list")))


def movies_with_text(movies: DataFrame, movie_genres: DataFrame, genres: DataFrame,
                     movie_keywords: DataFrame, min_budget: int = MIN_BUDGET) -> DataFrame:
    """Films with positive revenue and a real budget, with genre and keyword text and ROI."""
    base = movies.filter((F.col("budget") >= min_budget) & (F.col("revenue") > 0))
    g = genre_lists(movie_genres, genres)
    k = keyword_texts(movie_keywords)
    return (base.join(g, base["id"] == g["movie_id"], "left").drop("movie_id")
            .join(k, base["id"] == k["movie_id"], "left")
            .select("id", "title", "tagline", "overview",
                    F.coalesce(F.array_join("genre_list", " "), F.lit("")).alias("genres"),
                    F.coalesce(F.array_join("keyword_list", " "), F.lit("")).alias("keywords"),
                    roi().alias("roi"), "revenue"))


def keyword_genre_pairs(movie_keywords: DataFrame, movie_genres: DataFrame,
                        genres: DataFrame) -> DataFrame:
    """Distinct (film, keyword, genre) triples and the number of distinct keywords."""
    kw = movie_keywords.filter(F.trim("name") != "").select("movie_id", F.col("name").alias("keyword"))
    pairs = kw.join(film_genre_names(movie_genres, genres), "movie_id").distinct()
    n_kw = kw.agg(F.countDistinct("keyword").alias("n_keywords"))
    return attach(pairs, n_kw)


def usable_vectors(overview_vectors: DataFrame, model: str = VECTOR_MODEL,
                   dim: int = VECTOR_DIM) -> DataFrame:
    """One vector per film: the latest non-null vector of ``model`` with ``dim`` values.

    ``max_by`` aggregates partially on the map side, so a film embedded many
    times never gathers all its rows in one task.
    """
    return (overview_vectors
            .filter((F.col("model") == model) & F.col("embedding").isNotNull()
                    & (F.size("embedding") == dim))
            .groupBy("movie_id")
            .agg(F.max_by("embedding", "created_at").alias("embedding")))


def movies_with_vectors(movies: DataFrame, overview_vectors: DataFrame,
                        movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Films with a usable vector and positive budget and revenue, with genres and ROI."""
    vec = usable_vectors(overview_vectors)
    base = money_population(movies).select("id", "title", "roi")
    g = genre_lists(movie_genres, genres)
    return (base.join(vec, base["id"] == vec["movie_id"]).drop("movie_id")
            .join(g, base["id"] == g["movie_id"], "left")
            .select("id", "title",
                    F.when(F.size("genre_list") > 0, F.array_join("genre_list", ", ")).alias("genres"),
                    "roi", "embedding"))


def title_lookup(movies: DataFrame, query: str) -> DataFrame:
    """Exact case-insensitive title matches, or substring matches when none is exact."""
    q = query.lower()
    cand = (movies.select("id", "title", "release_date")
            .filter(F.lower("title").contains(F.lit(q)))
            .withColumn("exact", F.lower("title") == F.lit(q)))
    any_exact = cand.agg(F.coalesce(F.max("exact"), F.lit(False)).alias("any_exact"))
    return (attach(cand, any_exact)
            .filter(~F.col("any_exact") | F.col("exact"))
            .select("id", "title", "release_date"))


#: Orders in which films can be listed: a column and its direction.
SORT_ORDERS = ("popularity.desc", "revenue.desc", "vote_average.desc", "vote_count.desc", "release_date.desc", "title.asc")


def discover(movies: DataFrame, movie_genres: DataFrame, genres: DataFrame, year: int,
             genre_api_ids: list[int], page: int = 1, page_size: int = 20, sort_by: str = "popularity.desc") -> DataFrame:
    """One page of the films of ``year`` linked to every listed genre, in one of ``SORT_ORDERS``; NULLs come last."""
    if sort_by not in SORT_ORDERS:
        raise ValueError(f"sort_by must be one of {', '.join(SORT_ORDERS)}")
    field, way = sort_by.split(".")
    order = [F.desc_nulls_last(field) if way == "desc" else F.asc_nulls_last(field), "id"]
    films = movies.filter(F.year("release_date") == year).select("id", *dict.fromkeys(["title", "popularity", field]))
    wanted = sorted(set(genre_api_ids))
    if wanted:
        g = genres.filter(F.col("api_id").isin(wanted)).select(F.col("id").alias("genre_id"), "api_id")
        having_all = (movie_genres.join(F.broadcast(g), "genre_id")
                      .groupBy("movie_id").agg(F.countDistinct("api_id").alias("k"))
                      .filter(F.col("k") == len(wanted)).select(F.col("movie_id").alias("id")))
        films = films.join(having_all, "id", "left_semi")
    top = films.orderBy(*order).limit(page * page_size)
    w = Window.orderBy(*order)
    return (top.withColumn("position", F.row_number().over(w))
            .filter(F.col("position") > (page - 1) * page_size)
            .select("position", "id", "title", "popularity"))


def discover_pages(movies: DataFrame, movie_genres: DataFrame, genres: DataFrame, page_size: int = 20) -> DataFrame:
    """Every page that :func:`discover` can show of a release year, for all its films and for each genre, in each order.

    The list of all films of a year has a NULL ``genre_api_id``.
    """
    number = {c: -F.col(c).cast("double") for c in ("popularity", "revenue", "vote_average", "vote_count")}
    number["release_date"] = -F.unix_micros(F.col("release_date").cast("timestamp")).cast("double")
    keys = []
    for sort_by in SORT_ORDERS:
        field = sort_by.split(".")[0]
        text = F.col(field) if field == "title" else F.lit("")
        keys.append(F.struct(F.lit(sort_by).alias("sort_by"), F.col(field).isNull().alias("missing"),
                             F.coalesce(number.get(field, F.lit(0.0)), F.lit(0.0)).alias("number"), F.coalesce(text, F.lit("")).alias("text")))
    films = movies.filter("release_date is not null").select("id", F.year("release_date").alias("release_year"), F.array(*keys).alias("keys"))
    known = bounded_broadcast(genres.filter("api_id is not null").select(F.col("id").alias("genre_id"), F.col("api_id").alias("genre")))
    linked = movie_genres.join(known, "genre_id").select(F.col("movie_id").alias("id"), "genre").distinct()
    every = films.withColumns({"genre": F.lit(0).cast("long"), "whole_year": F.lit(True)})
    lists = every.unionByName(films.join(linked, "id").withColumn("whole_year", F.lit(False)))
    placed = running_total(lists.select("id", "release_year", "genre", "whole_year", F.inline("keys")), ["missing", "number", "text", "id"],
                           by=["release_year", "whole_year", "genre", "sort_by"], name="position")
    return placed.select("release_year", F.when(~F.col("whole_year"), F.col("genre")).alias("genre_api_id"), "sort_by",
                         F.ceil(F.col("position") / page_size).cast("int").alias("page"), F.col("position").cast("int").alias("position"),
                         F.col("id").alias("movie_id"))


def fill_unknown(movies: DataFrame, columns: list[str], least: int = 10) -> DataFrame:
    """``(id, column_name, value, source)`` for every film: its own value, or the median of comparable films.

    Values that are missing or not above 0 are unknown. They take the median of the
    known values of the same country and decade, else of the same country, where
    these have ``least`` known values, else of all films.
    """
    named = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]))
    rows = movies.select("id", main_country("production_countries").alias("country"), F.floor(F.year("release_date") / 10).alias("decade"), named)
    known = rows.filter("value > 0")
    filled = rows
    for source, by, enough in (("country_decade", ["column_name", "country", "decade"], least), ("country_median", ["column_name", "country"], least),
                               ("all", ["column_name"], 1)):
        sized = known.dropna(subset=by).groupBy(*by).agg(F.count("*").alias("size")).filter(F.col("size") >= enough)
        medians = exact_quantiles(known.dropna(subset=by), "value", [0.5], by).join(sized, by).select(*by, F.get("quantiles", 0).alias(source))
        filled = filled.join(medians, by, "left")
    unknown = ~F.coalesce(F.col("value") > 0, F.lit(False))
    sources = ["country_decade", "country_median", "all"]
    filled = filled.select("id", "column_name", "value", *[F.col(s) for s in sources])
    origin = F.when(~unknown, "known")
    for s in sources:
        origin = origin.when(F.col(s).isNotNull(), s.removesuffix("_median"))
    return filled.select("id", "column_name", F.when(unknown, F.coalesce(*sources)).otherwise(F.col("value")).alias("value"),
                         origin.otherwise("none").alias("source"))


def sample_rows(movies: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) distinct films, chosen by a seeded hash of the id.

    The hash depends only on (seed, id), so the sample does not change with
    partitioning or row order; ``orderBy().limit()`` keeps only n rows per task.
    """
    return (movies.withColumn("_h", F.xxhash64(F.lit(seed), "id"))
            .orderBy("_h", "id").limit(n).drop("_h"))
