"""Ingest and run-ledger jobs over landed API responses.

Jobs that update a table write a new snapshot under the session's checkpoint
folder (never over the input being read) and return the snapshot read back,
which also cuts the lineage of the plan that produced it.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import is_one_json_value
from marquee.operators import ingest as I
from marquee.operators import ledger as L
from marquee.operators.prepare import attach
from marquee.operators.running_profile import month_summaries, running_profile
from marquee.session import stored, work_dir
from marquee.sources.catalog import LENGTH_LIMITS, NUMERIC_MOVIE_COLUMNS, Catalog, table_path

DEFAULT_CLOCK = dt.datetime(2025, 7, 1)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a fresh ``path`` and return it read back."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def _judged(cat: Catalog) -> DataFrame:
    return I.judge(cat.movie_payloads)


def quarantine_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed detail responses that cannot be applied, with the first rule broken."""
    return I.quarantine(_judged(Catalog(spark, data_dir)))


def parse_movie_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per detail response that can be applied."""
    return I.parse_rows(I.good(_judged(Catalog(spark, data_dir))))


def ingest_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed, new, updated and failed responses per ingest run."""
    cat = Catalog(spark, data_dir)
    return I.batch_stats(_judged(cat), cat.movies)


def running_catalogue_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None, since: dt.date | None = None) -> DataFrame:
    """Quartiles and film counts of all details landed up to each month's end.

    Month summaries are appended under ``out_dir``. Where it holds earlier months
    already, name the first new month's first day as ``since``: only responses
    landed from then on are read.
    """
    cat, path = Catalog(spark, data_dir), out_dir or work_dir(spark, "month_summaries")
    landed = cat.movie_payloads.filter(F.col("landed_at") >= F.lit(since)) if since else cat.movie_payloads
    month_summaries(I.judge(landed), NUMERIC_MOVIE_COLUMNS).write.mode("append").parquet(path)
    return running_profile(spark.read.parquet(path))


def apply_payloads(films: DataFrame, judged: DataFrame) -> DataFrame:
    """The catalogue after applying the good responses in ``judged``; new films get ids of their own."""
    return I.number_new_films(I.merge_fold(films, I.fold_fields(I.good(judged))))


def _parsed(cat: Catalog) -> DataFrame:
    """The judged responses written once, so that the tables made from them don't parse the bodies again."""
    return stored(_judged(cat).drop("body"), "parsed_payloads")


def _write_films(cat: Catalog, judged: DataFrame, out: str) -> DataFrame:
    return write_snapshot(apply_payloads(cat.movies, judged), table_path(out, "movies"))


def _write_links(cat: Catalog, judged: DataFrame, films: DataFrame, genres: DataFrame, out: str) -> DataFrame:
    return write_snapshot(I.genre_links_table(I.good(judged), cat.movie_genres, films, genres), table_path(out, "movie_genres"))


def _write_credits(cat: Catalog, judged: DataFrame, films: DataFrame, out: str) -> DataFrame:
    return write_snapshot(I.credits_table(I.good(judged), cat.credits, films), table_path(out, "credits"))


def _write_keywords(cat: Catalog, judged: DataFrame, films: DataFrame, out: str) -> DataFrame:
    return write_snapshot(I.keywords_table(I.good(judged), cat.movie_keywords, films), table_path(out, "movie_keywords"))


def _with_api_id(table: DataFrame, films: DataFrame) -> DataFrame:
    return table.join(films.select(F.col("id").alias("movie_id"), "api_id"), "movie_id")


def link_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre links after ingest, written as the updated link table."""
    cat, out = Catalog(spark, data_dir), work_dir(spark, "movie_genres")
    judged = _parsed(cat)
    films = _write_films(cat, judged, out)
    genres = cat.genres.select(F.col("id").alias("genre_id"), F.col("api_id").alias("genre_api_id"))
    return (_with_api_id(_write_links(cat, judged, films, cat.genres, out), films).join(genres, "genre_id")
            .select("api_id", "genre_id", "genre_api_id"))


def replace_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and crew after ingest, written as the updated credits table."""
    cat, out = Catalog(spark, data_dir), work_dir(spark, "credits")
    judged = _parsed(cat)
    films = _write_films(cat, judged, out)
    return _with_api_id(_write_credits(cat, judged, films, out), films).select(
        "api_id", "credit_type", "person_id", "name", "character", "job", "department", "order")


def replace_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords after ingest, written as the updated keywords table."""
    cat, out = Catalog(spark, data_dir), work_dir(spark, "movie_keywords")
    judged = _parsed(cat)
    films = _write_films(cat, judged, out)
    return _with_api_id(_write_keywords(cat, judged, films, out), films).select("api_id", "keyword_id", "name")


def ingest_catalogue(spark: SparkSession, data_dir: str, out: str, genres: DataFrame | None = None) -> DataFrame:
    """Apply all landed film details and write the catalogue tables under ``out``, for ``Catalog`` to read.

    ``genres`` are the known genres, by default the stored ones.

    Returns the films, with a ``change`` tag. The quarantine and the counts per
    run are written beside the tables. Applying the same responses to the
    result again changes no row.
    """
    cat = Catalog(spark, data_dir)
    judged = _parsed(cat)
    films = _write_films(cat, judged, out)
    genres = write_snapshot(genres or cat.genres, table_path(out, "genres"))
    _write_links(cat, judged, films, genres, out)
    _write_credits(cat, judged, films, out)
    _write_keywords(cat, judged, films, out)
    write_snapshot(I.quarantine(judged), f"{out}/quarantine")
    write_snapshot(I.batch_stats(judged, cat.movies), f"{out}/run_stats")
    return films


def ingest_movie_details(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Films after ingest, each with what happened to it; all catalogue tables are written on the way."""
    return ingest_catalogue(spark, data_dir, out_dir or work_dir(spark, "ingest")).select(*I.UPSERT_COLUMNS)


def synced_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay genre-list responses on the genre dimension and write the new table.

    New genres get ids above the current maximum, in api_id order; the genre
    dimension is small, so that numbering runs over the new genres only.
    """
    cat = Catalog(spark, data_dir)
    replayed = I.replay_genre_feed(cat.genre_feed, cat.genres)
    top = cat.genres.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top"))
    numbered = (attach(replayed, top)
                .withColumn("id", F.when(F.col("is_new"), F.col("top") + F.row_number().over(
                    Window.partitionBy("is_new").orderBy("api_id"))).otherwise(F.col("id")))
                .select("id", "api_id", "name", "created_at", "is_new"))
    return write_snapshot(numbered, work_dir(spark, "genres"))


def sync_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genres after replaying all landed lists, and which of them are new."""
    return synced_genres(spark, data_dir).select("api_id", "name", "is_new")


def _listing(cat: Catalog) -> DataFrame:
    return L.classify_pages(L.first_fetch_per_page(cat.listing_pages))


def collect_listing_ids(spark: SparkSession, data_dir: str, max_pages: int = 500) -> DataFrame:
    cat = Catalog(spark, data_dir)
    pages = _listing(cat).persist()
    stops = L.listing_stops(pages, max_pages)
    return L.listing_ids(pages, stops, max_pages)


def listing_run_summary(spark: SparkSession, data_dir: str, max_pages: int = 500) -> DataFrame:
    """Per run: stop page and number of error pages read."""
    return L.listing_stops(_listing(Catalog(spark, data_dir)), max_pages)


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return L.page_ledger(_listing(cat), cat.import_progress)


def run_throughput(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    return L.run_throughput(Catalog(spark, data_dir).import_progress, as_of)


def _table_counts(cat: Catalog) -> DataFrame:
    k = "_k"
    parts = [("total_movies", cat.movies), ("total_genres", cat.genres), ("total_credits", cat.credits),
             ("total_keywords", cat.movie_keywords)]
    out = None
    for name, df in parts:
        one = df.agg(F.count("*").alias(name)).withColumn(k, F.lit(1))
        out = one if out is None else out.join(one, k)
    return out.drop(k)


def import_summary_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run summary, also written as one JSON document with the ten latest runs."""
    cat = Catalog(spark, data_dir)
    summary = L.run_summary(cat.import_progress, _table_counts(cat))
    recent = L.recent_runs(cat.import_progress, 10)
    row = summary.first().asDict()
    report = {"generated_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(),
              "summary": row,
              "recent_imports": [{k: (v.isoformat() if isinstance(v, dt.datetime) else v)
                                  for k, v in r.asDict().items()} for r in recent.collect()]}
    path = out_dir or work_dir(spark, "import_report")
    spark.createDataFrame([(json.dumps(report, sort_keys=True),)], "value string").coalesce(1).write.text(path)
    return summary.select("total_imports", "completed", "failed", "running", "paused", "success_rate",
                          "total_movies", "total_genres", "total_credits", "total_keywords")


def recent_imports(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return L.recent_runs(Catalog(spark, data_dir).import_progress, n)


def purge_failed_runs(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_CLOCK,
                      days: int = 7) -> DataFrame:
    """Ledger without failed runs older than ``days``; written as a new snapshot."""
    remaining, _removed = L.purge_failed(Catalog(spark, data_dir).import_progress, as_of, days)
    table = write_snapshot(remaining, work_dir(spark, "import_progress"))
    return table.select("id", "status", "started_at")


def purged_run_count(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_CLOCK,
                     days: int = 7) -> DataFrame:
    return L.purge_failed(Catalog(spark, data_dir).import_progress, as_of, days)[1]


COUNTRIES = "array<struct<iso_3166_1:string,name:string>>"
COMPANIES = "array<struct<id:bigint,name:string,origin_country:string>>"
LANGUAGES = "array<struct<iso_639_1:string,name:string>>"


def _json_list(col: str, schema: str) -> tuple:
    text = F.col(col)
    is_array = F.ltrim(text).startswith("[") & is_one_json_value(text)
    parsed = F.when(is_array, F.from_json(text, schema))
    malformed = text.isNotNull() & parsed.isNull()
    return parsed, malformed


def typed_catalogue(movies: DataFrame) -> DataFrame:
    countries, e1 = _json_list("production_countries", COUNTRIES)
    companies, e2 = _json_list("production_companies", COMPANIES)
    languages, e3 = _json_list("spoken_languages", LANGUAGES)
    return movies.select(
        "id", "api_id", "title", "release_date", F.year("release_date").cast("int").alias("release_year"),
        "budget", "revenue", countries.alias("countries"), companies.alias("companies"),
        languages.alias("languages"),
        (e1.cast("int") + e2.cast("int") + e3.cast("int")).alias("parse_errors"))


def length_violations(movies: DataFrame) -> DataFrame:
    """Rows per text column longer than its declared limit."""
    return movies.agg(*[F.count_if(F.length(c) > n).alias(c) for c, n in LENGTH_LIMITS.items()])


def typed_catalogue_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catalogue with its JSON text columns parsed, written partitioned by release year."""
    movies = Catalog(spark, data_dir).movies
    typed = typed_catalogue(movies)
    path = out_dir or work_dir(spark, "typed_movies")
    table = write_snapshot(typed, f"{path}/movies", ["release_year"])
    length_violations(movies).write.mode("errorifexists").parquet(f"{path}/length_violations")
    return table.select("id", "api_id", "title", "release_date", F.col("release_year").cast("int"),
                        "budget", "revenue", "countries", "companies", "languages", "parse_errors")
