"""Catalogue tables: declared schemas and readers.

Tables are Parquet files ``<base>/<name>.parquet``. Reading always applies the
declared schema, so a file whose types drift fails loudly instead of changing
downstream types, and column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "genres": _schema(("id", T.LongType()), ("api_id", T.LongType()),
                      ("name", T.StringType()), ("created_at", _TS)),
    "genre_feed": _schema(("fetch_id", T.LongType()), ("fetched_at", _TS),
                          ("language", T.StringType()), ("body", T.StringType())),
    "movies": _schema(
        ("id", T.LongType()), ("api_id", T.LongType()), ("title", T.StringType()),
        ("original_title", T.StringType()), ("overview", T.StringType()),
        ("tagline", T.StringType()), ("release_date", _TS), ("runtime", T.IntegerType()),
        ("budget", T.LongType()), ("revenue", T.LongType()), ("popularity", T.DoubleType()),
        ("vote_average", T.DoubleType()), ("vote_count", T.IntegerType()),
        ("poster_path", T.StringType()), ("backdrop_path", T.StringType()),
        ("adult", T.BooleanType()), ("status", T.StringType()),
        ("original_language", T.StringType()), ("production_companies", T.StringType()),
        ("production_countries", T.StringType()), ("spoken_languages", T.StringType()),
        ("created_at", _TS), ("updated_at", _TS)),
    "movie_genres": _schema(("movie_id", T.LongType()), ("genre_id", T.LongType())),
    "credits": _schema(
        ("id", T.LongType()), ("movie_id", T.LongType()), ("person_id", T.LongType()),
        ("name", T.StringType()), ("character", T.StringType()), ("job", T.StringType()),
        ("department", T.StringType()), ("credit_type", T.StringType()),
        ("order", T.IntegerType()), ("profile_path", T.StringType()), ("created_at", _TS)),
    "movie_keywords": _schema(
        ("id", T.LongType()), ("movie_id", T.LongType()), ("keyword_id", T.LongType()),
        ("name", T.StringType()), ("created_at", _TS)),
    "import_progress": _schema(
        ("id", T.LongType()), ("import_type", T.StringType()), ("endpoint", T.StringType()),
        ("current_page", T.IntegerType()), ("total_pages", T.IntegerType()),
        ("total_movies", T.IntegerType()), ("movies_processed", T.IntegerType()),
        ("movies_new", T.IntegerType()), ("movies_updated", T.IntegerType()),
        ("errors_count", T.IntegerType()), ("status", T.StringType()),
        ("started_at", _TS), ("last_updated", _TS), ("completed_at", _TS),
        ("error_message", T.StringType()), ("config_snapshot", T.StringType()),
        ("estimated_completion", _TS)),
    "listing_pages": _schema(
        ("page_id", T.LongType()), ("run_id", T.LongType()), ("endpoint", T.StringType()),
        ("page", T.IntegerType()), ("fetched_at", _TS), ("landed_at", _TS),
        ("body", T.StringType())),
    "movie_payloads": _schema(
        ("payload_id", T.LongType()), ("run_id", T.LongType()), ("requested_id", T.LongType()),
        ("fetched_at", _TS), ("landed_at", _TS), ("http_status", T.IntegerType()),
        ("body", T.StringType())),
    "overview_vectors": _schema(
        ("movie_id", T.LongType()), ("model", T.StringType()),
        ("embedding", T.ArrayType(T.FloatType())), ("created_at", _TS)),
}

# Declared length limits of the stored text columns, in characters.
LENGTH_LIMITS: dict[str, int] = {
    "title": 500, "original_title": 500, "poster_path": 500, "backdrop_path": 500,
    "tagline": 1000, "status": 100, "original_language": 10,
}

MOVIE_COLUMNS = [f.name for f in SCHEMAS["movies"].fields]
NUMERIC_MOVIE_COLUMNS = ["budget", "revenue", "runtime", "popularity", "vote_average", "vote_count"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one catalogue table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Catalog:
    """Lazy access to the tables under one folder: ``Catalog(spark, base).movies``."""

    def __init__(self, spark: SparkSession, base: str):
        from marquee.session import ship_package
        ship_package(spark)
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)
