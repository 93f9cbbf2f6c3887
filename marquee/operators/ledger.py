"""The ingest run ledger: listing pages to film ids, page-by-page counters,
throughput, summaries and retention.

Runs are small (a listing endpoint serves at most a few hundred pages), so
per-run windows are bounded; the page tables themselves are deduplicated with
grouped aggregates before any window runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import is_one_json_value
from marquee.operators.prepare import bounded_broadcast

LISTING_SCHEMA = "page int, results array<struct<id:bigint,title:string>>, total_pages int, total_results int"


def first_fetch_per_page(pages: DataFrame) -> DataFrame:
    """One row per (run_id, page): copies of a page_id count once and a page
    fetched twice keeps the earlier fetch."""
    distinct = pages.dropDuplicates(["page_id"])
    keep = F.struct("fetched_at", "page_id", "endpoint", "landed_at", "body")
    return (distinct.groupBy("run_id", "page").agg(F.min(keep).alias("r"))
            .select("run_id", "page", "r.*"))


def classify_pages(pages: DataFrame) -> DataFrame:
    """Attach parsed ``results``, ``error`` (unreadable or no results array) and
    ``total_pages``."""
    p = F.from_json("body", LISTING_SCHEMA)
    readable = F.json_object_keys("body").isNotNull() & is_one_json_value("body")
    return (pages.withColumn("p", p)
            .withColumn("error", ~F.coalesce(readable & F.col("p.results").isNotNull(), F.lit(False)))
            .withColumn("results", F.when(~F.col("error"), F.col("p.results")))
            .withColumn("total_pages", F.col("p.total_pages"))
            .drop("p"))


def listing_stops(classified: DataFrame, max_pages: int = 500) -> DataFrame:
    """Per run: its endpoint, stop page (NULL when it never stops before the cap)
    and number of error pages read."""
    within = classified.filter(F.col("page") <= max_pages)
    is_stop = ~F.col("error") & ((F.size("results") == 0)
                                 | (F.col("page") >= F.coalesce(F.col("total_pages"), F.lit(1))))
    stops = within.groupBy("run_id").agg(
        F.min(F.when(is_stop, F.col("page"))).alias("stop_page"),
        F.first("endpoint", ignorenulls=True).alias("endpoint"))
    errors = (within.join(stops, "run_id")
              .filter(F.col("error") & (F.col("page") <= F.coalesce("stop_page", F.lit(max_pages))))
              .groupBy("run_id").agg(F.count("*").alias("error_pages")))
    return (stops.join(errors, "run_id", "left")
            .withColumn("error_pages", F.coalesce("error_pages", F.lit(0)).cast("long")))


def listing_ids(classified: DataFrame, stops: DataFrame, max_pages: int = 500) -> DataFrame:
    """Film ids each run fetches, with the first page and position they appear at."""
    read = (classified.join(stops.select("run_id", "stop_page"), "run_id")
            .filter((F.col("page") <= F.least(F.coalesce("stop_page", F.lit(max_pages)), F.lit(max_pages)))
                    & ~F.col("error")))
    ids = read.select("run_id", "endpoint", "page", F.posexplode("results").alias("position", "r"))
    return (ids.filter(F.col("r.id").isNotNull())
            .groupBy("run_id", F.col("r.id").alias("api_id"))
            .agg(F.min(F.struct("page", "position", "endpoint")).alias("m"))
            .select("run_id", F.col("m.endpoint").alias("endpoint"), "api_id",
                    F.col("m.page").alias("first_page"), F.col("m.position").cast("int").alias("position")))


def page_ledger(classified: DataFrame, runs: DataFrame) -> DataFrame:
    """Running results and error counters per run, by page number."""
    per_page = classified.select(
        "run_id", "page", F.coalesce(F.size("results"), F.lit(0)).cast("int").alias("results"), "error")
    per_page = per_page.withColumn("results", F.when(F.col("error"), F.lit(0)).otherwise(F.col("results")))
    w = Window.partitionBy("run_id").orderBy("page").rowsBetween(Window.unboundedPreceding, 0)
    ledger = (per_page
              .withColumn("cum_results", F.sum(F.col("results").cast("long")).over(w))
              .withColumn("cum_errors", F.sum(F.col("error").cast("long")).over(w))
              .withColumn("next_page", F.col("page") + 1))
    info = runs.select(F.col("id").alias("run_id"), "status",
                       F.from_json("config_snapshot", "max_pages int").getField("max_pages").alias("max_pages"))
    return (ledger.join(bounded_broadcast(info), "run_id", "left")
            .select("run_id", "page", "results", "error", "cum_results", "cum_errors", "next_page",
                    "status", "max_pages"))


def hours_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 3.6e9


def run_throughput(runs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Progress percentage, pages per hour and finish estimate of every run."""
    clock = F.lit(as_of).cast("timestamp_ntz")
    total = F.when(F.coalesce(F.col("total_pages"), F.lit(0)) == 0, F.lit(1)).otherwise(F.col("total_pages"))
    elapsed = F.when(F.col("started_at").isNotNull(),
                     hours_between(F.col("started_at"), F.coalesce(F.col("completed_at"), clock)))
    out = (runs.withColumn("percent_done", F.col("current_page") / total * 100.0)
           .withColumn("elapsed_hours", elapsed)
           .withColumn("pages_per_hour", F.when(F.col("elapsed_hours") > 0,
                                                (F.col("current_page") - 1) / F.col("elapsed_hours"))
                       .otherwise(F.lit(0.0))))
    remaining_micros = ((F.col("total_pages") - F.col("current_page")) / F.col("pages_per_hour") * 3.6e9)
    finish = F.when((F.col("status") == "running") & (F.col("pages_per_hour") > 0) & F.col("total_pages").isNotNull(),
                    F.timestamp_add("MICROSECOND", F.round(remaining_micros).cast("long"), clock))
    return out.select("id", "status", "percent_done", "elapsed_hours", "pages_per_hour",
                      finish.cast("timestamp_ntz").alias("finish_estimate"))


def run_summary(runs: DataFrame, table_counts: DataFrame) -> DataFrame:
    """Runs by status with the success rate, joined to catalogue table sizes."""
    s = runs.agg(F.count("*").alias("total_imports"),
                 F.count_if(F.col("status") == "completed").alias("completed"),
                 F.count_if(F.col("status") == "failed").alias("failed"),
                 F.count_if(F.col("status") == "running").alias("running"),
                 F.count_if(F.col("status") == "paused").alias("paused"))
    s = s.withColumn("success_rate", F.when(F.col("total_imports") > 0,
                                            F.col("completed") * 100.0 / F.col("total_imports")).otherwise(F.lit(0.0)))
    k = "_k"
    return (s.withColumn(k, F.lit(1)).join(table_counts.withColumn(k, F.lit(1)), k).drop(k))


def recent_runs(runs: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("started_at").desc_nulls_last(), F.col("id").desc()]
    top = runs.orderBy(*order).limit(n)
    progress = F.concat(F.col("current_page").cast("string"), F.lit("/"),
                        F.coalesce(F.col("total_pages").cast("string"), F.lit("None")))
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "id", "import_type", "status", progress.alias("progress"),
                    "movies_processed", "started_at", "completed_at"))


def purge_failed(runs: DataFrame, as_of: dt.datetime, days: int = 7) -> tuple[DataFrame, DataFrame]:
    """(remaining runs, one-row count of removed runs)."""
    cutoff = F.timestamp_add("DAY", F.lit(-days), F.lit(as_of).cast("timestamp_ntz"))
    doomed = F.coalesce((F.col("status") == "failed") & (F.col("started_at") < cutoff), F.lit(False))
    return runs.filter(~doomed), runs.agg(F.count_if(doomed).alias("removed"))
