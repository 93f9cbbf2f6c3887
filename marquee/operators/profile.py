"""Profiling, distributions, breakdowns and rankings of the catalogue.

Each breakdown is one grouped aggregate. Wide per-column statistics are
computed in one pass over the table and then unpivoted, so a profile of many
columns costs one scan. Rankings use ``orderBy().limit()`` (a bounded top-k per
task) or a per-group ``row_number`` that Spark limits before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.ranking import exact_quantiles
from marquee.operators.prepare import attach, bounded_broadcast


def ranked_top(df: DataFrame, order: list, k: int | None, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank.

    With a ``k`` the sort is a bounded top-k; the rank window then runs over
    at most ``k`` rows.
    """
    src = df.orderBy(*order).limit(k) if k is not None else df
    return src.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def per_group_top(df: DataFrame, group: list[str], order: list, k: int,
                  rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``; Spark limits each group map-side."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)


def unpivot_columns(df: DataFrame, cols: list[str], name: str = "column_name",
                    value: str = "value") -> DataFrame:
    """Long (column_name, value) rows, values cast to double."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols
    ])).alias("_kv")).select(f"_kv.{name}", f"_kv.{value}")


# ---------------------------------------------------------------- summaries

def dataset_summary(pop: DataFrame, genre_names: DataFrame) -> DataFrame:
    """Headline figures of a film population that carries ``roi``, ``main_country``
    and ``release_year``; ``genre_names`` holds (movie_id, genre) pairs."""
    head = pop.agg(
        F.count("*").alias("n_movies"),
        F.count_if(F.col("roi") > 0).alias("n_profitable"),
        F.try_divide(F.count_if(F.col("roi") > 0), F.count("*")).alias("profitable_rate"),
        F.avg("roi").alias("mean_roi"),
        F.avg("budget").alias("mean_budget"),
        F.avg("revenue").alias("mean_revenue"),
        F.min("release_year").alias("min_year"), F.max("release_year").alias("max_year"),
        F.min("budget").alias("min_budget"), F.max("budget").alias("max_budget"),
        F.min("revenue").alias("min_revenue"), F.max("revenue").alias("max_revenue"),
        F.countDistinct("main_country").alias("n_countries"),
        F.countDistinct("original_language").alias("n_languages"),
    )
    linked = genre_names.join(pop.select(F.col("id").alias("movie_id")), "movie_id", "left_semi")
    n_genres = linked.agg(F.countDistinct("genre").alias("n_genres"))
    sets = (linked.groupBy("movie_id").agg(F.sort_array(F.collect_set("genre")).alias("gs"))
            .agg(F.countDistinct("gs").alias("n_genre_sets")))
    median = exact_quantiles(pop, "roi", [0.5]).select(F.get("quantiles", 0).alias("median_roi"))
    out = attach(attach(attach(head, median), n_genres), sets)
    return out.select("n_movies", "n_profitable", "profitable_rate", "mean_roi", "median_roi",
                      "mean_budget", "mean_revenue", "min_year", "max_year", "min_budget",
                      "max_budget", "min_revenue", "max_revenue", "n_genres", "n_genre_sets",
                      "n_countries", "n_languages")


def quality_profile(df: DataFrame, numeric: list[str]) -> DataFrame:
    """NULLs and zeros-meaning-unknown per column, worst first, in one scan."""
    cols = df.columns
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
        if c in numeric:
            aggs.append(F.count_if(F.col(c) == 0).alias(f"z__{c}"))
    aggs.append(F.count("*").alias("_rows"))
    wide = df.agg(*aggs)
    long = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("null_count"),
                 (F.col(f"z__{c}") if c in numeric else F.lit(0).cast("long")).alias("zero_count"))
        for c in cols])).alias("kv")).select("_rows", "kv.*")
    long = (long.withColumn("missing_count", F.col("null_count") + F.col("zero_count"))
            .withColumn("missing_pct", F.try_divide(F.col("missing_count") * 100.0, F.col("_rows"))))
    w = Window.orderBy(F.col("missing_count").desc(), "column_name")
    return long.withColumn("rank", F.row_number().over(w)).drop("_rows")


def completeness(movies: DataFrame, vectors: DataFrame) -> DataFrame:
    """Share of films with usable financial data, and of money-bearing films with a vector."""
    fin_rule = (F.coalesce(F.col("revenue") != 0, F.lit(True)) & F.coalesce(F.col("budget") != 0, F.lit(True))
                & F.coalesce(F.col("runtime") != 0, F.lit(True)) & F.col("release_date").isNotNull())
    fin = movies.agg(F.lit("financial").alias("rule"), F.count_if(fin_rule).alias("matching"),
                     F.count("*").alias("total"))
    has_vec = vectors.filter(F.col("embedding").isNotNull()).select(F.col("movie_id").alias("id")).distinct()
    money = movies.filter((F.col("budget") > 0) & (F.col("revenue") > 0)).select("id")
    flagged = money.join(has_vec.withColumn("has", F.lit(True)), "id", "left")
    vec = flagged.agg(F.lit("vector").alias("rule"), F.count_if(F.col("has")).alias("matching"),
                      F.count("*").alias("total"))
    return (fin.unionByName(vec)
            .withColumn("pct", F.when(F.col("total") > 0, F.col("matching") * 100.0 / F.col("total"))))


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, exact linear quartiles and max per column, one scan."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"count__{c}"), F.avg(x).alias(f"mean__{c}"),
                 F.stddev_samp(x).alias(f"std__{c}"), F.min(x).alias(f"min__{c}"), F.max(x).alias(f"max__{c}")]
    wide = df.agg(*aggs)
    stats = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"count__{c}").alias("count"),
                 F.col(f"mean__{c}").alias("mean"), F.col(f"std__{c}").alias("std"),
                 F.col(f"min__{c}").alias("min"), F.col(f"max__{c}").alias("max"))
        for c in cols])).alias("kv")).select("kv.*")
    q = exact_quantiles(unpivot_columns(df, cols), "value", [0.25, 0.5, 0.75], ["column_name"])
    return (stats.join(q, "column_name", "left")
            .select("column_name", "count", "mean", "std", "min", F.get("quantiles", 0).alias("q25"),
                    F.get("quantiles", 1).alias("q50"), F.get("quantiles", 2).alias("q75"), "max"))


def histogram(values: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max (last bin closed), empty bins included,
    with each bin's fullness rank and the values' mean and median."""
    v = values.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    stats = attach(v.agg(F.min("v").alias("vmin"), F.max("v").alias("vmax"), F.avg("v").alias("mean")),
                   exact_quantiles(v, "v", [0.5]).select(F.get("quantiles", 0).alias("median")))
    stats = (stats
             .withColumn("lo0", F.when(F.col("vmin") == F.col("vmax"), F.col("vmin") - 0.5).otherwise(F.col("vmin")))
             .withColumn("hi0", F.when(F.col("vmin") == F.col("vmax"), F.col("vmax") + 0.5).otherwise(F.col("vmax")))
             .withColumn("w", (F.col("hi0") - F.col("lo0")) / bins))
    guess = F.floor((F.col("v") - F.col("lo0")) / F.col("w")).cast("int")
    fixed = (F.when(F.col("v") < F.col("lo0") + guess * F.col("w"), guess - 1)
             .when(F.col("v") >= F.col("lo0") + (guess + 1) * F.col("w"), guess + 1)
             .otherwise(guess))
    counted = (attach(v, stats.select("lo0", "w"))
               .withColumn("bin", F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)))
               .groupBy("bin").agg(F.count("*").alias("count")))
    grid = values.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    full = (attach(grid.join(counted, "bin", "left"), stats)
            .withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
            .withColumn("lo", F.col("lo0") + F.col("bin") * F.col("w"))
            .withColumn("hi", F.col("lo0") + (F.col("bin") + 1) * F.col("w")))
    w = Window.orderBy(F.col("count").desc(), "bin")
    return (full.withColumn("fullness_rank", F.row_number().over(w))
            .select("bin", "lo", "hi", "count", "fullness_rank", "mean", "median"))


def range_buckets(df: DataFrame, col: str, width: int = 100, max_value: int = 700) -> DataFrame:
    """Counts in fixed-width ranges labelled 'b - b+width-1'."""
    v = df.filter(F.col(col).isNotNull() & (F.col(col) <= max_value))
    b = (F.floor(F.col(col) / width) * width).cast("int")
    return (v.groupBy(b.alias("lower")).agg(F.count("*").alias("count"))
            .select(F.concat(F.col("lower").cast("string"), F.lit(" - "),
                             (F.col("lower") + width - 1).cast("string")).alias("bucket"),
                    "lower", "count"))


def density_curve(df: DataFrame, col: str, lo: float = 0.0, hi: float = 99.0,
                  points: int = 100) -> DataFrame:
    """Gaussian kernel density on an even grid with Scott's bandwidth.

    Each value contributes an array of ``points`` kernel values; the arrays are
    summed per grid index with map-side partial aggregation, so no grid-sized
    join is needed.
    """
    x = F.col(col).cast("double")
    inside = df.filter(x.isNotNull() & (x >= lo) & (x <= hi)).select(x.alias("v"))
    stats = df.agg(F.count_if(x.isNotNull() & (x >= lo) & (x <= hi)).alias("n"),
                   F.count(x).alias("n_all"),
                   F.stddev_samp(F.when((x >= lo) & (x <= hi), x)).alias("s")).first()
    n, n_all, s = stats["n"], stats["n_all"], stats["s"]
    spark = df.sparkSession
    step = (hi - lo) / (points - 1)
    grid = spark.range(points).select(F.col("id").cast("int").alias("i"),
                                      (F.lit(lo) + F.col("id") * step).alias("x"))
    share = (n / n_all) if n_all else None
    if not n or s is None or s == 0 or (isinstance(s, float) and math.isnan(s)):
        return grid.select("i", "x", F.lit(None).cast("double").alias("density"),
                           F.lit(share).cast("double").alias("share_in_range"))
    h = s * n ** (-0.2)
    norm_c = 1.0 / (n * h * math.sqrt(2 * math.pi))
    kernels = inside.select(F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda i: F.exp(-F.pow((F.lit(lo) + i * step - F.col("v")) / h, 2) / 2))).alias("i", "k"))
    dens = kernels.groupBy("i").agg((F.sum("k") * norm_c).alias("density"))
    return (grid.join(dens, "i", "left")
            .select("i", "x", F.coalesce("density", F.lit(0.0)).alias("density"),
                    F.lit(share).cast("double").alias("share_in_range")))


def iqr_outliers(df: DataFrame, cols: list[str], k: float = 1.5, drop_zero: bool = False) -> DataFrame:
    """Box-plot statistics and the count and share of values beyond k interquartile ranges."""
    long = unpivot_columns(df, cols).filter(F.col("value").isNotNull())
    if drop_zero:
        long = long.filter(F.col("value") != 0)
    n = long.groupBy("column_name").agg(F.count("*").alias("n"))
    q = (n.join(exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["column_name"]), "column_name")
         .select("column_name", "n", F.get("quantiles", 0).alias("q1"), F.get("quantiles", 1).alias("median"),
                 F.get("quantiles", 2).alias("q3"))
         .withColumn("iqr", F.col("q3") - F.col("q1"))
         .withColumn("lower", F.col("q1") - k * F.col("iqr"))
         .withColumn("upper", F.col("q3") + k * F.col("iqr")))
    fences = F.broadcast(q.select("column_name", "lower", "upper"))
    counts = (long.join(fences, "column_name")
              .groupBy("column_name")
              .agg(F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
                   .alias("n_outliers")))
    return (q.join(counts, "column_name", "left")
            .withColumn("n_outliers", F.coalesce("n_outliers", F.lit(0)).cast("long"))
            .withColumn("pct", F.col("n_outliers") * 100.0 / F.col("n")))


def correlation_matrix(df: DataFrame, cols: list[str], strong: float = 0.5) -> DataFrame:
    """Pairwise-complete Pearson r of every column pair in one aggregate."""
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            key = f"{a}__{b}"
            aggs += [F.count_if(both).alias(f"n__{key}"), F.covar_pop(xa, xb).alias(f"c__{key}"),
                     F.var_pop(xa).alias(f"va__{key}"), F.var_pop(xb).alias(f"vb__{key}")]
            pairs.append((a, b, key))
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"n__{k}").alias("n"),
                 F.col(f"c__{k}").alias("c"), F.col(f"va__{k}").alias("va"), F.col(f"vb__{k}").alias("vb"))
        for a, b, k in pairs])).alias("kv")).select("kv.*")
    r = F.when((F.col("n") >= 2) & (F.col("va") > 0) & (F.col("vb") > 0),
               F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("c") / F.sqrt(F.col("va") * F.col("vb")))))
    return (long.select("col_a", "col_b", "n", r.alias("r"))
            .withColumn("strong", F.coalesce(F.abs("r") > strong, F.lit(False))))


def value_counts(values: DataFrame, kind: str, top_n: int) -> DataFrame:
    """The ``top_n`` commonest values of a one-column frame ``value``, ranked."""
    counted = values.filter(F.col("value").isNotNull()).groupBy("value").agg(F.count("*").alias("count"))
    return (ranked_top(counted, [F.col("count").desc(), F.col("value")], top_n)
            .select(F.lit(kind).alias("kind"), "rank", "value", "count"))


def share_with_other(counts: DataFrame, min_pct: float = 2.0, other_label: str = "Otros (<2%)") -> DataFrame:
    """Each label's share of the total; labels under ``min_pct`` fold into one other row."""
    total = counts.agg(F.sum("links").alias("total"))
    pct = attach(counts, total).withColumn("pct", F.col("links") * 100.0 / F.col("total"))
    big = pct.filter(F.col("pct") >= min_pct).select("label", "links", "pct")
    small = (pct.filter(F.col("pct") < min_pct).agg(F.sum("links").alias("links"), F.sum("pct").alias("pct")))
    other = small.select(F.lit(other_label).alias("label"),
                         F.coalesce("links", F.lit(0)).cast("long").alias("links"),
                         F.coalesce("pct", F.lit(0.0)).alias("pct"))
    return big.unionByName(other)


def target_by_group(pop: DataFrame, group_col: str, target: str = "roi") -> DataFrame:
    return pop.groupBy(group_col).agg(F.count("*").alias("n_movies"), F.avg(target).alias("mean_roi"))


def temporal_trend(pop: DataFrame, target: str = "roi") -> DataFrame:
    """Films and mean target per release year and per decade."""
    year = pop.groupBy(F.col("release_year").alias("period")).agg(
        F.count("*").alias("n_movies"), F.avg(target).alias("mean_roi"))
    decade = pop.groupBy((F.floor(F.col("release_year") / 10) * 10).cast("int").alias("period")).agg(
        F.count("*").alias("n_movies"), F.avg(target).alias("mean_roi"))
    return (year.select(F.lit("year").alias("grain"), "*")
            .unionByName(decade.select(F.lit("decade").alias("grain"), "*")))


def keyword_genre_lift(pairs: DataFrame, n_films: DataFrame, min_support: float = 0.002,
                       top_n: int = 25) -> DataFrame:
    """Lift of keyword-genre co-occurrence; ``pairs`` holds distinct (movie_id, keyword, genre).

    Marginals count films within the joined pairs, divided by all films.
    """
    pair = pairs.groupBy("keyword", "genre").agg(F.countDistinct("movie_id").alias("f_pair"))
    kw = pairs.groupBy("keyword").agg(F.countDistinct("movie_id").alias("f_kw"))
    gen = pairs.groupBy("genre").agg(F.countDistinct("movie_id").alias("f_genre"))
    joined = attach(pair.join(kw, "keyword").join(bounded_broadcast(gen), "genre"), n_films)
    scored = (joined
              .withColumn("support", F.col("f_pair") / F.col("n_films"))
              .withColumn("support_kw", F.col("f_kw") / F.col("n_films"))
              .withColumn("support_genre", F.col("f_genre") / F.col("n_films"))
              .withColumn("lift", F.col("support") / (F.col("support_kw") * F.col("support_genre")))
              .filter(F.col("support") >= min_support))
    return (ranked_top(scored, [F.col("lift").desc(), "keyword", "genre"], top_n)
            .select("rank", "keyword", "genre", "support", "support_kw", "support_genre", "lift"))


def keyword_target_delta(film_keywords: DataFrame, films: DataFrame, min_movies: int = 30,
                         top_n: int = 25) -> DataFrame:
    """Mean ROI of films with a keyword minus the mean of films without it.

    The "without" mean comes from the global sum and count, so each keyword
    needs only its own sum and count.
    """
    fk = film_keywords.join(films.select(F.col("id").alias("movie_id"), "roi"), "movie_id")
    per = fk.groupBy("keyword").agg(F.count("*").alias("n_movies"), F.avg("roi").alias("mean_with"))
    glob = films.agg(F.count("*").alias("N"), F.sum("roi").alias("S"))
    scored = (attach(per.filter(F.col("n_movies") >= min_movies), glob)
              .withColumn("mean_without",
                          F.when(F.col("N") != F.col("n_movies"),
                                 (F.col("S") - F.col("n_movies") * F.col("mean_with"))
                                 / (F.col("N") - F.col("n_movies"))))
              .withColumn("delta", F.col("mean_with") - F.col("mean_without")))
    return (ranked_top(scored, [F.col("delta").desc_nulls_last(), "keyword"], top_n)
            .select("rank", "keyword", "n_movies", "mean_with", "mean_without", "delta"))


def group_stat_per_row(df: DataFrame, group: str, value: str, lower: float = 5,
                       upper: float = 95) -> DataFrame:
    """Each row's group mean, clipped to percentiles of the individual values."""
    means = df.groupBy(group).agg(F.avg(value).alias("group_mean"))
    band = exact_quantiles(df, value, [lower / 100.0, upper / 100.0])
    band = band.select(F.get("quantiles", 0).alias("p_lo"), F.get("quantiles", 1).alias("p_hi"))
    out = attach(df.join(means, group), band)
    return (out.withColumn("clipped", F.when(F.col("group_mean").isNotNull(), F.least(
        F.greatest(F.col("group_mean"), F.col("p_lo")), F.col("p_hi")))).drop("p_lo", "p_hi"))


def approx_quantiles(df: DataFrame, cols: list[str], accuracy: int = 10_000) -> DataFrame:
    """Quartiles within a rank error of 1/accuracy, with a bounded-memory sketch per column."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n__{c}"),
                 F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q__{c}")]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("n"),
                 F.get(F.col(f"q__{c}"), 0).alias("q25"), F.get(F.col(f"q__{c}"), 1).alias("q50"),
                 F.get(F.col(f"q__{c}"), 2).alias("q75"))
        for c in cols])).alias("kv")).select("kv.*")
