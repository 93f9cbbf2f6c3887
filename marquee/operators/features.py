"""Feature engineering for the ROI, revenue and profitability models.

Fitted state (top-N vocabularies and the runtime maximum) is learnt once from
a training frame with a bounded aggregate and kept in :class:`FeatureState`;
applying it is a single projection, so scoring new films never refits.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import main_country, roi
from marquee.functions.ranking import exact_quantiles
from marquee.operators.prepare import genre_lists

RUNTIME_BINS = [(0, 90, "short"), (90, 120, "medium"), (120, 150, "long")]
BUDGET_BINS = [(0, 1_000_000, "low"), (1_000_000, 10_000_000, "medium"), (10_000_000, 50_000_000, "high")]


def feature_frame(pop: DataFrame, movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Films with the inputs the features read: genre list, main country, ROI."""
    g = genre_lists(movie_genres, genres)
    out = (pop.join(g, pop["id"] == g["movie_id"], "left").drop("movie_id")
           .withColumn("genre_list", F.coalesce("genre_list", F.array().cast("array<string>")))
           .withColumn("main_country", main_country("production_countries")))
    if "roi" not in out.columns:
        out = out.withColumn("roi", roi())
    return out


def feature_name(prefix: str, value: str) -> str:
    return prefix + value.lower().replace(" ", "_")


def top_values(df: DataFrame, col: Column, top_n: int = 10) -> list[str]:
    """The ``top_n`` commonest non-null values by film count, ties by value."""
    rows = (df.select(col.alias("v")).filter(F.col("v").isNotNull())
            .groupBy("v").agg(F.count("*").alias("n"))
            .orderBy(F.col("n").desc(), "v").limit(top_n).collect())
    return [r["v"] for r in rows]


@dataclass
class FeatureState:
    """Vocabularies and runtime maximum fitted on a training frame."""

    genres: list[str] = field(default_factory=list)
    countries: list[str] = field(default_factory=list)
    languages: list[str] = field(default_factory=list)
    runtime_max: float | None = None
    use_genres: bool = True
    use_countries: bool = True
    use_languages: bool = True
    use_runtime_windows: bool = True

    @classmethod
    def fit(cls, frame: DataFrame, top_n: int = 10, **switches) -> "FeatureState":
        genres = top_values(frame, F.explode(F.array_distinct("genre_list")), top_n)
        return cls(genres=genres,
                   countries=top_values(frame, F.col("main_country"), top_n),
                   languages=top_values(frame, F.col("original_language"), top_n),
                   runtime_max=frame.agg(F.max("runtime")).first()[0],
                   **switches)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "FeatureState":
        return cls(**json.loads(text))

    # ------------------------------------------------------------ columns

    def window_centres(self) -> list[int]:
        if self.runtime_max is None or self.runtime_max <= 0:
            return []
        top = int(math.ceil(self.runtime_max / 30.0)) * 30
        return list(range(30, top + 1, 30))

    def runtime_windows(self) -> list[tuple[str, Column]]:
        centres = self.window_centres()
        r = F.col("runtime")
        out = []
        for i, c in enumerate(centres):
            hit = (r >= c - 15) & (r < c + 15)
            if i == len(centres) - 1:
                hit = (r >= c - 15) & (r <= c + 15)
            out.append((f"runtime_{c - 15}_{c + 15}", F.coalesce(hit, F.lit(False)).cast("int")))
        return out

    def indicator_columns(self) -> list[tuple[str, Column]]:
        out = []
        if self.use_genres:
            out += [(feature_name("genre_", g), F.array_contains("genre_list", g).cast("int")) for g in self.genres]
        if self.use_countries:
            out += [(feature_name("country_", c), F.col("main_country").eqNullSafe(c).cast("int"))
                    for c in self.countries]
        if self.use_languages:
            out += [(feature_name("language_", v), F.col("original_language").eqNullSafe(v).cast("int"))
                    for v in self.languages]
        return out

    def features(self) -> list[tuple[str, Column]]:
        """Pre-release features in model order; NULL, NaN and infinity become 0."""
        base = [("budget_log", F.log1p(F.col("budget").cast("double"))),
                ("budget_per_minute", budget_per_minute()),
                ("runtime", F.col("runtime").cast("double")),
                ("is_adult", F.coalesce(F.col("adult").cast("int"), F.lit(0)))]
        cols = base + self.indicator_columns()
        if self.use_runtime_windows:
            cols += self.runtime_windows()
        return [(n, finite_or_zero(c)) for n, c in cols]

    def feature_names(self) -> list[str]:
        return [n for n, _ in self.features()]


def finite_or_zero(c: Column) -> Column:
    x = c.cast("double")
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), F.lit(0.0)).otherwise(x)


def budget_per_minute() -> Column:
    return F.when(F.col("runtime") > 0, F.col("budget").cast("double") / F.col("runtime")).otherwise(F.lit(0.0))


def scalar_features(pop: DataFrame) -> DataFrame:
    """Date parts, log money, budget per minute, weighted rating and status flags."""
    year = F.year("release_date")
    vote_conf = F.log1p(F.col("vote_count").cast("double"))
    return pop.select(
        "id",
        year.cast("int").alias("release_year"),
        F.month("release_date").cast("int").alias("release_month"),
        F.quarter("release_date").cast("int").alias("release_quarter"),
        (F.floor(year / 10) * 10).cast("int").alias("release_decade"),
        F.log1p(F.col("budget").cast("double")).alias("budget_log"),
        F.log1p(F.col("revenue").cast("double")).alias("revenue_log"),
        vote_conf.alias("vote_confidence"),
        budget_per_minute().alias("budget_per_minute"),
        (F.col("vote_average") * vote_conf).alias("rating_popularity_score"),
        F.coalesce((F.col("status") == "Released").cast("int"), F.lit(0)).alias("status_released"),
        F.coalesce((F.col("status") == "Post Production").cast("int"), F.lit(0)).alias("status_post_production"),
        F.coalesce(F.col("adult").cast("int"), F.lit(0)).alias("is_adult"),
    )


def right_closed_category(c: Column, bins: list[tuple[float, float, str]], top_label: str) -> Column:
    """Labels for (lo, hi] intervals; values at or below the first edge are NULL."""
    out = None
    for lo, hi, label in bins:
        cond = (c > lo) & (c <= hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.when(c > bins[-1][1], top_label)


def cut_categories(pop: DataFrame) -> DataFrame:
    return pop.select(
        "id",
        right_closed_category(F.col("runtime"), RUNTIME_BINS, "very_long").alias("runtime_category"),
        right_closed_category(F.col("budget"), BUDGET_BINS, "very_high").alias("budget_category"))


def long_features(frame: DataFrame, named: list[tuple[str, Column]], value_type: str = "double",
                  keep: list[str] | None = None) -> DataFrame:
    """One row per film and feature: (id, [position,] feature, value)."""
    keep = keep or []
    arr = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("feature"),
                             c.cast(value_type).alias("value")) for i, (n, c) in enumerate(named)])
    return frame.select("id", *keep, F.explode(arr).alias("f")).select("id", *keep, "f.*")


def standardize(frame: DataFrame, names: list[str], fit_frame: DataFrame | None = None) -> DataFrame:
    """Z-scores with the fitting frame's mean and population std (divide by 1 when 0)."""
    fit_frame = fit_frame if fit_frame is not None else frame
    stats = fit_frame.agg(*[F.avg(n).alias(f"m__{n}") for n in names],
                          *[F.stddev_pop(n).alias(f"s__{n}") for n in names]).first()
    cols = []
    for n in names:
        m, s = stats[f"m__{n}"], stats[f"s__{n}"]
        s = s if s else 1.0
        cols.append(F.struct(F.lit(n).alias("feature"), ((F.col(n) - F.lit(m)) / F.lit(s)).alias("z")))
    return frame.select("id", F.explode(F.array(*cols)).alias("f")).select("id", "f.*")


def percentile_bounds(fit_frame: DataFrame, col: str, lower: float, upper: float) -> tuple[float, float]:
    row = exact_quantiles(fit_frame, col, [lower / 100.0, upper / 100.0]).first()
    return float(row["quantiles"][0]), float(row["quantiles"][1])


def clip(c: Column, lo: float, hi: float) -> Column:
    """Limit to [lo, hi] keeping NULL as NULL (``least`` and ``greatest`` skip NULLs)."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def split_column(seed: int = 42, test_size: float = 0.2, key: str = "id") -> Column:
    """'test' or 'train' from a seeded 64-bit hash of the key alone.

    It does not depend on partitioning or order, and adding films never moves
    existing ones.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000)) / 1_000_000.0
    return F.when(u < test_size, "test").otherwise("train")


def fold_column(n_folds: int, seed: int = 42, key: str = "id") -> Column:
    """A fold number 0..n_folds-1 from a seeded hash of the key."""
    return F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key)), F.lit(n_folds)).cast("int")


# Target transforms and their inverses.
TRANSFORMS = ("raw", "signed_log1p", "asinh", "log_plus_shift")


def transform_target(c: Column, kind: str, shift: float = 0.0) -> Column:
    if kind == "raw":
        return c
    if kind == "signed_log1p":
        return F.signum(c) * F.log1p(F.abs(c))
    if kind == "asinh":
        return F.asinh(c)
    if kind == "log_plus_shift":
        return F.log(c + F.lit(shift))
    raise ValueError(kind)


def inverse_target(c: Column, kind: str, shift: float = 0.0) -> Column:
    if kind == "raw":
        return c
    if kind == "signed_log1p":
        return F.signum(c) * F.expm1(F.abs(c))
    if kind == "asinh":
        return F.sinh(c)
    if kind == "log_plus_shift":
        return F.exp(c) - F.lit(shift)
    raise ValueError(kind)


def default_shift(min_value: float | None) -> float:
    if min_value is None:
        return 0.0
    return 1e-6 - min_value if min_value <= 0 else 0.0
