"""Approximate quantiles and distinct counts stay within their stated errors."""

from __future__ import annotations

import numpy as np

from marquee.plans import catalogue
from tests.conftest import duck_for, sf_dir


def test_approx_quantile_ranks_within_one_percent(spark):
    folder = sf_dir("0.1")
    con = duck_for(folder)
    got = {r["column_name"]: r for r in catalogue.approx_quantiles(spark, folder).collect()}
    for col, row in got.items():
        vals = np.sort(np.array([v for (v,) in con.execute(f"SELECT {col}::DOUBLE FROM movies WHERE {col} IS NOT NULL").fetchall()]))
        n = len(vals)
        assert row["n"] == n
        for p, q in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
            lo, hi = np.searchsorted(vals, q, "left"), np.searchsorted(vals, q, "right")
            assert hi > lo, (col, q)
            assert lo <= p * n + 0.01 * n and hi >= p * n - 0.01 * n, (col, p, q, lo, hi, n)


def test_approx_distinct_within_five_percent(spark):
    folder = sf_dir("0.1")
    con = duck_for(folder)
    exact = {
        "credits.person_id": con.execute("SELECT count(DISTINCT person_id) FROM credits").fetchone()[0],
        "movie_keywords.keyword_id": con.execute("SELECT count(DISTINCT keyword_id) FROM movie_keywords").fetchone()[0],
        "movie_payloads.requested_id": con.execute("SELECT count(DISTINCT requested_id) FROM movie_payloads").fetchone()[0],
    }
    for r in catalogue.approx_distinct_counts(spark, folder).collect():
        assert abs(r["estimate"] - exact[r["column_name"]]) <= 0.05 * exact[r["column_name"]]
