"""One discover page at a time gives the same films as the published pages."""

from __future__ import annotations

import pytest

from marquee.operators import prepare as P
from marquee.sources.catalog import Catalog
from tests.conftest import sf_dir


def test_single_pages_match_the_published_ones(spark):
    cat = Catalog(spark, sf_dir("0.01"))
    tables = cat.movies, cat.movie_genres, cat.genres
    pages = P.discover_pages(*tables).toPandas()
    year = int(pages["release_year"].mode()[0])
    for sort_by in ("release_date.desc", "title.asc"):
        published = pages[(pages["release_year"] == year) & pages["genre_api_id"].isna() & (pages["sort_by"] == sort_by) & (pages["page"] == 1)]
        single = P.discover(*tables, year, [], sort_by=sort_by).toPandas()
        assert list(single.sort_values("position")["id"]) == list(published.sort_values("position")["movie_id"])
    with pytest.raises(ValueError):
        P.discover(*tables, year, [], sort_by="budget")
