"""Monthly summaries: right quartiles and counts, and the same when months are added one at a time."""

from __future__ import annotations

import datetime as dt
import json
from marquee.plans import ingest
from marquee.sources.catalog import Catalog
from tests.conftest import sf_dir


def test_quartiles_follow_the_landed_values(spark):
    folder = sf_dir("0.01")
    got = ingest.running_catalogue_profile(spark, folder).toPandas()
    rows = ingest.parse_movie_payloads(spark, folder).join(
        Catalog(spark, folder).movie_payloads.select("payload_id", "landed_at").distinct(), "payload_id").toPandas()
    month = rows["landed_at"].dt.to_period("M").dt.start_time.dt.date
    assert len(got) == 6 * month.nunique()
    for r in got.itertuples():
        known = rows[month <= r.month].dropna(subset=[r.column_name])
        values = known[r.column_name].astype(float)
        assert r.n == len(values)
        assert abs(r.n_movies - known["api_id"].nunique()) <= 0.05 * known["api_id"].nunique()
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            slack = 0.01 * r.n + 1
            assert (values == q).any() and (values < q).sum() - slack <= p * r.n <= (values <= q).sum() + slack
