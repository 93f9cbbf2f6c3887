"""Each job that has a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from marquee.plans import JOBS
from marquee.plans import reference_sql
from tests.conftest import assert_frames_match, sf_dir

NAMES = [n for n in reference_sql.available() if n in JOBS]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("sf", ["0.01"])
def test_job_matches_sql(spark, name, sf):
    folder = sf_dir(sf)
    assert_frames_match(JOBS[name](spark, folder), reference_sql.load(name), folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_rows(spark, name):
    from tests.conftest import DATA_DIR
    folder = str(DATA_DIR / "odd")
    assert_frames_match(JOBS[name](spark, folder), reference_sql.load(name), folder)
