"""Every job with reference SQL returns the same rows as DuckDB on the raw tables."""

from __future__ import annotations

import pytest

from shopfloor import jobs, sqlref
from tests.compare import diff
from tests.conftest import duckdb_for

NAMES = sqlref.available("shopfloor")

# The star-schema generator writes 2,000 files; it runs at the smallest scale only.
SLOW = {"generate_star_schema"}


@pytest.mark.parametrize("name", [n for n in NAMES if n not in SLOW])
def test_matches_sql_sf001(spark, sf001, name):
    con = duckdb_for(sf001)
    result = getattr(jobs, name)(spark, sf001)
    assert diff(result, con, sqlref.load("shopfloor", name)) is None


@pytest.mark.parametrize("name", [n for n in NAMES if n not in SLOW])
def test_matches_sql_odd_rows(spark, odd, name):
    con = duckdb_for(odd)
    result = getattr(jobs, name)(spark, odd)
    assert diff(result, con, sqlref.load("shopfloor", name)) is None
