"""Column profiles and weekly customer estimates against plain SQL."""

from __future__ import annotations

import pytest

from shopfloor import jobs
from tests.conftest import duckdb_for


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_column_profiles(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duckdb_for(path)
    rows = jobs.raw_zone_profile(spark, path).collect()
    assert len(rows) == 26
    for r in rows:
        table, column = r["table_name"], r["column_name"]
        total, known, distinct, low, high = con.execute(
            f"SELECT COUNT(*), COUNT({column}), COUNT(DISTINCT {column}), MIN({column}), MAX({column}) FROM {table}"
        ).fetchone()
        top = con.execute(
            f"SELECT COUNT(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY 1 DESC LIMIT 1"
        ).fetchone()
        assert (r["row_count"], r["null_count"], r["distinct_count"]) == (total, total - known, distinct), column
        assert r["top_count"] == (top[0] if top else 0), column
        if low is None or isinstance(low, str):
            assert (r["min_value"], r["max_value"]) == (low, high), column


def test_weekly_customers_are_near_exact_counts(spark, sf001):
    exact = duckdb_for(sf001).sql("""
        SELECT CAST(date_trunc('week', order_date) AS DATE), region, COUNT(DISTINCT customer_id) FROM orders_raw
        WHERE status = 'COMPLETED' AND customer_id IN (SELECT customer_id FROM customers_raw)
          AND product_id IN (SELECT product_id FROM products_raw) GROUP BY 1, 2
    """).fetchall()
    got = {(r["week_start"], r["region"]): r["approx_customers"] for r in jobs.weekly_region_customers(spark, sf001).collect()}
    assert got.keys() == {(w, r) for w, r, _ in exact}
    assert all(abs(got[w, r] - n) <= max(1, 0.25 * n) for w, r, n in exact)
    assert sum(abs(got[w, r] - n) <= max(1, 0.1 * n) for w, r, n in exact) >= 0.9 * len(exact)
