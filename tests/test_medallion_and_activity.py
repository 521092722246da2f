"""Batches through the medallion tables, looking back in time, and stored summaries, on small invented orders."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopfloor import jobs, schemas
from shopfloor.plans import activity, sketched
from shopfloor.sources import files, tables

DAY = dt.datetime(2024, 3, 1, 10)


def order(order_id, day=0, landed=0, status="COMPLETED", amount="$10", customer=1, product=1, region="EU", price=1.0, hour=0):
    at = DAY + dt.timedelta(days=day, hours=hour) if day is not None else None
    return (order_id, customer, product, at.date() if at else None, at, region, "web", "cod", status, 1, price, 0.0, amount,
            DAY + dt.timedelta(days=100, hours=landed))


def orders_of(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDERS_RAW)


@pytest.fixture
def dimensions(spark):
    customers = spark.createDataFrame([(c, None, None, "EU", None, "Regular") for c in (1, 2, 3)], schemas.CUSTOMERS_RAW)
    products = spark.createDataFrame([(1, "a", "Toys", None, None, None), (2, "b", "Home", None, None, None)], schemas.PRODUCTS_RAW)
    return customers, products


def data_files(root: str) -> dict[str, set[str]]:
    found = defaultdict(set)
    for folder, _, names in os.walk(root):
        found[os.path.basename(folder)] |= {n for n in names if n.endswith(".parquet")}
    return {k: v for k, v in found.items() if v}


def test_previous_price(spark):
    rows = [
        order(1, 0, price=5.0), order(2, 0, price=6.0), order(2, 0, price=7.0), order(3, 0, price=None, hour=1),
        order(4, 70, price=8.5), order(5, 70, product=None), order(6, None), order(7, 200, price=1.0, product=2), order(None, 71, price=9.0),
        order(8, 72, price=None),
    ]
    got = activity.previous_price_change(orders_of(spark, rows)).collect()
    found = sorted(((r["order_id"] or 0), r["unit_price"], r["previous_price"], r["price_change"]) for r in got if r["order_id"] != 2)
    assert found == [
        (0, 9.0, 8.5, 0.5), (1, 5.0, None, None), (3, None, 7.0, None), (4, 8.5, 7.0, 1.5), (5, 1.0, None, None), (6, 1.0, None, None),
        (7, 1.0, None, None), (8, None, 9.0, None),
    ]
    assert len(got) == len(rows)


def test_sessions_end_after_exactly_the_gap(spark):
    rows = [order(1, 0), order(1, 0), order(2, 29, hour=23), order(None, 59, hour=23), order(3, 60), order(4, 200, hour=5), order(5, None), order(6, 1, customer=None)]
    got = activity.customer_sessions(orders_of(spark, rows)).orderBy("session_start").collect()
    at = [DAY + dt.timedelta(days=d, hours=h) for d, h in ((0, 0), (29, 23), (59, 23), (60, 0), (200, 5))]
    assert [tuple(r) for r in got] == [(1, at[0], at[1], 2, None), (1, at[2], at[3], 1, 30), (1, at[4], at[4], 1, 140)]


def test_value_percentiles_keep_their_rank_error(spark, sf001):
    got = jobs.order_value_percentiles(spark, sf001).collect()
    kept = jobs.clean_orders(spark, sf001).where("order_amount is not null").select(
        F.trunc("order_date", "month").alias("month"), "region", F.col("order_amount").cast("double").alias("v")).collect()
    groups = defaultdict(list)
    for r in kept:
        groups[r["month"], r["region"]].append(r["v"])
    assert {(r["month"], r["region"]): r["order_count"] for r in got} == {k: len(v) for k, v in groups.items()}
    for r in got:
        values = groups[r["month"], r["region"]]
        slack = max(0.005, 1 / len(values)) + 1e-9
        for q, v in ((0.5, r["median_value"]), (0.9, r["p90_value"]), (0.99, r["p99_value"])):
            assert sum(x < v for x in values) / len(values) <= q + slack
            assert sum(x <= v for x in values) / len(values) >= q - slack


def test_shared_customers_are_close_to_exact(spark, sf001):
    orders, _, products = tables.star_tables(spark, sf001)
    kinds = defaultdict(set)
    for r in products.where("category is not null").collect():
        kinds[r["product_id"]].add(r["category"])
    buyers = defaultdict(set)
    for r in orders.where("status = 'COMPLETED' and customer_id is not null").collect():
        for kind in kinds.get(r["product_id"], ()):
            buyers[kind].add(r["customer_id"])
    # A small summary, so that it has to estimate.
    got = sketched.shared_customers(sketched.category_customers(orders, products, lg_k=10)).collect()
    assert {(r["category_a"], r["category_b"]) for r in got} == {(a, b) for a in buyers for b in buyers if a < b}
    for r in got:
        a, b = buyers[r["category_a"]], buyers[r["category_b"]]
        slack = max(1, 0.12 * len(a | b))
        assert abs(r["customers_a"] - len(a)) <= slack and abs(r["customers_b"] - len(b)) <= slack
        assert abs(r["customers_both"] - len(a & b)) <= slack


def test_reads_by_region_and_date_open_only_matching_folders(spark, odd, scratch):
    summary = jobs.daily_summary(spark, odd).where("order_date < date'2021-03-01'")
    files.write_parquet_partitioned(summary, scratch, ["region", "order_date"], tasks=4)
    back = files.read_partitioned(spark, scratch, schemas.DAILY_SUMMARY, ["region", "order_date"])
    assert back.count() == summary.count()
    wanted = summary.where("region = 'EU'").groupBy("order_date").count().orderBy("order_date").first()
    # Files made unreadable for the test: those of all other folders.
    for folder, _, names in os.walk(scratch):
        if not folder.endswith(f"region=EU/order_date={wanted['order_date']}"):
            for name in names:
                open(os.path.join(folder, name), "wb").close()
    some = back.where((F.col("region") == "EU") & (F.col("order_date") == F.lit(wanted["order_date"])))
    assert len(some.collect()) == wanted["count"]
    with pytest.raises(Exception):
        back.collect()
