"""De-duplication, upserts, skew profiles and approximate statistics against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopfloor import jobs
from shopfloor.operators import approx, profile
from shopfloor.sources import tables


def _orders_pd(spark, tables_dir) -> pd.DataFrame:
    return tables.orders_raw(spark, tables_dir).toPandas()


def test_latest_versions_brute_force(spark, odd):
    pdf = _orders_pd(spark, odd).dropna(subset=["order_id"])
    last = pdf.groupby("order_id")["ingest_ts"].max()
    got = jobs.latest_order_versions(spark, odd).toPandas()
    assert len(got) == len(last)
    assert (got.set_index("order_id")["ingest_ts"].sort_index() == last.sort_index()).all()


def test_key_skew_profile_brute_force(spark, odd):
    pdf = _orders_pd(spark, odd)
    counts = pdf["customer_id"].value_counts(dropna=False)
    median = float(np.median(counts.values))
    got = jobs.key_skew_profile(spark, odd).toPandas()
    top = got.iloc[0]
    assert top.customer_id == counts.index[0] == 1
    assert top.row_count == counts.iloc[0]
    assert abs(top.share - counts.iloc[0] / len(pdf)) < 1e-12
    assert abs(top.ratio_to_median - counts.iloc[0] / median) < 1e-9
    assert 0.05 < top.share < 0.2


def test_partition_skew_profile_sees_the_hot_key(spark, odd):
    out = jobs.partition_skew_profile(spark, odd).first()
    top = jobs.key_skew_profile(spark, odd).first()
    assert out.bucket_count == 200
    assert out.max_rows >= top.row_count
    assert out.skewed is True


def test_partition_skew_profile_counts_empty_buckets(spark):
    df = spark.createDataFrame([(1,)] * 50, "customer_id long")
    out = profile.partition_skew_profile(spark, df, "customer_id", 10).first()
    assert (out.max_rows, out.median_rows, out.max_to_median, out.skewed) == (50, 0.0, None, True)


def test_heavy_hitters_are_exact_for_candidates(spark, odd):
    pdf = _orders_pd(spark, odd).dropna(subset=["customer_id"])
    counts = pdf["customer_id"].value_counts()
    must = set(counts[counts >= 0.01 * len(pdf)].index)
    got = jobs.approx_heavy_hitters(spark, odd).toPandas()
    assert must <= set(got.customer_id)
    assert all(counts[k] >= 0.005 * len(pdf) for k in got.customer_id)
    for r in got.itertuples():
        assert abs(r.est_count - counts[r.customer_id]) <= 0.001 * len(pdf)


def test_key_quantiles_rank_error(spark, odd):
    pdf = _orders_pd(spark, odd).dropna(subset=["customer_id"])
    counts = np.sort(pdf["customer_id"].value_counts().values)
    got = jobs.approx_key_quantiles(spark, odd).first()
    assert got.key_count == len(counts) and got.max_count == counts[-1]
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        lo, hi = np.searchsorted(counts, v, "left"), np.searchsorted(counts, v, "right")
        target = q * len(counts)
        assert v in counts
        assert lo - 0.01 * len(counts) <= target <= hi + 0.01 * len(counts)


def test_approx_distinct_customers_within_bounds(spark, sf001):
    approx_df = jobs.approx_distinct_customers(spark, sf001)
    exact = jobs.daily_summary(spark, sf001)
    keys = ["order_date", "region", "category", "channel"]
    both = approx_df.join(exact, [approx_df[k].eqNullSafe(exact[k]) for k in keys]).toPandas()
    assert len(both) == exact.count()
    rel = (both.approx_customers - both.distinct_customers).abs() / both.distinct_customers
    assert (rel <= 0.25).all() and (rel <= 0.10).mean() >= 0.95
    assert (both[both.distinct_customers == 1].approx_customers == 1).all()


def test_approx_distinct_on_large_groups(spark):
    df = spark.range(0, 400_000).select((F.col("id") % 4).alias("g"), (F.col("id") % 90_000).alias("c"))
    got = approx.key_count_quantiles(df, "c").first()
    assert got.key_count == 90_000
    est = df.groupBy("g").agg(F.approx_count_distinct("c", 0.025).alias("n")).collect()
    # 90,000 is a multiple of 4, so each group holds the 22,500 values congruent to it.
    assert all(abs(r.n - 22_500) / 22_500 < 0.10 for r in est)


def test_duplicate_orders_report_brute_force(spark, odd):
    pdf = _orders_pd(spark, odd).dropna(subset=["order_id"])
    rows = pdf.groupby("order_id").size()
    got = jobs.duplicate_orders_report(spark, odd).toPandas().set_index("order_id")
    assert set(got.index) == set(rows[rows >= 2].index)
    assert (got.row_count == rows[got.index]).all()


def test_monthly_customers_from_merged_sketches(spark, sf001):
    approx_df = jobs.approx_monthly_customers(spark, sf001)
    exact = jobs.monthly_region_revenue(spark, sf001)
    keys = ["month", "region"]
    both = approx_df.join(exact, [approx_df[k].eqNullSafe(exact[k]) for k in keys]).toPandas()
    assert len(both) == exact.count() == approx_df.count()
    rel = (both.approx_customers - both.distinct_customers).abs() / both.distinct_customers
    assert (rel <= 0.10).all()
