"""Join strategies agree with each other, and grouped reports bound their lists."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from shopfloor.functions.hashing import row_salt
from shopfloor.operators import aggregates, joins
from shopfloor.plans import reports
from tests.compare import spark_rows


def _fact_and_dim(spark):
    # Hand-built rows: a hot key, a NULL key, an unknown key and a key repeated in the dimension.
    fact = spark.createDataFrame(
        [(i, 1 if i % 3 else 2, f"v{i}") for i in range(60)]
        + [(100, None, "null key"), (101, 99, "unknown key"), (102, 3, "dup dim key")],
        "order_id long, customer_id long, note string",
    )
    dim = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "c1"), (3, "c2"), (4, "unused")], "customer_id long, segment string"
    )
    return fact, dim


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_all_strategies_return_the_same_rows(spark):
    fact, dim = _fact_and_dim(spark)
    plain = joins.inner_join(fact, dim, "customer_id")
    expected = spark_rows(plain)
    assert sum(expected.values()) == 60 + 2  # NULL and unknown keys drop; key 3 doubles
    for strategy in ("broadcast", "shuffle", "salted", "engine", "auto"):
        got = joins.join_dimension(fact, dim, "customer_id", strategy=strategy, buckets=4)
        assert got.columns == plain.columns
        assert spark_rows(got) == expected, strategy


def test_salted_join_is_repeatable_and_spreads_a_hot_key(spark):
    fact, dim = _fact_and_dim(spark)
    salts = fact.where("customer_id = 1").select(row_salt(["order_id", "note"], 8).alias("s"))
    assert salts.distinct().count() > 1
    first = spark_rows(joins.salted_join(fact, dim, "customer_id", buckets=8))
    second = spark_rows(joins.salted_join(fact.repartition(5), dim, "customer_id", buckets=8))
    assert first == second


def test_broadcast_only_under_the_size_limit(spark):
    fact, dim = _fact_and_dim(spark)
    assert joins.payload_bytes(dim) > 0
    small = joins.join_dimension(fact, dim, "customer_id", max_broadcast_bytes=10_000)
    assert "BroadcastHashJoin" in _plan(small)
    large = joins.join_dimension(fact, dim, "customer_id", max_broadcast_bytes=1)
    assert "SortMergeJoin" in _plan(large)


def test_adaptive_skew_join_splits_a_hot_partition(spark):
    fact = spark.range(0, 200_000).select(
        F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 1000).alias("customer_id"),
        F.col("id").alias("order_id"),
    )
    dim = spark.range(0, 1000).select(F.col("id").alias("customer_id"), F.lit("x").alias("segment"))
    conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        joined = joins.skew_join_adaptive(fact, dim, "customer_id")
        assert len(joined.collect()) == 200_000
        final = _plan(joined)
        assert "isFinalPlan=true" in final and "skew=true" in final
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _enriched(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, segment string, order_id long, order_amount decimal(18,2)")


def test_top_customers_keeps_twenty_smallest_and_all_revenue(spark):
    rows = [(7, "VIP", oid, Decimal("1.00")) for oid in range(125, 100, -1)]  # 25 orders
    rows += [(8, None, 5, Decimal("10.00")), (8, None, None, Decimal("15.00"))]  # NULL segment and id
    rows += [(9, "Regular", 1, None)]  # revenue NULL
    rows += [(6, "Loyal", 3, Decimal("25.00"))]  # ties customer 8 on revenue
    out = reports.top_customers(_enriched(spark, rows)).collect()
    assert [r.customer_id for r in out] == [6, 7, 8, 9]
    by_id = {r.customer_id: r for r in out}
    assert by_id[7].sample_order_ids == list(range(101, 121))
    assert by_id[7].customer_revenue == 25.0
    assert by_id[8].sample_order_ids == [5] and by_id[8].customer_revenue == 25.0
    assert by_id[9].customer_revenue is None


def test_top_customers_limits_each_key_before_the_shuffle(spark):
    df = _enriched(spark, [(1, "VIP", i, Decimal("1.00")) for i in range(100)])
    plan = reports.top_customers(df)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_sum_with_sample_on_empty_input_keeps_schema(spark):
    empty = _enriched(spark, [])
    out = reports.top_customers(empty)
    assert out.count() == 0
    assert out.columns == ["customer_id", "segment", "customer_revenue", "sample_order_ids"]


def test_smallest_per_group_keeps_repeats(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (1, 3), (1, None), (2, 9)], "k long, v long")
    got = sorted(tuple(r) for r in aggregates.smallest_per_group(df, ["k"], "v", 2).collect())
    assert got == [(1, 3), (1, 5), (2, 9)]


def test_daily_summary_plan_stays_in_the_jvm(spark, sf001):
    from shopfloor import jobs

    plan = jobs.daily_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,COMPLETED)" in plan
    assert plan.count("BroadcastHashJoin") == 2


def test_star_join_shuffle_sorts_and_merges_both_joins(spark, sf001):
    from shopfloor import jobs

    plan = jobs.star_join_shuffle(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and "BroadcastHashJoin" not in plan


def test_size_check_measures_rows_and_text(spark):
    wide = spark.range(0, 100_000).select(F.col("id").alias("customer_id"), F.lit("x").alias("segment"))
    assert not joins.fits_broadcast(wide, max_bytes=100_000)
    assert joins.fits_broadcast(wide, max_bytes=10_000_000)
    assert joins.payload_bytes(wide) == 100_000 * (16 + 8 + 1)


def test_several_sides_measured_in_one_job(spark):
    a = spark.range(0, 10).select(F.col("id").alias("k"))
    b = spark.range(0, 5).select(F.col("id").alias("k"), F.lit("ab").alias("t"))
    assert joins.payload_bytes_of([a, b]) == [10 * 24, 5 * (24 + 2)]


def test_payload_counts_text_in_bytes(spark):
    df = spark.createDataFrame([("é",), ("ab",)], "t string")
    assert joins.payload_bytes(df) == 2 * 16 + 2 + 2


def test_group_stats_and_sort_desc(spark):
    df = spark.createDataFrame(
        [(1, "Legal", 10), (2, "Legal", None), (3, "Sales", 7), (4, "Sales", 9), (5, None, 3)],
        "id long, department string, salary long",
    )
    stats = aggregates.sort_desc(aggregates.group_stats(df, "department", "salary"), "sum", "department").collect()
    assert [(r[0], r[2], r[3], r[4]) for r in stats] == [("Sales", 16, 8.0, 9), ("Legal", 10, 10.0, 10), (None, 3, 3.0, 3)]
    assert [r.id for r in aggregates.top_k(df, "salary", 2, "id").collect()] == [1, 4]


def test_salted_summary_joins_on_key_and_salt(spark, sf001):
    from shopfloor import jobs

    plan = jobs.salted_daily_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [customer_id" in plan and "_salt" in plan
    assert "Generate explode(" in plan  # the salt list, folded to a constant array
    assert "BroadcastHashJoin" in plan  # the small product dimension is still broadcast
