"""Revenue reports over enriched completed orders.

Money is summed exactly as ``decimal`` and converted to ``double`` only in
the report column. ``order_count`` counts rows with a non-NULL order id, so
a completed order whose amount is unreadable still counts but adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions.hashing import hash_bucket
from shopfloor.functions.money import parse_money, to_report_double
from shopfloor.operators.aggregates import sum_with_sample, top_k
from shopfloor.operators.scores import score_column, score_starts
from shopfloor.plans.orders import keep_status
from shopfloor.sources.files import write_parquet_partitioned

SUMMARY_KEYS = ["order_date", "region", "category", "channel"]
CUSTOMER_KEYS = ["customer_id", "segment"]
SAMPLE_IDS = 20

# Relative standard error of the approximate distinct-customer count.
APPROX_RSD = 0.025


def _revenue_aggs(with_customers: bool = True) -> list:
    aggs = [
        to_report_double(F.sum("order_amount")).alias("total_revenue"),
        F.count("order_id").alias("order_count"),
    ]
    if with_customers:
        aggs.append(F.count_distinct("customer_id").alias("distinct_customers"))
    return aggs


def daily_summary(enriched: DataFrame) -> DataFrame:
    """Revenue, order count and distinct customers per date, region, category, channel."""
    return enriched.groupBy(*SUMMARY_KEYS).agg(*_revenue_aggs())


def approx_daily_summary(enriched: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """The daily summary's groups with distinct customers estimated by HyperLogLog++.

    Each group keeps a fixed-size sketch instead of a set of ids, so the
    distinct count needs no second shuffle on (group, customer).
    """
    return enriched.groupBy(*SUMMARY_KEYS).agg(
        F.count("order_id").alias("order_count"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
    )


# log2 of the HyperLogLog sketch size: 2**12 buckets, about 1.6% relative error.
SKETCH_LG_K = 12


def daily_customer_sketches(enriched: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per daily-summary group, a mergeable HyperLogLog sketch of its customers.

    Sketches are small fixed-size binaries; stored beside the daily summary,
    they let any coarser period's distinct customers be estimated by merging
    them, without rereading orders.
    """
    return enriched.groupBy(*SUMMARY_KEYS).agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("customer_sketch")
    )


def monthly_customers_from_sketches(sketches: DataFrame) -> DataFrame:
    """Approximate distinct customers per month and region, from merged daily sketches."""
    return (
        sketches.withColumn("month", F.trunc("order_date", "month"))
        .groupBy("month", "region")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).alias("approx_customers"))
    )


def weekly_customers_from_sketches(sketches: DataFrame) -> DataFrame:
    """Approximate distinct customers per week (named by its Monday) and region, from merged daily sketches."""
    return (
        sketches.withColumn("week_start", F.trunc("order_date", "week"))
        .groupBy("week_start", "region")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).alias("approx_customers"))
    )


def customer_activity(completed: DataFrame) -> DataFrame:
    """Last order date, number of orders and exact revenue per customer of cleaned orders."""
    return completed.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count("order_id").alias("order_count"),
        F.sum("order_amount").alias("revenue"),
    )


def rfm_scores(activity: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for recency, frequency and revenue; reads ``activity`` several times."""
    rated = {"recency_score": "last_order_date", "frequency_score": "order_count", "monetary_score": "revenue"}
    return activity.select(
        "customer_id", "last_order_date", "order_count", to_report_double(F.col("revenue")).alias("customer_revenue"),
        *[score_column(column, score_starts(activity, column)).alias(name) for name, column in rated.items()],
    )


def month_end_restatement(orders: DataFrame) -> DataFrame:
    """Completed orders and revenue per order month and region, at month end and now.

    An order's state at a moment is its last row that had landed before; of
    rows that landed together, the lowest in column order. Late rows and
    corrections make the two sides differ.
    """
    rest = [c for c in orders.columns if c not in ("order_id", "ingest_ts")]
    states = (
        orders.where(F.col("order_id").isNotNull()).groupBy("order_id", "ingest_ts")
        .agg(F.min(F.struct(*rest)).alias("row")).select("order_id", "ingest_ts", "row.*")
        .withColumn("replaced", F.lead("ingest_ts").over(Window.partitionBy("order_id").orderBy("ingest_ts")))
    )
    month_end = F.add_months("month", 1).cast("timestamp_ntz")
    counted = (
        keep_status(states).where(F.col("order_date").isNotNull())
        .withColumn("month", F.trunc("order_date", "month"))
        .withColumn("amount", parse_money("order_amount_raw"))
        .withColumn("current", F.col("replaced").isNull())
        .withColumn("closed", (F.col("ingest_ts") < month_end) & (F.col("current") | (F.col("replaced") >= month_end)))
        .where("current or closed")
    )
    sums = counted.groupBy("month", "region").agg(*[
        out for side in ("closed", "current") for out in (
            F.count_if(side).alias(f"{side}_orders"),
            F.coalesce(F.sum(F.when(F.col(side), F.col("amount"))), F.lit(0)).alias(side),
        )
    ])
    return sums.select(
        "month", "region",
        "closed_orders", to_report_double(F.col("closed")).alias("closed_revenue"),
        "current_orders", to_report_double(F.col("current")).alias("current_revenue"),
        to_report_double(F.col("current") - F.col("closed")).alias("revenue_change"),
    )


def monthly_region_revenue(enriched: DataFrame) -> DataFrame:
    """Revenue, orders and distinct customers per calendar month and region."""
    return (
        enriched.withColumn("month", F.trunc("order_date", "month"))
        .groupBy("month", "region")
        .agg(*_revenue_aggs())
    )


def segment_revenue_summary(enriched: DataFrame) -> DataFrame:
    """Revenue, orders and distinct customers per exact segment text."""
    return enriched.groupBy("segment").agg(*_revenue_aggs())


def category_revenue_ranking(enriched: DataFrame) -> DataFrame:
    """Revenue and orders per category with a competition rank, highest first.

    The rank window runs over the per-category totals, one row per category.
    """
    totals = enriched.groupBy("category").agg(*_revenue_aggs(with_customers=False))
    rank = Window.orderBy(F.col("total_revenue").desc_nulls_last())
    return (
        totals.withColumn("revenue_rank", F.rank().over(rank))
        .select("category", "total_revenue", "order_count", "revenue_rank")
        .orderBy("revenue_rank", "category")
    )


def channel_payment_mix(orders: DataFrame) -> DataFrame:
    """Completed orders and revenue per channel and payment method, from the fact alone."""
    completed = keep_status(orders).select(
        "channel",
        "payment_method",
        "order_id",
        parse_money("order_amount_raw").alias("order_amount"),
    )
    return completed.groupBy("channel", "payment_method").agg(
        F.count("order_id").alias("order_count"),
        to_report_double(F.sum("order_amount")).alias("total_revenue"),
    )


def customer_signup_cohorts(enriched_with_signup: DataFrame) -> DataFrame:
    """Revenue and active customers by signup year and order year."""
    return (
        enriched_with_signup.withColumn("signup_year", F.year("signup_date"))
        .withColumn("order_year", F.year("order_date"))
        .groupBy("signup_year", "order_year")
        .agg(
            to_report_double(F.sum("order_amount")).alias("total_revenue"),
            F.count_distinct("customer_id").alias("distinct_customers"),
        )
    )


def _customer_order(df: DataFrame) -> DataFrame:
    return df.orderBy(
        F.col("customer_revenue").desc_nulls_last(),
        F.col("customer_id").asc(),
        F.col("segment").asc_nulls_first(),
    )


def top_customers(enriched: DataFrame, n: int = SAMPLE_IDS) -> DataFrame:
    """Customers ranked by revenue, each with its ``n`` smallest order ids.

    Revenue covers every order; the id sample is bounded per key on both
    sides of the shuffle, so a customer with millions of orders costs no
    more memory than one with twenty.
    """
    ranked = sum_with_sample(
        enriched,
        CUSTOMER_KEYS,
        amount="order_amount",
        sample_of="order_id",
        n=n,
        total_name="customer_revenue",
        sample_name="sample_order_ids",
    )
    return _customer_order(
        ranked.select(
            "customer_id",
            "segment",
            to_report_double(F.col("customer_revenue")).alias("customer_revenue"),
            "sample_order_ids",
        )
    )


def customer_revenue(enriched: DataFrame) -> DataFrame:
    """Exact revenue per (customer_id, segment), without id lists."""
    return enriched.groupBy(*CUSTOMER_KEYS).agg(
        to_report_double(F.sum("order_amount")).alias("customer_revenue")
    )


def top_customers_preview(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue customers, as a per-task top-k merge."""
    return top_k(
        customer_revenue(enriched),
        "customer_revenue",
        k,
        F.col("customer_id").asc(),
        F.col("segment").asc_nulls_first(),
    )


def vip_customers(enriched: DataFrame, n: int = SAMPLE_IDS, segment: str = "VIP") -> DataFrame:
    """The top-customers report for one segment; the filter runs before aggregating."""
    return top_customers(enriched.where(F.col("segment") == F.lit(segment)), n)


def top_customers_full(enriched: DataFrame) -> DataFrame:
    """Customers ranked by revenue with every order id, no cap.

    This is the unbounded variant: one array per customer holding all its
    ids, built from partial lists but finished in one task per customer.
    ``customer_order_bridge`` is the scalable form of the same information.
    """
    ranked = enriched.groupBy(*CUSTOMER_KEYS).agg(
        to_report_double(F.sum("order_amount")).alias("customer_revenue"),
        F.array_sort(F.collect_list("order_id")).alias("all_order_ids"),
    )
    return _customer_order(ranked)


def customer_order_bridge(enriched: DataFrame) -> DataFrame:
    """Distinct ``(order_id, customer_id)`` pairs, the row-level replacement of id lists."""
    return enriched.where(F.col("order_id").isNotNull()).select("order_id", "customer_id").distinct()


def revenue_cube(enriched: DataFrame) -> DataFrame:
    """Revenue, orders and distinct customers for every subset of month, region, category and channel.

    Rows first fold to one per combination and customer, so the sixteen
    groupings repeat those instead of every order.
    """
    keys = ["month", "region", "category", "channel"]
    folded = (
        enriched.withColumn("month", F.trunc("order_date", "month")).groupBy(*keys, "customer_id")
        .agg(F.sum("order_amount").alias("amount"), F.count("order_id").alias("orders"))
    )
    named = F.concat_ws(",", *[F.when(F.grouping(k) == 0, F.lit(k)) for k in keys])
    return folded.cube(*keys).agg(
        named.alias("grouped_by"),
        to_report_double(F.sum("amount")).alias("total_revenue"),
        F.sum("orders").alias("order_count"),
        F.count_distinct("customer_id").alias("distinct_customers"),
    ).select("grouped_by", *keys, "total_revenue", "order_count", "distinct_customers")


# Folders of the stored customer-order bridge; a lookup reads one of them.
BRIDGE_BUCKETS = 64


def write_bridge(bridge: DataFrame, path: str, buckets: int = BRIDGE_BUCKETS) -> None:
    """Store the customer-order bridge in folders by customer, sorted inside each file."""
    placed = bridge.withColumn("bucket", hash_bucket(["customer_id"], buckets))
    write_parquet_partitioned(placed, path, ["bucket"], ["customer_id", "order_id"])


def orders_of_customer(
    spark: SparkSession, path: str, customer_id: int | None, buckets: int = BRIDGE_BUCKETS
) -> DataFrame:
    """All bridge rows of one customer, from the one folder that can hold them."""
    wanted = F.lit(customer_id).cast("long")
    stored = spark.read.schema("order_id long, customer_id long, bucket int").parquet(path)
    return stored.where((F.col("bucket") == hash_bucket([wanted], buckets)) & (F.col("customer_id") == wanted)).drop("bucket")


def top_products(enriched: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` products with the most completed revenue."""
    totals = enriched.groupBy("product_id", "category").agg(
        to_report_double(F.sum("order_amount")).alias("total_revenue"),
        F.count("order_id").alias("order_count"),
    )
    return top_k(
        totals,
        "total_revenue",
        k,
        F.col("product_id").asc(),
        F.col("category").asc_nulls_first(),
    )
