"""Estimates from small summaries that are stored once and merged later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.money import parse_money
from shopfloor.plans.orders import keep_status

# Of a quantile summary: about 0.2 % error in rank.
QUANTILE_K = 2000
# log2 of the customers that a set summary keeps; below that number it is exact.
SET_LG_K = 15


def daily_value_sketches(orders: DataFrame, k: int = QUANTILE_K) -> DataFrame:
    """Per order date and region of completed orders, a mergeable summary of their amounts."""
    amounts = keep_status(orders).select("order_date", "region", parse_money("order_amount_raw").cast("double").alias("amount"))
    return amounts.where("amount is not null").groupBy("order_date", "region").agg(
        F.count("*").alias("order_count"), F.kll_sketch_agg_double("amount", k).alias("amounts")
    )


def monthly_value_percentiles(sketches: DataFrame, k: int = QUANTILE_K) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order value per month and region, from daily summaries alone."""
    months = sketches.groupBy(F.trunc("order_date", "month").alias("month"), "region").agg(
        F.sum("order_count").alias("order_count"), F.kll_merge_agg_double("amounts", k).alias("amounts")
    )
    ranks = {"median_value": 0.5, "p90_value": 0.9, "p99_value": 0.99}
    return months.select(
        "month", "region", "order_count",
        *[F.kll_sketch_get_quantile_double("amounts", F.lit(q)).alias(name) for name, q in ranks.items()],
    )


def category_customers(orders: DataFrame, products: DataFrame, lg_k: int = SET_LG_K) -> DataFrame:
    """Per product category, a summary of the customers with a completed order in it.

    Copies are folded first, so that neither a busy customer nor a viral
    product reaches the join more than once for each pair of them.
    """
    bought = keep_status(orders).select("product_id", "customer_id").where("customer_id is not null").distinct()
    kinds = products.select("product_id", "category").where("category is not null").distinct()
    return bought.join(kinds, "product_id").groupBy("category").agg(F.theta_sketch_agg("customer_id", lg_k).alias("customers"))


def shared_customers(summaries: DataFrame) -> DataFrame:
    """Estimated customers of each two categories, and of both, from the stored summaries alone."""
    a = summaries.select(F.col("category").alias("category_a"), F.col("customers").alias("a"))
    b = summaries.select(F.col("category").alias("category_b"), F.col("customers").alias("b"))
    return a.join(b, F.col("category_a") < F.col("category_b")).select(
        "category_a", "category_b",
        F.theta_sketch_estimate("a").alias("customers_a"), F.theta_sketch_estimate("b").alias("customers_b"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("customers_both"),
    )
