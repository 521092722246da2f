"""Products that the same customers buy."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.operators.joins import broadcast_if_small
from shopfloor.operators.layout import materialize, release

MIN_SHARE = 0.001


def _largest_baskets(baskets: DataFrame, most: int) -> tuple[int, int]:
    """A basket size that at most ``most`` customers exceed, and how many do.

    Collects one row per basket size, of which there are no more than products.
    """
    sizes = baskets.groupBy("n_products").agg((F.count("*") / F.col("n_products")).cast("long").alias("customers"))
    above = 0
    for size, customers in sizes.orderBy(F.desc("n_products")).collect():
        if above + customers > most:
            return size, above
        above += customers
    return 0, above


def bought_together(spark: SparkSession, orders: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of products that ``min_share`` of all buyers, and at least two, bought both of.

    Counts are exact; ``lift`` says how much more often than by chance a pair
    is bought. Products with too few buyers are left out before any pairs are
    made. The customers with the most products, up to half the buyers that a
    pair needs, make no pairs either: a pair that they could lift over the bar
    has the other half among the rest, so they are only counted for those.
    """
    bought = orders.where("status = 'COMPLETED' and customer_id is not null and product_id is not null")
    bought, bought_path = materialize(spark, bought.select("customer_id", "product_id").distinct(), "customer-products")
    buyers = bought.agg(F.count_distinct("customer_id")).first()[0]
    least = max(2, math.ceil(Decimal(str(min_share)) * buyers))

    products = bought.groupBy("product_id").agg(F.count("*").alias("customers")).where(F.col("customers") >= least)
    products, _ = materialize(spark, products, "frequent-products")
    listed = broadcast_if_small(products)
    basket = F.count("*").over(Window.partitionBy("customer_id"))
    baskets = bought.join(listed.select("product_id"), "product_id").withColumn("n_products", basket)
    baskets, _ = materialize(spark, baskets, "baskets")
    release(spark, bought_path)

    size, n_large = _largest_baskets(baskets, least // 2)
    usual = baskets.where(F.col("n_products") <= size)
    large = baskets.where(F.col("n_products") > size)
    first = usual.select("customer_id", F.col("product_id").alias("product_a"))
    second = usual.select("customer_id", F.col("product_id").alias("product_b"))
    pairs = (
        first.join(second, "customer_id").where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count("*").alias("usual")).where(F.col("usual") >= least - n_large)
    )
    pairs, _ = materialize(spark, pairs, "likely-pairs")
    more = (
        pairs.join(large.select("customer_id", F.col("product_id").alias("product_a")), "product_a")
        .join(large.select("customer_id", F.col("product_id").alias("product_b")), ["customer_id", "product_b"])
        .groupBy("product_a", "product_b").agg(F.count("*").alias("more"))
    )
    both = F.col("usual") + F.coalesce("more", F.lit(0))
    a = listed.select(F.col("product_id").alias("product_a"), F.col("customers").alias("customers_a"))
    b = listed.select(F.col("product_id").alias("product_b"), F.col("customers").alias("customers_b"))
    return (
        pairs.join(more, ["product_a", "product_b"], "left").withColumn("customers_both", both)
        .where(F.col("customers_both") >= least).join(a, "product_a").join(b, "product_b")
        .select(
            "product_a", "product_b", "customers_a", "customers_b", "customers_both",
            (F.col("customers_both").cast("double") * buyers / (F.col("customers_a").cast("double") * F.col("customers_b"))).alias("lift"),
        )
    )
