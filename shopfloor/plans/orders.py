"""Cleaning and enriching the order fact for the reports.

``clean_orders`` keeps completed orders, parses the money text and builds
the ``region-order_id`` key, pruning to the eight columns the reports need
before anything is joined or shuffled. ``enrich_orders`` attaches customer
segment and country and product category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.labels import order_key
from shopfloor.functions.money import parse_money
from shopfloor.operators.joins import DEFAULT_BROADCAST_BYTES, join_dimension, payload_bytes_of

COMPLETED = "COMPLETED"

CLEAN_COLUMNS = [
    "order_id",
    "order_key",
    "customer_id",
    "product_id",
    "order_date",
    "region",
    "channel",
    "order_amount",
]

ENRICHED_COLUMNS = CLEAN_COLUMNS + ["segment", "country", "category"]


def keep_status(orders: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Rows whose status equals ``status`` exactly; NULL status drops."""
    return orders.where(F.col("status") == F.lit(status))


def clean_orders(orders: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Completed orders with ``order_amount`` (exact decimal) and ``order_key``.

    The status filter sits on the raw scan, so it reaches the Parquet reader
    as a pushed filter, and only the eight report columns survive.
    """
    return keep_status(orders, status).select(
        "order_id",
        order_key("region", "order_id").alias("order_key"),
        "customer_id",
        "product_id",
        "order_date",
        "region",
        "channel",
        parse_money("order_amount_raw").alias("order_amount"),
    )


CUSTOMER_ATTRIBUTES = ["segment", "country"]
PRODUCT_ATTRIBUTES = ["category"]


def customer_attributes(customers: DataFrame, columns=CUSTOMER_ATTRIBUTES) -> DataFrame:
    """The customer key with the attributes the reports attach."""
    return customers.select("customer_id", *columns)


def product_attributes(products: DataFrame, columns=PRODUCT_ATTRIBUTES) -> DataFrame:
    """The product key with the attribute the reports attach."""
    return products.select("product_id", *columns)


def enrich_orders(
    clean: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    strategy: str = "auto",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    customer_strategy: str | None = None,
    buckets: int = 8,
    customer_columns=CUSTOMER_ATTRIBUTES,
    product_columns=PRODUCT_ATTRIBUTES,
) -> DataFrame:
    """Attach ``segment``, ``country`` and ``category``; orphan orders drop.

    Each dimension is pruned to its key and the attributes used, then joined
    with ``strategy`` (``auto``: broadcast when proven small, else shuffle).
    ``customer_strategy`` overrides the strategy of the customer join, for
    example ``salted`` for a hot customer key. Other attribute lists attach
    other dimension columns in place of the report ones.
    """
    cust = customer_attributes(customers, customer_columns)
    prod = product_attributes(products, product_columns)
    cust_strategy, prod_strategy = customer_strategy or strategy, strategy
    auto = [d for d, s in ((cust, cust_strategy), (prod, prod_strategy)) if s == "auto"]
    if auto:
        # Measure every dimension that needs a decision in one job.
        fits = dict(zip(map(id, auto), [b <= max_broadcast_bytes for b in payload_bytes_of(auto)]))
        if cust_strategy == "auto":
            cust_strategy = "broadcast" if fits[id(cust)] else "shuffle"
        if prod_strategy == "auto":
            prod_strategy = "broadcast" if fits[id(prod)] else "shuffle"
    with_customers = join_dimension(clean, cust, "customer_id", strategy=cust_strategy, buckets=buckets)
    with_products = join_dimension(with_customers, prod, "product_id", strategy=prod_strategy)
    return with_products.select(*CLEAN_COLUMNS, *customer_columns, *product_columns)


def enriched_orders(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    **join_options,
) -> DataFrame:
    """Raw orders to enriched completed orders in one call."""
    return enrich_orders(clean_orders(orders), customers, products, **join_options)
