"""Reports that follow products and customers through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.operators.asof import last_before
from shopfloor.operators.layout import materialize

SESSION_GAP = "INTERVAL 30 DAYS"
ACTIVE_DAYS = {"customers_1d": 1, "customers_7d": 7, "customers_28d": 28}


def previous_price_change(orders: DataFrame) -> DataFrame:
    """Each order row with the last price paid earlier for its product, and the change since.

    Orders of one moment don't see each other. Of several prices at the last
    earlier moment, the one of the greatest order id counts (NULL lowest),
    then the highest. Prices are first folded by product and moment, so that
    a viral product is sorted in parts and joined by moment.
    """
    priced = F.when(F.col("unit_price").isNotNull(), F.struct("order_id", "unit_price"))
    moments = (
        orders.where("product_id is not null and order_ts is not null")
        .groupBy("product_id", "order_ts").agg(F.max(priced)["unit_price"].alias("price"))
    )
    price = F.when(F.col("price").isNotNull(), F.struct("order_ts", "price"))
    previous = last_before(moments, ["product_id"], "order_ts", price, "previous")
    return orders.join(previous.select("product_id", "order_ts", "previous"), ["product_id", "order_ts"], "left").select(
        "order_id", "product_id", "order_ts", "unit_price",
        F.col("previous.order_ts").alias("previous_ts"), F.col("previous.price").alias("previous_price"),
        (F.col("unit_price") - F.col("previous.price")).alias("price_change"),
    )


def customer_sessions(orders: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Periods of activity per customer, each ended by ``gap`` or more without an order.

    Counts distinct orders and the whole days since the customer's previous
    session (NULL for the first). Orders are folded by customer and moment
    before any sorting, and a busy customer is sorted in parts.
    """
    rows = orders.where("customer_id is not null and order_ts is not null").select("customer_id", "order_ts", "order_id").distinct()
    moments = last_before(rows.select("customer_id", "order_ts").distinct(), ["customer_id"], "order_ts", F.col("order_ts"), "before")
    begins = F.col("before").isNull() | (F.col("order_ts") >= F.col("before") + F.expr(gap))
    start = F.when(begins, F.struct(F.col("order_ts").alias("session_start"), F.col("before").alias("last_seen")))
    placed = last_before(moments, ["customer_id"], "order_ts", start, "session", own=True)
    return (
        rows.join(placed.select("customer_id", "order_ts", "session.*"), ["customer_id", "order_ts"])
        .groupBy("customer_id", "session_start")
        .agg(
            F.max("order_ts").alias("session_end"), F.count_distinct("order_id").alias("order_count"),
            F.first("last_seen").alias("last_seen"),
        )
        .select(
            "customer_id", "session_start", "session_end", "order_count",
            F.expr("cast(timestampdiff(DAY, last_seen, session_start) as int)").alias("days_away"),
        )
    )


def rolling_active_customers(spark: SparkSession, orders: DataFrame) -> DataFrame:
    """Exact distinct customers per region in the 1, 7 and 28 days up to every calendar day.

    A customer enters a count on an order day and leaves it when the window has
    passed or at the next order day, whichever is first. Adding up these steps day
    by day gives every count without reading an order once per window.
    """
    days = orders.where("status = 'COMPLETED' and customer_id is not null and order_date is not null")
    days = days.select("region", "customer_id", F.col("order_date").alias("day")).distinct()
    again = F.lead("day").over(Window.partitionBy("region", "customer_id").orderBy("day"))
    step = lambda day, change: F.struct(day.alias("day"), *[F.lit(change(name)).alias(name) for name in ACTIVE_DAYS])
    enters = step(F.col("day"), lambda name: 1)
    leaves = [
        step(F.least("again", F.date_add("day", n)), lambda name, own=own: -1 if name == own else 0) for own, n in ACTIVE_DAYS.items()
    ]
    steps = (
        days.withColumn("again", again).select("region", F.inline(F.array(enters, *leaves)))
        .groupBy("region", "day").agg(*[F.sum(name).alias(name) for name in ACTIVE_DAYS])
    )
    steps, _ = materialize(spark, steps, "active-customer-steps")
    last = days.agg(F.max("day")).first()[0]
    by_day = Window.partitionBy("region").orderBy("day")
    counts = steps.select(
        "region", "day", F.lead("day").over(by_day).alias("next"), *[F.sum(name).over(by_day).alias(name) for name in ACTIVE_DAYS]
    )
    held = F.explode(F.sequence("day", F.least(F.date_sub("next", 1), F.lit(last).cast("date")))).alias("day")
    return counts.where((F.col("customers_28d") > 0) & (F.col("day") <= F.lit(last).cast("date"))).select(held, "region", *ACTIVE_DAYS)
