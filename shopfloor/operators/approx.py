"""Approximate statistics of key frequencies.

* ``key_count_quantiles``: exact key count and maximum, approximate
  percentiles of rows per key (Greenwald-Khanna sketches, merged per task).
* ``heavy_hitters``: keys that each carry at least a given share of rows.
  A Misra-Gries summary (``DataFrame.stat.freqItems``) proposes at most
  ``1 / share`` candidates, guaranteed to include every key above the share;
  one more pass counts just those candidates, so no full per-key count is
  ever built and the reported counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.operators.profile import key_counts

# Rank accuracy of the percentile sketch: rank error at most 1/accuracy.
PERCENTILE_ACCURACY = 10000


def key_count_quantiles(
    df: DataFrame,
    key: str = "customer_id",
    percentiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """One row: distinct keys, the largest count, and approximate count percentiles."""
    counts = key_counts(df.where(F.col(key).isNotNull()), key)
    approx = F.percentile_approx("row_count", list(percentiles), accuracy)
    stats = counts.agg(
        F.count(F.lit(1)).alias("key_count"),
        F.max("row_count").alias("max_count"),
        approx.alias("_p"),
    )
    names = [f"p{int(round(p * 100))}" for p in percentiles]
    return stats.select(
        F.col("key_count").cast("long").alias("key_count"),
        F.col("max_count").cast("long").alias("max_count"),
        *[F.col("_p")[i].cast("long").alias(name) for i, name in enumerate(names)],
    )


def heavy_hitters(df: DataFrame, key: str = "customer_id", share: float = 0.01) -> DataFrame:
    """Keys whose rows are at least ``share`` of all non-NULL-key rows, with counts.

    Pass one proposes at most ``1 / share`` candidates; pass two counts each
    candidate and, in the same aggregation, all other rows under one NULL
    group, which gives the total. The candidate list is small and bounded,
    so it is safe to ship to every task as a filter.
    """
    if not 0 < share < 1:
        raise ValueError("share must lie strictly between 0 and 1")
    keyed = df.select(key).where(F.col(key).isNotNull())
    candidates = keyed.stat.freqItems([key], support=share).first()[0] or []
    is_candidate = F.col(key).isin(list(candidates)) if candidates else F.lit(False)
    counted = keyed.groupBy(F.when(is_candidate, F.col(key)).alias(key)).agg(
        F.count(F.lit(1)).alias("est_count")
    )
    # One row per candidate plus one for the rest: the window spans a bounded table.
    total = F.sum("est_count").over(Window.partitionBy())
    return (
        counted.withColumn("_total", total)
        .where(F.col(key).isNotNull() & (F.col("est_count") >= F.lit(share) * F.col("_total")))
        .drop("_total")
    )
