"""Grouped aggregates beyond a single ``groupBy().agg()`` call.

``smallest_per_group`` keeps the ``n`` smallest values of each group with a
row-number filter, which Spark plans as a group limit on both sides of the
shuffle: each map task sends at most ``n`` rows per key, so a hot key costs
no more than a cold one. ``sum_with_sample`` combines an exact total over
all rows with such a bounded sample in one final aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def smallest_per_group(df: DataFrame, keys: str | Sequence[str], value: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest non-NULL ``value`` per group, repeats kept."""
    keys = _keys(keys)
    order = Window.partitionBy(*keys).orderBy(F.col(value).asc())
    return (
        df.where(F.col(value).isNotNull())
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= n)
        .drop("_rank")
    )


def sum_with_sample(
    df: DataFrame,
    keys: str | Sequence[str],
    amount: str,
    sample_of: str,
    n: int,
    total_name: str = "total",
    sample_name: str = "sample",
) -> DataFrame:
    """Per group: exact sum of ``amount`` over all rows, and the ``n`` smallest
    non-NULL ``sample_of`` values in ascending order.

    The totals take every row through a partially aggregated branch; the
    sample branch is limited per key before and after its shuffle. Both meet
    in one final aggregation, so no group is ever gathered whole.
    """
    keys = _keys(keys)
    amount_type = df.schema[amount].dataType
    sample_type = df.schema[sample_of].dataType
    totals = df.select(
        *keys,
        F.col(amount).alias("_amount"),
        F.lit(None).cast(sample_type).alias("_sample"),
    )
    sample = smallest_per_group(df.select(*keys, sample_of), keys, sample_of, n).select(
        *keys,
        F.lit(None).cast(amount_type).alias("_amount"),
        F.col(sample_of).alias("_sample"),
    )
    return (
        totals.unionByName(sample)
        .groupBy(*keys)
        .agg(
            F.sum("_amount").alias(total_name),
            F.array_sort(F.collect_list("_sample")).alias(sample_name),
        )
    )


def group_stats(df: DataFrame, keys: str | Sequence[str], value: str, prefix: str = "") -> DataFrame:
    """Row count, sum, mean and maximum of ``value`` per group in one pass."""
    return df.groupBy(*_keys(keys)).agg(
        F.count(F.lit(1)).alias(f"{prefix}count"),
        F.sum(value).alias(f"{prefix}sum"),
        F.avg(value).alias(f"{prefix}avg"),
        F.max(value).alias(f"{prefix}max"),
    )


def sort_desc(df: DataFrame, col: str, *tie_break: Column | str) -> DataFrame:
    """Global descending sort on ``col``, NULLs last, then the tie-breakers."""
    ties = [F.col(t).asc() if isinstance(t, str) else t for t in tie_break]
    return df.orderBy(F.col(col).desc_nulls_last(), *ties)


def top_k(df: DataFrame, col: str, k: int, *tie_break: Column | str) -> DataFrame:
    """The ``k`` largest rows on ``col``, NULLs last; planned as a per-task top-k."""
    return sort_desc(df, col, *tie_break).limit(k)
