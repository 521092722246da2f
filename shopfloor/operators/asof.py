"""Looking back in time within a key, however many rows the key has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_before(
    df: DataFrame, keys: Sequence[str], at: str, value: Column, name: str, own: bool = False, span: str = "month"
) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` among the key's rows earlier than ``at``.

    ``df`` has one row per key and time. With ``own`` the row itself counts
    too. Each key is cut into calendar spans, so a busy key is sorted by
    several tasks; only one value per span is carried on to the next ones.
    """
    cut, keys = "_span", list(keys)
    rows = df.withColumns({cut: F.trunc(at, span), "_value": value})
    inside = Window.partitionBy(*keys, cut).orderBy(at).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    earlier = Window.partitionBy(*keys).orderBy(cut).rowsBetween(Window.unboundedPreceding, -1)
    spans = (
        rows.groupBy(*keys, cut).agg(F.max(F.when(F.col("_value").isNotNull(), F.struct(at, "_value"))).alias("_last"))
        .select(*keys, cut, F.last("_last", ignorenulls=True).over(earlier)["_value"].alias("_carried"))
    )
    found = rows.withColumn("_found", F.last("_value", ignorenulls=True).over(inside))
    return found.join(spans, [*keys, cut]).select(*df.columns, F.coalesce("_found", "_carried").alias(name))
