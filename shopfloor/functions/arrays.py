"""Array helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def array_head(arr: Column | str, n: int) -> Column:
    """The first ``n`` elements of an array; shorter arrays pass whole."""
    return F.slice(F.col(arr) if isinstance(arr, str) else arr, 1, n)


def replicate_rows(df: DataFrame, n: int, col: str = "copy") -> DataFrame:
    """One copy of every row per value ``0..n-1`` of a new column ``col``."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return df.withColumn(col, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
