"""Profiles that diagnose skew and poor file layout.

* ``key_skew_profile``: the heaviest keys, their share of all rows and their
  ratio to the median key; the keys behind straggler tasks.
* ``partition_skew_profile``: rows per hash bucket of a key, the way a
  shuffle would place them, and the max-to-median bucket ratio.
* ``file_layout_profile``: rows and bytes per data file of a table folder,
  read from Spark's file metadata columns, so the listing is distributed.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.hashing import hash_bucket

# Ratio of the largest to the median task size treated as skew.
SKEW_RATIO = 10.0

SMALL_FILE_BYTES = 128 * 1024 * 1024


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value, NULL a key of its own; partially aggregated per task."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))


def key_skew_profile(df: DataFrame, key: str = "customer_id", top_n: int = 20) -> DataFrame:
    """The ``top_n`` heaviest keys with share of rows and ratio to the median key.

    The fact is aggregated once: the per-key counts (one row per key) are
    persisted, the totals and the exact median are read from them (the
    median via ``percentile``, which keeps one counter per distinct count
    value, the mean of the two middle counts for an even number of keys),
    and the ``top_n`` rows are taken from them before they are released.
    """
    spark = df.sparkSession
    counts = key_counts(df, key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = counts.agg(
            F.sum("row_count").alias("rows"),
            F.percentile(F.col("row_count").cast("double"), F.lit(0.5)).alias("median"),
        ).first()
        top = counts.orderBy(F.col("row_count").desc(), F.col(key).asc_nulls_last()).limit(top_n).collect()
    finally:
        counts.unpersist()
    rows = float(stats["rows"] or 0)
    median = float(stats["median"]) if stats["median"] else None
    schema = T.StructType(
        [
            df.schema[key],
            T.StructField("row_count", T.LongType(), False),
            T.StructField("share", T.DoubleType(), True),
            T.StructField("ratio_to_median", T.DoubleType(), True),
        ]
    )
    out = [
        (r[key], r["row_count"], r["row_count"] / rows if rows else None, r["row_count"] / median if median else None)
        for r in top
    ]
    return spark.createDataFrame(out, schema)


def partition_skew_profile(
    spark: SparkSession, df: DataFrame, key: str = "customer_id", n: int = 200
) -> DataFrame:
    """Rows per hash bucket of ``key`` over ``n`` buckets, empty buckets counting as 0.

    One output row: bucket count, largest and median bucket, their ratio and
    whether it reaches the skew ratio. NULL keys share one bucket.
    """
    per_bucket = df.groupBy(hash_bucket([key], n).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    all_buckets = spark.range(n).select(F.col("id").cast("int").alias("bucket"))
    filled = all_buckets.join(F.broadcast(per_bucket), "bucket", "left").select(
        F.coalesce(F.col("rows"), F.lit(0)).alias("rows")
    )
    stats = filled.agg(
        F.max("rows").alias("max_rows"),
        F.percentile(F.col("rows").cast("double"), F.lit(0.5)).alias("median_rows"),
    )
    ratio = F.when(F.col("median_rows") > 0, F.col("max_rows") / F.col("median_rows"))
    return stats.select(
        F.lit(n).cast("int").alias("bucket_count"),
        F.col("max_rows").cast("long").alias("max_rows"),
        F.col("median_rows").cast("double").alias("median_rows"),
        ratio.alias("max_to_median"),
        F.when(F.col("median_rows") > 0, ratio >= F.lit(SKEW_RATIO))
        .otherwise(F.col("max_rows") > 0)
        .alias("skewed"),
    )


def file_layout_profile(table: DataFrame, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Rows and bytes per data file of a file-based table, with a small-file flag.

    ``table`` is any file-source DataFrame (Parquet, CSV, ...) read from the
    folder to profile. Files without rows do not appear.
    """
    files = table.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_bytes"),
    )
    return (
        files.groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("row_count"), F.max("file_bytes").alias("file_bytes"))
        .withColumn("is_small", F.col("file_bytes") < F.lit(small_bytes))
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, distinct values, rows of the most frequent value, and the range as text.

    Each column is read and counted by value on its own, so a frequent value
    is one row per task before the shuffle.
    """

    def profile(column: str) -> DataFrame:
        known = F.col("value").isNotNull()
        counts = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("held"))
        return counts.agg(
            F.coalesce(F.sum("held"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(~known, F.col("held"))), F.lit(0)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.coalesce(F.max(F.when(known, F.col("held"))), F.lit(0)).alias("top_count"),
            F.min("value").cast("string").alias("min_value"),
            F.max("value").cast("string").alias("max_value"),
        ).select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "*")

    return reduce(DataFrame.union, map(profile, df.columns))
