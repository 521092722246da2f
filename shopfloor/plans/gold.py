"""Raw zone to the gold reports.

``gold_reports`` is the tuned job. Raw tables are read with declared
schemas; completed orders are cleaned and pruned before the joins; the
dimensions are broadcast once proven small; the enriched join is written
once to the checkpoint directory and both reports read it; the daily
summary is written partitioned by region, the top-customers report as
about 50 range-ordered files; the intermediate is deleted at the end.
Outputs are overwritten whole, so a rerun after a stop replaces both.

``baseline_gold_reports`` is the unoptimised variant kept for comparison:
the join is evaluated once per report, the customer report carries every
order id, and each output is a single file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor import schemas
from shopfloor.operators.layout import materialize, release, shared_cache
from shopfloor.plans import reports
from shopfloor.plans.orders import enriched_orders
from shopfloor.sources.files import read_partitioned, write_parquet_partitioned, write_parquet_single

TOP_CUSTOMER_FILES = 50

FULL_CUSTOMER_REPORT = T.StructType(
    schemas.TOP_CUSTOMERS.fields[:3]
    + [T.StructField("all_order_ids", T.ArrayType(T.LongType()), True)]
)


@dataclass(frozen=True)
class GoldPaths:
    daily_summary: str
    customers: str


def gold_paths(gold_dir: str, baseline: bool = False) -> GoldPaths:
    """Output folders of the gold reports under ``gold_dir``."""
    root = gold_dir.rstrip("/")
    if baseline:
        return GoldPaths(f"{root}/daily_summary_single", f"{root}/top_customers_full")
    return GoldPaths(f"{root}/daily_summary", f"{root}/top_customers")


def write_ranked(df: DataFrame, path: str, files: int = TOP_CUSTOMER_FILES) -> None:
    """Write a ranked report as ``files`` range-cut files, each sorted by rank.

    Range partitioning on the ranking keeps the order across files, which a
    round-robin repartition would discard.
    """
    order = [
        F.col("customer_revenue").desc_nulls_last(),
        F.col("customer_id").asc(),
        F.col("segment").asc_nulls_first(),
    ]
    df.repartitionByRange(files, *order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)


def gold_reports(
    spark: SparkSession,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    gold_dir: str,
    sample_ids: int = reports.SAMPLE_IDS,
    customer_files: int = TOP_CUSTOMER_FILES,
    shared: str = "written",
) -> GoldPaths:
    """Write the daily summary (by region) and top customers from one shared join.

    ``shared="written"`` keeps the join as Parquet under the checkpoint
    directory; ``shared="cached"`` persists it in executor memory and disk.
    Either way it is evaluated once and released at the end.
    """
    paths = gold_paths(gold_dir)
    enriched = enriched_orders(orders, customers, products)

    def write_reports(joined: DataFrame) -> None:
        write_parquet_partitioned(reports.daily_summary(joined), paths.daily_summary, ["region"], ["order_date"])
        write_ranked(reports.top_customers(joined, sample_ids), paths.customers, customer_files)

    if shared == "cached":
        with shared_cache(enriched) as joined:
            write_reports(joined)
        return paths
    if shared != "written":
        raise ValueError(f"unknown way to share the join: {shared!r}")
    joined, joined_path = materialize(spark, enriched, "enriched-orders")
    try:
        write_reports(joined)
    finally:
        release(spark, joined_path)
    return paths


def baseline_gold_reports(
    spark: SparkSession,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    gold_dir: str,
) -> GoldPaths:
    """The unoptimised variant: one file per report, every order id per customer."""
    paths = gold_paths(gold_dir, baseline=True)
    enriched = enriched_orders(orders, customers, products)
    write_parquet_single(reports.daily_summary(enriched), paths.daily_summary)
    write_parquet_single(reports.top_customers_full(enriched), paths.customers)
    return paths


def read_daily_summary(spark: SparkSession, path: str, partitioned: bool = True) -> DataFrame:
    """A written daily summary with its declared column types and order."""
    if not partitioned:
        return spark.read.schema(schemas.DAILY_SUMMARY).parquet(path)
    return read_partitioned(spark, path, schemas.DAILY_SUMMARY).select(*schemas.DAILY_SUMMARY.fieldNames())


def read_top_customers(spark: SparkSession, path: str) -> DataFrame:
    """A written top-customers report with its declared schema."""
    return spark.read.schema(schemas.TOP_CUSTOMERS).parquet(path)


def read_full_customer_report(spark: SparkSession, path: str) -> DataFrame:
    """A written full customer report with its declared schema."""
    return spark.read.schema(FULL_CUSTOMER_REPORT).parquet(path)
