"""Readers for the tables of a raw zone folder.

A raw zone folder holds one Parquet table per name (``orders_raw.parquet``,
``customers_raw.parquet`` ...). Tables are read with their declared schema,
so a file written with narrower or wider integer types still loads as the
types the jobs expect, and no inference pass runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor import schemas
from shopfloor.sources.files import read_csv_typed


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table of a raw zone folder with its declared schema."""
    schema = schemas.RAW_TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def orders_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "orders_raw")


def customers_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customers_raw")


def products_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products_raw")


def employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employees")


def departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "departments")


def dept_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dept_customers")


def marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "marks")


def star_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The order fact and its two dimensions."""
    return (
        orders_raw(spark, tables_dir),
        customers_raw(spark, tables_dir),
        products_raw(spark, tables_dir),
    )


def csv_star_tables(
    spark: SparkSession,
    raw_dir: str,
    orders_schema=schemas.ORDERS_GENERATED,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The star schema from a header-CSV raw zone (``orders/``, ``customers/``, ``products/``).

    Every folder is read with its declared schema, matched by position, so
    there is no inference pass; pass ``schemas.ORDERS_RAW`` for landed orders
    that carry ``ingest_ts``.
    """
    root = raw_dir.rstrip("/")
    return (
        read_csv_typed(spark, f"{root}/orders", orders_schema),
        read_csv_typed(spark, f"{root}/customers", schemas.CUSTOMERS_RAW),
        read_csv_typed(spark, f"{root}/products", schemas.PRODUCTS_RAW),
    )
