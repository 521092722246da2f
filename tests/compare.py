"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

TABLES = [
    "orders_raw",
    "customers_raw",
    "products_raw",
    "employees",
    "departments",
    "dept_customers",
    "marks",
]


def register_tables(con, tables_dir: str) -> None:
    for name in TABLES:
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")


def _norm(value, dtype):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    if value is pd.NaT:
        return None
    if isinstance(dtype, T.DateType):
        return pd.Timestamp(value).date().isoformat()
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return pd.Timestamp(value).isoformat()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(f"{float(value):.9g}")
    if isinstance(dtype, T.DecimalType):
        return decimal.Decimal(value).quantize(decimal.Decimal(1).scaleb(-dtype.scale))
    if isinstance(dtype, T.ArrayType):
        return tuple(_norm(v, dtype.elementType) for v in list(value))
    if isinstance(dtype, T.BooleanType):
        return bool(value)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return int(value)
    if isinstance(value, (np.generic,)):
        return value.item()
    if isinstance(value, dt.datetime):
        return value.isoformat()
    return value


def normalized_rows(rows, schema: T.StructType) -> Counter:
    types = [f.dataType for f in schema.fields]
    return Counter(tuple(_norm(v, t) for v, t in zip(row, types)) for row in rows)


def spark_rows(df: DataFrame) -> Counter:
    return normalized_rows(df.collect(), df.schema)


def duckdb_rows(con, sql: str, schema: T.StructType) -> tuple[list[str], Counter]:
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, normalized_rows(result.fetchall(), schema)


def diff(df: DataFrame, con, sql: str) -> str | None:
    """None when the Spark result and the SQL result hold the same rows."""
    got = spark_rows(df)
    cols, expected = duckdb_rows(con, sql, df.schema)
    if cols != df.columns:
        return f"columns {df.columns} != {cols}"
    if got == expected:
        return None
    extra = list((got - expected).items())[:5]
    missing = list((expected - got).items())[:5]
    return (
        f"{sum(got.values())} rows vs {sum(expected.values())}; "
        f"only in Spark {extra}; only in SQL {missing}"
    )
