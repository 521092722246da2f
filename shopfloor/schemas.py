"""Declared schemas of the raw zone and the report tables.

Reading raw files with these schemas skips the inference pass and makes the
column types independent of the values in any one file. CSV fields are
matched to them by position.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Exact money: two places, wide enough for any single order amount.
MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORDERS_RAW = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("order_date", DateType()),
    ("order_ts", TimestampNTZType()),
    ("region", StringType()),
    ("channel", StringType()),
    ("payment_method", StringType()),
    ("status", StringType()),
    ("quantity", IntegerType()),
    ("unit_price", DoubleType()),
    ("discount_pct", DoubleType()),
    ("order_amount_raw", StringType()),
    ("ingest_ts", TimestampNTZType()),
)

# The generated fact has no landing time.
ORDERS_GENERATED = StructType([f for f in ORDERS_RAW.fields if f.name != "ingest_ts"])

CUSTOMERS_RAW = _schema(
    ("customer_id", LongType()),
    ("full_name", StringType()),
    ("email", StringType()),
    ("country", StringType()),
    ("signup_date", DateType()),
    ("segment", StringType()),
)

PRODUCTS_RAW = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("brand", StringType()),
    ("cost", DoubleType()),
    ("list_price", DoubleType()),
)

EMPLOYEES = _schema(
    ("employee_id", LongType()),
    ("name", StringType()),
    ("department", StringType()),
    ("salary", LongType()),
)

DEPARTMENTS = _schema(("dept_id", LongType()), ("dept_name", StringType()))

DEPT_CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("dept_id", LongType()),
)

MARKS = _schema(("student", StringType()), ("subject", StringType()), ("marks", LongType()))

CLEAN_ORDERS = _schema(
    ("order_id", LongType()),
    ("order_key", StringType()),
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("order_date", DateType()),
    ("region", StringType()),
    ("channel", StringType()),
    ("order_amount", MONEY),
)

ENRICHED_ORDERS = StructType(
    CLEAN_ORDERS.fields
    + [
        StructField("segment", StringType(), True),
        StructField("country", StringType(), True),
        StructField("category", StringType(), True),
    ]
)

DAILY_SUMMARY = _schema(
    ("order_date", DateType()),
    ("region", StringType()),
    ("category", StringType()),
    ("channel", StringType()),
    ("total_revenue", DoubleType()),
    ("order_count", LongType()),
    ("distinct_customers", LongType()),
)

TOP_CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("segment", StringType()),
    ("customer_revenue", DoubleType()),
    ("sample_order_ids", ArrayType(LongType())),
)

RAW_TABLES = {
    "orders_raw": ORDERS_RAW,
    "customers_raw": CUSTOMERS_RAW,
    "products_raw": PRODUCTS_RAW,
    "employees": EMPLOYEES,
    "departments": DEPARTMENTS,
    "dept_customers": DEPT_CUSTOMERS,
    "marks": MARKS,
}

ORDER_COLUMNS = [f.name for f in ORDERS_RAW.fields]
