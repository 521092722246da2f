"""CSV and Parquet readers and writers of the raw and gold zones.

CSV is the landing format: header line first, NULL as an empty field,
text written without trimming, timestamps with microseconds. Readers come in
four strengths: untyped (every column text), inferred (an extra pass guesses
types), typed (a declared schema matched by position, unparsable fields
NULL) and strict (every field of every row checked, failing on the first
malformed field or a header that differs from the schema).

Parquet writers fix the file layout: a chosen number of evenly filled files,
exactly one file, or one folder per partition value with large partitions
split over several files by adaptive execution.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
DATE_FORMAT = "yyyy-MM-dd"

# CSV options shared by writer and readers, so text round-trips as written.
# Writers put NULL as an unquoted empty field and empty text as ``""``.
# Readers name a NULL marker that never occurs in text, so an unquoted empty
# field reads as NULL while a quoted empty one stays empty text.
_READ_NULL = "\u0000"
_CSV_OPTIONS = {
    "header": "true",
    "nullValue": _READ_NULL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "escape": '"',
    "multiLine": "false",
}

_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def csv_read_options() -> dict[str, str]:
    """The reader options of this module's CSV layout, for other readers (streams)."""
    return dict(_CSV_OPTIONS)


def write_csv(df: DataFrame, path: str, files: int | None = None, compression: str = "none") -> None:
    """Overwrite ``path`` with header CSV, optionally as ``files`` even parts or compressed (``gzip``).

    Large files are read in splits that begin at line breaks, so text with a
    line break is refused with an error instead of coming back as two rows.
    """
    refused = F.raise_error(F.lit("text with a line break cannot be written as CSV"))
    checked = [
        F.when(F.col(f"`{f.name}`").rlike(r"[\r\n]"), refused).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    out = df.select(*checked)
    out = out.repartition(files) if files else out
    out.write.mode("overwrite").options(**_WRITE_OPTIONS, compression=compression).csv(path)


def read_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text, named by the header; empty fields read as NULL."""
    return spark.read.options(**_CSV_OPTIONS).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Column types guessed from the values in an extra pass over the files."""
    return spark.read.options(**_CSV_OPTIONS).option("inferSchema", "true").csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A declared schema matched by position; fields that do not parse read as NULL."""
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "true")
        .schema(schema)
        .csv(path)
    )


def read_csv_strict(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Validate CSV against a declared schema, then return it.

    Every file's header must name the schema's columns in order and case, every row
    must have one field per column and every field must parse as its type;
    otherwise this raises. Validation reads every column of every row in
    one pass (a no-op sink), because a pruned read would skip the fields of
    unused columns.
    """
    strict = (
        spark.read.options(**_CSV_OPTIONS)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .schema(schema)
        .csv(path)
    )
    # Headers are compared as the session compares names.
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        strict.write.format("noop").mode("overwrite").save()
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)
    return strict


def write_parquet_even(df: DataFrame, path: str, files: int = 50) -> None:
    """Overwrite ``path`` with ``files`` Parquet files of near-equal row counts.

    Round-robin repartitioning fills the files evenly whatever the key
    skew, and each file is written by its own task.
    """
    df.repartition(files).write.mode("overwrite").parquet(path)


def write_parquet_single(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with exactly one Parquet file; for small tables only.

    The upstream work stays parallel; only the final write is one task.
    """
    df.repartition(1).write.mode("overwrite").parquet(path)


# Spark puts NULL and empty text into one folder. Empty text, the name of that
# folder and text that begins with the mark are therefore stored behind a mark.
_TEXT_MARK = "="
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def _stored_text(col: Column) -> Column:
    """A text value as its partition folder names it."""
    marked = col.isin("", _NULL_FOLDER) | col.startswith(_TEXT_MARK)
    return F.when(marked, F.concat(F.lit(_TEXT_MARK), col)).otherwise(col)


def _read_back(stored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Partition values as they were before ``_stored_text``."""
    for name in by:
        if isinstance(stored.schema[name].dataType, T.StringType):
            col = F.col(name)
            text = F.when(col.startswith(_TEXT_MARK), F.substring(col, 2, 2**31 - 1)).otherwise(col)
            stored = stored.withColumn(name, text)
    return stored


def write_parquet_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str] = ("region",),
    sort_by: Sequence[str] = (),
    tasks: int | None = None,
) -> None:
    """Overwrite ``path`` with one folder per value of ``by``, NULL apart from empty text.

    ``read_partitioned`` returns every value as it was written.

    The rebalance hint groups rows by the partition columns and lets
    adaptive execution split an oversized value (such as a region holding
    most rows) over several tasks and files and merge small ones, so no
    single task writes a hot partition alone. ``sort_by`` orders rows inside
    each file, so min/max statistics let readers skip row groups.

    A table with very many small folders is slow to write for the number of
    its files, not for its bytes: ``tasks`` deals its folders out to so many
    tasks, whatever their size. No folder may then hold much of the table.
    """
    cols = list(by)
    texts = [c for c in cols if isinstance(df.schema[c].dataType, T.StringType)]
    out = df.withColumns({c: _stored_text(F.col(c)) for c in texts})
    out = out.repartition(tasks, *cols) if tasks else out.hint("rebalance", *cols)
    if sort_by:
        out = out.sortWithinPartitions(*cols, *sort_by)
    out.write.mode("overwrite").partitionBy(*cols).parquet(path)


def write_parquet_clustered(df: DataFrame, path: str, key: Sequence[str], sort_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with files clustered on ``key`` and sorted inside.

    Rows of a key gather in few files (a hot key is still split over several
    by adaptive execution), and each file is sorted, so a filter on the key
    reads few row groups.
    """
    keys = list(key)
    df.hint("rebalance", *keys).sortWithinPartitions(*keys, *sort_by).write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet folder, with ``schema`` when given instead of the files' own."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def partitioned_schema(schema: T.StructType, by: Sequence[str]) -> T.StructType:
    """The schema a partitioned folder reads back with: partition columns last."""
    cols = list(by)
    data = [f for f in schema.fields if f.name not in cols]
    part = [schema[c] for c in cols]
    return T.StructType(data + part)


def read_partitioned(
    spark: SparkSession, path: str, schema: T.StructType, by: Sequence[str] = ("region",)
) -> DataFrame:
    """A partitioned folder with its declared types, partition columns last and as written."""
    return _read_back(spark.read.schema(partitioned_schema(schema, by)).parquet(path), by)


def read_parquet_pruned(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    region: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Rows of one region (and an inclusive date range) from a region-partitioned folder.

    The region test is a partition filter, so only that region's folder is
    listed and read; the date bounds reach the Parquet reader as pushed
    filters that skip row groups by their statistics.
    """
    cond = F.col("region") == _stored_text(F.lit(region))
    if start is not None:
        cond = cond & (F.col("order_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("order_date") <= F.lit(end))
    return _read_back(spark.read.schema(partitioned_schema(schema, ["region"])).parquet(path).where(cond), ["region"])
