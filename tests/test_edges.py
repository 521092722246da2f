"""Values at the edges: close timestamps, large prices, missing keys, awkward CSV."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.hashing import row_digest
from shopfloor.functions.money import net_amount
from shopfloor.operators.layout import with_zorder_key
from shopfloor.sources import files


def test_rows_a_microsecond_apart_have_different_digests(spark):
    for kind in ("timestamp", "timestamp_ntz"):
        times = spark.createDataFrame([("2024-01-02 03:04:05.000001",), ("2024-01-02 03:04:05.000002",)], "t string")
        digests = times.select(row_digest([F.col("t").cast(kind)]).alias("d")).distinct()
        assert digests.count() == 2


def test_a_price_out_of_range_gives_no_amount(spark):
    rows = spark.createDataFrame([(1, 1e12, 0.0), (2, 10.0, 0.1)], "q int, p double, d double")
    assert [None if r.a is None else float(r.a) for r in rows.select(net_amount("q", "p", "d").alias("a")).collect()] == [None, 18.0]


def test_a_missing_column_gives_no_clustering_key(spark):
    rows = spark.createDataFrame([(1, 5), (None, 5), (9, None), (9, 7)], "a long, b long")
    keys = [r["_zkey"] for r in with_zorder_key(rows, ["a", "b"]).collect()]
    assert [k is None for k in keys] == [False, True, True, False]


def test_csv_refuses_line_breaks_and_other_headers(spark, scratch):
    with pytest.raises(Exception, match="line break"):
        files.write_csv(spark.createDataFrame([(1, "a\nb")], "id int, s string"), f"{scratch}/broken")
    files.write_csv(spark.createDataFrame([(1, "ab")], "ID int, S string"), f"{scratch}/upper")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("s", T.StringType())])
    with pytest.raises(Exception, match="header|schema"):
        files.read_csv_strict(spark, f"{scratch}/upper", schema)
