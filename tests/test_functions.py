"""Column functions on small hand-built rows, including the awkward ones."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions import hashing, labels, money, udfs


def _one_col(spark, values, dtype=T.StringType()):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype, True)]))


def test_parse_money_accepts_plain_amounts(spark):
    texts = ["$12.5", "12.50", "$$12.5", " $12.50 ", "+3", "-4.255", ".5", "7.", "$12.345", "\t$ 12.5\n", "1$2.5"]
    got = [r[0] for r in _one_col(spark, texts).select(money.parse_money("v")).collect()]
    assert got == [
        Decimal("12.50"), Decimal("12.50"), Decimal("12.50"), Decimal("12.50"), Decimal("3.00"),
        Decimal("-4.26"), Decimal("0.50"), Decimal("7.00"), Decimal("12.35"), Decimal("12.50"),
        Decimal("12.50"),
    ]


def test_parse_money_rejects_junk(spark):
    texts = [None, "$", "", "$1,234.50", "abc", "N/A", "-", "USD 12.00", "$12.5.0", "null", "1e5", "12.50 extra words"]
    df = _one_col(spark, texts).select(money.parse_money("v").alias("a"), money.parse_ok("v").alias("ok"))
    rows = df.collect()
    assert all(r.a is None for r in rows)
    assert [r.ok for r in rows] == [True] + [False] * (len(texts) - 1)


def test_parse_money_strict_raises_on_junk(spark):
    with pytest.raises(Exception, match="unreadable money text"):
        _one_col(spark, ["$1.00", "abc"]).select(money.parse_money_strict("v")).collect()
    ok = _one_col(spark, [None, "$1.005"]).select(money.parse_money_strict("v")).collect()
    assert [r[0] for r in ok] == [None, Decimal("1.01")]


def test_net_amount_rounds_half_up(spark):
    df = spark.createDataFrame([(3, 10.05, 0.5), (1, 1.01, 0.5), (None, 1.0, 0.1)], "q int, p double, d double")
    got = [r[0] for r in df.select(money.net_amount("q", "p", "d")).collect()]
    assert got == [Decimal("15.08"), Decimal("0.51"), None]


def test_format_money_prints_without_padding(spark):
    df = spark.createDataFrame([(Decimal("12.50"),), (Decimal("3.00"),)], "a decimal(18,2)")
    assert [r[0] for r in df.select(money.format_money("a")).collect()] == ["$12.5", "$3.0"]


def test_order_key_skips_null_parts(spark):
    df = spark.createDataFrame([("EU", 7), (None, 7), ("NA ", None), (None, None)], "region string, order_id long")
    native = [r[0] for r in df.select(labels.order_key()).collect()]
    assert native == ["EU-7", "7", "NA ", ""]
    via_udf = [r[0] for r in df.select(udfs.udf_order_key(F.col("order_id"), F.col("region"))).collect()]
    assert via_udf == native


def test_udf_parse_money_equals_native_on_readable_text(spark):
    texts = ["$12.5", "12.50", "$$12.5", " $1.005 ", None]
    df = _one_col(spark, texts)
    native = [None if r[0] is None else float(r[0]) for r in df.select(money.parse_money("v")).collect()]
    assert [r[0] for r in df.select(udfs.udf_parse_money("v")).collect()] == native
    with pytest.raises(Exception):
        _one_col(spark, ["$1,234.50"]).select(udfs.udf_parse_money("v")).collect()


def test_segment_rule(spark):
    df = spark.createDataFrame([(100,), (200,), (10,), (110,), (7,), (1,)], "id long")
    got = [r[0] for r in df.select(labels.customer_segment("id")).collect()]
    assert got == ["VIP", "VIP", "Loyal", "Loyal", "Regular", "Regular"]


def test_salary_bands_first_match_wins(spark):
    df = _one_col(spark, [70000, 69999, 55000, 54999, None], T.LongType())
    got = [r[0] for r in df.select(labels.salary_level("v")).collect()]
    assert got == ["High", "Medium", "Medium", "Low", "NA"]


def test_grade_keeps_the_gap_at_sixty(spark):
    df = _one_col(spark, [75.0, 70.0, 65.0, 60.0, 55.0, None], T.DoubleType())
    got = [r[0] for r in df.select(labels.grade("v")).collect()]
    assert got == ["Distn", "pass", "pass", None, "Fail", None]


def test_hashes_are_stable_and_in_range(spark):
    ids = spark.range(1, 2001)
    a = ids.select(hashing.md5_bucket("id", 7, "s").alias("b")).collect()
    b = spark.range(1, 2001, 1, 13).select(hashing.md5_bucket("id", 7, "s").alias("b")).collect()
    assert a == b
    assert {r.b for r in a} == set(range(7))
    fractions = ids.select(hashing.md5_uniform_fraction("id", "u").alias("u")).collect()
    assert all(0 <= r.u < 1 for r in fractions)


def test_row_digest_tells_null_from_empty(spark):
    df = spark.createDataFrame([("", "x"), (None, "x"), ("x", None), ("x", "")], "a string, b string")
    digests = [r[0] for r in df.select(hashing.row_digest(["a", "b"])).collect()]
    assert len(set(digests)) == 4
