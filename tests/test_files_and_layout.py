"""Readers, writers and layout jobs: rows preserved, files shaped as promised."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from shopfloor import schemas
from shopfloor.operators import layout, profile
from shopfloor.plans import gold
from shopfloor.sources import files, tables
from tests.compare import spark_rows


def _data_files(path, pattern="*.parquet"):
    return sorted(glob.glob(os.path.join(path, "**", f"part-*{pattern[1:]}"), recursive=True))


def test_csv_round_trip_keeps_nulls_empty_text_and_spaces(spark, odd, scratch):
    orders = tables.orders_raw(spark, odd)
    files.write_csv(orders, f"{scratch}/csv", files=7)
    files.write_csv(orders, f"{scratch}/csv", files=7)  # writing twice replaces, never doubles
    back = files.read_csv_typed(spark, f"{scratch}/csv", schemas.ORDERS_RAW)
    assert spark_rows(back) == spark_rows(orders)
    heads = [open(p).readline().strip() for p in glob.glob(f"{scratch}/csv/part-*.csv")]
    assert len(heads) == 7 and set(heads) == {",".join(schemas.ORDER_COLUMNS)}


def test_typed_read_turns_bad_fields_into_null_and_strict_read_fails(spark, scratch):
    header = ",".join(schemas.ORDER_COLUMNS)
    good = "1,2,3,2024-01-01,2024-01-01 01:00:00.000000,NA,web,upi,COMPLETED,1,5.0,0.1,$4.5,2024-01-01 01:05:00.000000"
    bad = good.replace("1,2,3,", "1,xx,3,", 1)  # made-up corrupt row: letters in an integer field
    os.makedirs(f"{scratch}/good")
    os.makedirs(f"{scratch}/bad")
    open(f"{scratch}/good/part-0.csv", "w").write(f"{header}\n{good}\n")
    open(f"{scratch}/bad/part-0.csv", "w").write(f"{header}\n{good}\n{bad}\n")
    typed = files.read_csv_typed(spark, f"{scratch}/bad", schemas.ORDERS_RAW).collect()
    assert [r.customer_id for r in typed] == [2, None]
    assert typed[0].region == "NA"
    assert files.read_csv_strict(spark, f"{scratch}/good", schemas.ORDERS_RAW).count() == 1
    with pytest.raises(Exception):
        files.read_csv_strict(spark, f"{scratch}/bad", schemas.ORDERS_RAW)
    os.makedirs(f"{scratch}/swapped")
    swapped = header.replace("customer_id,product_id", "product_id,customer_id")
    open(f"{scratch}/swapped/part-0.csv", "w").write(f"{swapped}\n{good}\n")
    with pytest.raises(Exception):
        files.read_csv_strict(spark, f"{scratch}/swapped", schemas.ORDERS_RAW)


def test_untyped_read_is_all_text(spark, scratch):
    os.makedirs(f"{scratch}/u")
    open(f"{scratch}/u/part-0.csv", "w").write("a,b\n1,\n,x\n")
    df = files.read_csv_untyped(spark, f"{scratch}/u")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "string"]
    assert [tuple(r) for r in df.collect()] == [("1", None), (None, "x")]


def test_even_single_and_partitioned_writes(spark, odd, scratch):
    orders = tables.orders_raw(spark, odd)
    files.write_parquet_even(orders, f"{scratch}/even", 12)
    parts = _data_files(f"{scratch}/even")
    assert len(parts) == 12
    sizes = [spark.read.parquet(p).count() for p in parts]
    assert max(sizes) <= 2 * (sum(sizes) / len(sizes))
    files.write_parquet_single(tables.products_raw(spark, odd), f"{scratch}/single")
    assert len(_data_files(f"{scratch}/single")) == 1
    files.write_parquet_partitioned(orders, f"{scratch}/by_region", ["region"])
    back = files.read_partitioned(spark, f"{scratch}/by_region", schemas.ORDERS_RAW)
    assert back.columns[-1] == "region"
    assert spark_rows(back.select(*schemas.ORDER_COLUMNS)) == spark_rows(orders)
    regions = {r[0] for r in back.select("region").distinct().collect()}
    assert {"NA", "N/A", " EU", "APAC ", "na", None} <= regions


def test_partitioned_text_comes_back_as_written(spark, scratch):
    values = ["", None, "NA", "=", "=x", " ", "a/b", "__HIVE_DEFAULT_PARTITION__"]
    rows = spark.createDataFrame(list(enumerate(values)), "id long, region string")
    files.write_parquet_partitioned(rows, f"{scratch}/r", ["region"])
    assert sorted(tuple(r) for r in files.read_partitioned(spark, f"{scratch}/r", rows.schema).collect()) == list(enumerate(values))


def test_region_and_date_filters_and_bridge_lookups_prune_folders(spark, odd, scratch):
    from shopfloor import jobs

    rows = spark.sql("select id, if(id < 3, 'EU', '') region, date_add(date'2022-03-01', int(id % 3)) order_date from range(6)")
    files.write_parquet_partitioned(rows, f"{scratch}/days", ["region", "order_date"])
    back = files.read_partitioned(spark, f"{scratch}/days", rows.schema, ["region", "order_date"])
    assert spark_rows(back.select(*rows.columns)) == spark_rows(rows)
    day = back.where("region = 'EU' and order_date = date'2022-03-01'")
    assert day.count() == 1
    plan = day._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters"):plan.index("PushedFilters")]
    assert "region" in filters and "order_date" in filters
    plan = jobs.customer_order_bridge_lookup(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan
    assert jobs.customer_order_bridge_lookup(spark, odd, None).count() == 0


def test_hot_partition_value_is_written_by_several_tasks(spark, odd, scratch):
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    # Splits happen between map tasks, so the input is staged as several files.
    files.write_parquet_even(tables.orders_raw(spark, odd), f"{scratch}/in", 8)
    try:
        files.write_parquet_partitioned(spark.read.parquet(f"{scratch}/in"), f"{scratch}/r", ["region"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    assert len(glob.glob(f"{scratch}/r/region=NA/part-*")) > 1


def test_pruned_read_lists_only_the_matching_folder(spark, odd, scratch):
    import datetime as dt

    files.write_parquet_partitioned(tables.orders_raw(spark, odd), f"{scratch}/r", ["region"])
    df = files.read_parquet_pruned(spark, f"{scratch}/r", schemas.ORDERS_RAW, "EU", dt.date(2022, 1, 1), dt.date(2022, 12, 31))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(region" in plan and "(region" in plan
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan
    expected = tables.orders_raw(spark, odd).where(
        (F.col("region") == "EU") & F.col("order_date").between(dt.date(2022, 1, 1), dt.date(2022, 12, 31))
    )
    assert spark_rows(df.select(*schemas.ORDER_COLUMNS)) == spark_rows(expected)


def test_compaction_counts_files_from_bytes_and_refuses_its_source(spark, odd, scratch):
    orders = tables.orders_raw(spark, odd)
    files.write_csv(orders, f"{scratch}/small", files=40)
    src = files.read_csv_typed(spark, f"{scratch}/small", schemas.ORDERS_RAW)
    n = layout.compact_files(spark, src, f"{scratch}/small", f"{scratch}/big")
    assert n == 1 and len(_data_files(f"{scratch}/big")) == 1
    assert spark_rows(spark.read.schema(schemas.ORDERS_RAW).parquet(f"{scratch}/big")) == spark_rows(orders)
    assert layout.compaction_file_count(700 * 2**20, 256 * 2**20) == 3
    with pytest.raises(ValueError):
        layout.compact_files(spark, src, f"{scratch}/small", f"{scratch}/small")
    with pytest.raises(ValueError):
        layout.compact_files(spark, src, f"{scratch}/small", f"{scratch}/small/inner")


def test_file_layout_profile_sums_to_the_table(spark, odd, scratch):
    files.write_csv(tables.orders_raw(spark, odd), f"{scratch}/small", files=9)
    out = profile.file_layout_profile(files.read_csv_typed(spark, f"{scratch}/small", schemas.ORDERS_RAW)).collect()
    assert len(out) == 9 and sum(r.row_count for r in out) == tables.orders_raw(spark, odd).count()
    assert all(r.is_small for r in out)
    assert all(r.file_bytes == os.path.getsize(r.file_path.replace("file:", "")) for r in out)


def _mean_span(spark, path, col):
    spans = []
    for p in _data_files(path):
        r = spark.read.parquet(p).agg(F.min(col), F.max(col)).first()
        if r[0] is not None:
            spans.append(r[1] - r[0])
    return sum(spans) / len(spans)


def test_zorder_narrows_per_file_ranges(spark, odd, scratch):
    orders = tables.orders_raw(spark, odd)
    layout.zorder_cluster(orders, f"{scratch}/z", ["customer_id", "product_id"], 16)
    orders.repartition(16).write.parquet(f"{scratch}/random")
    assert spark_rows(spark.read.schema(schemas.ORDERS_RAW).parquet(f"{scratch}/z")) == spark_rows(orders)
    for col in ("customer_id", "product_id"):
        assert _mean_span(spark, f"{scratch}/z", col) < _mean_span(spark, f"{scratch}/random", col)


def test_zorder_key_interleaves_bits(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (0, 1), (3, 3), (None, 1)], "x long, y long")
    got = [r[0] for r in df.select(layout.zorder_key([F.col("x"), F.col("y")], 2)).collect()]
    assert got == [0, 2, 1, 15, None]


def test_gold_job_layout_and_release(spark, odd, scratch):
    orders, customers, products = tables.star_tables(spark, odd)
    paths = gold.gold_reports(spark, orders, customers, products, f"{scratch}/gold", customer_files=5)
    regions = sorted(os.path.basename(p) for p in glob.glob(f"{paths.daily_summary}/region=*"))
    assert "region=NA" in regions and "region=__HIVE_DEFAULT_PARTITION__" in regions
    assert 1 < len(_data_files(paths.customers)) <= 5
    scratch_root = os.path.join(spark.sparkContext.getCheckpointDir().removeprefix("file:"), "shopfloor")
    assert os.path.isdir(scratch_root)
    assert glob.glob(os.path.join(scratch_root, "enriched-orders-*")) == []
    # A rerun replaces both outputs whole.
    gold.gold_reports(spark, orders, customers, products, f"{scratch}/gold", customer_files=5)
    summary = gold.read_daily_summary(spark, paths.daily_summary)
    assert summary.count() == summary.dropDuplicates(["order_date", "region", "category", "channel"]).count()


def test_gold_job_with_no_completed_orders_writes_empty_reports(spark, odd, scratch):
    orders, customers, products = tables.star_tables(spark, odd)
    none = orders.where(F.lit(False))
    paths = gold.gold_reports(spark, none, customers, products, f"{scratch}/gold")
    assert gold.read_daily_summary(spark, paths.daily_summary).count() == 0
    top = gold.read_top_customers(spark, paths.customers)
    assert top.count() == 0 and top.columns == schemas.TOP_CUSTOMERS.fieldNames()


def test_gold_job_with_a_cached_join_writes_the_same_reports(spark, odd, scratch):
    orders, customers, products = tables.star_tables(spark, odd)
    written = gold.gold_reports(spark, orders, customers, products, f"{scratch}/a")
    persisted = spark.sparkContext._jsc.getPersistentRDDs().size()
    cached = gold.gold_reports(spark, orders, customers, products, f"{scratch}/b", shared="cached")
    assert spark_rows(gold.read_daily_summary(spark, written.daily_summary)) == spark_rows(
        gold.read_daily_summary(spark, cached.daily_summary)
    )
    assert spark_rows(gold.read_top_customers(spark, written.customers)) == spark_rows(
        gold.read_top_customers(spark, cached.customers)
    )
    # The shared join was persisted for the two reports and released afterwards.
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == persisted


def test_array_helpers(spark):
    from shopfloor.functions.arrays import array_head, replicate_rows

    df = spark.createDataFrame([([1, 2, 3],), ([4],)], "a array<long>")
    assert [r[0] for r in df.select(array_head("a", 2)).collect()] == [[1, 2], [4]]
    assert replicate_rows(df, 3).count() == 6


def test_clustered_write_sorts_each_file_by_key(spark, odd, scratch):
    rows = tables.orders_raw(spark, odd).select("customer_id", "order_id").where("customer_id IS NOT NULL")
    files.write_parquet_clustered(rows, f"{scratch}/c", ["customer_id"], ["order_id"])
    for p in _data_files(f"{scratch}/c"):
        # Ascending sorts put NULL order ids first within a customer.
        keys = [(r.customer_id, r.order_id is not None, r.order_id or 0) for r in spark.read.parquet(p).collect()]
        assert keys == sorted(keys)
    assert spark_rows(spark.read.parquet(f"{scratch}/c")) == spark_rows(rows)


def test_strict_read_fails_on_a_short_row(spark, scratch):
    header = ",".join(schemas.ORDER_COLUMNS)
    good = "1,2,3,2024-01-01,2024-01-01 01:00:00.000000,NA,web,upi,COMPLETED,1,5.0,0.1,$4.5,2024-01-01 01:05:00.000000"
    os.makedirs(f"{scratch}/short")
    # Made-up malformed row for the test: the last two fields are missing.
    open(f"{scratch}/short/part-0.csv", "w").write(f"{header}\n{good}\n{good.rsplit(',', 2)[0]}\n")
    with pytest.raises(Exception):
        files.read_csv_strict(spark, f"{scratch}/short", schemas.ORDERS_RAW)
    assert files.read_csv_typed(spark, f"{scratch}/short", schemas.ORDERS_RAW).count() == 2
