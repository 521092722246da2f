"""Runnable jobs: each takes a session and a raw zone folder, returns a DataFrame.

A raw zone folder holds the Parquet tables ``orders_raw``, ``customers_raw``,
``products_raw``, ``employees``, ``departments``, ``dept_customers`` and
``marks``. Jobs read what they need with declared schemas and return a lazy
DataFrame; jobs that write tables put them in fresh folders under the
session's checkpoint directory and return the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor import schemas
from shopfloor.functions.udfs import udf_order_key as order_key_udf
from shopfloor.operators import approx, dedupe, joins, layout, profile, quality
from shopfloor.plans import activity, audit, baskets, generate, gold, sketched, staff
from shopfloor.plans import customers as customer_plans
from shopfloor.plans import orders as order_plans
from shopfloor.plans import reports
from shopfloor.session import scratch_path
from shopfloor.sources import files, tables

# Rows of orders_raw at scale 1; a raw zone's scale is its row count over this.
ORDERS_RAW_AT_SCALE_1 = 3_036_000


def _enriched(spark: SparkSession, tables_dir: str, **join_options) -> DataFrame:
    orders, customers, products = tables.star_tables(spark, tables_dir)
    return order_plans.enriched_orders(orders, customers, products, **join_options)


# --- star schema: cleaning, enrichment and revenue reports -----------------


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed orders with exact amounts and region-order keys, 8 columns."""
    return order_plans.clean_orders(tables.orders_raw(spark, tables_dir))


def enrich_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned completed orders with segment, country and category attached."""
    return _enriched(spark, tables_dir)


def star_join_shuffle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched orders through sort-merge joins that shuffle both sides."""
    return _enriched(spark, tables_dir, strategy="shuffle")


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: revenue, orders and distinct customers per date, region, category, channel."""
    return reports.daily_summary(_enriched(spark, tables_dir))


def salted_daily_summary(spark: SparkSession, tables_dir: str, buckets: int = 8) -> DataFrame:
    """The daily summary with the customer join salted over ``buckets``."""
    return reports.daily_summary(
        _enriched(spark, tables_dir, customer_strategy="salted", buckets=buckets)
    )


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary groups with distinct customers estimated by HyperLogLog++."""
    return reports.approx_daily_summary(_enriched(spark, tables_dir))


def approx_monthly_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per month and region, estimated by merging daily HyperLogLog sketches."""
    return reports.monthly_customers_from_sketches(reports.daily_customer_sketches(_enriched(spark, tables_dir)))


def weekly_region_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per week and region, from daily sketches that are stored first."""
    sketches, _ = layout.materialize(spark, reports.daily_customer_sketches(_enriched(spark, tables_dir)), "daily-sketches")
    return reports.weekly_customers_from_sketches(sketches)


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers scored from 1 to 5 by last order date, completed orders and revenue."""
    completed = order_plans.clean_orders(tables.orders_raw(spark, tables_dir))
    activity, _ = layout.materialize(spark, reports.customer_activity(completed), "customer-activity")
    return reports.rfm_scores(activity)


def month_end_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue per order month and region as known at month end and as known now."""
    return reports.month_end_restatement(tables.orders_raw(spark, tables_dir))


def monthly_region_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and distinct customers per calendar month and region."""
    return reports.monthly_region_revenue(_enriched(spark, tables_dir))


def category_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue and orders per product category with a competition rank."""
    return reports.category_revenue_ranking(_enriched(spark, tables_dir))


def segment_revenue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue, orders and distinct customers per customer segment."""
    return reports.segment_revenue_summary(_enriched(spark, tables_dir))


def channel_payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed orders and revenue per channel and payment method, from the fact alone."""
    return reports.channel_payment_mix(tables.orders_raw(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    """The ``k`` products with the most completed revenue, exposing viral products."""
    return reports.top_products(_enriched(spark, tables_dir), k)


def customer_signup_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and active customers by signup year and order year."""
    orders, customers, products = tables.star_tables(spark, tables_dir)
    rows = order_plans.enrich_orders(
        order_plans.clean_orders(orders),
        customers,
        products,
        customer_columns=["signup_date"],
        product_columns=[],
    )
    return reports.customer_signup_cohorts(rows)


def top_customers(spark: SparkSession, tables_dir: str, n: int = reports.SAMPLE_IDS) -> DataFrame:
    """Customers by revenue, each with its 20 smallest order ids."""
    return reports.top_customers(_enriched(spark, tables_dir), n)


def top_customers_preview(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue customers without their id samples."""
    return reports.top_customers_preview(_enriched(spark, tables_dir), k)


def vip_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-customers report restricted to the VIP segment."""
    return reports.vip_customers(_enriched(spark, tables_dir))


def customer_order_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (order_id, customer_id) pairs, written as a Parquet table and read back."""
    path = scratch_path(spark, "customer-order-bridge")
    bridge = reports.customer_order_bridge(_enriched(spark, tables_dir))
    files.write_parquet_clustered(bridge, path, ["customer_id"], ["order_id"])
    return spark.read.parquet(path)


def customer_order_bridge_lookup(spark: SparkSession, tables_dir: str, customer_id: int | None = 1) -> DataFrame:
    """All completed orders of one customer, read from the stored bridge of all customers."""
    path = scratch_path(spark, "bridge-by-customer")
    reports.write_bridge(reports.customer_order_bridge(_enriched(spark, tables_dir)), path)
    return reports.orders_of_customer(spark, path, customer_id)


def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue by month, region, category and channel with all subtotals."""
    return reports.revenue_cube(_enriched(spark, tables_dir))


def order_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every order with the time span in which it held."""
    return dedupe.version_history(tables.orders_raw(spark, tables_dir))


def daily_summary_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary over each order's last landed version."""
    orders, customers, products = tables.star_tables(spark, tables_dir)
    current = dedupe.latest_versions(orders)
    return reports.daily_summary(order_plans.enriched_orders(current, customers, products))


def summary_by_region_and_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary stored in one folder per region and order date, read back."""
    path = scratch_path(spark, "summary-by-region-and-date")
    by = ["region", "order_date"]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files.write_parquet_partitioned(daily_summary(spark, tables_dir), path, by, tasks=tasks)
    return files.read_partitioned(spark, path, schemas.DAILY_SUMMARY, by)


def previous_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with the last price paid earlier for its product."""
    return activity.previous_price_change(tables.orders_raw(spark, tables_dir))


def customer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's periods of activity, ended by 30 days without an order."""
    return activity.customer_sessions(tables.orders_raw(spark, tables_dir))


def order_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated percentiles of order value per month and region, from daily summaries that are stored first."""
    days, _ = layout.materialize(spark, sketched.daily_value_sketches(tables.orders_raw(spark, tables_dir)), "daily-values")
    return sketched.monthly_value_percentiles(days)


def category_customer_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated customers that each two categories share, from one stored summary per category."""
    orders, _, products = tables.star_tables(spark, tables_dir)
    summaries, _ = layout.materialize(spark, sketched.category_customers(orders, products), "category-customers")
    return sketched.shared_customers(summaries)


def rolling_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per region in the day, week and four weeks up to every calendar day."""
    return activity.rolling_active_customers(spark, tables.orders_raw(spark, tables_dir))


def bought_together(spark: SparkSession, tables_dir: str, min_share: float = baskets.MIN_SHARE) -> DataFrame:
    """Pairs of products that many customers both buy."""
    return baskets.bought_together(spark, tables.orders_raw(spark, tables_dir), min_share)


def bulk_account_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much revenue rests on accounts that order far more than others."""
    return audit.bulk_account_impact(spark, tables.orders_raw(spark, tables_dir))


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's orders by outcome, revenue, purchase dates and favourites, written as a table."""
    orders, customers, products = tables.star_tables(spark, tables_dir)
    current = customer_plans.store_current_orders(spark, orders, scratch_path(spark, "orders-by-customer"))
    return layout.materialize(spark, customer_plans.customer_360(current, customers, products), "customer-360")[0]


# --- gold pipeline ---------------------------------------------------------


def gold_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both gold reports from one shared join; returns the daily summary read back."""
    orders, customers, products = tables.star_tables(spark, tables_dir)
    paths = gold.gold_reports(spark, orders, customers, products, scratch_path(spark, "gold"))
    return gold.read_daily_summary(spark, paths.daily_summary)


def baseline_gold_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unoptimised gold job; returns its customer report with every order id."""
    orders, customers, products = tables.star_tables(spark, tables_dir)
    paths = gold.baseline_gold_reports(spark, orders, customers, products, scratch_path(spark, "gold-baseline"))
    return gold.read_full_customer_report(spark, paths.customers)


# --- raw-zone checks ---------------------------------------------------------


def raw_to_gold_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and money that each rule on the way to the revenue reports drops, per month."""
    return audit.raw_to_gold_reconciliation(*tables.star_tables(spark, tables_dir))


def repair_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw orders with mended labels and amounts, and the names of the mended columns."""
    return audit.repair_orders(tables.orders_raw(spark, tables_dir))


def raw_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the three raw star-schema tables."""
    counts = [
        tables.read_table(spark, tables_dir, name).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        for name in ("orders_raw", "customers_raw", "products_raw")
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def raw_zone_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, distinct and most frequent values and the range of every column of the star-schema tables."""
    read = {"orders_raw": tables.orders_raw, "customers_raw": tables.customers_raw, "products_raw": tables.products_raw}
    found = [profile.column_profile(table(spark, tables_dir), name) for name, table in read.items()]
    return found[0].union(found[1]).union(found[2])


def status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share of every exact status text, showing what the completed filter drops."""
    return quality.value_breakdown(tables.orders_raw(spark, tables_dir), "status")


def orphan_orders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose customer or product is NULL or unknown, which the star join would drop."""
    orders, customers, products = tables.star_tables(spark, tables_dir)
    return quality.orphan_orders(orders, customers, products)


def duplicate_orders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids landed more than once: rows, distinct versions, first and last landing."""
    return dedupe.duplicate_keys_report(tables.orders_raw(spark, tables_dir))


def segment_rule_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows whose stored segment breaks the id rule."""
    return quality.segment_rule_breaks(tables.customers_raw(spark, tables_dir))


def parse_order_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's money text as an exact amount, flagging present but unreadable text."""
    return quality.parsed_amounts(tables.orders_raw(spark, tables_dir))


def amount_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose money text disagrees with quantity times price less discount."""
    return quality.amount_mismatches(tables.orders_raw(spark, tables_dir))


def validate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route raw orders to a valid and a quarantine table; returns the quarantine."""
    routed = quality.route_orders(tables.orders_raw(spark, tables_dir), scratch_path(spark, "validated-orders"))
    return quality.read_quarantine(spark, routed)


def landing_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, late rows and the largest landing delay per order date."""
    return quality.landing_latency(tables.orders_raw(spark, tables_dir))


def udf_order_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region-order key built by the Python UDF variant."""
    return tables.orders_raw(spark, tables_dir).select(
        "order_id", order_key_udf(F.col("order_id"), F.col("region")).alias("order_key")
    )


# --- de-duplication and versions ------------------------------------------------


def dedupe_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw order row once; corrected versions all stay."""
    return dedupe.distinct_rows(tables.orders_raw(spark, tables_dir))


def latest_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of each order: its last landed version."""
    return dedupe.latest_versions(tables.orders_raw(spark, tables_dir))


def order_status_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with several landed versions, counted by their first and last status."""
    return dedupe.status_corrections(tables.orders_raw(spark, tables_dir))


def dedupe_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole customer row per id, so repeated dimension rows stop multiplying orders."""
    return dedupe.one_row_per_key(tables.customers_raw(spark, tables_dir), "customer_id")


# --- skew ----------------------------------------------------------------------

_SKEW_FACT_COLUMNS = ["customer_id", "order_id", "product_id", "status", "order_amount_raw"]
_SKEW_DIM_COLUMNS = ["customer_id", "segment", "country"]


def skew_join_adaptive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All orders to customers by a shuffle join whose skewed partitions split at run time."""
    orders, customers, _ = tables.star_tables(spark, tables_dir)
    return joins.skew_join_adaptive(
        orders.select(*_SKEW_FACT_COLUMNS), customers.select(*_SKEW_DIM_COLUMNS), "customer_id"
    )


def skew_join_salted(spark: SparkSession, tables_dir: str, buckets: int = 8) -> DataFrame:
    """The same join with each customer key salted over ``buckets`` tasks."""
    orders, customers, _ = tables.star_tables(spark, tables_dir)
    return joins.salted_join(
        orders.select(*_SKEW_FACT_COLUMNS), customers.select(*_SKEW_DIM_COLUMNS), "customer_id", buckets
    )


def key_skew_profile(spark: SparkSession, tables_dir: str, key: str = "customer_id", top_n: int = 20) -> DataFrame:
    """The heaviest keys with their share of rows and ratio to the median key."""
    return profile.key_skew_profile(tables.orders_raw(spark, tables_dir), key, top_n)


def partition_skew_profile(spark: SparkSession, tables_dir: str, key: str = "customer_id", n: int = 200) -> DataFrame:
    """Rows per hash bucket of a key and the max-to-median ratio, flagging skew."""
    return profile.partition_skew_profile(spark, tables.orders_raw(spark, tables_dir), key, n)


def approx_key_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys, the largest count and approximate percentiles of rows per customer."""
    return approx.key_count_quantiles(tables.orders_raw(spark, tables_dir), "customer_id")


def approx_heavy_hitters(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Customers carrying at least ``share`` of all orders, found without a full per-key count."""
    return approx.heavy_hitters(tables.orders_raw(spark, tables_dir), "customer_id", share)


# --- staff and grading -------------------------------------------------------------


def salary_above(spark: SparkSession, tables_dir: str, threshold: int = 60000) -> DataFrame:
    """Employees earning more than ``threshold``."""
    return staff.salary_above(tables.employees(spark, tables_dir), threshold)


def it_salary_above(spark: SparkSession, tables_dir: str, threshold: int = 60000, department: str = "IT") -> DataFrame:
    """Employees of one department earning more than ``threshold``."""
    return staff.department_salary_above(tables.employees(spark, tables_dir), threshold, department)


def it_or_finance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees in IT or Finance, department text compared exactly."""
    return staff.in_departments(tables.employees(spark, tables_dir), ("IT", "Finance"))


def salary_bonus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 10% bonus column and the total that builds on it."""
    return staff.salary_bonus(tables.employees(spark, tables_dir))


def salary_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's pay labelled High, Medium or Low, first matching rule wins."""
    return staff.salary_bands(tables.employees(spark, tables_dir))


def total_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row total of all salaries."""
    return staff.total_salary(tables.employees(spark, tables_dir))


def department_salary_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total salary per department, largest first."""
    return staff.department_salary_totals(tables.employees(spark, tables_dir))


def department_avg_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per department, missing salaries ignored."""
    return staff.department_avg_salary(tables.employees(spark, tables_dir))


def departments_avg_above(spark: SparkSession, tables_dir: str, threshold: float = 60000) -> DataFrame:
    """Departments whose mean salary exceeds ``threshold``."""
    return staff.departments_avg_above(tables.employees(spark, tables_dir), threshold)


def salary_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount per department and salary band."""
    return staff.salary_band_counts(tables.employees(spark, tables_dir))


def department_salary_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount, total, mean and maximum salary per department, largest payroll first."""
    return staff.department_salary_ranking(tables.employees(spark, tables_dir))


def department_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts joined to their department names, strategy left to the engine."""
    return staff.department_join(tables.dept_customers(spark, tables_dir), tables.departments(spark, tables_dir))


def department_broadcast_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The department join with the lookup shipped to every task once proven small."""
    return staff.department_broadcast_join(
        tables.dept_customers(spark, tables_dir), tables.departments(spark, tables_dir)
    )


def literal_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts joined to a literal three-row department lookup."""
    return staff.literal_lookup_join(spark, tables.dept_customers(spark, tables_dir))


def grade_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean mark and grade per student; a mean of exactly 60 gets no grade."""
    return staff.grade_report(tables.marks(spark, tables_dir))


def grade_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students per grade, the ungraded gap included."""
    return staff.grade_distribution(tables.marks(spark, tables_dir))


def subject_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean mark, marks counted and distinct students per subject."""
    return staff.subject_averages(tables.marks(spark, tables_dir))


# --- sinks, samples and layout -------------------------------------------------------


def limit_sample(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Any ``n`` raw order rows; the scan stops once ``n`` rows are found."""
    return tables.orders_raw(spark, tables_dir).limit(n)


def csv_write_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw orders as header CSV (overwriting) and read them back typed."""
    path = scratch_path(spark, "orders-csv")
    files.write_csv(tables.orders_raw(spark, tables_dir), path)
    return files.read_csv_typed(spark, path, schemas.ORDERS_RAW)


def parquet_write_even(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """Orders written as ``n`` evenly filled Parquet files, read back."""
    path = scratch_path(spark, "orders-even")
    files.write_parquet_even(tables.orders_raw(spark, tables_dir), path, n)
    return files.read_parquet(spark, path, schemas.ORDERS_RAW)


def parquet_write_single(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products written as exactly one Parquet file, read back."""
    path = scratch_path(spark, "products-single")
    files.write_parquet_single(tables.products_raw(spark, tables_dir), path)
    return files.read_parquet(spark, path, schemas.PRODUCTS_RAW)


def parquet_write_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders written one folder per region, read back with region last."""
    path = scratch_path(spark, "orders-by-region")
    files.write_parquet_partitioned(tables.orders_raw(spark, tables_dir), path, ["region"])
    return files.read_partitioned(spark, path, schemas.ORDERS_RAW)


def zorder_cluster_orders(spark: SparkSession, tables_dir: str, files_count: int = 50) -> DataFrame:
    """Orders clustered on (customer_id, product_id) by a Z-order key, read back."""
    path = scratch_path(spark, "orders-zorder")
    layout.zorder_cluster(tables.orders_raw(spark, tables_dir), path, ["customer_id", "product_id"], files_count)
    return files.read_parquet(spark, path, schemas.ORDERS_RAW)


# --- generators ---------------------------------------------------------------------


def raw_zone_scale(spark: SparkSession, tables_dir: str) -> float:
    """The scale of a raw zone: its order rows over the rows at scale 1."""
    rows = tables.orders_raw(spark, tables_dir).count()
    return rows / ORDERS_RAW_AT_SCALE_1


def range_ids(spark: SparkSession, tables_dir: str, name: str = "id") -> DataFrame:
    """Ids 1..n for the raw zone's order count at scale (25,000,000 at scale 1)."""
    n = generate.scaled_size(generate.ORDERS_AT_SCALE_1, raw_zone_scale(spark, tables_dir))
    return spark.range(1, n + 1).withColumnRenamed("id", name)


def generate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers for the raw zone's scale, written as header CSV and read back."""
    n = generate.scaled_size(generate.CUSTOMERS_AT_SCALE_1, raw_zone_scale(spark, tables_dir))
    path = scratch_path(spark, "generated-customers")
    files.write_csv(generate.generate_customers(spark, n), path)
    return files.read_csv_typed(spark, path, schemas.CUSTOMERS_RAW)


def generate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products for the raw zone's scale, written as header CSV and read back."""
    n = generate.scaled_size(generate.PRODUCTS_AT_SCALE_1, raw_zone_scale(spark, tables_dir))
    path = scratch_path(spark, "generated-products")
    files.write_csv(generate.generate_products(spark, n), path)
    return files.read_csv_typed(spark, path, schemas.PRODUCTS_RAW)


def generate_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, products and orders for the raw zone's scale as header CSV.

    The files are compressed, as the generated text outgrows the raw zone many
    times. Returns the orders read back.
    """
    scale = raw_zone_scale(spark, tables_dir)
    sizes = generate.star_sizes(scale)
    root = scratch_path(spark, "generated-star")
    paths = generate.write_star_schema(spark, root, *sizes, compression="gzip")
    return files.read_csv_typed(spark, paths["orders"], schemas.ORDERS_GENERATED)


