"""Entry points that run the batch jobs on a shop data folder.

Each writes its output tables and their upstream layer to a new lake in the cluster's shared
folder, and returns the results read back from storage.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from orderlake.layers import gold, kpis, silver, views
from orderlake.layers.mode import Mode
from orderlake.operators.layout import repartition_if_needed
from orderlake.operators.skew import find_hot_join_keys
from orderlake.parallel import run_concurrently
from orderlake.plans import extract, ingest, maintenance, refresh
from orderlake.plans.lake import Lake
from orderlake.scratch import new_scratch_path, store
from orderlake.sources import csv_files, exports
from orderlake.sources.documents import with_oid
from orderlake.sources.inference import describe_columns
from orderlake.sources.shop import SNAPSHOT_DATE, Shop


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all thirteen tables and report their row counts and control totals."""
    return _run_refresh(Shop(spark, folder), Mode.DOCUMENTED).summary()


def full_refresh_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the seven literal-mode tables and report their row counts and control totals."""
    return _run_refresh(Shop(spark, folder), Mode.LITERAL).summary()


def full_refresh_from_export(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every table from the JSON export files and return the regional sales."""
    export_folders = _restore_exports(Shop(spark, folder))
    result = refresh.refresh_from_export(
        Lake.scratch(spark), *export_folders, as_of=SNAPSHOT_DATE
    )
    return result.tables["gold_regional_sales"]


def bronze_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw order documents to bronze."""
    documents = repartition_if_needed(Shop(spark, folder).order_docs, "_id")
    return with_oid(Lake.scratch(spark).write("bronze_orders", documents))


def bronze_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw customer documents to bronze."""
    documents = Shop(spark, folder).customer_docs
    return with_oid(Lake.scratch(spark).write("bronze_customers", documents))


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write cleaned, deduplicated order lines, each with its order's item count."""
    return refresh.load_orders(Lake.scratch(spark), Shop(spark, folder).order_source)


def silver_orders_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Write cleaned, deduplicated lines of non-empty orders, with the table-wide item count."""
    return refresh.load_orders(
        Lake.scratch(spark), Shop(spark, folder).order_source, Mode.LITERAL
    )


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write flattened, deduplicated customer records."""
    return refresh.load_customers(
        Lake.scratch(spark), Shop(spark, folder).customer_source
    )


def customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write order lines enriched with customer details."""
    lake = Lake.scratch(spark)
    return lake.write(
        "customer_orders", silver.customer_orders(*_write_silver(lake, folder))
    )


def customer_orders_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Write literal-mode order lines enriched with customer details."""
    lake = Lake.scratch(spark)
    lines, customers = _write_silver(lake, folder, Mode.LITERAL)
    return lake.write("customer_orders", silver.customer_orders(lines, customers))


def gold_orders_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Publish order counts by status, along with the overall order KPIs."""
    lake = Lake.scratch(spark)
    return lake.write(
        "gold_orders_analytics",
        gold.orders_analytics(_build_order_rollup(lake, folder)),
    )


def gold_orders_analytics_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Publish line counts by status, along with order KPIs that count an order once per line."""
    lake = Lake.scratch(spark)
    lines = _write_silver_orders(lake, folder, Mode.LITERAL)
    return lake.write(
        "gold_orders_analytics", gold.orders_analytics(lines, Mode.LITERAL)
    )


def gold_sales_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Publish revenue per product, along with the overall sales KPIs."""
    lake = Lake.scratch(spark)
    lines = _write_silver_orders(lake, folder)
    return lake.write(
        "gold_sales_metrics", gold.sales_metrics(kpis.order_rollup(lines), lines)
    )


def gold_sales_metrics_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Publish per-product sales KPIs that sum the grand total once per order line."""
    lake = Lake.scratch(spark)
    lines = _write_silver_orders(lake, folder, Mode.LITERAL)
    return lake.write(
        "gold_sales_metrics", gold.sales_metrics(lines, lines, Mode.LITERAL)
    )


def gold_customer_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the customer count, average tenure and registration date range."""
    lake = Lake.scratch(spark)
    customers = _write_silver_customers(lake, folder)
    return lake.write(
        "gold_customer_kpis", gold.customer_kpis(customers, SNAPSHOT_DATE)
    )


def gold_order_details(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each order with its item count and its customer's name, email and region."""
    lake = Lake.scratch(spark)
    return lake.write(
        "gold_order_details", store(_build_order_details(lake, folder), "order-details")
    )


def gold_regional_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Publish sales, order volume and the order date range per region."""
    lake = Lake.scratch(spark)
    return lake.write(
        "gold_regional_sales", gold.regional_sales(_build_order_details(lake, folder))
    )


def sales_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Publish revenue and order count per customer."""
    lake = Lake.scratch(spark)
    return lake.write(
        "sales_by_customer", gold.sales_by_customer(_build_order_rollup(lake, folder))
    )


def sales_trend_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Publish sales per month."""
    lake = Lake.scratch(spark)
    return lake.write(
        "sales_trend_monthly",
        gold.sales_trend_monthly(_build_order_rollup(lake, folder)),
    )


def sales_trend_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Publish sales per year."""
    lake = Lake.scratch(spark)
    return lake.write(
        "sales_trend_yearly", gold.sales_trend_yearly(_build_order_rollup(lake, folder))
    )


def latest_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest version of each order, exactly one row per order id."""
    latest_orders = views.current_orders(Shop(spark, folder).order_docs)
    return Lake.scratch(spark).write("current_orders", latest_orders)


def ingest_order_export(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order export into bronze and report each line's parse outcome."""
    return _ingest_archive(Shop(spark, folder).order_export, ingest.ORDERS)


def ingest_customer_export(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customer export into bronze and report each line's parse outcome."""
    return _ingest_archive(Shop(spark, folder).customer_export, ingest.CUSTOMERS)


def ingest_with_inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest both exports with inferred schemas and list the resulting tables' columns."""
    lake = Lake.scratch(spark)
    order_folder, customer_folder = _restore_exports(Shop(spark, folder))
    order_tables, customer_tables = run_concurrently(
        spark,
        lambda: ingest.ingest_inferred(lake, ingest.ORDERS, order_folder),
        lambda: ingest.ingest_inferred(lake, ingest.CUSTOMERS, customer_folder),
    )
    schema_dfs = (
        describe_columns(name, df)
        for name, df in (order_tables | customer_tables).items()
    )
    return reduce(DataFrame.unionByName, schema_dfs)


def export_orders_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the order documents as CSV and read the files back."""
    return with_oid(
        _round_trip_csv(repartition_if_needed(Shop(spark, folder).order_docs, "_id"))
    )


def export_customers_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the silver customer records as CSV and read the files back."""
    return _round_trip_csv(silver.silver_customers(Shop(spark, folder).customer_docs))


def zorder_table(spark: SparkSession, folder: str) -> DataFrame:
    """Z-order the order lines by customer and date into 64 files and add each row's file number."""
    lake = Lake.scratch(spark)
    lake.write("silver_orders", silver.silver_orders(Shop(spark, folder).order_docs))
    source = lake.path("silver_orders")
    target = new_scratch_path(spark, "clustered")
    clustered = maintenance.zorder_table(
        spark, source, target, ["customer_id", "order_date"], 64
    )
    return maintenance.with_file_number(clustered)


def sample_customers_with_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Extract a deterministic 10% sample of customers with all their orders."""
    shop = Shop(spark, folder)
    return extract.write_extract(
        Lake.scratch(spark), shop.order_docs, shop.customer_docs, fraction=0.1, seed=42
    )


def _write_silver(
    lake: Lake, folder: str, mode: Mode = Mode.DOCUMENTED
) -> list[DataFrame]:
    return run_concurrently(
        lake.spark,
        lambda: _write_silver_orders(lake, folder, mode),
        lambda: _write_silver_customers(lake, folder),
    )


def _write_silver_orders(
    lake: Lake, folder: str, mode: Mode = Mode.DOCUMENTED
) -> DataFrame:
    documents = Shop(lake.spark, folder).order_docs
    return lake.write("silver_orders", silver.silver_orders(documents, mode))


def _write_silver_customers(lake: Lake, folder: str) -> DataFrame:
    documents = Shop(lake.spark, folder).customer_docs
    return lake.write("silver_customers", silver.silver_customers(documents))


def _build_order_rollup(lake: Lake, folder: str) -> DataFrame:
    return kpis.order_rollup(_write_silver_orders(lake, folder))


def _build_order_details(lake: Lake, folder: str) -> DataFrame:
    lines, customers = _write_silver(lake, folder)
    hot_keys = find_hot_join_keys(lines, customers, ["customer_id"])
    return gold.order_details(kpis.order_rollup(lines), customers, hot_keys)


def _run_refresh(shop: Shop, mode: Mode) -> refresh.RefreshResult:
    lake = Lake.scratch(shop.spark)
    return refresh.refresh(
        lake, shop.order_source, shop.customer_source, mode, SNAPSHOT_DATE
    )


def _restore_exports(shop: Shop) -> list[str]:
    root = new_scratch_path(shop.spark, "exports")
    return run_concurrently(
        shop.spark,
        lambda: exports.restore_files(shop.order_export, f"{root}/orders"),
        lambda: exports.restore_files(shop.customer_export, f"{root}/customers"),
    )


def _ingest_archive(archive: DataFrame, collection: ingest.Collection) -> DataFrame:
    spark = archive.sparkSession
    export_folder = exports.restore_files(
        archive, new_scratch_path(spark, "export"), numbered=True
    )
    result = ingest.ingest_export(
        Lake.scratch(spark), collection, export_folder, numbered=True
    )
    return result.lines.drop("file_name", "raw_line")


def _round_trip_csv(df: DataFrame) -> DataFrame:
    target = new_scratch_path(df.sparkSession, "csv")
    csv_files.export_csv(df, target)
    return csv_files.read_csv(df.sparkSession, target, df.schema)
