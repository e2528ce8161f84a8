"""Full refresh pipeline: source collections to bronze, bronze to silver, silver to gold.

Each layer is built from the persisted upstream layer and every write overwrites a whole table, so
an interrupted run can be recovered by rerunning it.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from orderlake.layers import gold, kpis, silver
from orderlake.layers.mode import Mode
from orderlake.operators.layout import repartition_if_needed
from orderlake.operators.skew import HotKeys, find_hot_join_keys
from orderlake.parallel import run_concurrently
from orderlake.plans import ingest
from orderlake.plans.lake import Lake, compute_control_totals
from orderlake.schemas import CUSTOMER_DOCUMENT, ORDER_DOCUMENT
from orderlake.scratch import store
from orderlake.sources.documents import (
    Source,
    scan_customers,
    scan_orders,
    scan_with_own_schema,
)
from orderlake.sources.inference import conform_to_schema

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The tables written by a refresh, keyed by name, and the customer KPIs."""

    tables: dict[str, DataFrame]
    customer_kpis: dict[str, object]

    def summary(self) -> DataFrame:
        """Return the row count and control total of every table written."""
        return compute_control_totals(self.tables)


def refresh(
    lake: Lake,
    orders: Source,
    customers: Source,
    mode: Mode = Mode.DOCUMENTED,
    as_of: date | None = None,
) -> RefreshResult:
    """Rebuild every table in the lake from the order and customer collections.

    Bronze retains all source fields. Silver and gold use only the declared fields.
    """
    mode = _validate_mode(lake, mode)
    return _refresh_from_bronze(lake, land_bronze(lake, orders, customers), mode, as_of)


def refresh_from_export(
    lake: Lake,
    order_folder: str,
    customer_folder: str,
    mode: Mode = Mode.DOCUMENTED,
    as_of: date | None = None,
    infer_schema: bool = False,
) -> RefreshResult:
    """Rebuild every table from JSON Lines exports, quarantining lines that fail schema validation.

    With ``infer_schema``, every JSON object is accepted and bronze retains all its fields.
    """
    mode = _validate_mode(lake, mode)
    load_bronze = ingest.land_inferred if infer_schema else ingest.ingest_export
    order_result, customer_result = run_concurrently(
        lake.spark,
        lambda: load_bronze(lake, ingest.ORDERS, order_folder),
        lambda: load_bronze(lake, ingest.CUSTOMERS, customer_folder),
    )
    return _refresh_from_bronze(
        lake, order_result.tables | customer_result.tables, mode, as_of
    )


def land_bronze(lake: Lake, orders: Source, customers: Source) -> dict[str, DataFrame]:
    """Store both collections unchanged: ids, nesting and undeclared fields included."""
    order_docs, customer_docs = run_concurrently(
        lake.spark,
        lambda: scan_with_own_schema(lake.spark, orders, ORDER_DOCUMENT),
        lambda: scan_with_own_schema(lake.spark, customers, CUSTOMER_DOCUMENT),
    )
    return lake.write_all(
        bronze_orders=repartition_if_needed(order_docs, "_id"),
        bronze_customers=customer_docs,
    )


def load_orders(lake: Lake, orders: Source, mode: Mode = Mode.DOCUMENTED) -> DataFrame:
    """Rebuild only the bronze and silver order tables, and return the silver table."""
    bronze = lake.write(
        "bronze_orders", repartition_if_needed(scan_orders(lake.spark, orders), "_id")
    )
    return lake.write("silver_orders", silver.silver_orders(bronze, mode))


def load_customers(lake: Lake, customers: Source) -> DataFrame:
    """Rebuild only the bronze and silver customer tables, and return the silver table."""
    bronze = lake.write("bronze_customers", scan_customers(lake.spark, customers))
    return lake.write("silver_customers", silver.silver_customers(bronze))


def publish_gold(
    lake: Lake,
    lines: DataFrame,
    customers: DataFrame,
    mode: Mode = Mode.DOCUMENTED,
    as_of: date | None = None,
    hot_keys: HotKeys | None = None,
) -> dict[str, DataFrame]:
    """Write the gold tables from persisted silver tables: two in literal mode, otherwise eight."""
    if _validate_mode(lake, mode) is Mode.LITERAL:
        return _publish_kpis(lake, lines, lines, mode)
    orders = store(kpis.order_rollup(lines), "orders", "zstd")
    flagged_orders = kpis.flag_shared_order_ids(orders)
    kpi_tables, report_tables, regional_tables = run_concurrently(
        lake.spark,
        lambda: _publish_kpis(lake, flagged_orders, lines, mode),
        lambda: lake.write_all(**_build_reports(flagged_orders, customers, as_of)),
        lambda: _publish_regional(
            lake, gold.order_details(orders, customers, hot_keys)
        ),
    )
    return kpi_tables | report_tables | regional_tables


def _publish_kpis(
    lake: Lake, orders: DataFrame, lines: DataFrame, mode: Mode
) -> dict[str, DataFrame]:
    analytics, metrics = gold.kpi_tables(orders, lines, mode)
    return lake.write_all(gold_orders_analytics=analytics, gold_sales_metrics=metrics)


def _build_reports(
    orders: DataFrame, customers: DataFrame, as_of: date | None
) -> dict[str, DataFrame]:
    return {
        "gold_customer_kpis": gold.customer_kpis(customers, as_of),
        "sales_by_customer": gold.sales_by_customer(orders),
        "sales_trend_monthly": gold.sales_trend_monthly(orders),
        "sales_trend_yearly": gold.sales_trend_yearly(orders),
    }


def _publish_regional(lake: Lake, details: DataFrame) -> dict[str, DataFrame]:
    # Materialize first: clustering samples its input, which would otherwise run the join twice.
    details = store(details, "order-details", "zstd")
    sales = gold.regional_sales(kpis.flag_shared_order_ids(details))
    return lake.write_all(gold_order_details=details, gold_regional_sales=sales)


def _validate_mode(lake: Lake, mode: Mode) -> Mode:
    """Reject literal mode if the lake has documented-mode gold tables that it would leave stale."""
    stale_tables = lake.stored_tables("gold") - {
        "gold_orders_analytics",
        "gold_sales_metrics",
    }
    if Mode(mode) is Mode.LITERAL and stale_tables:
        raise ValueError(
            f"literal mode would leave {min(stale_tables)} stale; give it its own lake"
        )
    return Mode(mode)


def _refresh_from_bronze(
    lake: Lake, bronze_tables: dict[str, DataFrame], mode: Mode, as_of: date | None
) -> RefreshResult:
    def write_silver_orders() -> DataFrame:
        documents = conform_to_schema(bronze_tables["bronze_orders"], ORDER_DOCUMENT)
        return lake.write("silver_orders", silver.silver_orders(documents, mode))

    def write_silver_customers() -> DataFrame:
        documents = conform_to_schema(
            bronze_tables["bronze_customers"], CUSTOMER_DOCUMENT
        )
        return lake.write("silver_customers", silver.silver_customers(documents))

    lines, customers = run_concurrently(
        lake.spark, write_silver_orders, write_silver_customers
    )
    hot_keys = find_hot_join_keys(lines, customers, ["customer_id"])
    joined_tables, gold_tables = run_concurrently(
        lake.spark,
        lambda: lake.write_all(
            customer_orders=silver.customer_orders(lines, customers, hot_keys)
        ),
        lambda: publish_gold(lake, lines, customers, mode, as_of, hot_keys),
    )
    kpi_df = gold_tables.get("gold_customer_kpis", gold.customer_kpis(customers, as_of))
    kpi_values = kpi_df.first().asDict()
    logger.info("Refreshed %s; customer KPIs: %s", lake.root, kpi_values)
    silver_tables = {"silver_orders": lines, "silver_customers": customers}
    return RefreshResult(
        bronze_tables | silver_tables | joined_tables | gold_tables, kpi_values
    )
