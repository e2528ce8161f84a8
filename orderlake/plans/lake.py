"""Lake table definitions: storage paths, clustering keys and control totals."""

import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.aggregates import money_sum
from orderlake.operators.layout import cluster
from orderlake.parallel import run_concurrently
from orderlake.schemas import MONEY_TOTAL
from orderlake.scratch import new_scratch_path
from orderlake.sources import files
from orderlake.sources.tables import overwrite_table, parquet_compression, read_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSpec:
    """A table's layer, the column whose sum is its control total, and its clustering key."""

    layer: str
    control: str | None = None
    cluster_by: str | None = None

    def arrange(self, df: DataFrame) -> DataFrame:
        """Cluster ``df`` by the table's clustering key, if it has one."""
        return cluster(df, [self.cluster_by]) if self.cluster_by else df


TABLES = {
    "bronze_orders": TableSpec("bronze"),
    "bronze_customers": TableSpec("bronze"),
    "valid_orders": TableSpec("bronze"),
    "valid_customers": TableSpec("bronze"),
    "rejected_order_lines": TableSpec("quarantine"),
    "rejected_customer_lines": TableSpec("quarantine"),
    "invalid_orders": TableSpec("quarantine"),
    "invalid_customers": TableSpec("quarantine"),
    "silver_orders": TableSpec("silver", "total_amount"),
    "silver_customers": TableSpec("silver"),
    "customer_orders": TableSpec("silver", "total_amount"),
    "current_orders": TableSpec("silver", "total_amount"),
    "gold_orders_analytics": TableSpec("gold", "total_revenue", cluster_by="status"),
    "gold_sales_metrics": TableSpec(
        "gold", "total_revenue_by_product", cluster_by="product_id"
    ),
    "gold_customer_kpis": TableSpec("gold"),
    "gold_order_details": TableSpec("gold", "total_amount", cluster_by="order_date"),
    "gold_regional_sales": TableSpec("gold", "total_sales", cluster_by="region"),
    "sales_by_customer": TableSpec("gold", "total_sales"),
    "sales_trend_monthly": TableSpec("gold", "total_sales"),
    "sales_trend_yearly": TableSpec("gold", "total_sales"),
}


@dataclass(frozen=True)
class Lake:
    """A set of tables in a single format, stored at ``root/layer/name``."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared checkpoint folder."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.root.rstrip('/')}/{TABLES[name].layer}/{name}"

    def staging(self, name: str) -> str:
        """Return the staging path for optimized partitions that have not been swapped in yet."""
        return f"{self.root.rstrip('/')}/staged/{name}"

    def attic(self, name: str) -> str:
        """Return the archive path for partitions replaced during optimization."""
        return f"{self.root.rstrip('/')}/superseded/{name}"

    def stored_tables(self, layer: str) -> set[str]:
        """Return the names of the existing tables in ``layer``."""
        return TABLES.keys() & files.list_names(
            self.spark, f"{self.root.rstrip('/')}/{layer}"
        )

    def read(self, name: str) -> DataFrame:
        """Read the table from storage."""
        return read_table(self.spark, self.path(name), self.fmt)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table and return it as read back from storage.

        Clustering is applied during the write, so the table needs no rewrite afterwards.
        """
        start = time.monotonic()
        options = (
            {"compression": parquet_compression(self.spark)}
            if self.fmt == "parquet"
            else {}
        )
        table_df = overwrite_table(
            TABLES[name].arrange(df), self.path(name), self.fmt, **options
        )
        logger.info("Replaced %s in %.1f s", self.path(name), time.monotonic() - start)
        return table_df

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently. They must not depend on each other."""
        writes = (partial(self.write, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's layer, row count and control total, to reconcile loads and layers."""

    def summarize_table(name: str) -> DataFrame:
        spec = TABLES[name]
        total = (
            money_sum(spec.control) if spec.control else F.lit(None).cast(MONEY_TOTAL)
        )
        return tables[name].agg(
            F.lit(name).alias("table_name"),
            F.lit(spec.layer).alias("layer"),
            F.count("*").alias("row_count"),
            total.alias("control_total"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, tables))
