"""Access to the Parquet copy of the shop's data that the built-in queries run on."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.sources.documents import Source, scan_customers, scan_orders
from orderlake.sources.tables import read_table

# Date of the collection snapshots, which is also the start of their change feeds.
SNAPSHOT_DATE = date(2025, 1, 1)


@dataclass(frozen=True)
class Shop:
    """Reads the order and customer collections, change feeds, exports and sales regions."""

    spark: SparkSession
    folder: str

    @property
    def order_source(self) -> Source:
        return Source(self._path("order_docs"))

    @property
    def customer_source(self) -> Source:
        return Source(self._path("customer_docs"))

    @property
    def order_docs(self) -> DataFrame:
        return scan_orders(self.spark, self.order_source)

    @property
    def customer_docs(self) -> DataFrame:
        return scan_customers(self.spark, self.customer_source)

    @property
    def order_changes(self) -> DataFrame:
        return self._read(
            "order_changes", schemas.build_change_schema(schemas.ORDER_DOCUMENT)
        )

    @property
    def customer_changes(self) -> DataFrame:
        return self._read(
            "customer_changes", schemas.build_change_schema(schemas.CUSTOMER_DOCUMENT)
        )

    @property
    def order_export(self) -> DataFrame:
        return self._read("order_export", schemas.EXPORT_LINE)

    @property
    def customer_export(self) -> DataFrame:
        return self._read("customer_export", schemas.EXPORT_LINE)

    @property
    def state_regions(self) -> DataFrame:
        return self._read("state_regions", schemas.STATE_REGION)

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, self._path(table), schema=schema)
