"""Streaming jobs that incrementally load the bronze and silver tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from orderlake.changes.feed import get_inserted_documents
from orderlake.layers import silver
from orderlake.operators.skew import KeySet
from orderlake.operators.versions import last_per_key
from orderlake.parallel import run_concurrently
from orderlake.schemas import ORDER_DOCUMENT, SILVER_ORDER_LINE, get_body_schema
from orderlake.scratch import materialize
from orderlake.sources import exports, files
from orderlake.streaming.job import StreamJob, VersionedStreamJob


class ExportToBronze(VersionedStreamJob):
    """Upserts each document's latest export line into bronze and quarantines invalid lines.

    Lines with a ``line_id`` may arrive in any order. Other lines are assigned IDs on arrival.
    """

    _LINE_IDS_PER_BATCH = 10**11

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        metadata_schema = StructType.fromDDL(
            "oid string, line_id bigint, deliveries bigint"
        )
        bronze_schema = StructType([*metadata_schema, *get_body_schema(ORDER_DOCUMENT)])
        self._bronze = self.table(
            "bronze_orders", bronze_schema, key="oid", cluster_by="oid"
        )
        self.quarantine = self.table(
            "rejected_order_lines",
            "line_id bigint, file_name string, raw_line string, reason string",
        )

    def store(self, batch: DataFrame, version: int) -> None:
        if "line_id" not in batch.columns:
            batch = exports.assign_line_ids(
                batch, after=version * self._LINE_IDS_PER_BATCH
            )
        lines = materialize(exports.classify_lines(batch, ORDER_DOCUMENT))
        run_concurrently(
            self.spark,
            lambda: self._upsert(lines.filter(F.col("outcome") == exports.OK), version),
            lambda: self.quarantine.append(version, exports.get_rejected_lines(lines)),
        )

    def _upsert(self, valid_lines: DataFrame, version: int) -> None:
        existing = self._bronze.read(as_of=version - 1, only=KeySet(valid_lines, "oid"))
        incoming = valid_lines.withColumn("deliveries", F.lit(1)).select(
            *existing.columns
        )
        combined = existing.unionByName(incoming)
        latest = last_per_key(
            combined, "oid", ["line_id"], deliveries=F.sum("deliveries")
        )
        self._bronze.upsert(version, latest)

    def result(self) -> DataFrame:
        return self._bronze.read()


class NewOrderLines(StreamJob):
    """Appends the cleaned, deduplicated lines of inserted orders to a silver table."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        cleaned = silver.clean_order_fields(get_inserted_documents(stream))
        lines = silver.dedupe_rows(silver.to_lines(cleaned))
        return lines.writeStream.format("parquet").option("path", self._path)

    def result(self) -> DataFrame:
        schema = StructType([SILVER_ORDER_LINE[name] for name in silver.LINE_COLUMNS])
        paths = [self._path] if files.exists(self.spark, self._path) else []
        return self.spark.read.schema(schema).parquet(*paths)

    @property
    def _path(self) -> str:
        return f"{self.folder}/silver_orders"
