"""Base classes that manage a streaming job's checkpoint, tables and query execution."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from orderlake.sources.keyed_table import KeyedTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use the RocksDB state store, unless the session already configures a store.

    RocksDB is the default because state grows with the feed. A query copies the session config
    when it starts, so the original settings can be restored afterwards.
    """
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job with an output table. A restart resumes from the checkpoint in its folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's output table."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval`` (e.g. "1 minute"), or run until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _use_rocksdb_state_store(stream.sparkSession):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, then return the output table."""
        self.start(stream).awaitTermination()
        return self.result()


class VersionedStreamJob(StreamJob):
    """A job that writes its nth micro-batch as table version n, based only on earlier versions.

    On restart, Spark replays the unfinished batch with the same rows and batch ID. The replay
    overwrites the same versions, so no rows are lost or duplicated.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations, such as deduplication, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, version: int) -> None:
        """Merge one prepared micro-batch into the job's tables."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self.prepare(stream).writeStream
        return writer.foreachBatch(
            lambda batch, batch_id: self.store(batch, batch_id + 1)
        )

    def table(
        self,
        name: str,
        schema: StructType | str,
        key: str | None = None,
        cluster_by: str | None = None,
    ) -> KeyedTable:
        """Return the ``KeyedTable`` called ``name`` in the job's folder."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, key, cluster_by=cluster_by
        )
