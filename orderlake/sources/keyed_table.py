"""Upserts on plain Parquet, with a cost proportional to the change size, not the table size."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from orderlake.operators.key_filter import KeyFilter
from orderlake.operators.layout import cluster
from orderlake.operators.skew import KeySet, is_broadcastable
from orderlake.sources import files
from orderlake.sources.tables import WRITE_OPTIONS, parquet_compression

_SNAPSHOT, _INCREMENT = "snapshot", "increment"

# Below this size, shuffling the whole snapshot is faster than pre-filtering it by replaced keys.
_LARGE_SNAPSHOT_BYTES = 16 * 2**20

_METADATA_FIELDS = (
    StructField("_version", LongType()),
    StructField("_is_row", BooleanType()),
    StructField("_replaces_key", BooleanType()),
)


@dataclass(frozen=True)
class KeyedTable:
    """A versioned merge-on-read table. Each version is a full snapshot or an increment of changes.

    A version is committed once Spark writes its success marker, so an interrupted write leaves the
    table unchanged. Rewriting a version overwrites it, which makes batch replays idempotent.

    To keep reads cheap, every ``merge_every``-th version compacts the preceding increments, or
    becomes a snapshot if they have grown to a quarter of the table. Only one writer may run at a
    time. ``folder_per_key`` partitions by key and suits a low-cardinality key, such as a month.
    Rows are sorted by ``cluster_by``, so lookups on that column can skip unrelated Parquet pages.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str | None = None
    merge_every: int = 16
    folder_per_key: bool = False
    cluster_by: str | None = None

    def version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return next(
            (n for n, kind in self._written() if self._is_complete(n, kind)), None
        )

    def read(self, as_of: int | None = None, only: KeySet | None = None) -> DataFrame:
        """Read the table as of version ``as_of``, defaulting to the latest version.

        ``only`` filters the scans by key before superseded rows are removed.
        """
        snapshot, increments = self._chain(as_of)
        rows = self._read(self.schema, snapshot)
        if only:
            rows = only.look_up(rows).select(*self.schema.names)
        if not increments:
            return rows
        log = self._read_log(increments.values())
        additions = (
            only.look_up(log.filter("_is_row")) if only else log.filter("_is_row")
        )
        if only and only.key == self.key:
            log = only.look_up(log)
        if self.key:
            deletions = log.filter("_replaces_key")
            replaced_keys = deletions.select(self.key, "_version").toDF("_key", "_by")
            unchanged = None
            if not (
                only
                or self._size(snapshot) < _LARGE_SNAPSHOT_BYTES
                or is_broadcastable(replaced_keys)
            ):
                rows, unchanged = KeyFilter.of(deletions, [self.key]).split(rows)
            # Neither side is shuffled before the join, so AQE can split skewed partitions.
            keys_match = F.col(self.key) == F.col("_key")
            rows = rows.join(replaced_keys, keys_match, "left_anti")
            rows = rows if unchanged is None else rows.unionByName(unchanged)
            additions = additions.join(
                replaced_keys,
                keys_match & (F.col("_version") < F.col("_by")),
                "left_anti",
            )
        return rows.unionByName(additions.select(*rows.columns))

    def create(self, df: DataFrame) -> None:
        """Write ``df`` as version 0 if the table does not exist."""
        if self.version() is None:
            self.replace_all(0, df)

    def replace_all(self, version: int, df: DataFrame) -> None:
        """Replace the table contents by writing ``df`` as a snapshot."""
        self._write(df.select(*self.schema.names), version, _SNAPSHOT)

    def append(self, version: int, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._add_increment(version, _tagged(df, is_row=True, replaces_key=False))

    def upsert(self, version: int, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys in ``df`` must be unique."""
        self._add_increment(version, _tagged(df, is_row=True, replaces_key=True))

    def replace_keys(self, version: int, keys: DataFrame, df: DataFrame) -> None:
        """Delete the rows matching ``keys``, which must be distinct, then insert ``df``."""
        deletions = _tagged(keys.select(self.key), is_row=False, replaces_key=True)
        additions = _tagged(df, is_row=True, replaces_key=False)
        self._add_increment(
            version, additions.unionByName(deletions, allowMissingColumns=True)
        )

    def superseded_folders(self) -> list[str]:
        """List folders no longer needed for reads or replays, for a retention job to expire."""
        latest_version = self.version() or 0
        active_folders = set()
        for snapshot, increments in map(
            self._chain, (latest_version, latest_version - 1)
        ):
            active_folders.update(snapshot, increments.values())
        older_folders = {
            self._folder(version, kind)
            for version, kind in self._written()
            if version < latest_version
        }
        return sorted(older_folders - active_folders)

    def _add_increment(self, version: int, log: DataFrame) -> None:
        versioned_log = log.withColumn("_version", F.lit(version).cast("bigint"))
        log = versioned_log.select(
            *(field.name for field in (*self.schema, *_METADATA_FIELDS))
        )
        if self._span(version) > 1:
            snapshot, increments = self._chain(version - 1)
            if self.key and 4 * self._size(increments.values()) >= self._size(snapshot):
                replaced_keys = log.filter("_replaces_key").select(self.key)
                unchanged = self.read(as_of=version - 1).join(
                    replaced_keys, self.key, "left_anti"
                )
                additions = log.filter("_is_row").select(*self.schema.names)
                self.replace_all(version, unchanged.unionByName(additions))
                return
            start_version = version - self._span(version) + 1
            log = log.union(
                self._read_log(
                    path for n, path in increments.items() if n >= start_version
                )
            )
        self._write(log, version, _INCREMENT)

    def _span(self, version: int) -> int:
        """Return the number of versions that an increment covers.

        This is the largest power of ``merge_every`` that divides ``version``.
        """
        span = 1
        while version % (span * self.merge_every) == 0 and span < version:
            span *= self.merge_every
        return span

    def _chain(self, as_of: int | None) -> tuple[list[str], dict[int, str]]:
        """Return the folders of a version's base snapshot, if any, and subsequent increments."""
        increments: dict[int, str] = {}
        for version, kind in self._written():
            if (as_of is None or version <= as_of) and self._is_complete(version, kind):
                if kind == _SNAPSHOT:
                    return [self._folder(version, kind)], increments
                increments[version] = self._folder(version, kind)
                as_of = version - self._span(version)
        return [], increments

    def _read_log(self, folders: Iterable[str]) -> DataFrame:
        return self._read(StructType([*self.schema, *_METADATA_FIELDS]), folders)

    def _read(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _size(self, folders: Iterable[str]) -> int:
        return sum(files.size(self.spark, folder) for folder in folders)

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        if version < (self.version() or 0):
            raise ValueError(
                f"{self.path} is past version {version}; was a checkpoint lost?"
            )
        if self.cluster_by:
            # A single batch is small, so defer the shuffle until compaction.
            is_single_batch = kind == _INCREMENT and self._span(version) == 1
            sort_columns = [self.cluster_by]
            df = (
                df.sortWithinPartitions(sort_columns)
                if is_single_batch
                else cluster(df, sort_columns)
            )
        writer = df.write
        if self.folder_per_key:
            # Rebalance to write few files per key while still splitting skewed keys across tasks.
            with_partition_key = df.withColumn("key", F.col(self.key))
            writer = with_partition_key.hint("rebalance", "key").write.partitionBy(
                "key"
            )
        writer = writer.options(
            **WRITE_OPTIONS, compression=parquet_compression(self.spark)
        )
        writer.parquet(self._folder(version, kind), mode="overwrite")

    def _written(self) -> list[tuple[int, str]]:
        """List the number and kind of every version, including uncommitted ones, newest first."""
        name_parts = (
            name.partition("-") for name in files.list_names(self.spark, self.path)
        )
        return sorted(
            ((int(n), kind) for n, _, kind in name_parts if n.isdigit()), reverse=True
        )

    def _is_complete(self, version: int, kind: str) -> bool:
        return files.is_complete(self.spark, self._folder(version, kind))

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/{version:012d}-{kind}"


def _tagged(df: DataFrame, is_row: bool, replaces_key: bool) -> DataFrame:
    return df.withColumns(
        {"_is_row": F.lit(is_row), "_replaces_key": F.lit(replaces_key)}
    )
