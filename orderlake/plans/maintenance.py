"""Compact and cluster stored tables, partition by partition.

Output is always written to a separate path first, so an interrupted job cannot lose data.
"""

import hashlib
import math
import posixpath
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.aggregates import zero_if_null
from orderlake.operators.layout import cluster
from orderlake.parallel import run_concurrently
from orderlake.plans.lake import Lake
from orderlake.session import clone_session
from orderlake.sources import files as folders
from orderlake.sources.tables import PLAIN_FORMATS, overwrite_table, read_table

TARGET_FILE_BYTES = 128 * 2**20

# Optimization never splits a partition into files with fewer rows than this.
_MIN_ROWS_PER_FILE = 1_000
# Clustering sorts about this many rows, or on-disk bytes, per range, regardless of file size.
_SORT_ROWS = 1_000_000
_SORT_BYTES = 16 * 2**20
_STAGED_PREFIX = "partition-"
_URI_SCHEME_PATTERN = r"^[^/]*:/+"
_FILE_NUMBER_SCHEMA = pa.schema({"_file": pa.string(), "file_no": pa.int32()})


@dataclass(frozen=True)
class _Folder:
    """A table or partition folder, with its file count and size statistics."""

    rows: DataFrame
    path: str
    fmt: str
    files: int
    size: int
    largest: int
    largest_file: str | None

    @classmethod
    def open(cls, spark: SparkSession, path: str, fmt: str) -> "_Folder":
        rows = spark.read.load(path, fmt, mergeSchema=True)
        paths = [path] if fmt in PLAIN_FORMATS else rows.inputFiles()
        size_aggs = (
            zero_if_null(F.sum("length")),
            zero_if_null(F.max("length")),
            F.max_by("path", "length"),
        )
        listing = spark.read.load(paths, "binaryFile")
        return cls(rows, path, fmt, *listing.agg(F.count("*"), *size_aggs).first())

    @cached_property
    def row_count(self) -> int:
        return self.rows.count()

    def files_of(self, target_bytes: int) -> int:
        """Estimate the number of output files needed at ``target_bytes`` per file.

        The result is capped at the current file count unless a file exceeds twice the target.
        """
        estimate = math.ceil(self.size / target_bytes)
        return max(
            1,
            min(estimate, self.files) if self.largest <= 2 * target_bytes else estimate,
        )

    def copy(self, rows: DataFrame, target: str) -> DataFrame:
        """Write ``rows`` to ``target``, preserving the source's Parquet compression codec.

        The codec must match because output sizes are estimated from the on-disk size.
        """
        codec = None
        if self.fmt == "parquet" and self.largest_file:
            codec = folders.detect_parquet_codec(rows.sparkSession, self.largest_file)
        return overwrite_table(
            rows, target, self.fmt, **({"compression": codec} if codec else {})
        )

    def compact(self, target: str, target_bytes: int) -> DataFrame:
        count = self.files_of(target_bytes)
        # Coalescing yields evenly sized files only when there are many inputs of similar size.
        can_coalesce = (
            self.files >= 4 * count and self.largest * self.files <= 1.5 * self.size
        )
        self.copy(
            (
                self.rows.coalesce(count)
                if can_coalesce or count == 1
                else self._cut(count)
            ),
            target,
        )
        compacted = self.open(self.rows.sparkSession, target, self.fmt)
        while compacted.largest > 2 * target_bytes:
            if count >= self.row_count:
                raise ValueError(
                    f"a single row takes more than twice {target_bytes} bytes"
                )
            count = math.ceil(count * compacted.largest / target_bytes)
            self.copy(self._cut(count), target)
            compacted = self.open(self.rows.sparkSession, target, self.fmt)
        return compacted.rows

    def cluster(self, target: str, keys: Sequence[str], files: int | None) -> DataFrame:
        """Write the rows to ``target``, clustered by ``keys``.

        Large files are built from consecutive key ranges, each sorted separately in memory.
        """
        spark = self.rows.sparkSession
        schema = self.rows.schema
        files = files or self.files_of(TARGET_FILE_BYTES)
        ranges_per_file = math.ceil(
            max(self.row_count / _SORT_ROWS, self.size / _SORT_BYTES) / files
        )
        if ranges_per_file <= 1:
            return self.copy(cluster(self.rows, keys, files), target)
        # Coalesce merges adjacent partitions in order only if planned before the shuffle runs.
        # Adaptive query execution (AQE) plans it afterwards and groups ranges by data locality.
        no_aqe_session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
        rows = read_table(no_aqe_session, self.path, self.fmt, schema)
        self.copy(cluster(rows, keys, files * ranges_per_file).coalesce(files), target)
        return read_table(spark, target, self.fmt, schema)

    def _cut(self, count: int) -> DataFrame:
        """Range-partition rows evenly in storage order, so sorted data still compresses well."""
        block_cols = F.col("_metadata.file_name"), F.col("_metadata.file_block_start")
        indexed = self.rows.withColumn(
            "_place", F.struct(*block_cols, F.monotonically_increasing_id())
        )
        repartitioned = indexed.repartitionByRange(
            count, "_place"
        ).sortWithinPartitions("_place")
        return repartitioned.drop("_place")


def compact_table(
    spark: SparkSession,
    source: str,
    target: str,
    target_bytes: int = TARGET_FILE_BYTES,
    fmt: str = "parquet",
) -> DataFrame:
    """Copy a table into the fewest files of about ``target_bytes``, and return the copy.

    No file exceeds twice the target size, and recompacting never increases the file count. Small,
    evenly sized files are merged without a shuffle. Partition folders and the Parquet compression
    codec are preserved.
    """
    compact_folder = partial(_Folder.compact, target_bytes=target_bytes)
    return _copy_partitions(spark, source, target, fmt, compact_folder)


def zorder_table(
    spark: SparkSession,
    source: str,
    target: str,
    keys: Sequence[str],
    files: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Copy a table, Z-ordered by ``keys`` so that a filter on any of them skips most files.

    Data skipping uses the min/max statistics in each file's footer. Each partition gets at most
    ``files`` files; by default the count is derived from the target file size.
    """
    cluster_folder = partial(_Folder.cluster, keys=keys, files=files)
    return _copy_partitions(spark, source, target, fmt, cluster_folder)


def optimize_lake(
    lake: Lake, keys: Mapping[str, Sequence[str]], max_files: int | None = None
) -> None:
    """Cluster each named table in place by its ``keys``, or only compact it if it has none.

    Paths, schemas and partition folders are preserved. Each partition gets at most ``max_files``
    files; by default the count is derived from the target file size. Partitions are rewritten to
    staging and swapped in with two renames, so the file system must rename folders atomically.
    Rerunning resumes an interrupted job and skips partitions unchanged since they were optimized.
    Nothing is deleted: old files are archived in :meth:`Lake.attic` for a retention policy to
    clean up.
    """
    if lake.fmt not in PLAIN_FORMATS:
        raise ValueError(
            f"{lake.fmt} tables keep a log; optimize them with that format's tools"
        )
    rewrites = []
    for name, cluster_by in keys.items():
        _recover_interrupted_swaps(lake, name)
        for partition in folders.list_partition_folders(lake.spark, lake.path(name)):
            rewrites.append(
                partial(
                    _optimize_partition, lake, name, partition, cluster_by, max_files
                )
            )
    run_concurrently(lake.spark, *rewrites)


def _recover_interrupted_swaps(lake: Lake, name: str) -> None:
    """Restore missing partitions from their fully written staged copies.

    A partition can only be missing if a swap was interrupted between its two renames.
    """
    for staged_name in folders.list_names(lake.spark, lake.staging(name)):
        path = (
            lake.path(name)
            + bytes.fromhex(staged_name.removeprefix(_STAGED_PREFIX)).decode()
        )
        staged_path = f"{lake.staging(name)}/{staged_name}"
        if folders.is_complete(lake.spark, staged_path) and not folders.exists(
            lake.spark, path
        ):
            folders.move(lake.spark, staged_path, path)


def _optimize_partition(
    lake: Lake, name: str, partition: str, keys: Sequence[str], max_files: int | None
) -> None:
    def get_marker_path(folder: str) -> str:
        """Return a marker path that fingerprints the data file names and the requested layout."""
        entries = folders.list_names(lake.spark, folder)
        data_files = sorted(
            entry for entry in entries if not entry.startswith((".", "_"))
        )
        digest = hashlib.sha256(
            repr((data_files, list(keys), max_files)).encode()
        ).hexdigest()
        return f"{folder}/_optimized-{digest[:16]}"

    path = lake.path(name) + partition
    staged_path = f"{lake.staging(name)}/{_STAGED_PREFIX}{partition.encode().hex()}"
    if folders.exists(lake.spark, get_marker_path(path)) and not folders.exists(
        lake.spark, staged_path
    ):
        return
    source = _Folder.open(lake.spark, path, lake.fmt)
    count = max_files and min(max_files, source.row_count // _MIN_ROWS_PER_FILE or 1)
    if keys:
        source.cluster(staged_path, keys, count)
    else:
        source.compact(
            staged_path,
            max(TARGET_FILE_BYTES, math.ceil(source.size / (count or math.inf))),
        )
    folders.mark(lake.spark, get_marker_path(staged_path))
    folders.swap_folder(lake.spark, staged_path, path, lake.attic(name))


def _copy_partitions(
    spark: SparkSession,
    source: str,
    target: str,
    fmt: str,
    copy: Callable[[_Folder, str], DataFrame],
) -> DataFrame:
    def copy_partition(partition: str) -> DataFrame:
        return copy(_Folder.open(spark, source + partition, fmt), target + partition)

    partitions = (
        folders.list_partition_folders(spark, source) if fmt in PLAIN_FORMATS else [""]
    )
    if partitions == [""]:
        return copy_partition("")
    if folders.list_names(spark, target):
        if not set(folders.list_partition_folders(spark, target)) <= set(partitions):
            raise ValueError(
                f"will not copy into {target}: it holds data that would stay behind"
            )
    run_concurrently(
        spark, *(partial(copy_partition, partition) for partition in partitions)
    )
    return read_table(spark, target, fmt)


def compute_file_stats(table_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the size, row count and min/max of each key for every file of a stored table."""
    min_max_aggs = [
        agg_func(key).alias(f"{prefix}_{key}")
        for key in keys
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
    per_file = table_df.groupBy(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("bytes"),
    )
    return per_file.agg(F.count("*").alias("rows"), *min_max_aggs)


def with_file_number(table_df: DataFrame) -> DataFrame:
    """Add ``file_no``, which numbers each partition's files from 0 in file name order."""
    # This list is no larger than the file index Spark already holds for any table it reads. Spark
    # knows the list's size and uses it to decide whether to broadcast.
    paths, file_numbers = [], []
    for _, partition_files in groupby(sorted(table_df.inputFiles()), posixpath.dirname):
        for file_number, uri in enumerate(partition_files):
            paths.append(re.sub(_URI_SCHEME_PATTERN, "", uri))
            file_numbers.append(file_number)
    listing = pa.table({"_file": paths, "file_no": file_numbers}, _FILE_NUMBER_SCHEMA)
    with_path = table_df.withColumn(
        "_file", F.regexp_replace("_metadata.file_path", _URI_SCHEME_PATTERN, "")
    )
    return with_path.join(table_df.sparkSession.createDataFrame(listing), "_file").drop(
        "_file"
    )
