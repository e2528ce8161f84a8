"""File and folder utilities built on the cluster's Hadoop FileSystem client."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains Spark's ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/_SUCCESS")


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to ``target``, which must not already exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def swap_folder(spark: SparkSession, new: str, path: str, attic: str) -> None:
    """Move the fully written folder ``new`` to ``path``, archiving any existing folder.

    The old folder is kept under a unique name in ``attic``. If renames are atomic, an interrupted
    swap leaves either the old folder at ``path`` or the new one still staged at ``new``.
    """
    if exists(spark, path):
        move(spark, path, f"{attic}/{uuid.uuid4().hex}")
    move(spark, new, path)


def list_partition_folders(spark: SparkSession, table: str) -> list[str]:
    """Return a table's relative partition paths, such as "/year=2024", or [""] if it has none."""
    names = [name for name in list_names(spark, table) if "=" in name]
    partition_paths = (
        f"/{name}{subpath}"
        for name in names
        for subpath in list_partition_folders(spark, f"{table}/{name}")
    )
    return sorted(partition_paths) or [""]


def detect_parquet_codec(spark: SparkSession, file: str) -> str | None:
    """Return the compression codec from a Parquet file's footer, or None if it has no rows."""
    parquet_hadoop, (_, hadoop_path) = (
        spark._jvm.org.apache.parquet.hadoop,
        _get_filesystem_and_path(spark, file),
    )
    source = parquet_hadoop.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet_hadoop.ParquetFileReader.open(source)) as reader:
        row_groups = reader.getRowGroups()
        return (
            row_groups.get(0).getColumns().get(0).getCodec().name().lower()
            if row_groups
            else None
        )


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def to_uri(spark: SparkSession, path: str) -> str:
    """Return a path as a fully qualified, escaped URI, matching ``DataFrame.inputFiles``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()
