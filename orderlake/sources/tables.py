"""Read and write path-based tables in any format that the session supports."""

import re
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.sources import files

# Plain file formats. Any other format, such as Delta, has its own transaction log.
PLAIN_FORMATS = ("parquet", "orc", "json", "csv", "text")

# Always overwrite the whole folder and write a success marker, regardless of cluster defaults.
WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def parquet_compression(spark: SparkSession) -> str:
    """Return the session's Parquet codec, defaulting to Zstandard for its smaller files."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read the table at ``path``. Pass ``schema`` to skip schema inference."""
    reader = spark.read.format(fmt)
    if schema is not None and fmt in PLAIN_FORMATS:
        reader = reader.schema(schema)
    return reader.load(path)


def read_partitioned(
    spark: SparkSession, path: str, fmt: str
) -> tuple[DataFrame, list[str]]:
    """Return a table and the names of its partition columns.

    Partition columns are read as strings so that rewriting the table preserves the folder names.
    """
    partition_columns = re.findall(
        r"/([^/=]+)=", files.list_partition_folders(spark, path)[0]
    )
    inferred = read_table(spark, path, fmt)
    with_string_partitions = inferred.withColumns(
        {name: inferred[name].cast("string") for name in partition_columns}
    )
    return (
        read_table(spark, path, fmt, with_string_partitions.schema),
        partition_columns,
    )


def overwrite_table(
    frame: DataFrame, path: str, fmt: str = "parquet", **options
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back. This operation is idempotent."""
    if fmt in PLAIN_FORMATS:
        check_replaceable(frame, path)
    frame.write.save(
        path, fmt, "overwrite", overwriteSchema=True, **WRITE_OPTIONS, **options
    )
    return read_table(frame.sparkSession, path, fmt, frame.schema)


def check_replaceable(frame: DataFrame, path: str) -> None:
    """Raise ValueError if overwriting ``path`` would delete input files or non-table files.

    Spark clears the target before writing. That would destroy any input stored there, or
    unrelated files if the path is mistyped.
    """
    spark = frame.sparkSession
    target = urlsplit(files.to_uri(spark, path))
    for source in map(urlsplit, frame.inputFiles()):
        if source[:2] == target[:2] and f"{source.path}/".startswith(f"{target.path}/"):
            raise ValueError(f"cannot replace {path} while reading from it")
    unexpected_entries = [
        name for name in files.list_names(spark, path) if not _is_table_entry(name)
    ]
    if unexpected_entries:
        raise ValueError(
            f"will not replace {path}: {unexpected_entries[0]} is not part of a table"
        )


def _is_table_entry(name: str) -> bool:
    return name.startswith(("part-", "_", ".spark-staging-")) or "=" in name
