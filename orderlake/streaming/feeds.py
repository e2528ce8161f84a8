"""Streaming sources for the live order change feed and for replaying archived feeds and exports."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.changes.feed import split_by_arrival
from orderlake.schemas import ORDER_DOCUMENT, build_change_schema
from orderlake.sources import exports


def stream_order_changes(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream change events from the Parquet files arriving in ``folder``, oldest file first."""
    reader = spark.readStream.schema(build_change_schema(ORDER_DOCUMENT))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def replay_order_changes(
    changes: DataFrame, landing_path: str, num_batches: int
) -> DataFrame:
    """Replay an archived change feed in arrival order, for example to backfill a new job."""
    for batch in split_by_arrival(changes, num_batches):
        batch.write.parquet(landing_path, mode="append")
    spark = changes.sparkSession
    staged_changes = spark.read.schema(changes.schema).parquet(landing_path)
    return stream_order_changes(
        spark, landing_path, _compute_files_per_batch(staged_changes, num_batches)
    )


def replay_export(archive: DataFrame, landing_path: str, num_batches: int) -> DataFrame:
    """Replay the files of an archived export as a stream of lines with line IDs."""
    spark = archive.sparkSession
    staged_lines = exports.read_lines(
        spark, exports.restore_files(archive, landing_path, numbered=True)
    )
    return exports.stream_lines(
        spark,
        landing_path,
        _compute_files_per_batch(staged_lines, num_batches),
        numbered=True,
    )


def _compute_files_per_batch(df: DataFrame, num_batches: int) -> int:
    return max(1, len(df.inputFiles()) // num_batches)
