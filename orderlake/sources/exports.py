"""Read and validate JSON Lines exports of a collection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.functions import extended_json
from orderlake.functions.extended_json import ID_FIELD
from orderlake.operators.ordered import row_number, with_window_measures
from orderlake.operators.projection import with_computed_columns
from orderlake.schemas import get_body_schema

OK = "ok"

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def read_lines(spark: SparkSession, folder: str, numbered: bool = False) -> DataFrame:
    """Recursively read the files in ``folder``, with ``file_name`` and ``raw_line`` per line.

    In a ``numbered`` export, each line starts with its ``line_id`` and the URL-encoded name of
    its original file, each followed by a tab. Large files remain splittable across tasks.
    """
    return _parse_text_lines(spark.read.text(folder, **_TEXT_OPTIONS), numbered)


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int, numbered: bool = False
) -> DataFrame:
    """Stream lines from files as they arrive, in the same format as :func:`read_lines`."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _parse_text_lines(reader.text(folder, **_TEXT_OPTIONS), numbered)


def _parse_text_lines(text_df: DataFrame, numbered: bool) -> DataFrame:
    if not numbered:
        file_name = F.col("_metadata.file_path").alias("file_name")
        split_start = F.col("_metadata.file_block_start").alias("split_start")
        return text_df.select(file_name, split_start, F.col("value").alias("raw_line"))
    parts = F.split("value", "\t", 3)
    return text_df.select(
        parts[0].cast("bigint").alias("line_id"),
        F.url_decode(parts[1]).alias("file_name"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("raw_line"),
    )


def assign_line_ids(lines: DataFrame, after: int = 0) -> DataFrame:
    """Assign a sequential ``line_id``, file by file, starting at ``after + 1``.

    Expects unnumbered lines straight from the reader.
    """
    # Within a single file split, monotonically_increasing_id follows the line order.
    sequenced_df = lines.withColumn("_sequence", F.monotonically_increasing_id())
    order_by = ["file_name", "split_start", "_sequence"]
    numbered_df = with_window_measures(sequenced_df, [], order_by, _count=row_number())
    return numbered_df.select(
        (after + F.col("_count")).alias("line_id"), "file_name", "raw_line"
    )


def restore_files(archive_df: DataFrame, folder: str, numbered: bool = False) -> str:
    """Restore an export archived as a table of lines to text files in a new folder."""
    metadata_cols = ["line_id", F.url_encode("file_name")] if numbered else []
    # Archived file names may not be valid on this file system, so partition by their hash.
    lines = archive_df.select(
        F.md5("file_name").alias("file"), F.concat_ws("\t", *metadata_cols, "raw_line")
    )
    lines.write.partitionBy("file").text(folder, lineSep="\n")
    return folder


def classify_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add each line's ``outcome`` and, for valid lines, the ``oid`` and declared fields.

    The outcome is the first match among ``malformed`` (not exactly one JSON object),
    ``no_id``, ``wrong_type`` (a type mismatch in a declared field at any depth)
    and ``ok``. Fields not declared in ``schema`` are ignored.
    """
    body_schema = get_body_schema(schema)
    tagged_line = F.col("_tagged")
    tree = F.col("_tree")
    fields = F.col("_fields")
    df = with_computed_columns(
        lines, _tagged=extended_json.tag_strings(F.col("raw_line"))
    )
    df = with_computed_columns(
        df, _parsed=extended_json.parse_tagged_line(tagged_line, ID_FIELD, *body_schema)
    )
    df = with_computed_columns(
        df, _tree=extended_json.get_parsed_object(F.col("_parsed"))
    )
    df = with_computed_columns(
        df,
        oid=extended_json.extract_document_id(tree),
        _fields=extended_json.cast_to_schema(tree, body_schema),
    )
    is_valid = F.col("oid").isNotNull() & extended_json.conforms_to_schema(
        tree, fields, body_schema
    )
    is_ok = F.col("outcome") == OK
    return with_computed_columns(
        df, outcome=F.when(is_valid, OK).otherwise(_classify_error(tagged_line))
    ).select(
        *lines.columns,
        "outcome",
        F.when(is_ok, F.col("oid")).alias("oid"),
        *(F.when(is_ok, fields[name]).alias(name) for name in body_schema.names),
    )


def _classify_error(tagged_line: Column) -> Column:
    """Determine why a line is invalid by reparsing it with progressively looser schemas.

    Invalid lines are expected to be rare, so the extra parsing is cheap.
    """
    with_id = extended_json.get_parsed_object(
        extended_json.parse_tagged_line(tagged_line, ID_FIELD)
    )
    any_object = extended_json.get_parsed_object(
        extended_json.parse_tagged_line(tagged_line)
    )
    return (
        F.when(extended_json.extract_document_id(with_id).isNotNull(), "wrong_type")
        .when(any_object.isNotNull(), "no_id")
        .otherwise("malformed")
    )


def get_accepted_documents(classified_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the valid lines as documents with the collection's schema."""
    accepted_df = classified_df.filter(F.col("outcome") == OK)
    return accepted_df.select(
        F.struct("oid").alias("_id"), *get_body_schema(schema).names
    )


def get_rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return the invalid raw lines with their source metadata and rejection ``reason``."""
    metadata_cols = [
        name for name in ("line_id", "file_name") if name in classified_df.columns
    ]
    rejected_df = classified_df.filter(F.col("outcome") != OK)
    return rejected_df.select(
        *metadata_cols, "raw_line", F.col("outcome").alias("reason")
    )
