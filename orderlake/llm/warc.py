"""Web archives stored as seekable Zstandard bundles, with random access to individual records.

An archive is a folder. ``bundles/`` holds ``.warc.zst`` files, whose records are grouped into
independent frames followed by a seek table; any Zstandard tool decompresses them to plain WARC.
``index/`` is a Parquet table mapping each record id to its bundle, frame and offset in the frame.
"""

import hashlib
import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderlake.llm.blobs import batch_by_size, open_file, publish
from orderlake.llm.texts import sanitize_text
from orderlake.llm.warc_format import (
    FrameReader,
    escape_header_uri,
    parse_records,
    serialize_record,
    build_seek_table,
)
from orderlake.operators.skew import salted_join
from orderlake.scratch import store
from orderlake.sources import files

# Standard WARC profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "frame": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "bundle": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 2**20,
    bundle_bytes: int = 2**26,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) as a new archive.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is
    written as a response and the others as revisits. Null ids sort last, and record ids break
    ties. Frames roll over at about ``frame_bytes`` uncompressed and bundles at about
    ``bundle_bytes`` compressed, but a record is never split across frames.

    Null html becomes an empty payload, and a null or empty URL becomes ``about:blank``. Duplicate
    rows produce duplicate records with the same id. Other columns are ignored. Empty input
    produces an empty index.
    """
    payload = F.encode(sanitize_text("html"), "UTF-8")
    page_id = F.col("page_id").cast("long")
    records = pages.select(
        page_id, sanitize_text("url").alias("url"), payload.alias("payload")
    )
    records = records.withColumns(
        {"digest": F.sha2("payload", 256), "size": F.length("payload")}
    )
    records = records.withColumn("record_id", _build_record_id())
    original_id = F.min(F.struct(F.isnull("page_id"), "page_id", "record_id"))[
        "record_id"
    ]
    originals = (
        records.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(original_id.alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    originals = store(originals.drop("copies"), "shared-payloads")
    joined = salted_join(
        records, originals, ["digest"], "left", spread_by=["record_id"]
    )
    refers_to = F.nullif("original", "record_id").alias("refers_to")
    body = (
        F.when(refers_to.isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("body")
    )
    output = joined.select(
        "record_id", "page_id", "url", "digest", "size", refers_to, body
    )
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    writer = _BundleWriter(
        _get_bundles_uri(pages.sparkSession, folder),
        warc_date,
        frame_bytes,
        bundle_bytes,
    )
    output.mapInArrow(writer.write, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: ``record_id``, ``page_id``, ``frame``, ``offset``, ``length``, ``bundle``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records using each bundle's seek table, verifying payload digests.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to``,
    ``payload_digest`` and ``payload``. A revisit has a null payload and refers to a record id.
    """
    uri = _get_bundles_uri(spark, folder)

    def scan_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["bundle"].to_pylist()):
            with open_file(uri, name) as file:
                reader = FrameReader(file)
                yield from (
                    _parsed(reader.read(frame_index))
                    for frame_index in range(len(reader))
                )

    bundles = store(
        read_index(spark, folder).select("bundle").distinct(), "bundle-names"
    )
    return bundles.repartition(max(1, bundles.count())).mapInArrow(
        scan_bundles, from_arrow_schema(_RECORD_SCHEMA)
    )


def fetch_records(folder: str, wanted: DataFrame) -> DataFrame:
    """Look up records by the ``record_id`` values in ``wanted``, skipping unknown ids.

    The schema matches :func:`read_archive`. Only frames containing a match are read, once each.
    """
    uri = _get_bundles_uri(wanted.sparkSession, folder)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, bundle_entries in itertools.groupby(
            _rows(batches), lambda entry: entry["bundle"]
        ):
            with open_file(uri, name) as file:
                reader = FrameReader(file)
                for frame_index, entries in itertools.groupby(
                    bundle_entries, lambda entry: entry["frame"]
                ):
                    data = memoryview(reader.read(frame_index))
                    yield _parsed(
                        b"".join(
                            data[entry["offset"] :][: entry["length"]]
                            for entry in entries
                        )
                    )

    index = read_index(wanted.sparkSession, folder)
    entries = index.join(wanted.select("record_id").distinct(), "record_id")
    sorted_entries = entries.repartition("bundle").sortWithinPartitions(
        "bundle", "frame", "offset"
    )
    return sorted_entries.mapInArrow(fetch_partition, from_arrow_schema(_RECORD_SCHEMA))


def _build_record_id() -> Column:
    """Build a name-based UUID, so that rewriting a page produces the same record id."""
    name_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _get_bundles_uri(spark: SparkSession, folder: str) -> str:
    return files.to_uri(spark, f"{folder}/bundles")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), 256):
            yield from batch.slice(offset, 256).to_pylist()


class _SerializedChunk(NamedTuple):
    """A record with its ids, or a frame with the ids, offset and length of each record in it."""

    about: Sequence
    data: bytes

    def size(self) -> int:
        return len(self.data)


@dataclass(frozen=True)
class _BundleWriter:
    uri: str
    date: str
    frame_bytes: int
    bundle_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a partition's bundles and yield their index entries."""
        record_groups = batch_by_size(
            map(self._record, _rows(batches)), self.frame_bytes, _SerializedChunk.size
        )
        bundles = batch_by_size(
            map(self._frame, record_groups), self.bundle_bytes, _SerializedChunk.size
        )
        for bundle_index, bundle in enumerate(bundles):
            frame_entries, compressed_frames = zip(*bundle)
            uncompressed_sizes = (
                sum(length for *_, length in entries) for entries in frame_entries
            )
            seek_table = build_seek_table(
                list(zip(map(len, compressed_frames), uncompressed_sizes))
            )
            prefix = f"{TaskContext.get().partitionId():06}-{bundle_index:04}"
            name = publish(
                self.uri, prefix, ".warc.zst", [*compressed_frames, seek_table]
            )
            index_rows = [
                (*ids, frame_index, offset, length, name)
                for frame_index, entries in enumerate(frame_entries)
                for ids, offset, length in entries
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(index_rows, pa.struct(_INDEX_SCHEMA))
            )

    def _record(self, row: dict) -> _SerializedChunk:
        headers = {
            "WARC-Type": "revisit" if row["refers_to"] else "response",
            "WARC-Record-ID": row["record_id"],
            "WARC-Date": self.date,
            "WARC-Target-URI": escape_header_uri(row["url"]),
            "WARC-Payload-Digest": f"sha256:{row['digest']}",
            "WARC-Profile": row["refers_to"] and _REVISIT_PROFILE,
            "WARC-Refers-To": row["refers_to"],
            "Page-ID": row["page_id"],
        }
        ids = row["record_id"], row["page_id"]
        return _SerializedChunk(
            ids, serialize_record(headers, row["size"], row["body"])
        )

    @staticmethod
    def _frame(records: list[_SerializedChunk]) -> _SerializedChunk:
        ids, parts = zip(*records)
        lengths = list(map(len, parts))
        entries = list(zip(ids, itertools.accumulate(lengths, initial=0), lengths))
        compressor = zstandard.ZstdCompressor(write_checksum=True)
        return _SerializedChunk(entries, compressor.compress(b"".join(parts)))


def _parsed(data: bytes) -> pa.RecordBatch:
    rows = []
    for headers, body in parse_records(data):
        record_id = headers["WARC-Record-ID"]
        record_type = headers["WARC-Type"]
        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
        if record_type == "response" and hashlib.sha256(body).hexdigest() != digest:
            raise ValueError(f"the payload of {record_id} does not match its digest")
        page_id = int(headers["Page-ID"]) if "Page-ID" in headers else None
        url = headers["WARC-Target-URI"]
        refers_to = headers.get("WARC-Refers-To")
        rows.append(
            (
                record_id,
                record_type,
                page_id,
                url,
                refers_to,
                digest,
                None if refers_to else body,
            )
        )
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_RECORD_SCHEMA)))
