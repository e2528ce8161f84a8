"""Store a tokenized corpus as Huffman-encoded shards with independently decodable blocks.

A corpus is a directory. ``manifest/`` is a Parquet table listing the shards in order, with their
starting token offsets. Each file in ``shards/`` is self-contained. All numbers are little-endian:

=============  ==========================================================================
header         magic; 64 bits each: vocabulary size, tokens per block, documents, blocks
code lengths   one byte per vocabulary entry, defining the canonical Huffman code
documents      per document: ID (64 bits), non-null flag (8 bits), token count (64 bits)
checkpoints    bit offset of each block in the codes, plus the end offset (64 bits each)
codes          the documents in order, each byte-aligned and starting a new block
=============  ==========================================================================
"""

import math
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm import arrays
from orderlake.llm.blobs import batch_by_size, open_file, publish
from orderlake.llm.huffman import HuffmanCode, compute_code_lengths
from orderlake.llm.texts import select_id_and_text
from orderlake.llm.tokenizing import ID_TYPE, BroadcastTokenizer
from orderlake.operators.ranges import CutPoints
from orderlake.scratch import store
from orderlake.sources import files

_MAGIC = b"HUFFIDS1"
_HEADER_FORMAT = "<8s4Q"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_SORT_COLUMNS = ("doc_id", "tie")
_ENCODED_SCHEMA = (
    "doc_id long, tie long, n_tokens long, codes binary, blocks array<long>"
)
_MAX_IDS_PER_CHUNK = 2**19
# If the corpus needs more shards than this, each task writes several.
_MAX_WRITERS = 2**15
_SHARDS_PER_TASK = 10**6


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    max_bits: int = 18,
    block_ids: int = 128,
    shard_bytes: int = 2**25,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write a new corpus sorted by ``doc_id``.

    A single Huffman code, length-limited to ``max_bits``, is built from the corpus token counts.
    Documents are encoded before sorting, so only compressed bytes are shuffled. Shards are about
    ``shard_bytes`` each. Documents of any length get a checkpoint every ``block_ids`` tokens.

    Null and empty texts produce only ``end_id``. Null document IDs sort first. Rows with duplicate
    IDs are all written, ordered by a hash of their token IDs. Other columns are ignored. Empty
    input produces no shards.
    """
    spark = docs.sparkSession
    tokenizer = BroadcastTokenizer(spark, tokenizer_path, end_id)
    staged_dtype = np.min_scalar_type(tokenizer.vocabulary - 1)
    uri = files.to_uri(spark, f"{folder}/shards")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, offsets in tokenizer.encode(batches):
            packed_ids = arrays.to_binary(ids.astype(staged_dtype), offsets)
            yield pa.record_batch({"doc_id": doc_ids, "ids": packed_ids})

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(tokenizer.vocabulary, np.int64)
        for _, ids, _ in _iter_staged_chunks(batches, staged_dtype):
            counts += np.bincount(ids, minlength=len(counts))
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    tokenized_df = select_id_and_text(docs).mapInArrow(
        tokenize_partition, "doc_id long, ids binary"
    )
    staged_df = store(tokenized_df.withColumn("tie", F.xxhash64("ids")), "ids", "zstd")
    totals = (
        staged_df.mapInArrow(count_tokens, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(tokenizer.vocabulary, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    code_lengths = compute_code_lengths(counts, max_bits)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(code_lengths)
        for chunk in _iter_staged_chunks(batches, staged_dtype):
            yield _encode_documents(code, block_ids, *chunk)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Partitions are balanced by document count, so one with unusually long documents needs several shards.
        groups = batch_by_size(batches, 2 * shard_bytes, lambda batch: batch.nbytes)
        for shard_id, group in enumerate(
            groups, TaskContext.get().partitionId() * _SHARDS_PER_TASK
        ):
            documents = pa.concat_batches(group)
            file_name = publish(
                uri,
                f"{shard_id:013}",
                ".ids",
                _serialize_shard(code_lengths, block_ids, documents),
            )
            num_tokens = documents["n_tokens"].sum().as_py()
            yield pa.record_batch(
                {"shard": [shard_id], "name": [file_name], "n_tokens": [num_tokens]}
            )

    estimated_bytes = counts @ code_lengths / 8 + counts[end_id] * (
        _DOCUMENT_DTYPE.itemsize + 8
    )
    num_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(estimated_bytes / shard_bytes)
    )
    # Spark's built-in range partitioning would encode every document twice because of its sampling pass.
    sort_key = F.struct(*_SORT_COLUMNS)
    (cut_points,) = CutPoints.sample(
        staged_df, [sort_key], staged_df.count(), min(num_shards, _MAX_WRITERS)
    )
    encoded_df = cut_points.with_range(
        staged_df.mapInArrow(encode_partition, _ENCODED_SCHEMA), sort_key, "range"
    )
    sorted_df = encoded_df.repartitionById(
        cut_points.count + 1, "range"
    ).sortWithinPartitions(*_SORT_COLUMNS)
    manifest_df = sorted_df.mapInArrow(
        write_shards, "shard long, name string, n_tokens long"
    )
    # A single-partition window is safe here: the manifest has one small row per shard.
    shard_window = Window.partitionBy(F.col("shard") >= 0).orderBy("shard")
    start_offset = F.sum("n_tokens").over(shard_window) - F.col("n_tokens")
    manifest_df.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (corpus token offset), ``n_tokens`` and ``ids``.

    Token IDs are returned as little-endian unsigned 32-bit integers in a binary column.
    """
    uri = files.to_uri(spark, f"{folder}/shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(uri, entry["name"]) as file:
                yield from Shard(file).documents(entry["start"])

    manifest_df = spark.read.parquet(f"{folder}/manifest")
    repartitioned_df = manifest_df.repartition(max(1, manifest_df.count()))
    return repartitioned_df.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class Shard:
    """Reader for an open shard file. Loads metadata eagerly and encoded blocks on demand."""

    def __init__(self, file: pa.NativeFile):
        header = file.read(struct.calcsize(_HEADER_FORMAT))
        magic, vocab_size, block_ids, num_documents, num_blocks = struct.unpack(
            _HEADER_FORMAT, header
        )
        if magic != _MAGIC:
            raise ValueError("this is not a file of Huffman-coded ids")
        self._code = HuffmanCode(np.frombuffer(file.read(vocab_size), np.uint8))
        self._documents = np.frombuffer(
            file.read(num_documents * _DOCUMENT_DTYPE.itemsize), _DOCUMENT_DTYPE
        )
        self._checkpoints = np.frombuffer(file.read(8 * (num_blocks + 1)), "<i8")
        self._file, self._codes_at = file, file.tell()
        if file.size() != self._codes_at + self._checkpoints[-1] // 8:
            raise ValueError("the file is not as long as its checkpoints say")
        self._bounds = arrays.sizes_to_offsets(self._documents["n_tokens"])
        self._block_bounds = np.append(
            _compute_block_starts(self._bounds, block_ids)[0], self._bounds[-1]
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Decode the shard's token IDs in the range ``[start, end)``. Requires ``end > start``."""
        first_block = np.searchsorted(self._block_bounds, start, "right") - 1
        block_slice = slice(first_block, np.searchsorted(self._block_bounds, end) + 1)
        token_offsets = self._block_bounds[block_slice]
        bit_offsets = self._checkpoints[block_slice]
        start_byte = bit_offsets[0] // 8
        data = self._file.read_at(
            (bit_offsets[-1] + 7) // 8 - start_byte, self._codes_at + start_byte
        )
        ids = self._code.decode(
            data, bit_offsets[:-1] - 8 * start_byte, np.diff(token_offsets)
        )
        return ids[start - token_offsets[0] : end - token_offsets[0]].astype(
            ID_TYPE, copy=False
        )

    def documents(self, base_offset: int) -> Iterator[pa.RecordBatch]:
        for start, end in arrays.iter_chunk_ranges(self._bounds, _MAX_IDS_PER_CHUNK):
            doc_metadata = self._documents[start:end]
            offsets = self._bounds[start : end + 1]
            columns = {
                "doc_id": pa.array(
                    doc_metadata["doc_id"].copy(), mask=~doc_metadata["has_id"]
                ),
                "start": base_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": arrays.to_binary(
                    self.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }
            yield pa.record_batch(columns)


def _iter_staged_chunks(
    batches: Iterator[pa.RecordBatch], id_dtype: np.dtype
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield document rows, token IDs and per-document offsets in chunks of bounded token count."""
    for batch in batches:
        ids, offsets = arrays.from_binary(batch["ids"], id_dtype)
        for start, end in arrays.iter_chunk_ranges(offsets, _MAX_IDS_PER_CHUNK):
            chunk_offsets = offsets[start : end + 1]
            yield batch[start:end], ids[
                chunk_offsets[0] : chunk_offsets[-1]
            ], chunk_offsets - chunk_offsets[0]


def _compute_block_starts(
    doc_offsets: np.ndarray, block_ids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting token offset of each block and the number of blocks per document."""
    block_counts = -(-np.diff(doc_offsets) // block_ids)
    return (
        np.repeat(doc_offsets[:-1], block_counts)
        + block_ids * arrays.concat_ranges(0, block_counts),
        block_counts,
    )


def _encode_documents(
    code: HuffmanCode,
    block_ids: int,
    rows: pa.RecordBatch,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
) -> pa.RecordBatch:
    """Huffman-encode each document and record its blocks' document-relative bit offsets."""
    data, bit_offsets = code.encode(ids, doc_offsets)
    block_starts, block_counts = _compute_block_starts(doc_offsets, block_ids)
    relative_offsets = bit_offsets[block_starts] - np.repeat(
        bit_offsets[doc_offsets[:-1]], block_counts
    )
    columns = {
        **{name: rows[name] for name in _SORT_COLUMNS},
        "n_tokens": np.diff(doc_offsets),
        "codes": arrays.to_binary(data, bit_offsets[doc_offsets] // 8),
        "blocks": arrays.to_lists(
            relative_offsets, arrays.sizes_to_offsets(block_counts)
        ),
    }
    return pa.record_batch(columns)


def _serialize_shard(
    code_lengths: np.ndarray, block_ids: int, encoded_docs: pa.RecordBatch
) -> list[bytes]:
    """Serialize encoded documents into the five sections of a shard file."""
    doc_metadata = np.empty(len(encoded_docs), _DOCUMENT_DTYPE)
    doc_metadata["doc_id"] = encoded_docs["doc_id"].fill_null(0)
    doc_metadata["has_id"] = encoded_docs["doc_id"].is_valid()
    doc_metadata["n_tokens"] = encoded_docs["n_tokens"]
    codes, byte_offsets = arrays.from_binary(encoded_docs["codes"])
    relative_offsets, list_offsets = arrays.from_lists(encoded_docs["blocks"])
    checkpoints = np.append(
        relative_offsets
        + 8 * byte_offsets[arrays.offsets_to_segment_ids(list_offsets)],
        8 * len(codes),
    )
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        len(code_lengths),
        block_ids,
        len(doc_metadata),
        len(relative_offsets),
    )
    tables = (
        table.tobytes()
        for table in (code_lengths, doc_metadata, checkpoints.astype("<i8"))
    )
    return [header, *tables, codes.data]
