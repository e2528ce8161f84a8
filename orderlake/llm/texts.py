"""Batches of texts stored in a single UTF-8 byte array for vectorized word splitting."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from xxhash import xxh64_intdigest

from orderlake.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    iter_chunk_ranges,
    concat_ranges,
    to_binary,
)

# Texts are processed in chunks of this size to bound each task's temporary arrays.
CHUNK_BYTES = 2**20

SHINGLE_SEED = 42


def build_byte_mask(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.match(pattern, bytes([byte]))) for byte in range(256))


# Byte masks for the two word definitions. Both treat all non-ASCII characters as word characters.
NOT_SPACE = build_byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, so other columns are pruned and cannot collide."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


@dataclass(frozen=True)
class WordSpans:
    """The words in a batch of texts: their bytes, byte spans and per-text word offsets."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: list[str]) -> "Texts":
        return cls(*from_binary(pa.array(strings, pa.string())))

    @classmethod
    def chunks(cls, column: pa.Array, times_larger: int = 1) -> Iterator["Texts"]:
        """Yield a column's texts in order, in chunks that never split a text."""
        data, offsets = from_binary(column)
        for start, end in iter_chunk_ranges(offsets, times_larger * CHUNK_BYTES):
            yield cls(
                data[offsets[start] : offsets[end]],
                offsets[start : end + 1] - offsets[start],
            )
        # Arrow's pool retains freed memory, making it unavailable to NumPy and the worker's next task.
        pa.default_memory_pool().release_unused()

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased and all other characters unchanged."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def is_in(self, byte_mask: bytes) -> np.ndarray:
        """Return whether each byte matches a mask from :func:`build_byte_mask`."""
        return np.frombuffer(bytearray(self.data).translate(byte_mask), np.bool_)

    def words(self, is_word_byte: np.ndarray) -> WordSpans:
        """Extract maximal runs of word bytes, without crossing text boundaries."""
        continues_word = np.zeros(len(is_word_byte) + 1, np.bool_)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        values = to_binary(self.data[is_word_byte], sizes_to_offsets(ends - starts))
        return WordSpans(values, starts, ends, np.searchsorted(starts, self.bounds))

    def in_prose_word(self) -> np.ndarray:
        """Flag ``ALPHANUMERIC`` bytes, excluding punctuation and spaces in U+0080-00BF and U+2000-203F."""
        is_word_byte = self.is_in(ALPHANUMERIC)
        c2_starts = np.flatnonzero(self.data == 0xC2)
        e2_starts = np.flatnonzero(self.data == 0xE2)
        e2_starts = e2_starts[self.data[e2_starts + 1] == 0x80]
        is_word_byte[
            np.concatenate(
                [c2_starts, c2_starts + 1, e2_starts, e2_starts + 1, e2_starts + 2]
            )
        ] = False
        return is_word_byte

    def shingle_hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the XXH64 hash of every ``size``-word shingle, with per-text offsets.

        Words are split on whitespace, lowercased and joined with spaces. A text with fewer than
        ``size`` words produces a single shingle, or none if it has no words.
        """
        words = self.lowered().words(self.is_in(NOT_SPACE))
        delimited_words, offsets = from_binary(
            pc.binary_join_element_wise(words.values, b"", b" ")
        )
        word_counts = np.diff(words.bounds)
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - size + 1, 1), 0
        )
        start_indices = concat_ranges(words.bounds[:-1], shingle_counts)
        end_offsets = (
            offsets[
                np.minimum(
                    start_indices + size, np.repeat(words.bounds[1:], shingle_counts)
                )
            ]
            - 1
        )
        buffer = delimited_words.tobytes()
        spans = zip(memoryview(offsets[start_indices]), memoryview(end_offsets))
        hashes = (
            xxh64_intdigest(buffer[start:end], SHINGLE_SEED) for start, end in spans
        )
        return np.fromiter(hashes, "<u8", len(end_offsets)), sizes_to_offsets(
            shingle_counts
        )

    def characters_before(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to character offsets within the given texts."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.bounds[text_indices]
        continuation_counts = np.searchsorted(
            continuation_offsets, byte_offsets
        ) - np.searchsorted(continuation_offsets, starts)
        return byte_offsets - starts - continuation_counts


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], name: str, times_larger: int = 1
) -> Iterator[tuple[Texts, pa.Array]]:
    """Yield chunks of the ``text`` column, each with the matching rows of column ``name``."""
    for batch in batches:
        remaining_values = batch[name]
        for texts in Texts.chunks(batch["text"], times_larger):
            yield texts, remaining_values[: len(texts)]
            remaining_values = remaining_values[len(texts) :]


def apply_text_udf(
    func: Callable[[Texts], pa.Array], result_type: DataType | str
) -> Column:
    """Apply ``func`` to chunks of the ``text`` column as an Arrow UDF returning one value per row."""

    def evaluate(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts) for texts in Texts.chunks(column)])

    return F.arrow_udf(evaluate, result_type)(sanitize_text())
