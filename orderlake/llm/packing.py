"""Training sequence packing with sum-of-squares bin packing (Csirik et al., JACM 2006).

Each partition is packed as a stream, without a shuffle. A histogram counts the open windows at
each fill level, and each document is assigned to the level that minimizes the sum of squared
counts. This keeps many gap sizes available, so later documents are likely to fit one exactly.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderlake.llm.texts import select_id_and_text
from orderlake.llm.tokenizing import ID_TYPE, BroadcastTokenizer

WINDOW_TOKENS = 2_048

# Flush open windows once their total capacity exceeds this many tokens, to bound task memory.
MAX_OPEN_TOKENS = 2**24

_ID_BYTES = np.dtype(ID_TYPE).itemsize
_SEQUENCES_PER_BATCH = 256
_PIECE_TYPE = pa.struct(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens", "offset"), pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "pieces": pa.list_(_PIECE_TYPE),
        "ids": pa.binary(),
    }
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, size: int) -> tuple["Piece", "Piece"]:
        head, tail = self.ids[:size], self.ids[size:]
        return self._replace(ids=head), self._replace(
            start=self.start + len(head), ids=tail
        )


Window = list[Piece]


class SumOfSquaresPacker:
    """Online bin packer for one stream. ``levels[h]`` counts open windows with ``h`` tokens."""

    def __init__(self, capacity: int, max_padding: int):
        self._capacity = capacity
        self._max_padding = max_padding
        self.levels = np.zeros(capacity + 1, np.int32)
        self._open: dict[int, list[Window]] = defaultdict(list)

    def pack(self, documents: Iterable[Piece]) -> Iterator[Window]:
        """Yield packed windows, splitting oversized documents into full windows and a remainder."""
        for piece in documents:
            while len(piece.ids) > self._capacity:
                head, piece = piece.split(self._capacity)
                yield [head]
            if full_window := self.place(piece._replace(ids=piece.ids.copy())):
                yield full_window
            elif int(self.levels.sum()) * self._capacity > MAX_OPEN_TOKENS:
                yield from self._close()
        yield from self._close()

    def place(self, piece: Piece) -> Window | None:
        """Add a piece at the lowest-cost level (fullest on ties). Return its window if now full."""
        size = len(piece.ids)
        counts = self.levels[: len(self.levels) - size]
        # Empty and full windows are excluded from the objective, so those levels have zero cost.
        removal_cost = np.where(counts > 0, 1 - 2 * counts, np.iinfo(np.int32).max // 2)
        insertion_cost = 2 * self.levels[size:] + 1
        removal_cost[0] = insertion_cost[-1] = 0
        level = len(counts) - 1 - int((removal_cost + insertion_cost)[::-1].argmin())
        window = [piece]
        if level:
            self.levels[level] -= 1
            window = self._open[level].pop()
            window.append(piece)
        if level + size == self._capacity:
            return window
        self.levels[level + size] += 1
        self._open[level + size].append(window)
        return None

    def _close(self) -> Iterator[Window]:
        """Flush all open windows, filling gaps over ``max_padding`` from the emptiest windows."""
        windows = deque(
            window for level in sorted(self._open) for window in self._open[level]
        )
        self._open.clear()
        self.levels[:] = 0
        while windows:
            window = windows.pop()
            gap = self._capacity - sum(len(piece.ids) for piece in window)
            while gap > self._max_padding and windows:
                head, tail = windows[0].pop().split(gap)
                window.append(head)
                gap -= len(head.ids)
                if len(tail.ids):
                    windows[0].append(tail)
                if not windows[0]:
                    windows.popleft()
            yield window


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window_tokens: int = WINDOW_TOKENS,
    max_padding: int = 16,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and pack the token ids into sequences.

    Returns one row per sequence with a unique ``sequence_id``, ``n_tokens`` before padding,
    ``pieces``, and ``ids`` as little-endian unsigned 32-bit integers. Sequences are padded to
    ``window_tokens`` with ``pad_id`` unless their length is a power of two. Each piece has its
    ``doc_id``, its ``start`` and ``length`` in the document, the document's token count
    ``doc_tokens`` and its ``offset`` in the sequence.

    Every token belongs to exactly one piece. A document is split only if it exceeds a window, or
    to fill a gap of more than ``max_padding`` tokens when open windows are flushed. A null or empty
    text produces only ``end_id``. Duplicate rows and null document ids are packed normally; other
    columns are ignored.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for doc_ids, token_ids, bounds in tokenizer.encode(batches):
            for doc_id, doc_token_ids in zip(
                doc_ids.to_pylist(), np.split(token_ids, bounds[1:-1])
            ):
                yield Piece(doc_id, len(doc_token_ids), 0, doc_token_ids)

    def build_sequence_row(sequence_id: int, window: Window) -> tuple:
        *offsets, n_tokens = accumulate((len(piece.ids) for piece in window), initial=0)
        pieces = [
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            for piece, offset in zip(window, offsets)
        ]
        padding = np.full(
            0 if n_tokens.bit_count() == 1 else window_tokens - n_tokens,
            pad_id,
            ID_TYPE,
        )
        return (
            sequence_id,
            n_tokens,
            pieces,
            b"".join([*(piece.ids for piece in window), padding]),
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = SumOfSquaresPacker(window_tokens, max_padding).pack(
            tokenize_documents(batches)
        )
        indexed_windows = enumerate(windows, TaskContext.get().partitionId() << 32)
        for rows in batched(
            (build_sequence_row(*item) for item in indexed_windows),
            _SEQUENCES_PER_BATCH,
        ):
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_SEQUENCE_SCHEMA))
            )

    # Sort within partitions so that task retries produce the same sequences.
    sorted_docs = select_id_and_text(docs).sortWithinPartitions("doc_id", "text")
    return sorted_docs.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of the sequence ``ids``."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    piece_token_ids = F.substring(
        "ids", F.col("offset") * _ID_BYTES + 1, F.col("length") * _ID_BYTES
    )
    return pieces.withColumn("ids", piece_token_ids)
