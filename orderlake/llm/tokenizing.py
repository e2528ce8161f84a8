"""Tokenize texts using a ``tokenizers`` file, caching the token IDs of each distinct word."""

import itertools
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from orderlake.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    from_lists,
    find_indices,
    sum_segments,
    to_binary,
    to_lists,
)
from orderlake.llm.texts import Texts, build_byte_mask, iter_text_chunks

ID_TYPE = "<u4"

_WORD_CACHE_SIZE = 2_000_000
_TEXTS_PER_CALL, _WORDS_PER_LINE = 16, 32

_BREAK = build_byte_mask(rb"[ \n]")
_VISIBLE = build_byte_mask(rb"[^\x00-\x20]")
_STOP = build_byte_mask(rb"[.,]")
_LETTER = build_byte_mask(rb"[A-Za-z]")
# The second-to-last byte of every non-ASCII whitespace character.
_WHITESPACE_CANDIDATE_BYTES = build_byte_mask(rb"[\x80\x81\x9A\xA0\xC2]")
# Lead bytes of characters whose length a normalizer may change: all except ASCII and U+00C0-00FF.
_NON_LATIN_BYTES = build_byte_mask(rb"[\xC2\xC4-\xFF]")

_PROBE_TEXT = "It's 1,024.5 km,  she said.\n\n Voilà\u00a0  été... 中文 a\tb.c \n"


class BroadcastTokenizer:
    """A tokenizer that is loaded once and broadcast, so executors do not need a copy of its file.

    Special token strings are encoded as ordinary text. The only special token added is ``end_id``.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        self.vocabulary = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self._end_id = end_id
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the ``doc_id`` values, flattened token IDs and per-text offsets of each chunk."""
        # Workers reuse broadcast values across tasks, so the word cache stored here persists too.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = CachingWordEncoder(state["definition"])
        # Use larger chunks, since each one requires a full scan of the word cache.
        for texts, doc_ids in iter_text_chunks(batches, "doc_id", times_larger=2):
            ids, offsets = state["encoder"].encode(texts)
            yield doc_ids, np.insert(
                ids, offsets[1:], self._end_id
            ), offsets + np.arange(len(offsets))


class CachingWordEncoder:
    """Splits texts at pre-tokenizer word boundaries and caches each word's token IDs.

    Falls back to encoding whole texts if word-by-word encoding changes the result for a probe text.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._widths = _count_visible_bytes(self._tokenizer)
        self._forget()
        expected_ids, _ = self._ask(pa.array([_PROBE_TEXT]))
        self.splits_words = np.array_equal(
            expected_ids, self._by_words(Texts.of([_PROBE_TEXT]))[0]
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        if self.splits_words:
            return self._by_words(texts)
        return self._ask(to_binary(texts.data, texts.bounds))

    def _by_words(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        if (
            len(self._words) > _WORD_CACHE_SIZE
            or self._words.nbytes > 16 * _WORD_CACHE_SIZE
        ):
            self._forget()
        word_boundaries = _find_word_boundaries(texts)
        encoded_words = to_binary(texts.data, word_boundaries).dictionary_encode()
        cache_indices = find_indices(self._words, encoded_words.dictionary)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = self._learn(
            encoded_words.dictionary.take(cache_misses)
        )
        ids, offsets = from_lists(
            self._ids.take(cache_indices).take(encoded_words.indices)
        )
        return ids, offsets[np.searchsorted(word_boundaries, texts.bounds)]

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Tokenize and cache new words, and return their cache indices."""
        texts = Texts(*from_binary(words))
        is_packable = sum_segments(texts.is_in(_NON_LATIN_BYTES), texts.bounds) == 0
        is_packable &= texts.is_in(_BREAK)[texts.bounds[:-1]]
        is_packable &= texts.is_in(_VISIBLE)[texts.bounds[1:] - 1]
        packable_words = words.filter(is_packable)
        other_words = words.filter(~is_packable)
        encodings = self._ask_in_lines(packable_words) or self._ask(
            packable_words
        ), self._ask(other_words)
        cache_indices = np.empty(len(words), np.int64)
        cache_indices[np.argsort(~is_packable, kind="stable")] = len(
            self._words
        ) + np.arange(len(words))
        self._words = pa.concat_arrays([self._words, packable_words, other_words])
        self._ids = pa.concat_arrays(
            [self._ids, *(to_lists(*encoding) for encoding in encodings)]
        )
        return cache_indices

    def _ask_in_lines(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray] | None:
        """Pack words into lines and encode them together, which halves the cost.

        Tokens are aligned to words by their cumulative counts of visible bytes. Return None if
        they cannot be aligned.
        """
        if self._widths is None:
            return None
        texts = Texts(*from_binary(words))
        line_offsets = np.append(texts.bounds[:-1:_WORDS_PER_LINE], texts.bounds[-1])
        ids, _ = self._ask(to_binary(texts.data, line_offsets))
        cumulative_token_bytes = sizes_to_offsets(self._widths[ids])
        cumulative_word_bytes = sizes_to_offsets(
            sum_segments(texts.is_in(_VISIBLE), texts.bounds)
        )
        offsets = np.searchsorted(cumulative_token_bytes, cumulative_word_bytes)
        if offsets[-1] == len(ids) and np.array_equal(
            cumulative_token_bytes[offsets], cumulative_word_bytes
        ):
            return ids, offsets
        return None

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            encoding.ids
            for batch in itertools.batched(
                texts.cast(pa.string()).to_pylist(), _TEXTS_PER_CALL
            )
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        offsets = sizes_to_offsets(np.fromiter(map(len, ids_per_text), np.int64))
        return (
            np.fromiter(itertools.chain.from_iterable(ids_per_text), ID_TYPE),
            offsets,
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )


def _count_visible_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Count the bytes above 0x20 for each token ID, or return None if the tokenizer is not byte-level."""
    if "ByteLevel" not in repr(tokenizer.pre_tokenizer):
        return None
    # Byte-level vocabularies map each byte to one character; bytes 0 to 32 map to these code points.
    invisible_chars = dict.fromkeys(range(0x100, 0x121))
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    byte_counts = np.zeros(max(vocabulary.values()) + 1, np.int64)
    stripped_tokens = (
        token.removesuffix(suffix or "").translate(invisible_chars)
        for token in vocabulary
    )
    byte_counts[list(vocabulary.values())] = list(map(len, stripped_tokens))
    return byte_counts


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Find split offsets before whitespace following a word, and between a letter and a period or comma."""
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[1:-1] = texts.is_in(_VISIBLE)[:-1] & texts.is_in(_BREAK)[1:]
    is_boundary[2:-1] &= ~texts.is_in(_WHITESPACE_CANDIDATE_BYTES)[:-2]
    is_boundary[1:-1] |= texts.is_in(_LETTER)[:-1] & texts.is_in(_STOP)[1:]
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)
