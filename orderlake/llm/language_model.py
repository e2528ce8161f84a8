"""Language model scoring with prediction by partial matching (PPM; Cleary and Witten, 1984).

The model is a trie of the bytes observed after each context of up to ``order`` bytes. A byte is
encoded in the longest context in which it was observed. Each longer context contributes an escape
probability (Howard's method D), and the bytes it predicts are excluded from shorter contexts.

The trie is static after training, so a byte's code length depends only on its n-gram: the byte and
its context. Spark counts the n-grams, scores each distinct n-gram within its trie branch, and sums
the scores per document. No task holds the whole trie.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import from_binary, to_binary
from orderlake.llm.tallies import UnitExtractor, count_units, sum_per_text
from orderlake.llm.texts import NOT_SPACE, Texts
from orderlake.scratch import store

NGRAM_ORDER = 5

# This byte never occurs in UTF-8. It pads the initial context and serves as the end-of-text marker.
_BOUNDARY_BYTE = 0xFF
_ALPHABET_SIZE = 256
# The trie is partitioned by the last two context bytes. Shorter contexts are shared by all tasks.
_BRANCH_ORDER = 2
_NGRAMS_PER_TASK = 500_000
_SMOOTHING = 0.5


def score_texts(
    docs: DataFrame, is_training: Column, order: int = NGRAM_ORDER
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row.

    ASCII letters are lowercased first. The result contains ``doc_id`` and:

    * ``score``: the log10 probability of the text's bytes and end-of-text marker, also reported as
      ``bits_per_byte``. ``order`` is the maximum context length in bytes, from 2 to 6.
    * ``base_score``: the log10 probability of the words and end-of-text marker under a unigram
      baseline with add-0.5 smoothing. ``n_tokens`` counts these tokens, ``n_known`` counts those
      seen in training, and ``train_tokens`` is the total number of training tokens.

    Texts are never truncated. A null text is treated as empty, so only its end marker is scored.
    Rows with a null ``is_training`` are excluded from training. With no training data, every byte
    costs eight bits. Duplicate rows and null ids are counted and returned. Other columns are
    ignored.
    """
    if not _BRANCH_ORDER <= order <= 6:
        raise ValueError("the order must be from 2 to 6")
    ngram_extractor = UnitExtractor("long", lambda texts: _extract_ngrams(texts, order))
    word_extractor = UnitExtractor("binary", _tokens)
    ngram_scores = _score_ngrams(
        store(count_units(docs, is_training, ngram_extractor), "gram-counts"), order
    )
    word_counts = store(count_units(docs, is_training, word_extractor), "word-counts")
    count = F.col("count")
    total_tokens, vocab_size = word_counts.agg(
        F.zeroifnull(F.sum(count)), F.count_if(count > 0)
    ).first()
    probability = (count + _SMOOTHING) / (total_tokens + _SMOOTHING * (vocab_size + 1))
    word_scores = word_counts.select(
        "key",
        "uses",
        F.signum(count).alias("n_known"),
        F.log10(probability).alias("base_score"),
    )
    return sum_per_text(
        docs,
        n_grams=(ngram_extractor, ngram_scores),
        n_tokens=(word_extractor, word_scores),
    ).select(
        "doc_id",
        "n_tokens",
        F.col("n_known").cast("long"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (-F.col("score") * math.log2(10) / F.col("n_grams")).alias("bits_per_byte"),
    )


def _tokens(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Split each text into words and append an empty token as the end-of-text marker."""
    words = texts.lowered().words(texts.is_in(NOT_SPACE))
    data, offsets = from_binary(words.values)
    offsets = np.insert(offsets, words.bounds[1:], offsets[words.bounds[1:]])
    return to_binary(data, offsets), words.bounds + np.arange(len(texts) + 1)


def _extract_ngrams(texts: Texts, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return one integer-packed n-gram per byte and end marker, with the predicted byte highest."""
    pad_positions = np.append(np.repeat(texts.bounds, order), [texts.bounds[-1]] * 8)
    padded = np.insert(texts.lowered().data, pad_positions, _BOUNDARY_BYTE)
    windows = np.ndarray(
        texts.bounds[-1] + order * len(texts), "<i8", padded, strides=(1,)
    )
    # Drop the order - 1 windows after each end marker, since they only predict padding.
    next_starts = texts.bounds[1:] + order * np.arange(1, len(texts) + 1)
    ngrams = np.delete(
        windows & _mask(order + 1), next_starts[:, None] - np.arange(1, order)
    )
    return pa.array(ngrams), texts.bounds + np.arange(len(texts) + 1)


def _mask(n_bytes: int) -> int:
    return _ALPHABET_SIZE**n_bytes - 1


def _score_ngrams(counts: DataFrame, order: int) -> DataFrame:
    """Return each n-gram with its log10 probability as ``score``."""
    # Safe to collect: at most 256 * 256 rows.
    bigram_table = (
        counts.groupBy(F.shiftright("key", 8 * (order - 1))).sum("count").toArrow()
    )
    bigram_counts = _WeightedCounter(
        *(column.to_numpy() for column in bigram_table.columns)
    )

    def score_bucket(bucket: pa.Table) -> pa.Table:
        ngrams = bucket["key"].to_numpy()
        train_counts = bucket["count"].to_numpy()
        scores = pa.array(
            _compute_log_probabilities(ngrams, train_counts, bigram_counts, order)
        )
        return bucket.select(["key", "uses"]).append_column("score", scores)

    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(4 * parallelism, math.ceil(counts.count() / _NGRAMS_PER_TASK))
    branch_key = F.shiftright("key", 8 * (order - _BRANCH_ORDER)).bitwiseAND(
        _mask(_BRANCH_ORDER)
    )
    bucketed = counts.groupBy(F.pmod(F.xxhash64(branch_key), F.lit(n_buckets)))
    return store(
        bucketed.applyInArrow(score_bucket, "key long, uses long, score double"),
        "gram-prices",
    )


class _WeightedCounter:
    """Vectorized lookup of the total weight per key. Missing keys return 0."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray):
        self.keys, inverse = np.unique(keys[weights > 0], return_inverse=True)
        self.sums = np.bincount(inverse, weights[weights > 0])

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys)
        return np.append(self.sums, 0)[indices] * (
            np.append(self.keys, -1)[indices] == keys
        )


def _compute_log_probabilities(
    ngrams: np.ndarray, counts: np.ndarray, bigram_counts: _WeightedCounter, order: int
) -> np.ndarray:
    """Score all n-grams in a set of trie branches, backing off from ``order`` to order 0."""
    scores = np.zeros(len(ngrams))
    escaped = np.ones(len(ngrams), bool)
    higher_order_counts = _WeightedCounter(ngrams[:0], counts[:0])
    n_excluded = 0
    for context_len in reversed(range(order + 1)):
        suffixes = ngrams >> 8 * (order - context_len)
        if context_len >= _BRANCH_ORDER:
            suffix_counts = _WeightedCounter(suffixes, counts)
        else:
            suffix_counts = _WeightedCounter(
                bigram_counts.keys >> 8 * (1 - context_len), bigram_counts.sums
            )
        seen_contexts = suffix_counts.keys & _mask(context_len)
        context = suffixes & _mask(context_len)
        n_distinct = _WeightedCounter(seen_contexts, np.ones(len(seen_contexts)))[
            context
        ]
        # A byte seen after a context also follows its suffix, so the next order has all exclusions.
        excluded_counts = _WeightedCounter(
            higher_order_counts.keys & _mask(context_len + 1),
            suffix_counts[higher_order_counts.keys >> 8],
        )
        higher_order_context = (ngrams << 8 >> 8 * (order - context_len)) & _mask(
            context_len + 1
        )
        total = (
            _WeightedCounter(seen_contexts, suffix_counts.sums)[context]
            - excluded_counts[higher_order_context]
        )
        count = suffix_counts[suffixes]
        active = escaped & (total > 0)
        weight = np.where(count > 0, count - 0.5, (n_distinct - n_excluded) / 2)
        scores[active] += np.log10(weight[active] / total[active])
        escaped &= count == 0
        higher_order_counts = suffix_counts
        n_excluded = n_distinct
    scores[escaped] -= np.log10(_ALPHABET_SIZE - n_excluded[escaped])
    return scores
