"""Toxicity classifier using multiple-instance learning: document labels, sentence-level scores.

Each sentence is scored by summing the odds of its cue words. Sentence scores are combined with a
noisy-OR (Viola, Platt and Zhang, NIPS 2005), so a document is toxic if any of its sentences is.
The odds are fitted to the document labels through the noisy-OR. As a result, benign text cannot
dilute a toxic sentence, and predictions can be attributed to individual sentences.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import (
    from_lists,
    offsets_to_segment_ids,
    sum_segments,
    to_lists,
    to_struct,
)
from orderlake.llm.tallies import UnitExtractor, count_units
from orderlake.llm.texts import (
    Texts,
    WordSpans,
    build_byte_mask,
    select_id_and_text,
    apply_text_udf,
)
from orderlake.scratch import store

THRESHOLD = 0.3

_STOP = build_byte_mask(rb"[.!?]")
_SPACE = build_byte_mask(rb"\s")
_PREDICTION_SCHEMA = (
    "struct<score:double,offending:array<struct<start:long,length:long,score:double>>>"
)

# Priors in log-odds: few words are cues, and sentences without a cue are rarely toxic.
_CUE_ODDS = -10.0
_SUREST_CUE = 2.0
_PRIOR_BIAS = -14.0
_PRIOR_LEAK = -5.0
# Expected fraction of texts containing a true cue that are labelled toxic.
_CUE_PURITY = 0.95
_SIGNATURE_WORDS, _SIGNATURE_VALUES = 3, 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FIT_ITERATIONS = 100


@dataclass(frozen=True)
class _Sentences:
    """``word_bounds`` holds word offsets per sentence; ``bounds``, sentence offsets per text."""

    words: WordSpans
    word_bounds: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "_Sentences":
        """Split texts into sentences at line breaks and at ``.!?`` followed by whitespace."""
        words = texts.lowered().words(texts.in_prose_word())
        is_end = texts.data == ord("\n")
        is_end[1:] |= texts.is_in(_STOP)[:-1] & texts.is_in(_SPACE)[1:]
        sentence_starts = np.searchsorted(words.starts, np.flatnonzero(is_end))
        word_bounds = np.union1d(sentence_starts, words.bounds)
        return cls(words, word_bounds, np.searchsorted(word_bounds, words.bounds))

    def holding(self, cues: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence index, cue index) matches as two arrays."""
        cue_ids = (
            pc.index_in(self.words.values, value_set=cues).fill_null(-1).to_numpy()
        )
        matches = np.flatnonzero(cue_ids >= 0)
        sentence_ids = np.searchsorted(self.word_bounds, matches, "right") - 1
        return np.divmod(
            np.unique(sentence_ids * len(cues) + cue_ids[matches]), len(cues)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model where a sentence's odds are ``bias`` plus the ``odds`` of its ``cues``.

    ``leak`` is the odds that a document is toxic for a reason the model does not capture. Without
    it, that risk would be assigned to every sentence and accumulate in long, benign documents.
    """

    cues: pa.Array
    odds: np.ndarray
    bias: float
    leak: float

    def judge(self, texts: Texts, threshold: float) -> pa.Array:
        """Return each text's score and its sentences scoring at least ``threshold``."""
        sentences = _Sentences.of(texts)
        sentence_ids, cue_ids = sentences.holding(self.cues)
        odds = self.bias + np.bincount(
            sentence_ids, self.odds[cue_ids], sentences.bounds[-1]
        )
        probabilities = odds / (1 + odds)
        # The hazard is -log(1 - p), so the noisy-OR reduces to a sum of hazards.
        hazard = np.log1p(self.leak) + sum_segments(np.log1p(odds), sentences.bounds)
        flagged = np.flatnonzero(probabilities >= threshold)
        text_ids = np.searchsorted(sentences.bounds, flagged, "right") - 1
        byte_starts = sentences.words.starts[sentences.word_bounds[flagged]]
        byte_ends = sentences.words.ends[sentences.word_bounds[flagged + 1] - 1]
        start, end = texts.characters_before(
            np.stack([byte_starts, byte_ends]), text_ids
        )
        spans = to_struct(start=start, length=end - start, score=probabilities[flagged])
        offending = to_lists(spans, np.searchsorted(flagged, sentences.bounds))
        return to_struct(score=-np.expm1(-hazard), offending=offending)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 50_000,
    max_cues: int = 50_000,
    prior_stddev: float = 4.0,
) -> ToxicityModel:
    """Fit the model to ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Training uses at most ``max_documents`` labelled documents, sampled by id hash. The candidate
    cues are the ``max_cues`` words most associated with the label. Their log-odds have normal
    priors, with means derived from each word's counts and standard deviation ``prior_stddev``.

    Rows with a null id or label are ignored. Exact and near duplicates (all eight MinHash values
    equal) are deduplicated per label, so that their rare words are not mistaken for cues.
    Without toxic examples, the model predicts nothing as toxic.
    """
    label_df = labels.select(
        "doc_id", F.col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    label_df = label_df.distinct()
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Pre-sample so that the final top-k task does not receive many more rows than it keeps.
    presampled = label_df.filter(sample_key * label_df.count() <= 2 * max_documents)
    sampled = presampled.orderBy(sample_key, "toxic").limit(max_documents)
    labelled = select_id_and_text(docs).join(F.broadcast(sampled), "doc_id")
    hashed = labelled.withColumn(
        "signature", apply_text_udf(_compute_minhash_signatures, "array<long>")
    )
    examples = hashed.groupBy("signature", "toxic").agg(F.min("text").alias("text"))
    examples = store(examples, "toxicity-examples")
    cues, log_ratios = _select_candidate_cues(examples, max_cues)

    def extract_features(texts: Texts) -> pa.Array:
        sentences = _Sentences.of(texts)
        sentence_ids, cue_ids = sentences.holding(cues)
        offsets = np.searchsorted(sentence_ids, sentences.bounds)
        return to_struct(
            sentences=np.diff(sentences.bounds),
            holders=to_lists(
                (
                    sentence_ids - sentences.bounds[offsets_to_segment_ids(offsets)]
                ).astype("i4"),
                offsets,
            ),
            cues=to_lists(cue_ids.astype("i4"), offsets),
        )

    bag = apply_text_udf(
        extract_features, "struct<sentences:long,holders:array<int>,cues:array<int>>"
    )
    bags = examples.withColumn("bag", bag).select("signature", "toxic", "bag.*")
    training_data = bags.orderBy("signature", "toxic").limit(max_documents).toArrow()
    cue_priors = np.minimum(_CUE_ODDS + log_ratios, _SUREST_CUE)
    odds = _fit_odds(
        training_data, np.append(cue_priors, [_PRIOR_BIAS, _PRIOR_LEAK]), prior_stddev
    )
    return ToxicityModel(cues, odds[:-2], *odds[-2:])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and the ``offending`` sentences for each row.

    Each sentence has a zero-based ``start`` and a ``length`` in characters, and its own ``score``.
    Texts are never truncated. Null or empty texts have no sentences and are scored from the
    model's leak alone. Null and duplicate ids pass through; other columns are ignored.
    """
    scored = docs.select(
        "doc_id", _build_prediction_column(model, threshold).alias("verdict")
    )
    predicted = (F.col("verdict.score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "verdict.score", predicted, "verdict.offending")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows scoring below ``threshold``, preserving all columns and avoiding a shuffle."""
    return docs.filter(_build_prediction_column(model, threshold)["score"] < threshold)


def _build_prediction_column(model: ToxicityModel, threshold: float) -> Column:
    return apply_text_udf(
        lambda texts: model.judge(texts, threshold), _PREDICTION_SCHEMA
    )


def _compute_minhash_signatures(texts: Texts) -> pa.Array:
    """Compute MinHash signatures. At Jaccard similarity s, n values match with probability s**n."""
    hashes, offsets = texts.shingle_hashes(_SIGNATURE_WORDS)
    minhashes = np.full((_SIGNATURE_VALUES, len(texts)), np.iinfo(np.int64).max)
    text_ids = offsets_to_segment_ids(offsets)
    for values in minhashes:
        np.minimum.at(values, text_ids, hashes.view(np.int64))
        # A bijective mix gives a new permutation of the shingles for the next MinHash value.
        hashes = (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER
    return to_lists(minhashes.T.ravel(), np.arange(len(texts) + 1) * _SIGNATURE_VALUES)


def _select_candidate_cues(
    examples: DataFrame, max_cues: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the top words by log-likelihood ratio (cue vs. base rate), and their ratios."""
    word_counts = count_units(
        examples, F.col("toxic"), UnitExtractor("binary", _extract_distinct_words)
    )
    word_counts = store(word_counts.toDF("word", "texts", "toxic"), "word-holders")
    texts, toxic = F.col("texts"), F.col("toxic")
    base_rate = word_counts.agg(
        (F.zeroifnull(F.sum(toxic)) + 1) / (F.zeroifnull(F.sum(texts)) + 2)
    )
    base_rate = base_rate.first()[0]
    log_ratio = toxic * math.log(_CUE_PURITY / base_rate)
    log_ratio += (texts - toxic) * math.log((1 - _CUE_PURITY) / (1 - base_rate))
    candidates = word_counts.filter((toxic > 1) & (log_ratio > 0)).select(
        "word", log_ratio.alias("evidence")
    )
    top_cues = candidates.orderBy(F.desc("evidence"), "word").limit(max_cues).toArrow()
    return (
        top_cues["word"].combine_chunks().cast(pa.binary()),
        top_cues["evidence"].to_numpy(),
    )


def _extract_distinct_words(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    words = texts.lowered().words(texts.in_prose_word())
    encoded = words.values.dictionary_encode()
    pairs = np.sort(
        offsets_to_segment_ids(words.bounds) << 32 | encoded.indices.to_numpy()
    )
    text_ids, word_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)
    return encoded.dictionary.take(word_ids), np.searchsorted(
        text_ids, np.arange(len(texts) + 1)
    )


def _fit_odds(
    bags: pa.Table, prior_mean: np.ndarray, prior_stddev: float
) -> np.ndarray:
    """Return MAP estimates of the cue, bias and leak odds, using Rprop on the log-odds."""
    is_toxic = bags["toxic"].to_numpy()
    sentence_counts = bags["sentences"].to_numpy()
    local_sentence_ids, offsets = from_lists(bags["holders"].combine_chunks())
    cue_ids, _ = from_lists(bags["cues"].combine_chunks())
    # Sentences without a cue all have the same score, so only their count per document is needed.
    keys, sentence_ids = np.unique(
        offsets_to_segment_ids(offsets) << 32 | local_sentence_ids, return_inverse=True
    )
    text_ids = keys >> 32
    no_cue_counts = sentence_counts - np.bincount(
        text_ids, minlength=len(sentence_counts)
    )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        bias, leak = params[-2:]
        odds = bias + np.bincount(sentence_ids, params[cue_ids])
        hazard = np.bincount(text_ids, np.log1p(odds), len(sentence_counts))
        hazard = hazard + no_cue_counts * np.log1p(bias) + np.log1p(leak)
        grad_hazard = np.where(is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        grad_odds = grad_hazard[text_ids] / (1 + odds)
        grad_cues = np.bincount(cue_ids, grad_odds[sentence_ids], len(params) - 2)
        grad_bias = grad_odds.sum() + grad_hazard @ no_cue_counts / (1 + bias)
        return params * np.append(
            grad_cues, [grad_bias, grad_hazard.sum() / (1 + leak)]
        )

    log_odds = prior_mean
    step_sizes = np.full(len(prior_mean), 0.1)
    prev_sign = np.zeros(len(prior_mean))
    for _ in range(_FIT_ITERATIONS):
        grad_sign = np.sign(
            compute_gradient(np.exp(log_odds))
            + (log_odds - prior_mean) / prior_stddev**2
        )
        sign_changed = grad_sign * prev_sign < 0
        step_sizes = np.minimum(step_sizes * np.where(sign_changed, 0.5, 1.2), 1.0)
        prev_sign = np.where(sign_changed, 0, grad_sign)
        log_odds = log_odds - prev_sign * step_sizes
    return np.exp(log_odds)
