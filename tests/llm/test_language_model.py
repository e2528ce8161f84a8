"""Test language model scores against a dict-based, byte-level PPM reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import pytest
from pyspark.sql import functions as F

from orderlake.llm import queries, tallies
from orderlake.llm.language_model import NGRAM_ORDER, score_texts
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text

ROWS = [
    *EDGE_CASE_DOCS,
    *((n, f"{generate_text(50, n)} Qq{n}z ~{chr(0x400 + n)}") for n in range(20, 60)),
]


class ReferenceLanguageModel:
    def __init__(self, training_texts: list[bytes], order: int):
        self.order = order
        self.trie = defaultdict(Counter)
        for context, byte in (
            step for text in training_texts for step in self.steps(text)
        ):
            for start in range(order + 1):
                self.trie[context[start:]][byte] += 1

    def steps(self, text: bytes) -> Iterator[tuple[bytes, int]]:
        padded = b"\xff" * self.order + text + b"\xff"
        for pos in range(self.order, len(padded)):
            yield padded[pos - self.order : pos], padded[pos]

    def probability(self, context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                b: n for b, n in self.trie[context[start:]].items() if b not in excluded
            }
            if byte in counts:
                return escape_prob * (counts[byte] - 0.5) / sum(counts.values())
            if counts:
                escape_prob *= len(counts) / 2 / sum(counts.values())
                excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text: bytes) -> float:
        return math.fsum(
            math.log10(self.probability(*step)) for step in self.steps(text)
        )


def lowered(text: str | None) -> bytes:
    return (text or "").encode().lower()


def assert_close(rows: list, expected: list[tuple]) -> None:
    def sort_key(row) -> tuple:
        return repr(row[0]), round(row[-1], 3)

    for got, wanted in zip(
        sorted(rows, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert got[0] == wanted[0] and got[1:] == pytest.approx(wanted[1:], rel=1e-10)


@pytest.mark.parametrize("context", [b"ab", b"ra", b"zz", b"\xff\xff"])
def test_reference_model_probabilities_sum_to_one(context):
    model = ReferenceLanguageModel([b"abracadabra", b"abba"], order=2)
    assert sum(
        model.probability(context, byte) for byte in range(256)
    ) == pytest.approx(1)


@pytest.mark.usefixtures("as_if_large")
def test_scores_edge_cases_when_counts_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1

    training_texts = [lowered(text) for doc_id, text in ROWS if not is_held_out(doc_id)]
    model = ReferenceLanguageModel(training_texts, NGRAM_ORDER)
    counts = Counter(
        token for text in training_texts for token in [*text.split(), "end"]
    )
    total, expected = counts.total(), []
    for doc_id, text in ROWS:
        freqs = [counts[token] for token in [*lowered(text).split(), "end"]]
        unigram_score = math.fsum(
            math.log10((c + 0.5) / (total + 0.5 * (len(counts) + 1))) for c in freqs
        )
        n_known = sum(c > 0 for c in freqs)
        score = model.score(lowered(text))
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(freqs),
                n_known,
                total,
                unigram_score,
                score,
            )
        )

    monkeypatch.setattr(tallies, "BROADCAST_BYTES", 3_000)
    monkeypatch.setattr(tallies, "PENDING_COUNTS", 500)
    documents(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    scores = queries.language_model_scores(spark, str(tmp_path))
    assert_close(scores.drop("bits_per_byte").collect(), expected)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores = score_texts(
        documents(spark, EDGE_CASE_DOCS[:5]), F.lit(None).cast("boolean"), order=2
    )
    expected = [(doc_id, 0, 8.0) for doc_id, _ in EDGE_CASE_DOCS[:5]]
    assert_close(
        scores.select("doc_id", "n_known", "bits_per_byte").collect(), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert score_texts(documents(spark, []), F.lit(True)).collect() == []
