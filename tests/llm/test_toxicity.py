"""Test the toxicity model trained on document-level labels. The insults are synthetic."""

import math
import zlib

import pyarrow.parquet as pq
import pytest

from orderlake.llm import queries, toxicity
from orderlake.llm.texts import Texts
from tests.building import frame
from tests.comparing import assert_same_rows, get_physical_plan, rows_of
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCS, documents, generate_text

INSULTS = ("blockhead", "dimwit", "oaf")
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    rows = list(EDGE_CASE_DOCS)
    labels = [(1, 0), (2, 1), (6, 0), (7, 0), (7, 0), (4, None), (None, 1)]
    for doc_id in range(100, 400):
        phrase = f". You {INSULTS[doc_id % 3]}! " if doc_id % 7 == 0 else ". You too. "
        rows.append(
            (
                doc_id,
                generate_text(40, doc_id) + phrase + generate_text(20, -doc_id - 1000),
            )
        )
        labels.append((doc_id, int(doc_id % 7 == 0)))
    rows += [(doc_id, "An innocent zeppelin. You oaf.") for doc_id in range(500, 540)]
    labels += [(doc_id, 1) for doc_id in range(500, 540)]
    return toxicity.train_toxicity(
        documents(spark, rows), frame(spark, LABEL_SCHEMA, labels)
    )


def classify_texts(model, *texts: str, threshold: float = 0.3) -> list[dict]:
    return model.judge(Texts.of(list(texts)), threshold).to_pylist()


def test_returns_spans_for_toxic_sentences_only(model):
    text = "Un été à 3.5 km\nWhat a “DIMWIT” he is! Fine weather. Oaf"
    (prediction,) = classify_texts(model, text)
    spans = [
        text[span["start"] :][: span["length"]] for span in prediction["offending"]
    ]
    assert spans == ["What a “DIMWIT” he is", "Oaf"]


def test_document_score_is_noisy_or_of_sentence_scores(model):
    (prediction,) = classify_texts(model, "You oaf. Good day. You dimwit.", threshold=0)
    non_toxic_prob = math.prod(1 - span["score"] for span in prediction["offending"])
    assert len(prediction["offending"]) == 3
    assert prediction["score"] == pytest.approx(1 - non_toxic_prob / (1 + model.leak))


def test_long_text_is_toxic_only_when_it_contains_an_insult(model):
    clean, toxic = classify_texts(model, LONG_TEXT, f"{LONG_TEXT} blockhead")
    assert clean["score"] < 0.1 and toxic["score"] > 0.8


def test_duplicate_toxic_documents_do_not_bias_benign_words(model):
    assert classify_texts(model, "An innocent zeppelin.")[0]["score"] < 0.1


def test_training_does_not_deduplicate_distinct_texts_with_shared_footer(spark):
    # Synthetic worst case: every text ends with the candidate phrase that has the minimum hash.
    phrases = [f"posted in forum{i}" for i in range(20_000)]
    footer = phrases[Texts.of(phrases).shingle_hashes(3)[0].view("i8").argmin()]
    rows, labels = [], []
    for doc_id in range(210):
        word = INSULTS[doc_id % 3] if doc_id % 7 == 0 else "too"
        rows.append((doc_id, f"{generate_text(40, doc_id)}. You {word}!\n{footer}"))
        labels.append((doc_id, int(doc_id % 7 == 0)))
    classifier = toxicity.train_toxicity(
        documents(spark, rows), frame(spark, LABEL_SCHEMA, labels)
    )
    assert all(
        prediction["score"] > 0.8 for prediction in classify_texts(classifier, *INSULTS)
    )
    assert classify_texts(classifier, footer)[0]["score"] < 0.1


def test_near_duplicates_share_minhash_signature():
    texts = Texts.of([LONG_TEXT, f"{LONG_TEXT} and more", generate_text(60, seed=1)])
    original, near_duplicate, unrelated = toxicity._compute_minhash_signatures(
        texts
    ).to_pylist()
    assert original == near_duplicate != unrelated


def test_edge_case_rows_are_scored_and_filtered_independently(spark, model):
    docs = documents(spark, [*EDGE_CASE_DOCS, (7, "dimwit"), (None, "oaf")])
    scored = rows_of(toxicity.score_toxicity(docs, model))
    assert len(scored) == len(EDGE_CASE_DOCS) + 2 and all(
        0 < row["score"] <= 1 for row in scored
    )
    assert {row["doc_id"] for row in scored if row["predicted"]} == {7, None}
    assert_same_rows(
        rows_of(toxicity.drop_toxic(docs, model)),
        rows_of(documents(spark, EDGE_CASE_DOCS)),
    )


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    empty_model = toxicity.train_toxicity(empty_df, frame(spark, LABEL_SCHEMA, []))
    assert all(
        row["score"] < 0.01 for row in classify_texts(empty_model, "", "oaf", LONG_TEXT)
    )
    assert toxicity.score_toxicity(empty_df, empty_model).collect() == []


def test_recall_and_false_positive_rate_on_held_out_documents(spark, sample_corpus):
    scores = queries.toxicity_scores(spark, sample_corpus)
    assert "Exchange" not in get_physical_plan(scores)
    labels = pq.read_table(f"{sample_corpus}/labels.parquet").to_pandas()
    held_out = scores.where("held_out").drop("offending").toPandas().merge(labels)
    assert all(
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in held_out["doc_id"]
    )
    assert held_out[held_out["toxic"] == 1]["predicted"].mean() > 0.6
    assert held_out[held_out["toxic"] == 0]["predicted"].mean() < 0.03
