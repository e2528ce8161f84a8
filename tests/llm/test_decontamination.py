"""Test that decontamination flags benchmark copies but not near misses. Questions are synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from orderlake.llm import decontamination, queries
from tests.building import frame
from tests.comparing import assert_rows, assert_same_rows, get_physical_plan, rows_of
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCS, documents, with_clashing_columns

RACE_TEMPLATE = (
    "{0} runs {3} {4} every morning before school, and {1} runs twice as far as {2}. "
    "How many {4} do {0} and {1} run together in {5} mornings?"
)
ORIGINAL_QUESTION = RACE_TEMPLATE.format("Tom", "Maria", "Tom", "3", "miles", "five")
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "why is the sky blue?"),
    (3, "Yes, quite."),
    (4, "1 2 3 5 8 13 21 34 55 89 144 233 377 610"),
    (5, None),
    (6, ""),
    (None, "name the longest river of the smallest continent"),
]
ITEM_SCHEMA = "item_id long, text string"

# Maps each contaminated text to its expected (item_id, changed_slots) match.
CONTAMINATED_TEXTS = {
    f"{LONG_TEXT} and so {ORIGINAL_QUESTION}": (1, 0),
    ORIGINAL_QUESTION.upper().replace(" ", " \n “"): (1, 0),
    ORIGINAL_QUESTION.lower(): (1, 0),
    ORIGINAL_QUESTION.replace("twice as", "twice, yes, as"): (1, 0),
    ORIGINAL_QUESTION[:80]: (1, 0),
    RACE_TEMPLATE.format("Émile", "Li", "Émile", "1,200.5", "meters", "12"): (1, 9),
    RACE_TEMPLATE.format("Tom", "Maria", "Bob", "3", "miles", "five"): (1, 0),
    "Tell me: Why is the sky blue": (2, 0),
    BENCHMARK_ITEMS[4][1]: (4, 0),
    "Name the longest river of the smallest continent!": (None, 0),
}
NEAR_MISS_TEXTS = [
    RACE_TEMPLATE.format("Ann", "Bob", "Cyd", "7", "feet", "9").replace(
        "do Ann and Bob", "do Dee and Eve"
    ),
    RACE_TEMPLATE.format("Ann", "Ann", "Ann", "7", "feet", "9"),
    ORIGINAL_QUESTION[:50],
    "Yes, quite.",
    "why is the sky",
    "blue",
    " ".join(map(str, range(40))),
]


@pytest.mark.parametrize("block_bytes", [10**6, 100])
def test_detects_contamination_and_counts_changed_slots(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rows = [
        *enumerate(CONTAMINATED_TEXTS, 100),
        *enumerate(NEAR_MISS_TEXTS, 200),
        *EDGE_CASE_DOCS,
    ]
    benchmark = with_clashing_columns(frame(spark, ITEM_SCHEMA, BENCHMARK_ITEMS))
    result = rows_of(
        decontamination.find_contamination(documents(spark, rows, 1), benchmark)
    )
    assert len(result) == len(rows)
    matches_by_doc = {
        row["doc_id"]: [
            (match["item_id"], match["changed_slots"]) for match in row["matches"]
        ]
        for row in result
        if row["contaminated"]
    }
    assert matches_by_doc == {
        doc_id: [match] for doc_id, match in enumerate(CONTAMINATED_TEXTS.values(), 100)
    }


@pytest.mark.parametrize("block_bytes", [10**6, 100])
def test_slot_heavy_questions_match_with_full_coverage(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    # The questions and their variants are synthetic.
    format_speed = "{} drove {} miles in {} hours. What was his average speed?".format
    format_debt = (
        "{0} gave {1} {2} dollars and {3} cents. How much does {4} owe {0}?".format
    )
    format_mean = "What is the mean of {}?".format
    digits = "3 1 4 1 5 9 2 6 5 3 5 8 9 7 9 3 2 3 8 4 6 2 6 4"
    tens = digits.replace(" ", "0 ") + "0"
    consecutive = " ".join(map(str, range(24)))
    items = [
        format_speed("Tom", 120, 3),
        format_debt("Tom", "Maria", 5, 20, "Maria"),
        format_mean(digits),
    ]
    expected = {
        format_speed("Ann", 90, 2): ([0], [1.0], [3]),
        format_debt("Ann", "Bob", 7, 50, "Bob"): ([1], [1.0], [6]),
        format_mean(tens): ([2], [1.0], [24]),
        f"{format_mean(tens)} {format_mean(consecutive)}": ([2], [1.0], [24]),
        format_debt("Ann", "Bob", 7, 50, "Cyd"): ([], [], []),
        "Ann drove 90 miles in 2 hours. What a day!": ([], [], []),
        f"the mean of {tens}": ([], [], []),
        tens: ([], [], []),
    }
    docs = documents(spark, [*enumerate(expected)])
    result = decontamination.find_contamination(
        docs, frame(spark, ITEM_SCHEMA, [*enumerate(items)])
    )
    result = result.select(
        "doc_id", "matches.item_id", "matches.coverage", "matches.changed_slots"
    )
    assert_rows(
        result, [(doc_id, *fields) for doc_id, fields in enumerate(expected.values())]
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = documents(spark, [*EDGE_CASE_DOCS, (7, ORIGINAL_QUESTION)])
    benchmark = frame(spark, ITEM_SCHEMA, BENCHMARK_ITEMS)
    clean_docs = decontamination.drop_contaminated(docs, benchmark)
    assert_same_rows(rows_of(clean_docs), rows_of(documents(spark, EDGE_CASE_DOCS)))


def test_repeated_ngram_produces_single_match(spark):
    docs = documents(spark, [(1, "la " * 20_000)])
    benchmark = frame(spark, ITEM_SCHEMA, [(9, "la " * 30)])
    result = decontamination.find_contamination(docs, benchmark)
    assert_rows(result.select("matches.item_id", "matches.coverage"), [([9], [1.0])])


def test_large_benchmark_returns_same_matches_without_collecting(
    spark, monkeypatch, as_if_large
):
    rows = [
        *enumerate(
            [*CONTAMINATED_TEXTS, *NEAR_MISS_TEXTS, *[ORIGINAL_QUESTION] * 15], 100
        ),
        *EDGE_CASE_DOCS,
    ]
    docs = documents(spark, rows)
    benchmark = frame(spark, ITEM_SCHEMA, [*BENCHMARK_ITEMS, (7, ORIGINAL_QUESTION)])
    expected = rows_of(decontamination.find_contamination(docs, benchmark))
    with monkeypatch.context() as patch:
        patch.setattr(decontamination, "BLOCK_BYTES", 100)
        patch.setattr(
            type(benchmark), "toArrow", lambda _: pytest.fail("a table was collected")
        )
        result = decontamination.find_contamination(docs, benchmark)
    assert_same_rows(rows_of(result), expected)


def test_handles_empty_inputs(spark):
    docs = documents(spark, EDGE_CASE_DOCS)
    benchmark = frame(spark, ITEM_SCHEMA, BENCHMARK_ITEMS)
    assert decontamination.drop_contaminated(
        docs, frame(spark, ITEM_SCHEMA, [])
    ).count() == len(EDGE_CASE_DOCS)
    assert (
        decontamination.find_contamination(documents(spark, []), benchmark).collect()
        == []
    )


def test_sample_corpus_matches_13_gram_overlap_baseline(spark, sample_corpus):
    def read_ngrams(table_name: str):
        for row in pq.read_table(f"{sample_corpus}/{table_name}.parquet").to_pylist():
            words = re.findall(r"[^\W_]+", row["text"].lower())
            yield row, set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(*(ngrams for _, ngrams in read_ngrams("benchmark")))
    expected = [
        (row["doc_id"], bool(ngrams & benchmark_ngrams))
        for row, ngrams in read_ngrams("documents")
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    result = queries.benchmark_contamination(spark, sample_corpus)
    assert "Exchange" not in get_physical_plan(result)
    assert_rows(result.select("doc_id", "contaminated"), expected)
