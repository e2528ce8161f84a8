"""Test that each pipeline stage removes only the documents it targets. All texts are synthetic."""

import corpus_pipeline
from tests.building import frame
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import LONG_TEXT, documents, generate_text

QUESTION_TEMPLATE = "A train covers {} km in {} hours without a stop, so how fast does it go on average?"

CLEAN_DOCS = [(1, None), (3, LONG_TEXT), (None, generate_text(50, 1))]
CLEAN_DOCS += [(n, generate_text(80, n)) for n in range(10, 90)]
TOXIC_DOCS = [
    (n, f"{generate_text(60, n)}. You dimwit. {generate_text(9, n + 99)}")
    for n in range(100, 125)
]
DUPLICATE_DOCS = [
    (2, ""),
    (200, f"{LONG_TEXT} again"),
    (201, CLEAN_DOCS[5][1]),
    CLEAN_DOCS[6],
    CLEAN_DOCS[2],
]
CONTAMINATED_DOCS = [
    (300, f"{generate_text(70, 300)} {QUESTION_TEMPLATE.format(75, 'three')}")
]


def write_corpus(spark, data_dir, rows: list[tuple]) -> str:
    labels = [(doc_id, int((doc_id, text) in TOXIC_DOCS)) for doc_id, text in rows[::2]]
    tables = {
        "documents": documents(spark, rows),
        "labels": frame(spark, "doc_id long, toxic int", labels),
        "benchmark": frame(
            spark, "item_id long, text string", [(1, QUESTION_TEMPLATE.format(120, 2))]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), expected in zip(
        filters,
        [
            CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
            CLEAN_DOCS + CONTAMINATED_DOCS,
            CLEAN_DOCS,
        ],
    ):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert_same_rows(rows_of(docs), rows_of(documents(spark, expected)))
    segments = rows_of(pack(spark, docs, data_dir))
    token_counts = {segment["doc_id"]: segment["doc_tokens"] for segment in segments}
    assert set(token_counts) == {doc_id for doc_id, _ in CLEAN_DOCS}
    assert sum(len(segment["ids"]) for segment in segments) == 4 * sum(
        token_counts.values()
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
