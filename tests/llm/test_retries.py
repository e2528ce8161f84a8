"""Test idempotency: retrying a task that fails after producing output must not change results."""

import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext

from orderlake.llm import blobs, packing, token_files, warc
from tests.building import frame
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text, tokenizer_path

ROWS = [
    *EDGE_CASE_DOCS,
    *((number, generate_text(number, number)) for number in range(20, 150)),
]


@pytest.fixture
def failures(tmp_path) -> Path:
    """Create a directory that receives one marker file per injected failure."""
    marker_dir = tmp_path / "failures"
    marker_dir.mkdir()
    return marker_dir


@pytest.fixture
def fail_first_attempt(failures):
    def inject_failure() -> None:
        if TaskContext.get().attemptNumber() == 0:
            (failures / uuid.uuid4().hex).touch()
            raise OSError("this task is lost on purpose")

    return inject_failure


@pytest.fixture
def publish_and_fail(fail_first_attempt):
    original_publish = blobs.publish

    def flaky_publish(*args) -> str:
        name = original_publish(*args)
        fail_first_attempt()
        return name

    return flaky_publish


def test_archive_writer_retry_does_not_duplicate_records(
    spark, tmp_path, monkeypatch, failures, publish_and_fail
):
    pages = frame(spark, "page_id long, html string", ROWS).selectExpr("*", "'' AS url")

    def round_trip(name: str) -> list[dict]:
        output_dir = f"{tmp_path}/{name}"
        captured_at = datetime(2025, 1, 1, tzinfo=UTC)
        warc.write_archive(
            pages, output_dir, captured_at, frame_bytes=3_000, bundle_bytes=8_000
        )
        return rows_of(warc.read_archive(spark, output_dir))

    baseline = round_trip("undisturbed")
    monkeypatch.setattr(warc, "publish", publish_and_fail)
    assert_same_rows(round_trip("retried"), baseline)
    assert len(baseline) == len(ROWS) and any(failures.iterdir())


def test_token_writer_retry_preserves_document_offsets(
    spark, tmp_path, monkeypatch, failures, publish_and_fail
):
    def round_trip(name: str) -> list[dict]:
        output_dir = f"{tmp_path}/{name}"
        tokenizer = tokenizer_path("byte_bpe_50k.json")
        token_files.write_token_files(
            documents(spark, ROWS), output_dir, tokenizer, end_id=0
        )
        return rows_of(token_files.read_token_files(spark, output_dir))

    baseline = round_trip("undisturbed")
    monkeypatch.setattr(token_files, "publish", publish_and_fail)
    assert_same_rows(round_trip("retried"), baseline)
    assert len(baseline) == len(ROWS) and any(failures.iterdir())


def test_packing_is_deterministic_on_retry_with_reordered_rows(
    spark, failures, fail_first_attempt
):
    def reverse_and_fail(batches):
        for batch in reversed(list(batches)):
            yield batch[::-1]
        fail_first_attempt()

    def pack(docs) -> list[dict]:
        return rows_of(
            packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)
        )

    docs = documents(spark, ROWS)
    assert_same_rows(pack(docs.mapInArrow(reverse_and_fail, docs.schema)), pack(docs))
    assert any(failures.iterdir())
