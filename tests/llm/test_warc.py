"""Round-trip tests for WARC archives, using synthetic pages."""

import struct
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from orderlake.llm import queries, warc
from orderlake.llm.warc_format import FrameReader, parse_records
from tests.building import frame
from tests.comparing import assert_matches_table, assert_rows, rows_of, run_sql
from tests.llm.corpus import LONG_TEXT, generate_text, with_clashing_columns

SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 1, 1, tzinfo=UTC)
DUPLICATE_HTML = "é" * 50
# Synthetic page content that mimics the boundary between two WARC records.
FORGED_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)
PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "http://a.test/x y\r\nPage-ID: 9", FORGED_WARC_RECORD),
    (4, "http://a.test/ü", LONG_TEXT),
    *((page_id, "http://a.test/small", "x" * 99) for page_id in (5, 6)),
    *(
        (page_id, f"http://a.test/{page_id}", DUPLICATE_HTML)
        for page_id in range(60, 9, -1)
    ),
    *(
        (page_id, f"http://a.test/{page_id}", generate_text(80, page_id))
        for page_id in range(100, 160)
    ),
]
INVALID_KEY_PAGES = [
    (None, "http://a.test/none", DUPLICATE_HTML),
    PAGES[-1],
    (10, "http://a.test/10", DUPLICATE_HTML),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "with a space"
    pages = with_clashing_columns(frame(spark, SCHEMA, PAGES + INVALID_KEY_PAGES))
    warc.write_archive(
        pages, str(archive_dir), CAPTURED_AT, frame_bytes=3_000, bundle_bytes=8_000
    )
    return archive_dir


def test_pages_round_trip_with_duplicates_stored_as_revisit_records(spark, archive):
    records = rows_of(warc.read_archive(spark, str(archive)))
    by_id = {record["record_id"]: record for record in records}
    restored = [
        (
            record["page_id"],
            by_id[record["refers_to"] or record["record_id"]]["payload"].decode(),
        )
        for record in records
    ]
    expected = [(page_id, html or "") for page_id, _, html in PAGES + INVALID_KEY_PAGES]
    assert sorted(restored, key=repr) == sorted(expected, key=repr)
    revisits = {
        record["page_id"] for record in records if record["record_type"] == "revisit"
    }
    assert revisits == {None, *range(11, 61)}
    urls = {record["page_id"]: record["url"] for record in records}
    assert (urls[1], urls[3]) == (
        "about:blank",
        "http://a.test/x%20y%0D%0APage-ID:%209",
    )


def test_bundle_is_valid_zstandard_with_correct_seek_table(spark, archive):
    index = rows_of(warc.read_index(spark, str(archive)))
    bundles = list(archive.glob("bundles/*"))
    assert len(bundles) > 2 and max(entry["frame"] for entry in index) > 2
    for bundle in bundles:
        data, frames, start = bundle.read_bytes(), [], 0
        count, _, magic = struct.unpack("<IBI", data[-9:])
        for compressed_size, raw_size in struct.iter_unpack(
            "<II", data[-9 - 8 * count : -9]
        ):
            frames.append(zstandard.decompress(data[start : start + compressed_size]))
            start += compressed_size
            assert len(frames[-1]) == raw_size
        assert (magic, data[start : start + 4]) == (
            0x8F92EAB1,
            bytes.fromhex("5e2a4d18"),
        )
        stream = zstandard.ZstdDecompressor().stream_reader(
            data, read_across_frames=True
        )
        assert stream.read() == b"".join(frames)
        for entry in (entry for entry in index if entry["bundle"] == bundle.name):
            record = frames[entry["frame"]][entry["offset"] :][: entry["length"]]
            ((headers, _),) = parse_records(record)
            assert headers["WARC-Record-ID"] == entry["record_id"]


def test_records_are_fetched_by_id(spark, archive):
    entries = warc.read_index(spark, str(archive)).filter("page_id IN (3, 20, 130)")
    fetched = warc.fetch_records(str(archive), entries.union(entries)).select(
        "page_id", "payload"
    )
    assert_rows(
        fetched,
        [
            (3, FORGED_WARC_RECORD.encode()),
            (20, None),
            (130, generate_text(80, 130).encode()),
        ],
    )


def test_corrupt_frame_is_detected_and_other_frames_remain_readable(archive):
    bundles = (bytearray(path.read_bytes()) for path in archive.glob("bundles/*"))
    data = max(bundles, key=lambda bundle: len(FrameReader(pa.BufferReader(bundle))))
    data[50] ^= 1
    reader = FrameReader(pa.BufferReader(data))
    assert list(parse_records(reader.read(1)))
    with pytest.raises(zstandard.ZstdError):
        reader.read(0)
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(pa.BufferReader(data[:-1]))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("pages", [PAGES + INVALID_KEY_PAGES, []], ids=["odd", "empty"])
def test_round_trip_matches_reference_sql(spark, tmp_path, pages):
    frame(spark, SCHEMA, pages).write.parquet(f"{tmp_path}/pages.parquet")
    expected = run_sql(str(tmp_path), queries.ARCHIVED_PAGES_SQL)
    assert_matches_table(queries.archived_pages(spark, str(tmp_path)), expected)
