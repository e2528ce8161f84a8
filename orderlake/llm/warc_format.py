"""Serialization and parsing of WARC 1.1 records and Zstandard seekable format seek tables."""

import re
import struct
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard

from orderlake.llm.arrays import sizes_to_offsets

_VERSION, _BLANK_LINE = "WARC/1.1", b"\r\n\r\n"

# Magic numbers for a skippable frame and the seek table footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_FRAME_HEADER, _FOOTER = "<II", "<IBI"
_ENTRY_BYTES = 8
_FOOTER_BYTES = struct.calcsize(_FOOTER)


def serialize_record(
    headers: Mapping[str, object], payload_bytes: int, body: bytes
) -> bytes:
    """Serialize an HTTP response as a WARC record, omitting headers whose value is None."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + body
    content_headers = {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return (
        _serialize_headers(_VERSION, {**headers, **content_headers})
        + block
        + _BLANK_LINE
    )


def _serialize_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def escape_header_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so that the URL is safe in a header."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the WARC headers and HTTP body of each record in ``data``."""
    start = 0
    while start < len(data):
        header_end = data.index(_BLANK_LINE, start)
        version, *lines = data[start:header_end].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(headers["Content-Length"])
        if version != _VERSION or not data.startswith(_BLANK_LINE, block_end):
            raise ValueError(f"no whole {_VERSION} record at byte {start} of the frame")
        yield headers, data[
            data.index(_BLANK_LINE, block_start) + len(_BLANK_LINE) : block_end
        ]
        start = block_end + len(_BLANK_LINE)


def build_seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """Build a bundle's trailing seek table from each frame's compressed and uncompressed size."""
    table = np.array(sizes, "<u4").tobytes() + struct.pack(
        _FOOTER, len(sizes), 0, _SEEKABLE_MAGIC
    )
    return struct.pack(_FRAME_HEADER, _SKIPPABLE_MAGIC, len(table)) + table


class FrameReader:
    """Random-access reader for an open bundle. Reads only the seek table and requested frames."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER_BYTES
        num_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(_FOOTER_BYTES, footer_offset)
        )
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("the bundle does not end in a plain seek table")
        entries = file.read_at(
            num_frames * _ENTRY_BYTES, footer_offset - num_frames * _ENTRY_BYTES
        )
        self._file = file
        self._bounds = sizes_to_offsets(np.frombuffer(entries, "<u4")[::2]).tolist()
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def read(self, frame_index: int) -> bytes:
        start, end = self._bounds[frame_index : frame_index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
