"""Custom-format files that tasks read and write in a shared folder.

Files are content-addressed and become visible only when complete. Readers get file names from a
table committed by Spark instead of listing the folder, so retried, duplicate or lost tasks cannot
affect the result.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyarrow.fs import FileSystem

Item = TypeVar("Item")


def publish(folder_uri: str, prefix: str, suffix: str, parts: Iterable[bytes]) -> str:
    """Write ``parts`` to a single content-addressed file and return its name."""
    fs, folder = FileSystem.from_uri(folder_uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    digest = hashlib.sha256()
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for part in parts:
            stream.write(part)
            digest.update(part)
    filename = f"{prefix}-{digest.hexdigest()[:24]}{suffix}"
    fs.move(temp_path, f"{folder}/{filename}")
    return filename


def open_file(folder_uri: str, filename: str) -> pa.NativeFile:
    """Open a published file for random-access reads."""
    fs, folder = FileSystem.from_uri(folder_uri)
    return fs.open_input_file(f"{folder}/{filename}")


def batch_by_size(
    items: Iterable[Item], target_size: int, size_fn: Callable[[Item], int]
) -> Iterator[list]:
    """Batch consecutive items until their sizes reach ``target_size``. The last batch may be smaller."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
