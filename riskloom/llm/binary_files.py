"""Binary file I/O for Spark tasks, on any filesystem that PyArrow supports."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs


def token_dtype(token_bytes: int) -> np.dtype:
    """Return the storage dtype for token ids: unsigned little-endian, 2 or 4 bytes wide."""
    if token_bytes not in (2, 4):
        raise ValueError("A token takes 2 or 4 bytes.")
    return np.dtype(f"<u{token_bytes}")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to a PyArrow filesystem and a path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", quote(path, safe=":/@")))


def read_bytes(path: str, start: int, size: int) -> bytes:
    """Read exactly ``size`` bytes at offset ``start``; raise OSError if the file is too short."""
    filesystem, file_path = _resolve_filesystem(path)
    with filesystem.open_input_file(file_path) as file:
        data = file.read_at(size, start)
    if len(data) != size:
        raise OSError(f"{path} ends before byte {start + size}.")
    return data


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename on success, so failures expose no partial output."""
    filesystem, file_path = _resolve_filesystem(path)
    parent_dir = file_path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as file:
        yield file
    filesystem.move(temp_path, file_path)
