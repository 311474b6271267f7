"""Number arrays as files in the folder that all workers share, mapped into their memory for reading."""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow.fs as fs


def _place(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path; Spark's name for S3 is not Arrow's."""
    uri = path.replace("s3a://", "s3://", 1)
    if urlparse(uri).scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(urlparse(uri).path)
    return fs.FileSystem.from_uri(uri)


def write_array(path: str, values: np.ndarray) -> None:
    """Write an array in one step: a task that is repeated replaces the file by an equal one."""
    system, place = _place(path)
    system.create_dir(os.path.dirname(place), recursive=True)
    part = f"{place}.{uuid.uuid4().hex}"
    with system.open_output_stream(part) as file:
        file.write(np.ascontiguousarray(values).data.cast("B") if len(values) else b"")
    system.move(part, place)


def map_array(path: str, dtype: np.dtype) -> np.ndarray:
    """The array in a file, read page by page as it is used.

    A file on a mounted folder is mapped where it is.  One in an object store is copied to a
    temporary file that has no name any more, so nothing is left when the worker ends.
    """
    system, place = _place(path)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(place, dtype, "r") if os.path.getsize(place) else np.zeros(0, dtype)
    with system.open_input_stream(place) as source, tempfile.TemporaryFile() as copy:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, dtype, "r") if copy.tell() else np.zeros(0, dtype)
