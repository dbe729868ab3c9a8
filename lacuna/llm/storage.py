"""Binary file writes and range reads from tasks, on any filesystem PyArrow supports (local, HDFS, S3, GCS)."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random access with ``read_at``."""
    filesystem, path = FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Stream to a temporary file and rename it on success, so a failed task leaves no partial file at ``uri``."""
    filesystem, path = FileSystem.from_uri(uri)
    directory, name = posixpath.split(path)
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    filesystem.create_dir(directory)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
