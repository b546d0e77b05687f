"""Binary files written and read by tasks, on any file system that Arrow reaches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow.fs as pafs


def open_fs(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and inner path of a path or URI such as ``file:/...`` or ``hdfs://...``."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path)


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, object]]:
    """A new file in ``folder`` that no other attempt of a task writes: its path and an open stream.

    Readers must use the paths that tasks returned, not all files of the
    folder: attempts that were lost leave theirs behind.
    """
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    fs, inner = open_fs(path)
    fs.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(inner, compression=None) as stream:
        yield path, stream
