"""File access inside tasks, on any storage that executors share."""

from __future__ import annotations

import re

import pyarrow.fs as pafs


def open_store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI (local, HDFS, S3, GCS) and the path within it."""
    if ":" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
