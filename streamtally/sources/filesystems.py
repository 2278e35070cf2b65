"""Files that tasks write or read themselves, on any file system that pyarrow reaches."""

from __future__ import annotations

import sys

from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def filesystem_of(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` (a local path, ``file:``, ``hdfs:``, ``s3a:``, ...) and the path in it."""
    scheme, found, path = uri.partition(":")
    if not found or scheme == "file":
        return fs.LocalFileSystem(), "/" + (path if found else uri).lstrip("/")
    # Spark's names for S3 stand for the same store.
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{path}")
