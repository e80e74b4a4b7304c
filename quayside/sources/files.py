"""Files that tasks open themselves, on any store that the executors share."""

from __future__ import annotations


def file_system(root: str):
    """``(file system, base path)`` for a local path, a ``file:`` URI or an object-store URI.

    Hadoop's names for S3 (``s3a``, ``s3n``) mean the same store as ``s3``.
    """
    from pyarrow import fs

    scheme, colon, rest = root.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), root
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    if scheme in ("s3a", "s3n"):
        root = f"s3:{rest}"
    return fs.FileSystem.from_uri(root)
