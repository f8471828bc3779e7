"""Byte access to files in shared storage from within Spark tasks."""

from __future__ import annotations

from pyarrow import fs


def open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path that ``uri`` names; a plain path is a mounted folder."""
    if ":" not in uri.split("/", 1)[0]:
        return fs.LocalFileSystem(), uri
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(uri)
