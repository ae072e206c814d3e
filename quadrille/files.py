"""File I/O on shared storage for tiles, markers and JSON documents, whose file names Spark's writers cannot set."""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

_URI = re.compile(
    r"(?P<scheme>[A-Za-z][\w+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)?", re.DOTALL
)

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with the file system Spark would use, so it resolves the same way on every node."""
    if _URI.fullmatch(path):
        return path.rstrip("/")
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get(
        "fs.defaultFS", "file:///"
    )
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(
            f"give an absolute path or a URI on {default_fs}, not {path!r}"
        )
    return default_fs.rstrip("/") + path.rstrip("/")


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified URI to an Arrow file system and a path within it."""
    scheme, authority, path = _URI.fullmatch(uri).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )


class Folder:
    """A directory identified by a qualified URI. File names are relative to it.

    Writes go to a temporary file that is then renamed. With ``drafts_outside``, temporary files go in a hidden sibling
    directory, so a killed writer leaves no partial files in a directory that will be published.
    """

    def __init__(self, uri: str, drafts_outside: bool = False):
        self._fs, self._root = locate(uri)
        self._drafts = (
            "{}/.{}.drafts".format(*posixpath.split(self._root))
            if drafts_outside
            else None
        )
        self._known_folders: set[str] = set()

    def exists(self, name: str) -> bool:
        return (
            self._fs.get_file_info(f"{self._root}/{name}").type != fs.FileType.NotFound
        )

    def names(self, subfolder: str = "") -> list[str]:
        """List a subfolder's entries non-recursively. Return an empty list if it does not exist."""
        selector = fs.FileSelector(
            posixpath.join(self._root, subfolder), allow_not_found=True
        )
        return sorted(entry.base_name for entry in self._fs.get_file_info(selector))

    def sizes(self, subfolder: str) -> dict[str, int]:
        """Return the size in bytes of every file under a subfolder, recursively, keyed by relative path."""
        base_dir = posixpath.join(self._root, subfolder)
        entries = self._fs.get_file_info(
            fs.FileSelector(base_dir, allow_not_found=True, recursive=True)
        )
        return {
            posixpath.relpath(entry.path, base_dir): entry.size
            for entry in entries
            if entry.is_file
        }

    def read(self, name: str) -> bytes:
        with self._fs.open_input_file(f"{self._root}/{name}") as stream:
            return stream.read()

    def blocks(self, name: str, block_size: int = 4 << 20) -> Iterator[bytes]:
        with self._fs.open_input_file(f"{self._root}/{name}") as stream:
            yield from (
                stream.read(min(block_size, remaining))
                for remaining in range(stream.size(), 0, -block_size)
            )

    def write(self, name: str, content: bytes | Iterable[bytes]) -> None:
        """Write a file atomically, even when several attempts run concurrently."""
        target = f"{self._root}/{name}"
        parent = posixpath.dirname(target)
        if self._fs.type_name not in ("s3", "gcs"):
            for folder in {parent, self._drafts or parent} - self._known_folders:
                self._fs.create_dir(folder)
                self._known_folders.add(folder)
        else:
            # A single upload to an object store is atomic, so content with only a few chunks needs no temporary file.
            chunks = iter([content] if isinstance(content, bytes) else content)
            first_chunks = list(islice(chunks, 4))
            if len(first_chunks) < 4:
                self._put(target, first_chunks)
                return
            content = chain(first_chunks, chunks)
        temp_path = f"{self._drafts or parent}/.{uuid.uuid4().hex}.draft"
        self._put(temp_path, content)
        self._fs.move(temp_path, target)

    def rename(self, name: str, new_name: str) -> None:
        self._fs.move(f"{self._root}/{name}", f"{self._root}/{new_name}")

    def _put(self, path: str, content: bytes | Iterable[bytes]) -> None:
        with self._fs.open_output_stream(path, compression=None) as stream:
            for chunk in [content] if isinstance(content, bytes) else content:
                stream.write(chunk)
