"""Executor-side access to a folder of delivered files.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and fail on names with a colon. Senders
may deliver any of these, so tasks use Arrow's file systems instead: local or mounted, HDFS, S3, GCS and Azure.
"""

import codecs
import gzip
import io
import os
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem

# Files with these suffixes are internal to the library and are not treated as deliveries.
DRAFT_SUFFIX = ".tapedeck-draft"
WITHDRAWN_SUFFIX = ".tapedeck-withdrawn"

# Non-retryable read errors, raised when a file is corrupt, missing or inaccessible.
FILE_READ_ERRORS = (
    gzip.BadGzipFile,
    EOFError,
    zlib.error,
    FileNotFoundError,
    PermissionError,
)


class Folder:
    """Access to the files under the fully qualified path ``root``, addressed by relative path."""

    def __init__(self, root: str) -> None:
        self._file_system, self._base = FileSystem.from_uri(
            quote(root.replace("s3a://", "s3://", 1), safe=":/@")
        )

    def entries(self, path: str, recursive: bool) -> Iterator[tuple[str, FileInfo]]:
        """List the files and folders under ``path``, or under the root if ``path`` is empty.

        Local and mounted folders are listed lazily. For other file systems, Arrow returns the full listing at once.
        """
        selector = FileSelector(
            self._absolute(path) if path else self._base, bool(path), recursive
        )
        list_entries = (
            self._walk
            if isinstance(self._file_system, LocalFileSystem)
            else self._file_system.get_file_info
        )
        return (
            (info.path[len(self._base) + 1 :], info) for info in list_entries(selector)
        )

    def has(self, path: str) -> bool:
        return self._file_system.get_file_info(self._absolute(path)).is_file

    def read_lines(
        self, path: str, start: int, end: int | None, chunk_bytes: int
    ) -> Iterator[pa.Array]:
        """Yield batches of the lines that begin in the byte range ``[start, end)``, decompressing ``.gz`` files.

        Lines may end in LF or CRLF. A leading byte order mark is skipped.
        """
        with io.BufferedReader(
            self._file_system.open_input_file(self._absolute(path))
        ) as raw:
            stream, position = (
                gzip.GzipFile(fileobj=raw, mode="rb") if path.endswith(".gz") else raw
            ), 0
            if start:
                position = stream.seek(start - 1) + len(stream.readline())
            while chunk := stream.read(
                chunk_bytes if end is None else max(min(chunk_bytes, end - position), 0)
            ):
                chunk += b"" if chunk.endswith(b"\n") else stream.readline()
                text = (
                    chunk if position else chunk.removeprefix(codecs.BOM_UTF8)
                ).replace(b"\r\n", b"\n")
                position += len(chunk)
                yield pc.split_pattern(
                    pa.array([text.removesuffix(b"\n")], pa.binary()), b"\n"
                ).flatten()

    def write(self, path: str, chunks: Iterable[bytes]) -> None:
        """Write to a temporary file and move it into place, so readers never see a partial file."""
        temp_path = posixpath.join(
            posixpath.dirname(self._absolute(path)), uuid.uuid4().hex + DRAFT_SUFFIX
        )
        self._file_system.create_dir(posixpath.dirname(temp_path))
        with self._file_system.open_output_stream(temp_path, compression=None) as out:
            out.writelines(chunks)
        self._file_system.move(temp_path, self._absolute(path))

    def withdraw(self, path: str) -> None:
        """Soft-delete a file by renaming it so that it is no longer listed as a delivery."""
        self._file_system.move(
            self._absolute(path),
            f"{self._absolute(path)}.{uuid.uuid4().hex[:8]}{WITHDRAWN_SUFFIX}",
        )

    def move(self, path: str, target: "Folder") -> None:
        """Move a file to the same path in ``target`` on this file system, soft-deleting any file already there."""
        if target.has(path):
            target.withdraw(path)
        self._file_system.create_dir(posixpath.dirname(target._absolute(path)))
        self._file_system.move(self._absolute(path), target._absolute(path))

    def _walk(self, selector: FileSelector) -> Iterator[FileInfo]:
        """Lazily list a local ``selector``. Like Arrow, follow symlinks and skip entries deleted during the scan."""
        try:
            dir_entries = os.scandir(selector.base_dir)
        except FileNotFoundError:
            if selector.allow_not_found:
                return
            raise
        with dir_entries:
            for entry in dir_entries:
                info = self._file_system.get_file_info(
                    f"{selector.base_dir}/{entry.name}"
                )
                if info.type != FileType.NotFound:
                    yield info
                if selector.recursive and info.type == FileType.Directory:
                    yield from self._walk(
                        FileSelector(info.path, allow_not_found=True, recursive=True)
                    )

    def _absolute(self, path: str) -> str:
        if {"", ".", ".."} & set(path.split("/")):
            raise ValueError(f"Not a path inside the folder: {path!r}")
        return f"{self._base}/{path}"
