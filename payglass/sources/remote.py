"""List files and read byte ranges from within a task, on any file system that Arrow supports."""

from __future__ import annotations

import io
import re
from urllib.parse import quote

from pyarrow import NativeFile, fs

# Hadoop URI schemes mapped to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


class StorageError(Exception):
    """A file system failure. It does not imply that the file is corrupt, so the task must fail and be retried."""


def list_files_recursive(folder: str) -> list[tuple[str, fs.FileInfo]]:
    """Return the relative path and info of each file under a fully qualified folder; empty if the folder is missing."""
    filesystem, root = _resolve_filesystem(folder)
    entries = filesystem.get_file_info(
        fs.FileSelector(root, allow_not_found=True, recursive=True)
    )
    return [(file.path[len(root) + 1 :], file) for file in entries if file.is_file]


def open_file(path: str) -> io.BufferedReader:
    """Open a file by its fully qualified path and return a seekable reader."""
    try:
        filesystem, fs_path = _resolve_filesystem(path)
        file = filesystem.open_input_file(fs_path)
    except OSError as error:
        raise StorageError(f"{path} cannot be opened") from error
    return reader_of(file)


def reader_of(file: NativeFile) -> io.BufferedReader:
    """Create a new reader for an open file. It tracks its own position, and closing it leaves the file open."""
    return io.BufferedReader(_RangeReader(file), 1 << 20)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, fs_path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(/.*)", path, re.DOTALL
    ).groups("")
    return fs.FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}://{authority}{quote(fs_path)}"
    )


class _RangeReader(io.RawIOBase):
    """A reader that, unlike Arrow's, distinguishes storage failures from invalid seeks caused by a corrupt archive."""

    def __init__(self, file: NativeFile):
        self._file, self._position = file, 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {
                io.SEEK_SET: 0,
                io.SEEK_CUR: self._position,
                io.SEEK_END: self._file.size(),
            }[whence]
        )
        if position < 0:
            raise OSError("a position lies before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        n_bytes = min(len(buffer), self._file.size() - self._position)
        try:
            data = self._file.read_at(n_bytes, self._position) if n_bytes > 0 else b""
        except OSError as error:
            raise StorageError("a file cannot be read") from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)
