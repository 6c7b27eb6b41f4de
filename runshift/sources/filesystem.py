"""File access from within a Spark task, on any filesystem that Arrow supports.

Spark's built-in file sources skip empty files and names starting with '_' or '.', which would silently drop
artifacts. A location is an absolute path or `scheme://authority/path` and is interpreted literally: the path is never
percent-decoded or treated as a glob pattern.
"""

from __future__ import annotations

import os
import posixpath
import re
from collections.abc import Iterable, Iterator

from pyarrow import ArrowException, NativeFile, fs

CHUNK_BYTES = 8 << 20
MAX_LOCAL_NAME_BYTES = 255

# Exceptions that indicate an I/O failure rather than a programming error.
FILE_ERRORS = (OSError, ArrowException)

# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_LOCATION_PATTERN = re.compile(r"(?:([A-Za-z][\w+.-]*):(?://([^/]*))?)?(.*)", re.DOTALL)


class FileClient:
    """A per-task file client that caches filesystem connections."""

    def __init__(self):
        self._connections: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}
        self._last_directory: tuple[fs.FileSystem, str] | None = None
        self._last_checked: tuple[fs.FileSystem, str] | None = None

    def children(self, location: str) -> Iterator[tuple[str, int | None]]:
        """Yield each directory entry's name and size (None for subdirectories). A missing directory yields nothing."""
        filesystem, path = self._resolve(location)
        for info in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        ):
            yield info.base_name, (
                None if info.type == fs.FileType.Directory else info.size or 0
            )

    def size(self, location: str) -> int | None:
        """Return the file size, or None if the file does not exist."""
        filesystem, path = self._resolve(location)
        return filesystem.get_file_info(path).size

    def check_room(self, location: str) -> None:
        """Raise if a path conflict, name length or permissions would prevent creating the file. Writes nothing."""
        filesystem, path = self._resolve(location)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        if is_local and max(map(len, path.encode().split(b"/"))) > MAX_LOCAL_NAME_BYTES:
            raise OSError(f"A name in {location} is too long")
        if filesystem.get_file_info(path).type == fs.FileType.Directory:
            raise IsADirectoryError(f"{location} is a directory")
        parent = directory = posixpath.dirname(path)
        if (filesystem, directory) != self._last_checked:
            while (
                file_type := filesystem.get_file_info(parent).type
            ) == fs.FileType.NotFound and parent.strip("/"):
                parent = posixpath.dirname(parent)
            if file_type == fs.FileType.File:
                raise NotADirectoryError(f"{parent} is a file")
            if is_local and not os.access(parent, os.W_OK):
                raise PermissionError(f"{parent} may not be written to")
            self._last_checked = (filesystem, directory)

    def open(self, location: str) -> NativeFile:
        """Open a file for random-access reads."""
        filesystem, path = self._resolve(location)
        return filesystem.open_input_file(path)

    def read(self, location: str, offset: int, length: int) -> bytes:
        """Read up to `length` bytes starting at `offset`."""
        with self.open(location) as file:
            return file.read_at(length, offset)

    def chunks(self, location: str) -> Iterator[bytes]:
        """Yield a file's raw bytes in bounded chunks, without decompressing based on its extension."""
        with self.open(location) as file:
            size = file.size()
            for offset in range(0, size, CHUNK_BYTES):
                yield file.read_at(min(CHUNK_BYTES, size - offset), offset)

    def write(self, location: str, chunks: Iterable[bytes]) -> None:
        filesystem, path = self._prepare(location)
        with filesystem.open_output_stream(path, compression=None) as file:
            for chunk in chunks:
                file.write(chunk)

    def publish(self, staged: str, location: str) -> None:
        """Move a staged file to its final location, falling back to a copy. Idempotent."""
        source_filesystem, source_path = self._resolve(staged)
        filesystem, path = self._prepare(location)
        try:
            if filesystem is source_filesystem:
                filesystem.move(source_path, path)
                return
        except OSError:
            if self.size(staged) is None and self.size(location) is not None:
                return
        self.write(location, self.chunks(staged))

    def _prepare(self, location: str) -> tuple[fs.FileSystem, str]:
        filesystem, path = self._resolve(location)
        directory = (filesystem, posixpath.dirname(path))
        if directory != self._last_directory:
            filesystem.create_dir(directory[1])
            self._last_directory = directory
        return filesystem, path

    def _resolve(self, location: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, path = _LOCATION_PATTERN.fullmatch(location).groups()
        if not (authority or path.startswith("/")):
            raise OSError(
                f"A relative location would differ from one executor to the next: {location}"
            )
        origin = (_SCHEME_ALIASES.get(scheme, scheme or "file"), authority or "")
        if origin not in self._connections:
            self._connections[origin] = fs.FileSystem.from_uri(
                "{}://{}/".format(*origin)
            )
        filesystem, prefix = self._connections[origin]
        return filesystem, prefix.rstrip("/") + path
