"""File-level I/O by URI, for operations that Spark's readers and writers do not support.

Spark chooses its own output file names and cannot read inside archives, so tasks that land or
extract objects use ``pyarrow.fs``. URIs follow Spark's conventions: they are unescaped, and local
when they have no scheme.
"""

import os
import posixpath
import random
import re
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from datetime import datetime
from functools import cache

from pyarrow import fs

CHUNK_BYTES = 1 << 20

_URI_RE = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*)?", re.DOTALL
)
_HADOOP_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_TEMP_FILE_RE = re.compile(r"\.[0-9a-f]{32}\.part")
# Lock files older than this are considered stale, left behind by a crashed writer.
_LOCK_TIMEOUT_SECONDS = 600


@cache
def _get_filesystem(scheme: str, host: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{_HADOOP_SCHEMES.get(scheme, scheme)}://{host}/")


def split_uri(uri: str) -> tuple[str, str, str]:
    """Return the scheme, the host or bucket, and the normalised absolute path without a trailing slash."""
    match = _URI_RE.fullmatch(uri)
    if match is None:
        return "file", "", os.path.abspath(uri).rstrip("/")
    return (
        match["scheme"],
        match["host"] or "",
        posixpath.normpath(match["path"] or "/").rstrip("/"),
    )


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem for ``uri`` and the path within it."""
    scheme, host, path = split_uri(uri)
    filesystem, base_path = _get_filesystem(scheme, host)
    return filesystem, base_path.rstrip("/") + path


def safe_relative_path(name: str) -> str:
    """Remove empty, ``.`` and ``..`` segments to prevent path traversal."""
    return "/".join(
        segment for segment in name.split("/") if segment not in ("", ".", "..")
    )


def is_data_file(relative_path: str) -> bool:
    """Return whether a path is a Spark data file rather than a marker, checksum or temporary task output."""
    return not any(
        segment.startswith(("_", ".")) for segment in relative_path.split("/")
    )


def exists(uri: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, path = resolve_uri(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def list_entries(
    folder: str, recursive: bool
) -> Iterator[tuple[str, int | None, datetime | None]]:
    """Yield each entry's relative path, size and modification time (UTC). A missing directory yields nothing.

    Subdirectories have a size of ``None``. Temporary files from :func:`write_chunks` are skipped.
    """
    filesystem, path = resolve_uri(folder)
    for entry in filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    ):
        if not _TEMP_FILE_RE.fullmatch(entry.base_name):
            modified_at = entry.mtime and entry.mtime.replace(tzinfo=None)
            yield entry.path[len(path) :].lstrip("/"), (
                entry.size if entry.is_file else None
            ), modified_at


def list_files(folder: str) -> dict[str, int]:
    """Map the relative path of every file below ``folder`` to its size."""
    return {
        name: size
        for name, size, _ in list_entries(folder, recursive=True)
        if size is not None
    }


def read_chunks(uri: str) -> Iterator[bytes]:
    """Stream the raw bytes of a file in chunks."""
    filesystem, path = resolve_uri(uri)
    with filesystem.open_input_stream(path, compression=None) as source:
        while chunk := source.read(CHUNK_BYTES):
            yield chunk


def read_lines(uri: str, start: int, stop: int) -> Iterator[bytes]:
    """Stream the lines that start within a byte range of a file. Adjacent ranges never duplicate or skip a line."""
    filesystem, path = resolve_uri(uri)
    with filesystem.open_input_file(path) as source:
        offset, found_line_start = max(start - 1, 0), start == 0
        source.seek(offset)
        while start < stop:
            chunk = source.read(CHUNK_BYTES)
            slice_start = 0 if found_line_start else chunk.find(b"\n") + 1
            slice_end = chunk.find(b"\n", max(stop - 1 - offset, 0)) + 1
            if found_line_start := found_line_start or slice_start > 0:
                yield chunk[slice_start : slice_end or None]
            if slice_end or not chunk:
                return
            offset += len(chunk)


def write_chunks(uri: str, chunks: Iterable[bytes]) -> int:
    """Write a file atomically and return its size.

    Data goes to a hidden temporary file in the same directory, which is renamed once complete. A task that
    fails midway leaves no partial file at the destination, so it is safe to retry.
    """
    filesystem, path = resolve_uri(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
    filesystem.create_dir(parent_dir)
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as target:
            size = sum(target.write(chunk) for chunk in chunks)
        filesystem.move(temp_path, path)
    except Exception:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
    return size


def create_once(uri: str, content: bytes) -> bool:
    """Create a file if it is absent and return whether it was created. Exactly one concurrent writer succeeds."""
    filesystem, path = resolve_uri(uri)
    if not isinstance(filesystem, fs.LocalFileSystem):
        with exclusive_claim(f"{posixpath.dirname(uri)}/_claims"):
            if is_new := not exists(uri):
                write_chunks(uri, [content])
            return is_new
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.part"
    write_chunks(temp_path, [content])
    try:
        os.link(temp_path, path)
    except FileExistsError:
        return False
    finally:
        os.unlink(temp_path)
    return True


@contextmanager
def exclusive_claim(folder: str) -> Iterator[None]:
    """Hold an exclusive lock, for stores that do not support put-if-absent.

    Each writer creates a lock file and then lists the directory. If two writers overlap, at least one sees
    the other's lock file, deletes its own and retries after a random backoff.
    """
    filesystem, path = resolve_uri(folder)
    while True:
        lock_name = f"{int(time.time())}-{uuid.uuid4().hex}"
        write_chunks(f"{folder}/{lock_name}", [])
        try:
            other_locks = (name for name in list_files(folder) if name != lock_name)
            if all(
                int(name.split("-")[0]) < time.time() - _LOCK_TIMEOUT_SECONDS
                for name in other_locks
            ):
                yield
                return
        finally:
            filesystem.delete_file(f"{path}/{lock_name}")
        time.sleep(random.uniform(0.05, 0.5))
