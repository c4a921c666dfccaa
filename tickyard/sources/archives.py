"""Validate, parse and extract ZIP archives stored in a binary column named ``body``.

An archive is valid only if every member is readable, and a corrupt archive does not affect the others. Members
are streamed, so a task only holds the compressed archive in memory.
"""

import io
import zipfile
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline_outer

from tickyard import storage
from tickyard.operators.objects import flat_map_objects, map_objects
from tickyard.sources import codecs
from tickyard.sources.lines import explode_block_lines, parse_ticks

# By default Parquet checks the row group size only every 100 rows, which is too infrequent for large binary values.
LARGE_VALUE_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
}

_MEMBERS_SCHEMA = (
    "members array<struct<member_path: string, n_bytes: bigint, sha256: string>>"
)
_CONTENTS_SCHEMA = (
    "n_files bigint, n_bytes bigint, tick_objects array<struct<object_path: string, raw_bytes: bigint>>, "
    "unzip_error string"
)
_WRITE_RESULT_SCHEMA = "written array<string>, land_error string"


def _open_archive(body: bytes) -> zipfile.ZipFile:
    archive = zipfile.ZipFile(io.BytesIO(body))
    # A file truncated after a nested archive would otherwise be mistaken for that nested archive.
    if body.startswith(b"PK\x03\x04") and all(
        entry.header_offset for entry in archive.infolist()
    ):
        raise zipfile.BadZipFile("the archive is cut short")
    return archive


def _index_members(archive: zipfile.ZipFile) -> dict[str, zipfile.ZipInfo]:
    """Index file entries by sanitized path, keeping the last entry for duplicate paths."""
    entries = (
        entry for entry in archive.infolist() if not entry.filename.endswith("/")
    )
    return {
        path: entry
        for entry in entries
        if (path := storage.safe_relative_path(entry.filename))
    }


def _read_member_chunks(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo
) -> Iterator[bytes]:
    with archive.open(entry) as member:
        while chunk := member.read(storage.CHUNK_BYTES):
            yield chunk


def _inspect_archive(body: bytes | None) -> tuple[list[tuple] | None, str | None]:
    try:
        archive = _open_archive(body or b"")
        fingerprints = {
            entry: codecs.fingerprint(_read_member_chunks(archive, entry))
            for entry in archive.infolist()
        }
    except MemoryError:
        raise
    except Exception as error:
        # zipfile raises many exception types. The input is in memory, so they all indicate bad data rather than I/O.
        return None, f"{type(error).__name__}: {error}"
    return [
        (path, *fingerprints[entry]) for path, entry in _index_members(archive).items()
    ], None


def inspect_archives(archives: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Validate each archive and return its files as ``members``, or an ``unzip_error`` on failure.

    Directory entries are skipped, nested archives are not extracted, and paths are sanitized to prevent
    path traversal.
    """
    return map_objects(
        archives,
        _inspect_archive,
        ["body"],
        f"{_MEMBERS_SCHEMA}, unzip_error string",
        keep,
    )


def explode_archives(archives: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per member with ``ok`` true, and one row per corrupt archive with ``ok`` false."""
    return (
        inspect_archives(archives, keep)
        .filter(col("members").isNull() | (F.size("members") > 0))
        .select(*keep, col("unzip_error").isNull().alias("ok"), inline_outer("members"))
        .select(*keep, "member_path", "ok", "n_bytes", "sha256")
    )


def _read_tick_blocks(body: bytes | None) -> Iterator[tuple[str]]:
    if _inspect_archive(body)[0]:
        archive = _open_archive(body)
        for path, entry in _index_members(archive).items():
            if path.endswith(".csv"):
                yield from (
                    (block,)
                    for block in codecs.iter_data_blocks(
                        _read_member_chunks(archive, entry)
                    )
                )


def read_archive_ticks(archives: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Read ticks from all CSV members. An archive with any unreadable member produces no rows.

    Text blocks are rebalanced before parsing because archive sizes are heavily skewed.
    """
    blocks = flat_map_objects(
        archives, _read_tick_blocks, ["body"], "block string", keep
    )
    return parse_ticks(explode_block_lines(blocks.hint("rebalance")), keep)


@dataclass(frozen=True)
class Unpacker:
    """Extracts archives under ``destination``, prefixing each member path with the row's ``folder``.

    With ``compress``, tick files are compressed with Zstandard and get a ``.zst`` suffix. Writes are idempotent,
    so tasks are safe to retry.
    """

    destination: str
    compress: bool
    only_tick_files: bool = False

    def inspect(self, archives: DataFrame) -> DataFrame:
        """Validate archives without writing, and add the output ``paths`` of each.

        Also adds ``n_files``, ``n_bytes`` and the ``tick_objects`` to compress, or an ``unzip_error`` on failure.
        """
        output_schema = f"paths array<string>, {_CONTENTS_SCHEMA}"
        return map_objects(
            archives,
            self._contents,
            ["body", "folder"],
            output_schema,
            archives.columns,
        )

    def write(self, inspected: DataFrame) -> DataFrame:
        """Write each archive's ``paths`` until one fails, replacing ``body`` with ``written`` and ``land_error``."""
        keep = [name for name in inspected.columns if name != "body"]
        return map_objects(
            inspected,
            self._write,
            ["body", "folder", "paths"],
            _WRITE_RESULT_SCHEMA,
            keep,
        )

    def land(self, archives: DataFrame) -> DataFrame:
        """Inspect and write in one step. The archives' output paths must not overlap."""

        def extract(body: bytes | None, folder: str) -> tuple:
            paths, *contents = self._contents(body, folder)
            return *contents, *self._write(body, folder, paths)

        keep = [name for name in archives.columns if name != "body"]
        return map_objects(
            archives,
            extract,
            ["body", "folder"],
            f"{_CONTENTS_SCHEMA}, {_WRITE_RESULT_SCHEMA}",
            keep,
        )

    def _targets(
        self, archive: zipfile.ZipFile, folder: str
    ) -> dict[str, tuple[zipfile.ZipInfo, bool]]:
        """Map each output path to ``(entry, should_compress)``. On a collision, keep the entry to be compressed."""
        targets = {}
        for path, entry in _index_members(archive).items():
            if path.endswith(".csv") and self.compress:
                targets[f"{folder}{path}.zst"] = entry, True
            elif path.endswith(".csv") or not self.only_tick_files:
                targets.setdefault(folder + path, (entry, False))
        return targets

    def _contents(self, body: bytes | None, folder: str) -> tuple:
        members, error = _inspect_archive(body)
        if error:
            return [], 0, 0, [], error
        targets = self._targets(_open_archive(body), folder)
        tick_objects = [
            (path, entry.file_size)
            for path, (entry, should_compress) in targets.items()
            if should_compress
        ]
        return (
            list(targets),
            len(members),
            sum(size for _, size, _ in members),
            tick_objects,
            None,
        )

    def _write(
        self, body: bytes | None, folder: str, paths: list[str]
    ) -> tuple[list[str], str | None]:
        if paths:
            archive = _open_archive(body)
            targets = self._targets(archive, folder)
            for n_written, path in enumerate(paths):
                entry, should_compress = targets[path]
                chunks = (
                    codecs.compress(_read_member_chunks(archive, entry))
                    if should_compress
                    else _read_member_chunks(archive, entry)
                )
                try:
                    storage.write_chunks(
                        f"{self.destination}/{storage.safe_relative_path(path)}", chunks
                    )
                except (OSError, ValueError) as error:
                    return paths[:n_written], f"{type(error).__name__}: {error}"
        return paths, None
