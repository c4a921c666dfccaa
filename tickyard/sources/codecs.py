"""Streaming helpers for processing one object in a task without loading the whole decompressed file into memory."""

import hashlib
import re
from collections.abc import Iterable, Iterator

import zstandard

BLOCK_BYTES = 1 << 20

# Repetitive ticks can compress 10,000:1, so decompress in small slices to bound the output size.
_SLICE_BYTES = 4 << 10
_THROUGH_HEADER = re.compile(rb"(?:[ \t\n]|\r\n)*+[^\n]+\n?")
_BLANK_LINES = re.compile(rb"\n(?:[ \t]*+\n)++")


class CorruptObjectError(ValueError):
    """Raised when the input does not consist of one or more complete Zstandard frames."""


def compress(chunks: Iterable[bytes], level: int = 3) -> Iterator[bytes]:
    """Compress a stream into a single standard Zstandard frame with a checksum."""
    compressor = zstandard.ZstdCompressor(
        level=level, write_checksum=True
    ).compressobj()
    for chunk in chunks:
        yield compressor.compress(chunk)
    yield compressor.flush()


def decompress(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress all frames of a stream, raising :class:`CorruptObjectError` if it is corrupt or truncated."""
    decompressor = zstandard.ZstdDecompressor()
    frame = None
    for pending in _iter_slices(chunks, _SLICE_BYTES):
        while pending:
            if frame is None or frame.eof:
                frame = decompressor.decompressobj()
            try:
                yield frame.decompress(pending)
            except zstandard.ZstdError as error:
                raise CorruptObjectError(str(error)) from error
            pending = frame.unused_data
    if frame is None or not frame.eof:
        raise CorruptObjectError("the object ends before its frame does")


def fingerprint(chunks: Iterable[bytes]) -> tuple[int, str]:
    """Return a stream's size in bytes and its SHA-256 hex digest."""
    n_bytes, digest = 0, hashlib.sha256()
    for chunk in chunks:
        n_bytes += len(chunk)
        digest.update(chunk)
    return n_bytes, digest.hexdigest()


def iter_data_blocks(
    chunks: Iterable[bytes], block_bytes: int = BLOCK_BYTES
) -> Iterator[str]:
    """Split a tick file into line-aligned text blocks with LF endings, skipping the header (first non-blank line)."""
    header_pending = True
    for block in iter_line_blocks(chunks, block_bytes):
        if header_pending and (header := _THROUGH_HEADER.match(block)):
            block = block[header.end() :]
            header_pending = False
        yield decode_lines(block)


def header_length(chunks: Iterable[bytes]) -> int:
    """Return the byte offset just past the first non-blank line, or the file size if there is no such line."""
    offset = 0
    for block in iter_line_blocks(chunks, _SLICE_BYTES):
        if header := _THROUGH_HEADER.match(block):
            return offset + header.end()
        offset += len(block)
    return offset


def summarize_file(chunks: Iterable[bytes]) -> tuple[int, str | None, str]:
    """Return a file's size, its header (first non-blank line) and the SHA-256 of its data lines.

    Blank lines are dropped and line endings are normalized before hashing.
    """
    n_bytes = 0
    header = None
    digest = hashlib.sha256()
    for block in iter_line_blocks(chunks):
        n_bytes += len(block)
        lines = _BLANK_LINES.sub(b"\n", b"\n" + block.replace(b"\r\n", b"\n") + b"\n")[
            1:
        ]
        if header is None and lines:
            header, _, lines = lines.partition(b"\n")
        digest.update(lines)
    return n_bytes, header and decode_lines(header), digest.hexdigest()


def decode_lines(block: bytes) -> str:
    """Decode a block of complete lines as UTF-8, normalizing CRLF to LF."""
    return block.replace(b"\r\n", b"\n").decode("utf-8", "replace")


def _iter_slices(chunks: Iterable[bytes], size: int) -> Iterator[bytes]:
    for chunk in chunks:
        for start in range(0, len(chunk), size):
            yield chunk[start : start + size]


def iter_line_blocks(
    chunks: Iterable[bytes], size: int = BLOCK_BYTES
) -> Iterator[bytes]:
    """Rechunk a stream into line-aligned blocks of roughly ``size`` bytes."""
    buffer = bytearray()
    for chunk in _iter_slices(chunks, size):
        buffer += chunk
        if len(buffer) >= size and (end := buffer.rfind(b"\n") + 1):
            yield bytes(buffer[:end])
            del buffer[:end]
    if buffer:
        yield bytes(buffer)
