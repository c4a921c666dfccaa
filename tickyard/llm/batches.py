"""Words and their hashes for a batch of texts, inside a task."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickyard.workspace import ship_package

CHUNK_BYTES = 2 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Odd constants with well-mixed bits: the golden ratio, and the two multipliers of SplitMix64.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# In UTF-8: the signs of Latin-1, and the block of typographic spaces, dashes and quotes.
_LATIN1_SYMBOL_PATTERN = re.compile(rb"\xc2[\x80-\xbf]")
_GENERAL_PUNCTUATION_PATTERN = re.compile(rb"\xe2[\x80\x81][\x80-\xbf]")


def build_byte_class_table(character_class: bytes) -> bytes:
    """A table for ``bytes.translate`` that marks the bytes of a character class."""
    return bytes(
        bool(re.fullmatch(character_class, bytes([value]))) for value in range(256)
    )


NOT_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
_LETTERS_AND_DIGITS = build_byte_class_table(rb"[a-z0-9\x80-\xff]")


def map_chunks(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Iterable[dict]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    combine: Callable[[Iterator[dict]], Iterable[dict]] = iter,
) -> DataFrame:
    """Run ``work`` on slices of about ``chunk_bytes`` of the ``text`` column. No row is ever cut.

    ``work`` yields tables of the DDL ``schema``, each as a dict of columns. The tables of one task pass through
    ``combine``, which may merge them.
    """
    ship_package(rows.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for first, stop in split_by_size(
                pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
            ):
                yield from work(batch.slice(first, stop - first))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in combine(tables(batches)):
            yield pa.RecordBatch.from_pydict(columns, fields)

    return rows.mapInArrow(run, schema)


def summed_counts(tables: Iterable[dict], max_terms: int = 1 << 18) -> Iterator[dict]:
    """Add up ``n`` by ``term``. Sums that outgrow ``max_terms`` are passed on and begun anew, which bounds memory."""
    terms = counts = nothing = np.zeros(0, np.int64)
    for table in tables:
        terms, which = np.unique(np.append(terms, table["term"]), return_inverse=True)
        counts = np.bincount(which, np.append(counts, table["n"])).astype(np.int64)
        if len(terms) > max_terms:
            yield {"term": terms, "n": counts}
            terms = counts = nothing
    yield {"term": terms, "n": counts}


def split_by_size(sizes: Sequence[int], target: int) -> Iterator[tuple[int, int]]:
    """Cut a sequence into index ranges whose sizes add up to about ``target``."""
    firsts, lengths = find_runs((np.cumsum(sizes, dtype=np.int64) - sizes) // target)
    return zip(firsts.tolist(), (firsts + lengths).tolist())


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first index and the length of every run of rows that are equal in all columns."""
    is_first = np.zeros(len(columns[0]), bool)
    is_first[:1] = True
    for column in columns:
        is_first[1:] |= column[1:] != column[:-1]
    firsts = np.flatnonzero(is_first)
    return firsts, np.diff(firsts, append=len(is_first))


def concat_ranges(firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(first, first + length)`` for all pairs."""
    return np.arange(lengths.sum()) + np.repeat(
        firsts - (np.cumsum(lengths) - lengths), lengths
    )


def take_keys(
    chunk: pa.RecordBatch | pa.Table, rows: Sequence[int]
) -> dict[str, pa.Array]:
    """The document keys of the given rows."""
    rows = pa.array(rows, pa.int64())
    return {"doc": chunk["doc"].take(rows), "version": chunk["version"].take(rows)}


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def random_odd_uint64(seed: int, *shape: int) -> np.ndarray:
    """Odd 64-bit numbers that look random and are the same on every machine."""
    start = mix64(np.array([seed], np.uint64) + _GOLDEN_GAMMA)
    return (
        mix64(start + np.arange(np.prod(shape), dtype=np.uint64) * _GOLDEN_GAMMA)
        | np.uint64(1)
    ).reshape(shape)


def eight_byte_view(data: bytes, byte_order: str = "<") -> np.ndarray:
    """For every position, the number made of the eight bytes from there on, with zeros past the end."""
    return np.ndarray(len(data), f"{byte_order}u8", data + bytes(8), strides=(1,))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for every ``n`` successive word hashes."""
    count = max(len(words) - n + 1, 0)
    hashes = words[:count]
    for offset in range(1, n):
        hashes = hashes * _GOLDEN_GAMMA + words[offset : offset + count]
    return mix64(hashes)


@dataclass(frozen=True)
class Words:
    """The words of some texts, as byte ranges of the joined ``data``.

    Text ``i`` begins at byte ``origins[i]`` and has the words from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], letters: bytes = NOT_SPACE) -> "Words":
        """Take the longest runs of the bytes in the :func:`alphabet` ``letters``."""
        data = b"\n".join([b"", *texts, b""])
        inside = np.frombuffer(data.translate(letters), bool)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        return cls(data, starts, ends, origins, np.searchsorted(starts, origins))

    @classmethod
    def terms(cls, texts: Sequence[bytes]) -> "Words":
        """Take the runs of letters and digits, with A to Z in lower case. Byte positions are preserved."""
        plain = [
            _GENERAL_PUNCTUATION_PATTERN.sub(
                b"   ", _LATIN1_SYMBOL_PATTERN.sub(b"  ", text.lower())
            )
            for text in texts
        ]
        return cls.split(plain, _LETTERS_AND_DIGITS)

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        octets = eight_byte_view(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            octets[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        longer = np.flatnonzero(lengths > 8)
        for done in (8, 16, 24):
            left = lengths[longer] - done
            hashes[longer] = mix64(
                hashes[longer]
                ^ octets[self.starts[longer] + done]
                & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            longer = longer[left > 8]
        for word in longer:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes
