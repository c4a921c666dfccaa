"""Detect documents that contain an exact or near-duplicate copy of a benchmark item.

The benchmark is indexed by the LSH keys from :mod:`tickyard.llm.cgk` and broadcast to the executors.
Every item-sized window of a document is looked up in the index, and each collision is verified by exact
edit distance. A lossless prefilter skips windows that share too few word bigrams and trigrams with the
benchmark to be within the distance threshold of any item.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from tickyard.llm.batches import (
    CHUNK_BYTES,
    Words,
    ngram_hashes,
    concat_ranges,
    split_by_size,
)
from tickyard.llm.cgk import Walks, substring_edit_distance, walks_for_recall
from tickyard.llm.corpus import (
    KEY_COLUMNS,
    join_results,
    select_with_key,
    temp_column_name,
    materialize,
    text_or_empty,
)
from tickyard.llm.expressions import let
from tickyard.workspace import ship_package

BLOCK_BYTES = 4 << 20

# Window sizes in words, growing by about 25% per step. An item is hashed with the largest size within its length.
_WINDOW_SIZES = sorted({round(1.25**step) for step in range(22)})
_NGRAM_SIZES = (2, 3)
_WINDOWS_PER_LOOKUP = 256
_MATCHES_TYPE = pa.list_(pa.struct([("distance", pa.int64()), ("item_id", pa.int64())]))


@dataclass(frozen=True)
class MatchTolerance:
    """Edit distance threshold and target recall for matching a passage to a benchmark item.

    An item of ``n`` words matches within ``n * max_edit_percent // 100`` word insertions, deletions or substitutions.
    Copies at that threshold are detected with probability ``recall``, closer ones more often, and exact ones
    always. Items shorter than ``min_words`` words can occur by chance, so they are not treated as contamination.
    """

    max_edit_percent: int = 20
    recall: float = 0.99
    min_words: int = 5

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edit_percent <= 30
            and 0 < self.recall < 1
            and self.min_words >= 1
        ):
            raise ValueError(
                "max_edit_percent runs from 0 to 30, recall lies between 0 and 1, min_words from 1 on"
            )

    def edits(self, n_words: int) -> int:
        return n_words * self.max_edit_percent // 100


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``matches`` (``distance`` and ``item_id`` per matched item, closest first) and a ``contaminated`` flag.

    ``benchmark`` must have ``item_id`` and ``text``. Words are alphanumeric runs; case and punctuation are
    ignored. The benchmark is indexed in blocks of ``block_bytes``, with one pass over the documents per block,
    which bounds the data collected and broadcast. A single block requires no shuffle.

    Null or empty documents and items never match. Documents and items are compared in full, without
    truncation. An item that is listed twice, or occurs twice in a document, is reported once.
    """
    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    matches = _match_benchmark_items(docs.sparkSession, next(blocks), tolerance)
    extra_matches_col = temp_column_name("further")
    if hits := [
        materialize(
            select_with_key(
                docs,
                hit=explode(_match_benchmark_items(docs.sparkSession, b, tolerance)),
            )
        )
        for b in blocks
    ]:
        docs = join_results(
            docs,
            reduce(DataFrame.union, hits)
            .groupBy(*KEY_COLUMNS)
            .agg(collect_set("hit").alias(extra_matches_col)),
        )
        matches = concat(matches, coalesce(extra_matches_col, array()))

    def keep_closest_per_item(sorted_matches: Column) -> Column:
        return transform(
            array_distinct(sorted_matches["item_id"]),
            lambda item_id: F.filter(
                sorted_matches, lambda match: match["item_id"].eqNullSafe(item_id)
            )[0],
        )

    annotated = docs.withColumn(
        "matches", let(sort_array(matches), keep_closest_per_item)
    ).drop(extra_matches_col)
    return annotated.withColumn("contaminated", F.size("matches") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, returning only the input columns."""
    wrapped = docs.select(struct("*").alias("row"), "doc_id", "text")
    return (
        find_contamination(wrapped, benchmark, tolerance)
        .where(~col("contaminated"))
        .select("row.*")
    )


def _match_benchmark_items(
    spark: SparkSession, items: list[Row], tolerance: MatchTolerance
) -> Column:
    """Broadcast an index of one block of items and return an expression for their matches in the ``text`` column."""
    ship_package(spark)
    index = spark.sparkContext.broadcast(_BenchmarkIndex(items, tolerance))

    def search(texts: pa.Array) -> pa.Array:
        chunks = split_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
        return pa.array(
            [
                matches
                for start, stop in chunks
                for matches in index.value.search(texts[start:stop])
            ],
            _MATCHES_TYPE,
        )

    return arrow_udf(search, from_arrow_type(_MATCHES_TYPE))(
        make_valid_utf8(text_or_empty())
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    """Stream benchmark items to the driver in blocks. Always yields at least one block, which may be empty."""
    items = benchmark.select(
        col("item_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    block, block_size = [], 0
    for item in items.toLocalIterator():
        # Apply a minimum size, since even a short item stores one key per walk.
        item_size = max(len(item["text"].encode()), 128)
        if block and block_size + item_size > block_bytes:
            yield block
            block, block_size = [], 0
        block.append(item)
        block_size += item_size
    yield block


def _tokenize(texts: pa.Array) -> Words:
    return Words.terms(pc.utf8_lower(texts).cast(pa.binary()).to_pylist())


@dataclass(frozen=True)
class _PassageHashTable:
    """Sorted LSH keys for all passages of one window size, each with its item index and word offset."""

    walks: Walks
    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    # A match spans at most ``reach`` words and has at least ``min_shared[q]`` q-grams with this table's ``flag`` set.
    flag: int
    reach: int
    min_shared: dict[int, int]

    def possible_starts(self, flags: dict[int, np.ndarray], n_words: int) -> np.ndarray:
        """Filter window starts with the q-gram lemma: one edit changes at most q of a passage's q-grams."""
        starts = np.arange(n_words)
        for q, min_count in self.min_shared.items():
            if min_count > 0:
                shared_positions = np.flatnonzero(flags[q] & self.flag)
                increments = np.zeros(n_words + 1, np.int32)
                increments[shared_positions + 1] = 1
                last_required = np.append(
                    shared_positions, np.full(min_count, n_words + self.reach)
                )[increments.cumsum()[starts] + min_count - 1]
                starts = starts[last_required + q <= starts + self.reach]
        return starts

    def collisions(
        self, word_hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window index (into ``starts``) and table entry index of each pair that shares a key."""
        keys = self.walks.keys(word_hashes, starts, stops).ravel()
        bucket_starts = np.searchsorted(self.keys, keys)
        hits = np.flatnonzero(self.keys.take(bucket_starts, mode="clip") == keys)
        bucket_sizes = (
            np.searchsorted(self.keys, keys[hits], "right") - bucket_starts[hits]
        )
        return np.repeat(hits % len(starts), bucket_sizes), concat_ranges(
            bucket_starts[hits], bucket_sizes
        )


class _BenchmarkIndex:
    """LSH index over one block of benchmark items.

    An item longer than the largest window is hashed as several passages. By the pigeonhole principle, at least
    one has no more than the average number of edits, and a collision on it triggers verification of the whole item.
    """

    def __init__(self, items: list[Row], tolerance: MatchTolerance) -> None:
        terms = _tokenize(pa.array([item["text"] for item in items], pa.string()))
        self.item_ids = [item["item_id"] for item in items]
        self.words = terms.hashes()
        self.bounds = terms.bounds
        self.tolerance = tolerance
        self.flags = np.zeros(1 << (64 * len(self.words)).bit_length(), np.uint8)
        passages = defaultdict(list)
        for item, n_words in enumerate(np.diff(self.bounds).tolist()):
            if n_words >= tolerance.min_words:
                n_parts = math.ceil(n_words / _WINDOW_SIZES[-1])
                length, max_edits = (
                    n_words // n_parts,
                    tolerance.edits(n_words) // n_parts,
                )
                window = max(size for size in _WINDOW_SIZES if size <= length)
                passages[window] += [
                    (item, part * length, length, max_edits) for part in range(n_parts)
                ]
        self.tables = [
            self._table(window, *np.array(rows).T) for window, rows in passages.items()
        ]

    def _slots(self, word_hashes: np.ndarray, q: int) -> np.ndarray:
        return ngram_hashes(word_hashes, q).view(np.int64) & len(self.flags) - 1

    def _table(
        self,
        window: int,
        items: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
        max_edits: np.ndarray,
    ) -> _PassageHashTable:
        starts = self.bounds[items] + offsets
        flag = 1 << _WINDOW_SIZES.index(window) % 8
        for q in _NGRAM_SIZES:
            self.flags[
                self._slots(self.words, q)[
                    concat_ranges(starts, np.maximum(lengths - q + 1, 0))
                ]
            ] |= flag
        worst_case = np.argmax(max_edits / lengths)
        walks = walks_for_recall(
            window,
            int(lengths[worst_case]),
            int(max_edits[worst_case]),
            self.tolerance.recall,
        )
        batches = np.array_split(starts, math.ceil(len(starts) / _WINDOWS_PER_LOOKUP))
        keys = np.hstack(
            [walks.keys(self.words, batch, batch + window) for batch in batches]
        ).ravel()
        order = np.argsort(keys)
        items, offsets = (
            column[order % len(starts)].astype(np.int32) for column in (items, offsets)
        )
        min_shared = {
            q: int((lengths - q + 1 - q * max_edits).min()) for q in _NGRAM_SIZES
        }
        return _PassageHashTable(
            walks,
            keys[order],
            items,
            offsets,
            flag,
            int((lengths + max_edits).max()),
            min_shared,
        )

    def candidates(
        self, word_hashes: np.ndarray, bounds: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return (text index, item index, start bucket) for each collision. Buckets are one item length wide."""
        flags = {q: self.flags[self._slots(word_hashes, q)] for q in _NGRAM_SIZES}
        candidates = set()
        item_lengths = np.diff(self.bounds)
        for table in self.tables:
            candidate_starts = table.possible_starts(flags, len(word_hashes))
            for batch_start in range(0, len(candidate_starts), _WINDOWS_PER_LOOKUP):
                starts = candidate_starts[
                    batch_start : batch_start + _WINDOWS_PER_LOOKUP
                ]
                rows = np.searchsorted(bounds, starts, "right") - 1
                windows, entries = table.collisions(
                    word_hashes, starts, bounds[rows + 1]
                )
                items = table.items[entries]
                start_buckets = (
                    np.maximum(
                        (starts - bounds[rows])[windows] - table.offsets[entries], 0
                    )
                    // item_lengths[items]
                )
                candidates.update(
                    zip(rows[windows].tolist(), items.tolist(), start_buckets.tolist())
                )
        return candidates

    def verified_distance(
        self, item: int, text: np.ndarray, start_bucket: int
    ) -> int | None:
        """Return an item's exact edit distance to the text near ``start_bucket``, or None if outside the tolerance."""
        pattern = self.words[self.bounds[item] : self.bounds[item + 1]].tolist()
        n_words = len(pattern)
        max_edits = self.tolerance.edits(len(pattern))
        search_region = text[
            max(start_bucket * n_words - max_edits, 0) : (start_bucket + 2) * n_words
            + max_edits
        ]
        distance = substring_edit_distance(pattern, search_region.tolist())
        return distance if distance <= max_edits else None

    def search(self, texts: pa.Array) -> list[list[tuple[int, int | None]]]:
        """Return the verified (distance, item id) matches for each text."""
        terms = _tokenize(texts)
        word_hashes = terms.hashes()
        matches_by_row = [set() for _ in range(len(texts))]
        for row, item, start_bucket in self.candidates(word_hashes, terms.bounds):
            distance = self.verified_distance(
                item,
                word_hashes[terms.bounds[row] : terms.bounds[row + 1]],
                start_bucket,
            )
            if distance is not None:
                matches_by_row[row].add((distance, self.item_ids[item]))
        return [list(matches) for matches in matches_by_row]
