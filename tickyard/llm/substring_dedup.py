"""Exact substring deduplication, using suffix sorting with bucket-pointer refinement.

A *window* is any ``min_bytes`` consecutive bytes of a text. Two windows are equal when their suffixes still
share a bucket once the suffix array has been refined to that depth (Schürmann and Stoye, 2007).

The suffix array is built in independent shards. Windows are partitioned by their *minimizer*, the n-gram in
the window with the lowest hash, so equal windows always have the same key. Adjacent windows usually share a
minimizer and are shuffled together as one *segment*. A minimizer that occurs once in the corpus cannot be
part of a duplicate window, so most of the text is never sent to a shard.

A minimizer with too many segments for one shard is salted across several. Each shard finds its local
duplicates and emits the first occurrences as unresolved. These are repartitioned using longer n-grams until
no minimizer needs salting.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substr,
    xxhash64,
    zip_with,
)

from tickyard.llm.batches import (
    eight_byte_view,
    take_keys,
    map_chunks,
    random_odd_uint64,
    find_runs,
    split_by_size,
)
from tickyard.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_results,
    select_with_key,
    materialize,
    materialize_with_metrics,
    stored_briefly,
    text_or_empty,
)
from tickyard.llm.expressions import array_sum, ceil_div, let
from tickyard.workspace import get_shuffle_partitions

MIN_BYTES = 100
SEGMENTS_PER_SHARD = 8192

# A chunk (one row of ``pieces``) is a byte range of a document starting at ``offset``.
_CHUNK_KEY = [*KEY_COLUMNS, "offset"]
_SEGMENT_SCHEMA = f"{KEY_SCHEMA}, offset int, start int, n_windows int, minimizer long, occurrences int"
_SEGMENT_TEXT_SCHEMA = f"{KEY_SCHEMA}, offset int, text binary, minimizer long, occurrences int, n_salts long"
_MATCH_SCHEMA = f"{KEY_SCHEMA}, offset int, end int, text binary"
_SPANS_TYPE = "array<struct<start: long, end: long>>"
# Minimizers are computed in tiles that fit in the CPU cache. The segment length limit splits up periodic text.
_TILE_BYTES = 1 << 15
_MAX_SEGMENT_LENGTH = 512
# Within a shard, a short tag replaces the minimizer. Tag collisions only cause extra sorting.
_TAGS = 1 << 16


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    segments_per_shard: int = SEGMENTS_PER_SHARD,
) -> DataFrame:
    """Add ``n_removed``, ``removed_spans`` and ``kept_bytes`` to each document.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` bytes that also occurs earlier:
    in a document with a smaller ``doc_id``, or at a lower offset in the same one, overlaps included. Matches are
    found in the original input and never cross documents. Spans are maximal removed byte ranges, end exclusive.
    Removal can split a character, so ``kept_bytes`` is binary; use ``make_valid_utf8`` to convert it to text.

    Nothing is removed from null, empty or short texts. Duplicate rows count as one document and do not match
    each other. Different texts with the same id are ordered by hash. ``segments_per_shard`` controls task size
    and does not affect the result.
    """
    if min_bytes < 1 or segments_per_shard < 2:
        raise ValueError(
            "min_bytes must be at least 1 and segments_per_shard at least 2"
        )
    text = text_or_empty().cast("binary")
    pieces = select_with_key(docs, offset=lit(0), text=text)
    duplicate_dfs = []
    for gram_ratio in chain((0.4, 0.9), repeat(1)):
        matches, n_unresolved = _find_duplicate_ranges(
            pieces, min_bytes, max(1, int(gram_ratio * min_bytes)), segments_per_shard
        )
        duplicate_dfs.append(matches.filter(col("text").isNull()))
        pieces = matches.filter(col("text").isNotNull()).drop("end")
        if not n_unresolved:
            break

    spans = materialize(
        reduce(DataFrame.unionByName, duplicate_dfs)
        .groupBy(*KEY_COLUMNS)
        .agg(
            *(sort_array(collect_list(name)).alias(name) for name in ("offset", "end"))
        )
        .select(
            *KEY_COLUMNS,
            _merge_ranges(col("offset"), col("end")).alias("removed_spans"),
        )
    )
    removed_spans = coalesce("removed_spans", array().cast(_SPANS_TYPE))
    n_removed = array_sum(removed_spans["end"]) - array_sum(removed_spans["start"])
    kept_bytes = let(text, lambda data: _remove_spans(data, removed_spans))
    return join_results(docs, spans).withColumns(
        {
            "removed_spans": removed_spans,
            "n_removed": n_removed,
            "kept_bytes": kept_bytes,
        }
    )


def refine_buckets(
    data: bytes, suffix_lengths: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` by their first ``depth`` bytes; suffix ``i`` has ``suffix_lengths[i]`` bytes.

    Return the suffixes that share this prefix with another, in suffix array order, and each one's bucket
    pointer: the index in the suffix array at which its bucket starts.

    The initial buckets come from q-grams of up to eight bytes. Each bucket is then split by sorting its suffixes
    on the pointers of the suffixes at a later offset. Those pointers were updated in the previous iteration, so
    each iteration doubles the depth. Suffixes that are too short or in singleton buckets are dropped.
    """
    depths = [depth]
    while depths[-1] > 8:
        depths.append((depths[-1] + 1) // 2)
    current_depth = depths.pop()
    pointers = np.zeros(len(data), np.int64)
    suffixes = np.flatnonzero(suffix_lengths >= current_depth)
    keys = eight_byte_view(data, ">")[suffixes] >> np.uint64(64 - 8 * current_depth)
    while True:
        order = np.argsort(keys)
        suffixes = suffixes[order]
        bucket_starts, bucket_sizes = find_runs(keys[order])
        prev_pointers = pointers[suffixes]
        pointers[suffixes] = (
            prev_pointers
            + np.repeat(bucket_starts, bucket_sizes)
            - np.repeat(*find_runs(prev_pointers))
        )
        suffixes = suffixes[np.repeat(bucket_sizes > 1, bucket_sizes)]
        if not depths:
            return suffixes, pointers[suffixes]
        next_depth = depths.pop()
        suffixes = suffixes[suffix_lengths[suffixes] >= next_depth]
        keys = (
            pointers[suffixes] << 32 | pointers[suffixes + next_depth - current_depth]
        )
        current_depth = next_depth


def _find_duplicate_ranges(
    pieces: DataFrame, window: int, gram: int, segments_per_shard: int
) -> tuple[DataFrame, int]:
    """Find the duplicate byte ranges in ``pieces`` and count the unresolved rows (those with non-null ``text``)."""
    with stored_briefly(
        map_chunks(
            pieces,
            partial(_extract_segments, window=window, gram=gram),
            _SEGMENT_SCHEMA,
        )
    ) as segments:
        repeated_minimizers = materialize(
            segments.groupBy("minimizer")
            .agg(F.sum("occurrences").alias("n"))
            .filter(col("n") > 1)
            .select(
                "minimizer", ceil_div(col("n"), segments_per_shard).alias("n_salts")
            )
        )
        segment = struct("start", "n_windows", "minimizer", "occurrences", "n_salts")
        candidates, candidate_metrics = materialize_with_metrics(
            segments.join(repeated_minimizers, "minimizer")
            .groupBy(*_CHUNK_KEY)
            .agg(collect_set(segment).alias("segments")),
            n_segments=F.sum(F.size("segments")),
        )
    # Keep typical shards well below the limit so that sorting fits in the CPU cache.
    n_shards = max(
        4 * candidate_metrics["n_segments"] // segments_per_shard,
        4 * get_shuffle_partitions(pieces.sparkSession),
    )
    salt = pmod(xxhash64(*_CHUNK_KEY), col("n_salts"))
    matches, match_metrics = materialize_with_metrics(
        map_chunks(
            pieces.join(candidates, _CHUNK_KEY),
            partial(_extract_segment_texts, window=window),
            _SEGMENT_TEXT_SCHEMA,
        )
        .withColumn("shard", pmod(xxhash64("minimizer", salt), lit(n_shards)))
        .withColumns(
            {"tag": pmod("minimizer", lit(_TAGS)), "is_salted": col("n_salts") > 1}
        )
        .drop("minimizer", "n_salts")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_shard_duplicates(shard, window), _MATCH_SCHEMA
        ),
        n_open=count("text"),
    )
    return matches, match_metrics["n_open"]


def _gram_hashes(data: bytes, gram: int) -> np.ndarray:
    """Hash the ``gram`` bytes starting at each position, using prefix doubling."""
    multipliers = iter(random_odd_uint64(gram, 32))
    covered = min(gram, 8)
    hashes = (
        eight_byte_view(data)[: len(data) - covered + 1] << np.uint64(64 - 8 * covered)
    ) * next(multipliers)
    while covered < gram:
        step = min(covered, gram - covered)
        hashes ^= hashes >> np.uint64(32)
        hashes = hashes[:-step] * next(multipliers) + hashes[step:]
        covered += step
    return hashes


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` hashes, comparing the upper 32 bits."""
    position_mask = np.uint64(2**32 - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & position_mask).view(np.int64)


def _segment_tiles(
    tiles: list[bytes], window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's tile index, start, window count, minimizer and minimizer occurrence count."""
    tile_offsets = np.cumsum([0, *map(len, tiles)])
    tile_starts = tile_offsets[:-1]
    window_stops = tile_offsets[1:] - window + 1
    hashes = _gram_hashes(b"".join(tiles), gram)
    minimizer_positions = _leftmost_minima(hashes, window - gram + 1)
    boundaries = np.sort(
        np.concatenate([find_runs(minimizer_positions)[0], tile_starts, window_stops])
    )
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    tile_ids = np.searchsorted(tile_starts, starts, "right") - 1
    is_valid = (lengths > 0) & (starts < window_stops[tile_ids])
    tile_ids = tile_ids[is_valid]
    lengths = lengths[is_valid]
    minimizers = hashes[minimizer_positions[starts[is_valid]]].view(np.int64)
    starts = starts[is_valid] - tile_starts[tile_ids]
    run_starts, occurrences = find_runs(
        tile_ids, minimizers, starts // _MAX_SEGMENT_LENGTH
    )
    return (
        tile_ids[run_starts],
        starts[run_starts],
        np.add.reduceat(lengths, run_starts),
        minimizers[run_starts],
        occurrences,
    )


def _extract_segments(pieces: pa.RecordBatch, window: int, gram: int) -> Iterator[dict]:
    texts = pieces["text"].to_pylist()
    tile_locations = [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(0, len(text) - window + 1, _TILE_BYTES)
    ]
    if not tile_locations:
        return
    tiles = [
        texts[row][offset : offset + _TILE_BYTES + window - 1]
        for row, offset in tile_locations
    ]
    parts = []
    for start, stop in split_by_size([len(tile) for tile in tiles], _TILE_BYTES):
        tile_ids, *rest = _segment_tiles(tiles[start:stop], window, gram)
        parts.append((tile_ids + start, *rest))
    tile_ids, starts, n_windows, minimizers, occurrences = map(
        np.concatenate, zip(*parts)
    )
    rows, tile_offsets = np.array(tile_locations)[tile_ids].T
    yield take_keys(pieces, rows) | {
        "offset": pieces["offset"].take(rows),
        "start": starts + tile_offsets,
        "n_windows": n_windows,
        "minimizer": minimizers,
        "occurrences": occurrences,
    }


def _extract_segment_texts(pieces: pa.RecordBatch, window: int) -> Iterator[dict]:
    texts = pieces["text"].to_pylist()
    segments = pieces["segments"].flatten()
    rows = np.repeat(
        np.arange(len(pieces)), pc.list_value_length(pieces["segments"]).to_numpy()
    )
    starts = segments.field("start").to_numpy()
    ends = starts + segments.field("n_windows").to_numpy() + window - 1
    yield take_keys(pieces, rows) | {
        "offset": pieces["offset"].to_numpy()[rows] + starts,
        "text": [
            texts[row][start:end]
            for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist())
        ],
        **{
            name: segments.field(name)
            for name in ("minimizer", "occurrences", "n_salts")
        },
    }


def _find_shard_duplicates(segments: pa.Table, window: int) -> pa.Table:
    """Return a shard's duplicate and unresolved byte ranges.

    Segments are sorted in corpus order, so the lowest suffix position in a bucket is the first occurrence.
    """
    segments = segments.sort_by([(name, "ascending") for name in _CHUNK_KEY])
    segments = segments.take(
        find_runs(*(segments[name].to_numpy() for name in _CHUNK_KEY))[0]
    )
    text_ids = segments["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    is_duplicate_segment = np.diff(np.maximum.accumulate(text_ids), prepend=-1) == 0
    duplicate_segments, segments = segments.filter(
        is_duplicate_segment
    ), segments.filter(~is_duplicate_segment)
    # After deduplicating whole segments, most minimizers occur only once and need no sorting.
    tags = segments["tag"].to_numpy()
    has_repeated_tag = np.bincount(tags, segments["occurrences"].to_numpy())[tags] > 1
    segments = segments.filter(has_repeated_tag | segments["is_salted"].to_numpy())

    data = b"".join(segments["text"].to_pylist())
    lengths = pc.binary_length(segments["text"]).to_numpy()
    ends = np.cumsum(lengths)
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    suffix_lengths = ends[segment_ids] - np.arange(len(data))
    suffixes, pointers = refine_buckets(data, suffix_lengths, window)
    is_duplicate_window = np.zeros(len(data), bool)
    is_duplicate_window[suffixes] = True
    is_duplicate_window[np.minimum.reduceat(suffixes, find_runs(pointers)[0])] = False

    def build_byte_ranges(mask: np.ndarray, with_text: bool) -> pa.Table:
        positions = np.flatnonzero(mask)
        run_starts, n_windows = find_runs(
            positions - np.arange(len(positions)), segment_ids[positions]
        )
        starts = positions[run_starts]
        sizes = n_windows + window - 1
        rows = segments.take(segment_ids[starts])
        texts = (
            [
                data[start : start + size]
                for start, size in zip(starts.tolist(), sizes.tolist())
            ]
            if with_text
            else None
        )
        return _build_match_table(
            rows, starts - (ends - lengths)[segment_ids[starts]], sizes, texts
        )

    is_unresolved = (
        segments["is_salted"].to_numpy()[segment_ids]
        & (suffix_lengths >= window)
        & ~is_duplicate_window
    )
    segment_matches = _build_match_table(
        duplicate_segments,
        0,
        pc.binary_length(duplicate_segments["text"]).to_numpy(),
        None,
    )
    return pa.concat_tables(
        [
            segment_matches,
            build_byte_ranges(is_duplicate_window, False),
            build_byte_ranges(is_unresolved, True),
        ]
    )


def _build_match_table(
    segments: pa.Table,
    starts: np.ndarray | int,
    sizes: np.ndarray,
    texts: list[bytes] | None,
) -> pa.Table:
    offsets = segments["offset"].to_numpy() + starts
    return pa.table(
        {name: segments[name] for name in KEY_COLUMNS}
        | {
            "offset": offsets.astype(np.int32),
            "end": (offsets + sizes).astype(np.int32),
            "text": (
                pa.nulls(len(segments), pa.binary())
                if texts is None
                else pa.array(texts, pa.binary())
            ),
        }
    )


def _merge_ranges(starts: Column, ends: Column) -> Column:
    """Merge ranges given separately sorted starts and ends. A span begins where a start exceeds the previous end."""

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, index: (index == 0) | (start > get(ends, index - 1))
        )
        merged_ends = F.filter(
            ends,
            lambda end, index: (index == F.size(ends) - 1)
            | (end < get(starts, index + 1)),
        )
        return arrays_zip(merged_starts, merged_ends).cast(_SPANS_TYPE)

    return let(
        starts,
        lambda sorted_starts: let(
            ends, lambda sorted_ends: merge(sorted_starts, sorted_ends)
        ),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return ``data`` with the spans removed. Casts between binary and string preserve every byte."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data))
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substr(data, start + 1, end - start).cast("string"),
    )
    return array_join(parts, "").cast("binary")
