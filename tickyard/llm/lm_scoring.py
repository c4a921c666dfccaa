"""N-gram language model scoring with stupid backoff (Brants et al., 2007), implemented as joins.

For each n-gram order, the corpus is exploded into n-gram hashes, which are aggregated into a hash-partitioned
count table. The counts are joined back to the n-grams, and word scores are summed per document. The model is
never broadcast or collected, and pruning never affects a score.

With one row per word, document and position keys would dominate the data size. Instead, documents are batched
into blocks of a few megabytes, and each row holds the distinct n-grams of one (block, hash bucket) pair. This
pre-aggregation emits each n-gram only once per block, regardless of its frequency.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    octet_length,
    try_divide,
)

from tickyard.llm.batches import Words, map_chunks, ngram_hashes, find_runs
from tickyard.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_results,
    select_with_key,
    materialize,
    materialize_with_metrics,
    text_or_empty,
)

BLOCK_BYTES = 4 << 20
NGRAMS_PER_BUCKET = 500_000

_COUNT_OVERFLOW = 255
_BLOCKS_SCHEMA = "doc array<long>, version array<int>, n_words array<long>, vocabulary binary, word_ids binary"
_NGRAMS_SCHEMA = "bucket long, block long, ngrams binary, counts binary, large binary"
_COUNT_TABLE_SCHEMA = "bucket long, ngrams binary, counts binary, large binary"
_JOINED_COUNTS_SCHEMA = "block long, bucket long, counts binary, large binary"
_SCORES_SCHEMA = f"{KEY_SCHEMA}, n_words long, n_backoffs long, log10_score double"


def score_documents(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    reference: DataFrame | None = None,
    block_bytes: int = BLOCK_BYTES,
    ngrams_per_bucket: int = NGRAMS_PER_BUCKET,
) -> DataFrame:
    """Add ``n_words``, ``n_backoffs``, ``log10_score`` and ``perplexity`` to each document.

    Text is ASCII-lowercased and tokenized on whitespace. A word scores ``count(context, word) /
    count(context)`` for the longest context in its document, up to ``order - 1`` words, with a nonzero n-gram
    count. Each backoff to a shorter context multiplies the score by ``backoff``. An out-of-vocabulary word backs
    off once more, to one over the total word count. ``n_backoffs`` is the total number of backoff steps.

    Counts come from ``reference`` if given. Otherwise they are leave-one-out counts over ``docs``, since a
    document would always match its own n-grams. Duplicate rows each contribute to the counts.

    Null and empty texts have no words, a score of 0 and a null perplexity. Texts are never split or truncated.
    ``block_bytes`` and ``ngrams_per_bucket`` control task size and do not affect the result.
    """
    leave_one_out = reference is None
    blocks, n_words = _materialize_word_blocks(docs, block_bytes)
    reference_blocks, n_reference_words = (
        (blocks, n_words)
        if leave_one_out
        else _materialize_word_blocks(reference, block_bytes)
    )
    n_buckets = max(n_words, n_reference_words) // ngrams_per_bucket + 1

    def lookup_ngram_counts(n: int) -> DataFrame:
        # An n-gram that occurs once has a leave-one-out count of zero, so it is safe to prune in that mode.
        table = _build_count_table(
            _explode_ngrams(reference_blocks, n, n_buckets),
            min_count=2 if leave_one_out else 1,
        )
        ngrams = _explode_ngrams(blocks, n, n_buckets)
        joined = (
            ngrams.groupBy("bucket")
            .cogroup(table.groupBy("bucket"))
            .applyInArrow(_join_counts, _JOINED_COUNTS_SCHEMA)
        )
        return materialize(joined.withColumn("n", lit(n)))

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(
            block, counts, order, backoff, n_reference_words, leave_one_out
        )

    counts = reduce(
        DataFrame.unionByName, [lookup_ngram_counts(n) for n in range(1, order + 1)]
    )
    scores = (
        blocks.groupBy("block")
        .cogroup(counts.groupBy("block"))
        .applyInArrow(score, _SCORES_SCHEMA)
    )
    perplexity = F.pow(10, -try_divide("log10_score", "n_words"))
    return join_results(
        docs,
        materialize(scores.dropDuplicates(KEY_COLUMNS)).withColumn(
            "perplexity", perplexity
        ),
    )


def _pack_values(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack ``values`` into an Arrow binary array whose element ``i`` holds ``lengths[i]`` values."""
    offsets = (np.append(0, np.cumsum(lengths)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack_values(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _pack_counts(counts: np.ndarray, lengths: np.ndarray) -> dict[str, pa.Array]:
    """Encode ``counts`` as one byte each, since most are small, and store overflow values in ``large``."""
    is_large = counts >= _COUNT_OVERFLOW
    n_large = np.diff(
        np.searchsorted(np.flatnonzero(is_large), np.cumsum(lengths)), prepend=0
    )
    clipped = np.minimum(counts, _COUNT_OVERFLOW).astype(np.uint8)
    return {
        "counts": _pack_values(clipped, lengths),
        "large": _pack_values(counts[is_large], n_large),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = _unpack_values(rows["counts"], np.uint8).astype(np.int64)
    counts[counts == _COUNT_OVERFLOW] = _unpack_values(rows["large"], np.int64)
    return counts


def _materialize_word_blocks(
    docs: DataFrame, block_bytes: int
) -> tuple[DataFrame, int]:
    """Return word blocks and the total word count. Materializing keeps blocks stable across task retries."""

    def encode(chunk: pa.RecordBatch) -> Iterator[dict]:
        words = Words.split([text.lower() for text in chunk["text"].to_pylist()])
        encoded = pa.array(words.hashes()).dictionary_encode()
        yield {
            "doc": [chunk["doc"].to_numpy()],
            "version": [chunk["version"].to_numpy()],
            "n_words": [np.diff(words.bounds)],
            "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
            "word_ids": [encoded.indices.to_numpy().tobytes()],
        }

    blocks = map_chunks(
        select_with_key(docs, text=text_or_empty().cast("binary")),
        encode,
        _BLOCKS_SCHEMA,
        block_bytes,
    )
    materialized, metrics = materialize_with_metrics(
        blocks.withColumn("block", monotonically_increasing_id()),
        n_bytes=F.sum(octet_length("word_ids")),
    )
    return materialized, metrics["n_bytes"] // np.dtype(np.int32).itemsize


def _decode_word_block(
    block: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a single block into word hashes and each word's document index within the block."""
    doc_lengths = block["n_words"][0].values.to_numpy()
    word_hashes = _unpack_values(block["vocabulary"], np.uint64)[
        _unpack_values(block["word_ids"], np.int32)
    ]
    return word_hashes, np.repeat(np.arange(len(doc_lengths)), doc_lengths)


def _hash_ngrams(
    word_hashes: np.ndarray, rows: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and last-word position of each n-gram that does not cross a document boundary."""
    hashes = ngram_hashes(word_hashes, n)
    starts = np.flatnonzero(rows[: len(hashes)] == rows[n - 1 :])
    return hashes[starts], starts + n - 1


def _explode_ngrams(blocks: DataFrame, n: int, n_buckets: int) -> DataFrame:
    """Return each block's distinct n-grams and their per-block counts, bucketed by hash range."""
    return blocks.drop(*KEY_COLUMNS).mapInArrow(
        partial(_explode_blocks, n=n, n_buckets=n_buckets), _NGRAMS_SCHEMA
    )


def _explode_blocks(
    batches: Iterator[pa.RecordBatch], n: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in (batch.slice(index, 1) for index in range(len(batch))):
            ngrams, counts = np.unique(
                _hash_ngrams(*_decode_word_block(block), n)[0], return_counts=True
            )
            buckets = (ngrams >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
            run_starts, run_lengths = find_runs(buckets)
            yield pa.record_batch(
                {
                    "bucket": buckets[run_starts].astype(np.int64),
                    "block": pa.repeat(block["block"][0], len(run_starts)),
                    "ngrams": _pack_values(ngrams, run_lengths),
                    **_pack_counts(counts, run_lengths),
                }
            )


def _build_count_table(exploded: DataFrame, min_count: int) -> DataFrame:
    """Return one row per bucket with its sorted n-gram hashes and their corpus-wide counts."""

    def aggregate_counts(rows: pa.Table) -> pa.Table:
        ngrams = _unpack_values(rows["ngrams"], np.uint64)
        sort_indices = np.argsort(ngrams)
        run_starts, _ = find_runs(ngrams[sort_indices])
        totals = np.add.reduceat(_unpack_counts(rows)[sort_indices], run_starts)
        frequent_indices = np.flatnonzero(totals >= min_count)
        columns = {
            "bucket": rows["bucket"][:1],
            "ngrams": [ngrams[sort_indices[run_starts[frequent_indices]]].tobytes()],
        }
        return pa.table(
            columns
            | _pack_counts(totals[frequent_indices], np.array([len(frequent_indices)]))
        )

    return exploded.groupBy("bucket").applyInArrow(
        aggregate_counts, _COUNT_TABLE_SCHEMA
    )


def _join_counts(rows: pa.Table, table: pa.Table) -> pa.Table:
    """Left-join one bucket's n-grams to its count table, preserving order so the hashes can be dropped."""
    ngrams = _unpack_values(rows["ngrams"], np.uint64)
    table_ngrams = _unpack_values(table["ngrams"], np.uint64)
    indices = np.searchsorted(table_ngrams, ngrams)
    is_match = np.append(table_ngrams, np.uint64(0))[indices] == ngrams
    counts = np.append(_unpack_counts(table), 0)[indices] * is_match
    lengths = pc.binary_length(rows["ngrams"]).to_numpy() // ngrams.itemsize
    return pa.table(
        {"block": rows["block"], "bucket": rows["bucket"]}
        | _pack_counts(counts, lengths)
    )


def _stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort, sped up by presorting the hashes with their indices packed into the low bits."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    presort_indices = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return presort_indices[np.argsort(hashes[presort_indices], kind="stable")]


def _score_block(
    block: pa.Table,
    counts: pa.Table,
    order: int,
    backoff: float,
    n_reference_words: int,
    leave_one_out: bool,
) -> pa.Table:
    """Score a block's documents in increasing n-gram order, so the longest match sets each word's score."""
    word_hashes, doc_indices = _decode_word_block(block)
    doc_lengths = block["n_words"][0].values.to_numpy()
    context_counts = np.maximum(
        n_reference_words - leave_one_out * doc_lengths[doc_indices], 1
    )
    relative_freqs = 1 / context_counts
    backoff_steps = np.zeros(len(word_hashes), np.int64)
    counts = counts.sort_by("bucket")
    for n in range(1, order + 1):
        ngrams, ends = _hash_ngrams(word_hashes, doc_indices, n)
        sort_indices = _stable_argsort(ngrams)
        ngrams = ngrams[sort_indices]
        ends = ends[sort_indices]
        ngram_counts = np.repeat(
            _unpack_counts(counts.filter(pc.field("n") == n)), find_runs(ngrams)[1]
        )
        if leave_one_out:
            _, in_doc_counts = find_runs(ngrams, doc_indices[ends])
            ngram_counts -= np.repeat(in_doc_counts, in_doc_counts)
        counts_by_position = np.zeros(len(word_hashes), np.int64)
        counts_by_position[ends] = ngram_counts
        backoff_steps[ends] += 1
        matched = np.flatnonzero(counts_by_position > 0)
        relative_freqs[matched], backoff_steps[matched] = (
            counts_by_position[matched] / context_counts[matched],
            0,
        )
        context_counts = np.roll(counts_by_position, 1)
    n_backoffs = np.bincount(doc_indices, backoff_steps, len(doc_lengths))
    return pa.table(
        {
            "doc": block["doc"][0].values,
            "version": block["version"][0].values,
            "n_words": doc_lengths,
            "n_backoffs": n_backoffs.astype(np.int64),
            "log10_score": np.bincount(
                doc_indices, np.log10(relative_freqs), len(doc_lengths)
            )
            + n_backoffs * np.log10(backoff),
        }
    )
