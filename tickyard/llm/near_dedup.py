"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

Documents with identical shingle sets collapse into one *node*. Nodes that share an LSH bucket are candidate
pairs. Odd sketches prune most pairs, and the rest are verified on the full sets. Duplicate groups are the
connected components of the resulting graph.

A component only needs enough edges to be connected, so a bucket is never expanded into all its pairs:

1. Each member is compared with one pivot per bucket. This repeats with new pivots while it substantially
   reduces the remaining comparisons.
2. If a bucket still spans multiple components, only the members outside its largest component are compared
   with the others, in tiles of bounded size. This preserves connectivity without capping bucket size. These
   pairs tend to fall just below the threshold, where sketches are inconclusive, so parity bitmaps of the full
   sets prune them within each tile.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tickyard.llm.batches import map_chunks
from tickyard.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    NULL_ID,
    join_results,
    select_with_key,
    temp_column_name,
    materialize,
    materialize_with_metrics,
    text_or_empty,
)
from tickyard.llm.expressions import ceil_div
from tickyard.llm.minhash import MinHash, parity_bitmap
from tickyard.operators.components import connected_components

TILE_SIZE = 128

_SKETCHES_SCHEMA = f"{KEY_SCHEMA}, n_shingles long, digest binary, buckets array<long>, sketch array<long>"


def group_near_duplicates(
    docs: DataFrame, scheme: MinHash = MinHash(), tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to each document.

    Text is ASCII-lowercased and tokenized on whitespace. Two documents match if the Jaccard similarity of their
    shingle sets meets the threshold in ``scheme``. ``component_id`` is the smallest ``doc_id`` in the connected
    component, and that document is marked ``kept``. If several texts share that id, only one is marked.

    Null text and text without words never match. Texts are compared without truncation. Duplicate rows count as
    one document and get the same values. ``tile_size`` controls the work per tile and does not affect the result.
    """
    return join_results(docs, _find_duplicate_groups(docs, scheme, tile_size))


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Keep one row per group from :func:`group_near_duplicates`, preserving the input schema."""
    kept_col = temp_column_name("kept")
    keep_flags = _find_duplicate_groups(docs, scheme, TILE_SIZE).select(
        *KEY_COLUMNS, col("kept").alias(kept_col)
    )
    return (
        join_results(docs, keep_flags, one_row_each=True)
        .filter(col(kept_col))
        .drop(kept_col)
    )


def _find_duplicate_groups(
    docs: DataFrame, scheme: MinHash, tile_size: int
) -> DataFrame:
    texts = select_with_key(docs, text=text_or_empty().cast("binary"))
    sketches = map_chunks(
        texts, partial(_compute_sketches, scheme=scheme), _SKETCHES_SCHEMA
    )
    sketches = materialize(sketches.withColumn("node", monotonically_increasing_id()))
    nodes = materialize(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("node").alias("node"), F.min(struct(*KEY_COLUMNS)).alias("first"))
    )
    labels = _label_components(
        _find_candidates(sketches.join(nodes, "node", "left_semi"), texts),
        scheme,
        tile_size,
    )
    representatives = materialize(
        nodes.join(labels, "node")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    digest_lookup = nodes.join(
        labels.join(representatives, "component"), "node", "left"
    ).select("digest", "first", "leader")
    representative = coalesce("leader", "first", struct(*KEY_COLUMNS))
    return materialize(
        sketches.join(digest_lookup, "digest", "left")
        .select(
            *KEY_COLUMNS,
            "n_shingles",
            nullif(representative["doc"], lit(NULL_ID)).alias("component_id"),
            (representative == struct(*KEY_COLUMNS)).alias("kept"),
        )
        .distinct()
    )


def _compute_sketches(chunk: pa.RecordBatch, scheme: MinHash) -> Iterator[dict]:
    shingle_sets = scheme.shingle_sets(chunk["text"].to_pylist())
    signatures = scheme.samples(shingle_sets)
    yield {name: chunk[name] for name in KEY_COLUMNS} | {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "digest": [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ],
        "buckets": list(scheme.bands(signatures)),
        "sketch": list(scheme.odd_sketches(signatures)),
    }


def _find_candidates(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize the nodes that share an LSH bucket, with their shared ``buckets``, ``text`` and ``n_encounters``."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        node_buckets.join(
            materialize(
                node_buckets.groupBy("bucket").count().filter(col("count") > 1)
            ),
            "bucket",
        )
        .groupBy("node")
        .agg(
            collect_list("bucket").alias("buckets"),
            F.sum("count").alias("n_encounters"),
        )
    )
    candidates = materialize(
        nodes.drop("buckets", "digest").join(shared_buckets, "node")
    )
    return materialize(
        texts.join(candidates, KEY_COLUMNS)
        .dropDuplicates(KEY_COLUMNS)
        .drop(*KEY_COLUMNS)
    )


def _with_component(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _label_components(
    candidates: DataFrame, scheme: MinHash, tile_size: int
) -> DataFrame:
    """Return the connected ``component`` label of each ``node`` that has at least one edge."""
    labels = candidates.select("node", col("node").alias("component")).limit(0)
    checked_pairs = labels.toDF("node", "neighbour")

    def verify_and_merge(pairs: DataFrame) -> None:
        nonlocal labels, checked_pairs
        new_pairs = _to_canonical_edges(pairs).join(
            checked_pairs, ["node", "neighbour"], "left_anti"
        )
        results, edge_metrics = materialize_with_metrics(
            _verify_pairs(new_pairs, candidates, scheme), n_links=count_if("is_link")
        )
        checked_pairs = checked_pairs.union(results.drop("is_link"))
        if edge_metrics["n_links"]:
            edges = results.filter("is_link").drop("is_link").union(labels)
            labels = connected_components(
                edges.union(edges.select("neighbour", "node"))
            )

    def get_bucket_members() -> DataFrame:
        member = struct("node", "component", "n_shingles", "sketch").alias("member")
        return _with_component(candidates, labels).select(
            member, "n_encounters", explode("buckets").alias("bucket")
        )

    # The first pivot is the member with the most bucket collisions, which tends to be the original document.
    members, priority, previous_work = (
        get_bucket_members(),
        col("n_encounters"),
        float("inf"),
    )
    for iteration in count():
        pivots = members.groupBy("bucket").agg(
            F.max(struct(priority, "member"))["member"].alias("other")
        )
        verify_and_merge(
            _prune_pairs(members.join(materialize(pivots), "bucket"), scheme)
        )
        buckets, metrics = materialize_with_metrics(
            _find_multi_component_buckets(get_bucket_members()),
            n_members=F.sum("n_members"),
            work=F.sum(col("n_members").cast("double") * col("n_outsiders")),
        )
        members = get_bucket_members().join(buckets, "bucket")
        if (
            metrics["work"] <= tile_size * metrics["n_members"]
            or 2 * metrics["work"] > previous_work
        ):
            break
        priority, previous_work = (
            xxhash64("member.node", "bucket", lit(iteration)),
            metrics["work"],
        )
    if metrics["work"]:
        pairs = _prune_pairs(
            _generate_tiled_pairs(
                _with_parity_bitmaps(members, candidates, scheme), tile_size
            ),
            scheme,
        )
        n_shingles = col("member.n_shingles") + col("other.n_shingles")
        verify_and_merge(
            pairs.filter(
                scheme.could_link(col("member.parity"), col("other.parity"), n_shingles)
            )
        )
    return labels


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return multi-component buckets with their ``largest`` component and the number of members outside it."""
    return (
        members.groupBy("bucket", "member.component")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("component", "count").alias("largest"),
            F.sum("count").alias("n_members"),
            (F.sum("count") - F.max("count")).alias("n_outsiders"),
        )
        .filter(col("n_outsiders") > 0)
    )


def _with_parity_bitmaps(
    members: DataFrame, candidates: DataFrame, scheme: MinHash
) -> DataFrame:
    def compute_bitmaps(chunk: pa.RecordBatch) -> Iterator[dict]:
        shingle_sets = scheme.shingle_sets(chunk["text"].to_pylist())
        yield {
            "node": chunk["node"],
            "parity": [parity_bitmap(shingles) for shingles in shingle_sets],
        }

    members = materialize(members.withColumn("node", col("member.node")))
    texts = candidates.select("node", "text").join(
        members.select("node").distinct(), "node", "left_semi"
    )
    bitmaps = materialize(
        map_chunks(texts, compute_bitmaps, "node long, parity array<long>")
    )
    return members.join(bitmaps, "node").withColumn(
        "member", col("member").withField("parity", col("parity"))
    )


def _generate_tiled_pairs(members: DataFrame, tile_size: int) -> DataFrame:
    """Pair members outside the largest component with the rest of their bucket, each pair in exactly one tile."""

    def assign_tile_index(count_col: str) -> Column:
        return pmod(xxhash64("member.node"), ceil_div(col(count_col), tile_size))

    def explode_tile_indices(count_col: str) -> Column:
        return explode(sequence(lit(0), ceil_div(col(count_col), tile_size) - 1))

    is_outside_largest = col("member.component") != col("largest")
    outside_members = members.filter(is_outside_largest).select(
        "bucket",
        "member",
        assign_tile_index("n_outsiders").alias("row"),
        explode_tile_indices("n_members").alias("column"),
    )
    all_members = members.select(
        "bucket",
        col("member").alias("other"),
        is_outside_largest.alias("meets_twice"),
        assign_tile_index("n_members").alias("column"),
        explode_tile_indices("n_outsiders").alias("row"),
    )
    is_canonical_pair = ~col("meets_twice") | (col("member.node") < col("other.node"))
    return outside_members.join(all_members, ["bucket", "row", "column"]).filter(
        is_canonical_pair
    )


def _prune_pairs(pairs: DataFrame, scheme: MinHash) -> DataFrame:
    """Keep (``member``, ``other``) pairs from different components that pass the set-size and odd-sketch filters."""
    member, other = col("member"), col("other")
    sizes = member["n_shingles"], other["n_shingles"]
    return pairs.filter(
        (member["component"] != other["component"])
        & (100 * least(*sizes) >= scheme.min_percent * greatest(*sizes))
        & (scheme.estimate(member["sketch"], other["sketch"]) >= scheme.min_estimate)
    )


def _to_canonical_edges(pairs: DataFrame) -> DataFrame:
    endpoints = "member.node", "other.node"
    return pairs.select(
        least(*endpoints).alias("node"), greatest(*endpoints).alias("neighbour")
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, scheme: MinHash
) -> DataFrame:
    """Set ``is_link`` for each pair by checking the exact Jaccard similarity of its full shingle sets."""

    def verify_chunk(chunk: pa.RecordBatch) -> Iterator[dict]:
        is_link = []
        for left, right in zip(
            *(
                scheme.shingle_sets(chunk[text_col].to_pylist())
                for text_col in ("text", "other_text")
            )
        ):
            intersection_size = len(np.intersect1d(left, right, assume_unique=True))
            is_link.append(
                100 * intersection_size
                >= scheme.min_percent * (len(left) + len(right) - intersection_size)
            )
        yield {
            "node": chunk["node"],
            "neighbour": chunk["neighbour"],
            "is_link": is_link,
        }

    texts = candidates.select("node", "text")
    text_pairs = pairs.join(texts, "node").join(
        texts.toDF("neighbour", "other_text"), "neighbour"
    )
    return map_chunks(
        text_pairs, verify_chunk, "node long, neighbour long, is_link boolean"
    )
