"""Test substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    index_by_doc_id,
    make_corpus,
    generate_text,
    read_table_rows,
)
from tests.support import as_dicts, assert_same_rows
from tickyard.llm import queries
from tickyard.llm.substring_dedup import refine_buckets, remove_repeated_substrings


def naive_substring_dedup(texts: dict, width: int) -> dict:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removal_mask[start : start + width] = b"x" * width
            seen.add(data[start : start + width])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def assert_matches_naive(spark, texts, width, **options):
    actual = index_by_doc_id(
        remove_repeated_substrings(make_corpus(spark, texts), width, **options)
    )
    expected = naive_substring_dedup(dict(enumerate(texts)), width)
    assert {
        doc_id: (row["removed_spans"], row["kept_bytes"])
        for doc_id, row in actual.items()
    } == expected


@settings(deadline=None)
@given(st.text("ab\0", min_size=1, max_size=120), st.integers(1, 40))
def test_bucket_refinement_matches_naive_suffix_sort(text, depth):
    data = (text * 2).encode()
    suffixes, pointers = refine_buckets(data, np.arange(len(data), 0, -1), depth)
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    ordered = [windows[start] for start in suffixes]
    assert ordered == sorted(window for window in windows if windows.count(window) > 1)
    assert len(set(pointers)) == len(set(ordered)) == len(set(zip(pointers, ordered)))


def test_sample_documents(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_table_rows(sample_dir, "documents")
    }
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(texts[doc_id].encode()),
            "n_removed": len(texts[doc_id].encode()) - len(kept_bytes),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(kept_bytes).hexdigest(),
        }
        for doc_id, (spans, kept_bytes) in naive_substring_dedup(texts, 100).items()
    ]
    assert_same_rows(queries.repeated_substrings(spark, sample_dir), expected)


def test_boundaries_overlaps_and_long_texts(spark):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 15_000)
    texts = [
        passage,
        "<" + passage[:99] + ">",
        "(" + passage[:100] + ")",
        passage[200:260],
        passage[260:320],
        "a" * 100,
        "b" * 101,
        "xy" * 40_000,
        "é" * 49 + "è" + "é" * 50,
        None,
        "",
        long_text,
        "new " + long_text[32_700:32_900] + " and " + long_text[5:70_000],
    ]
    assert_matches_naive(spark, texts, 100)


@pytest.mark.parametrize("width", [1, 7, 30])
def test_salted_minimizers_give_the_same_result(spark, width):
    rng = random.Random(width)
    texts = [
        "".join(rng.choices(["ab", "c", " a common line of text "], k=12))
        for _ in range(120)
    ]
    assert_matches_naive(spark, texts + [texts[0]] * 60, width, segments_per_shard=40)


def test_duplicate_rows_with_same_doc_id_keep_their_text(spark):
    text = generate_text(1)
    rows = as_dicts(
        remove_repeated_substrings(
            make_corpus(spark, [(1, text), (1, text), (None, text)])
        )
    )
    assert sorted((row["n_removed"], row["doc_id"]) for row in rows) == [
        (0, 1),
        (0, 1),
        (len(text), None),
    ]
