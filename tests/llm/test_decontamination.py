"""Test benchmark decontamination against a naive dynamic programming implementation of edit distance."""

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
from tests.support import make_df
from tickyard.llm import queries
from tickyard.llm.batches import random_odd_uint64
from tickyard.llm.cgk import Walks, substring_edit_distance, walks_for_recall
from tickyard.llm.decontamination import MatchTolerance, find_contamination


def naive_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], [f"edit{i}"], [f"edit{i}", words[pos]]])
    return " ".join(words)


def make_benchmark(spark, texts):
    return make_df(spark, list(enumerate(texts)), "item_id long, text string")


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=100),
)
def test_bit_vector_edit_distance_matches_naive(pattern, text):
    assert substring_edit_distance(pattern, text) == naive_edit_distance(pattern, text)


def test_collision_rate_decreases_with_edit_distance():
    walks = Walks.draw(40, range(2000))
    words = random_odd_uint64(0, 40)
    start = np.array([0])
    rates = []
    for n_deleted in (0, 1, 8):
        edited = np.delete(words, range(3, 3 + 4 * n_deleted, 4))
        rates.append(
            (
                walks.keys(words, start, start + 40)
                == walks.keys(edited, start, start + len(edited))
            ).mean()
        )
    assert 1 == rates[0] > rates[1] > rates[2] > 0
    assert (
        walks_for_recall(44, 50, 10, 0.99).coins.size
        > walks_for_recall(44, 50, 10, 0.5).coins.size
    )


def test_meets_target_recall_at_edit_threshold_without_false_positives(spark):
    rng = random.Random(0)
    items = [
        generate_text(f"item{n}", length)
        for n, length in enumerate([5, 9, 10, 16, 25, 40, 57, 90, 140, 260])
    ]
    injected = [
        (n, apply_random_edits(item, len(item.split()) // 5, rng))
        for n, item in enumerate(items)
        for _ in range(30)
    ]
    injected += [
        (n, apply_random_edits(item, len(item.split()) // 2, rng))
        for n, item in enumerate(items)
        for _ in range(5)
    ]
    texts = [
        f"{generate_text(i, i % 30)} {edited} {generate_text(-i, i % 7)}"
        for i, (_, edited) in enumerate(injected)
    ]
    matches = index_by_doc_id(
        find_contamination(make_corpus(spark, texts), make_benchmark(spark, items)),
        "matches",
    )

    n_expected = n_missed = 0
    for doc_id, (item_id, _) in enumerate(injected):
        pattern = items[item_id].split()
        distance = naive_edit_distance(pattern, texts[doc_id].split())
        if distance <= len(pattern) // 5:
            n_expected = n_expected + 1
            n_missed = n_missed + (not matches[doc_id])
            assert matches[doc_id] in ([], [{"distance": distance, "item_id": item_id}])
        else:
            assert matches[doc_id] == []
    assert n_expected >= 300 and n_missed <= 0.01 * n_expected


def test_handles_normalization_block_boundaries_and_edge_case_items(spark):
    first = "Élan of the quick brown fox, it’s said, jumps far."
    second = generate_text("item", 30)
    words = second.split()
    texts = [
        "ÉLAN OF THE QUICK\nBROWN FOX - IT'S SAID - JUMPS FAR!",
        f"{generate_text(1, 20_000)} {second} {first} {second}",
        " ".join(words[:15]),
        " ".join(words[15:]),
        "yes",
        None,
    ]
    items = make_benchmark(spark, [first, None, "", "yes", second])
    actual = index_by_doc_id(
        find_contamination(
            make_corpus(spark, texts, partitions=1), items.union(items), block_bytes=400
        )
    )
    assert [[match["item_id"] for match in actual[n]["matches"]] for n in range(6)] == [
        [0],
        [0, 4],
        [],
        [],
        [],
        [],
    ]
    assert [actual[n]["contaminated"] for n in range(6)] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_empty_benchmark_flags_no_documents(spark):
    assert index_by_doc_id(
        find_contamination(
            make_corpus(spark, [generate_text(0)]), make_benchmark(spark, [])
        ),
        "contaminated",
    ) == {0: False}


def test_rejects_unachievable_recall():
    with pytest.raises(ValueError):
        MatchTolerance(recall=1.0)


def test_finds_exact_matches_in_sample_documents(spark, sample_dir):
    def normalize(text):
        return " " + " ".join(re.findall(r"[^\W_]+", (text or "").lower())) + " "

    items = [normalize(row["text"]) for row in read_table_rows(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    distances = index_by_doc_id(
        queries.benchmark_contamination(spark, sample_dir), "edit_distance"
    )
    assert exact_match_ids and exact_match_ids == {
        doc_id for doc_id, distance in distances.items() if distance == 0
    }
