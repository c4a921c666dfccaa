"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    index_by_doc_id,
    make_corpus,
    tokenize_lowercase,
    generate_text,
    read_table_rows,
)
from tests.support import as_dicts, assert_same_rows, make_df
from tickyard.llm import queries
from tickyard.llm.batches import random_odd_uint64
from tickyard.llm.minhash import MinHash, parity_bitmap
from tickyard.llm.near_dedup import drop_near_duplicates, group_near_duplicates

COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def get_shingles(text: str | None) -> set:
    words = tokenize_lowercase(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def naive_near_dedup(texts: dict) -> list[dict]:
    shingle_sets = {
        doc_id: {hash(shingle) for shingle in get_shingles(text)}
        for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if (
            0 < 3 * max(len(left), len(right)) <= 4 * min(len(left), len(right))
            and groups[left_id] is not groups[right_id]
        ):
            if 7 * len(left & right) >= 3 * (len(left) + len(right)):
                merged = groups[left_id] | groups[right_id]
                groups.update(dict.fromkeys(merged, merged))
    return [
        dict(
            zip(COLUMNS, (i, len(shingle_sets[i]), min(groups[i]), i == min(groups[i])))
        )
        for i in texts
    ]


def assert_matches_naive(spark, texts, **options):
    actual = group_near_duplicates(make_corpus(spark, texts), **options).select(COLUMNS)
    assert_same_rows(actual, naive_near_dedup(dict(enumerate(texts))))


def test_sample_document_groups_match_naive(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir), naive_near_dedup(texts)
    )


def test_handles_threshold_boundary_case_folding_and_short_texts(spark):
    w_words = [f"w{n}" for n in range(104)]
    v_words = [f"v{n}" for n in range(104)]
    texts = [
        " ".join(words) for words in (w_words, w_words[:79], v_words, v_words[:78])
    ]
    texts += [
        "Two Words",
        "two\twords\n",
        "two words more",
        "É",
        "é",
        None,
        "",
        " \n",
        None,
        "x" * 50,
        "x" * 49 + "y",
    ]
    groups = index_by_doc_id(
        group_near_duplicates(make_corpus(spark, texts)), "component_id"
    )
    assert [groups[doc_id] for doc_id in range(len(texts))] == [
        0,
        0,
        2,
        3,
        4,
        4,
        *range(6, 15),
    ]


def test_transitive_chains_and_skewed_buckets_match_naive(spark):
    rng = random.Random(0)
    chain_words = generate_text("chain", 500).split()
    base_words = generate_text("crowd", 100).split()
    chain = [" ".join(chain_words[start : start + 104]) for start in range(0, 390, 13)]
    variants = []
    for i in range(150):
        edit_positions = set(rng.sample(range(100), rng.randint(2, 4)))
        variants.append(
            " ".join(
                f"edit{i}" if pos in edit_positions else word
                for pos, word in enumerate(base_words)
            )
        )
    texts = chain + variants + [variants[0]] * 80
    rng.shuffle(texts)
    assert_matches_naive(spark, texts, tile_size=4)


def test_keeps_one_row_per_group(spark):
    text = generate_text(1)
    docs = make_corpus(
        spark,
        [
            (5, text),
            (5, text),
            (5, text + " more"),
            (None, text),
            (7, generate_text(2)),
            (8, None),
        ],
    )
    deduplicated = as_dicts(drop_near_duplicates(docs.withColumn("kept", lit("mine"))))
    assert sorted((row["doc_id"], row["kept"]) for row in deduplicated) == [
        (5, "mine"),
        (7, "mine"),
        (8, "mine"),
    ]


@pytest.mark.parametrize("shared, spread", [(750, 0.04), (950, 0.02)])
def test_odd_sketches_estimate_high_similarities(spark, shared, spread):
    minhash = MinHash()
    n_unique = (1000 - shared) // 2
    unions = random_odd_uint64(shared, 300, 1000) >> np.uint64(1)
    sketches = [
        minhash.odd_sketches(minhash.samples(sets)).tolist()
        for sets in (unions[:, n_unique:], unions[:, :-n_unique])
    ]
    pairs = make_df(spark, list(zip(*sketches)), "own array<long>, other array<long>")
    estimates = np.array(
        [
            row[0]
            for row in pairs.select(
                minhash.estimate(col("own"), col("other"))
            ).collect()
        ]
    )
    assert estimates.mean() == pytest.approx(shared / 1000, abs=0.01)
    assert estimates.std() < spread and estimates.min() > minhash.min_estimate


def test_parity_bitmaps_keep_all_matches_and_prune_most_non_matches(spark):
    rng, rows = random.Random(0), []
    for seed in range(2000):
        n_shared = rng.choice([3, 12, 30, 110, 115, 900])
        n_left_only = rng.randrange(n_shared // 3 + 1)
        n_right_only = rng.randrange(n_shared // 3 + 1)
        union = random_odd_uint64(
            seed, n_left_only + n_shared + n_right_only
        ) >> np.uint64(1)
        bitmaps = (
            parity_bitmap(union[: n_left_only + n_shared]).tolist(),
            parity_bitmap(union[n_left_only:]).tolist(),
        )
        rows.append((*bitmaps, len(union) + n_shared, n_shared / len(union)))
    pairs = make_df(
        spark, rows, "own array<long>, other array<long>, n long, similarity double"
    )
    candidate_scores = [
        row.similarity
        for row in pairs.filter(
            MinHash().could_link(pairs.own, pairs.other, pairs.n)
        ).collect()
    ]
    assert sum(score >= 0.75 for score in candidate_scores) == sum(
        row[3] >= 0.75 for row in rows
    )
    assert sum(score < 0.7 for score in candidate_scores) < 0.05 * sum(
        row[3] < 0.7 for row in rows
    )
