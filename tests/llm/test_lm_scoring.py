"""Test Stupid Backoff scoring against a naive ``Counter``-based implementation."""

import math
import random
from collections import Counter

import pytest

from tests.llm.support import index_by_doc_id, make_corpus, tokenize_lowercase
from tickyard.llm.lm_scoring import score_documents


def count_ngrams(text: str | None, order: int) -> Counter:
    words = tokenize_lowercase(text)
    counts = Counter(
        tuple(words[i : i + n])
        for n in range(1, order + 1)
        for i in range(len(words) - n + 1)
    )
    return counts + Counter({(): len(words)})


def naive_score(text: str | None, counts: Counter, order: int) -> float:
    def score(ngram: tuple) -> float:
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    words = tokenize_lowercase(text)
    return sum(
        math.log10(score(tuple(words[max(end - order, 0) : end])))
        for end in range(1, len(words) + 1)
    )


def generate_small_vocabulary_texts(seed: int) -> list:
    rng = random.Random(seed)
    vocab = ["a", "A", "b", "é", "long" * 10, "long" * 10 + "er", *"cdefgh"]
    return [" ".join(rng.choices(vocab, k=rng.randrange(30))) for _ in range(60)] + [
        None,
        " ",
        "unique",
        "a b",
    ] * 2


def test_scores_match_hand_computed_example(spark):
    scores = index_by_doc_id(score_documents(make_corpus(spark, ["a b c", "a b d"])))
    # Using counts from "a b d": "a" is 1 of 3 words, "b" always follows "a", and "c" is unseen after three backoffs.
    assert scores[0]["log10_score"] == pytest.approx(math.log10(1 / 3 * 1 * 0.4**3 / 3))
    assert scores[0]["perplexity"] == pytest.approx((9 / 0.4**3) ** (1 / 3))
    assert (scores[0]["n_words"], scores[0]["n_backoffs"]) == (3, 3)


@pytest.mark.parametrize("order", [1, 4])
def test_scores_use_leave_one_out_counts(spark, order):
    texts = generate_small_vocabulary_texts(order)
    total_counts = sum((count_ngrams(text, order) for text in texts), Counter())
    expected = {
        n: naive_score(text, total_counts - count_ngrams(text, order), order)
        for n, text in enumerate(texts)
    }
    scored = score_documents(
        make_corpus(spark, texts), order, block_bytes=300, ngrams_per_bucket=50
    )
    assert index_by_doc_id(scored, "log10_score") == pytest.approx(expected)


@pytest.mark.parametrize(
    "trusted", [generate_small_vocabulary_texts(1), []], ids=["some", "none"]
)
def test_scores_use_reference_corpus_counts_when_given(spark, trusted):
    texts = generate_small_vocabulary_texts(2)
    counts = sum((count_ngrams(text, 3) for text in trusted), Counter())
    scored = score_documents(
        make_corpus(spark, texts),
        reference=make_corpus(spark, trusted),
        ngrams_per_bucket=50,
    )
    assert index_by_doc_id(scored, "log10_score") == pytest.approx(
        {n: naive_score(t, counts, 3) for n, t in enumerate(texts)}
    )


def test_null_and_empty_texts_have_zero_score_and_null_perplexity(spark):
    scores = index_by_doc_id(score_documents(make_corpus(spark, [None, ""])))
    assert [
        (row["n_words"], row["log10_score"], row["perplexity"])
        for row in scores.values()
    ] == [(0, 0, None)] * 2
