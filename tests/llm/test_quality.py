"""Test quality rules against hand-computed cases and the sample dataset's labels."""

import math

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    index_by_doc_id,
    make_corpus,
    generate_text,
    read_table_rows,
)
from tickyard.llm import queries
from tickyard.llm.quality import (
    assess_quality,
    jensen_shannon_distance,
    build_language_profiles,
)


def test_base_metrics(spark):
    metrics = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    unique_words = " ".join(f"{n:02}" for n in range(40))
    cases = {
        None: (0, 0, 0, 0, 0, True),
        " \t\n\n \n \n": (0, 0, 0, 0, 0, True),
        "é😀 <a>\x0b# |": (3, 8, 4, 0, 0, True),
        "x\nx\nx \nx": (4, 4, 0, 2, 0, True),
        "a a a a a": (5, 5, 0, 0, 0, True),
        "a a a a a a b": (7, 7, 0, 0, 6, True),
        f"a b c d e {unique_words} a b c d e": (50, 90, 0, 0, 10, False),
        f"a b c d e {unique_words[3:]} a b c d e": (49, 88, 0, 0, 10, True),
        "go on " * 100_000: (200_000, 400_000, 0, 0, 200_000, True),
    }
    actual = index_by_doc_id(assess_quality(make_corpus(spark, list(cases))))
    assert [
        tuple(actual[n][name] for name in metrics) for n in range(len(cases))
    ] == list(cases.values())


@pytest.mark.parametrize(
    "shares, reference, distance",
    [
        ([0.5, 0.5], [0.5, 0.5], 0),
        ([1.0, 0.0], [0.0, 1.0], 1),
        ([1.0, 0.0], [0.5, 0.5], math.sqrt(0.311278124459)),
    ],
)
def test_jensen_shannon_distance(spark, shares, reference, distance):
    actual = (
        spark.range(1)
        .select(jensen_shannon_distance(lit(shares), lit(reference)))
        .first()[0]
    )
    assert actual == pytest.approx(distance)


def test_rejects_language_profile_outliers_unless_too_short(spark):
    profiles_df = build_language_profiles(
        make_corpus(spark, [generate_text(n, 200) for n in range(40)]), n_common=8
    )
    keywords = [word for word in generate_text("list", 400).split() if len(word) > 3]
    texts = [
        generate_text("fine", 200),
        generate_text("loud", 200).upper(),
        " ".join(keywords),
        " ".join(keywords[:15]).upper(),
    ]
    docs_df = make_corpus(spark, texts)
    assert index_by_doc_id(assess_quality(docs_df, profiles_df), "reason") == dict(
        enumerate([None, "character_classes", "common_words", None])
    )
    null_lang_docs = index_by_doc_id(
        assess_quality(
            docs_df.withColumn("lang", lit(None).cast("string")), profiles_df
        )
    )
    assert all(
        row["kept"] and row["class_distance"] is None for row in null_lang_docs.values()
    )


def test_language_profiles_count_every_word(spark):
    profile = build_language_profiles(
        make_corpus(spark, ["b a a", "a c b", None]), n_common=2, min_words=1
    ).first()
    assert profile["common_words"] == ["a", "b"]
    assert profile["word_shares"] == pytest.approx([3 / 6, 2 / 6, 1 / 6])
    assert profile["class_shares"] == pytest.approx([0, 0, 0, 0, 0, 0, 0.4, 0.6])


def test_sample_documents(spark, sample_dir):
    verdicts = index_by_doc_id(queries.quality_verdicts(spark, sample_dir))
    kept_by_label = {0: [], 1: [], None: []}
    for label in read_table_rows(sample_dir, "labels"):
        if not verdicts[label["doc_id"]]["base_failed"]:
            kept_by_label[label["quality"]].append(verdicts[label["doc_id"]]["kept"])
    assert sum(kept_by_label[1]) >= 0.99 * len(kept_by_label[1]) and sum(
        kept_by_label[0]
    ) <= 0.15 * len(kept_by_label[0])
