"""Tests for boilerplate removal on small corpora."""

from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from tests.llm.support import index_by_doc_id, make_corpus
from tests.support import as_dicts
from tickyard.llm.line_dedup import (
    find_boilerplate_lines,
    drop_boilerplate,
    remove_boilerplate,
)

TEXTS = [
    "menu\nown\n\npair",
    " menu\r\n\npair\nmenu",
    "menu",
    "own\nown\n",
    "own",
    None,
    "",
]
SITES = ["a", "b", None, "a", "a", "a", "c"]


def test_removes_only_lines_meeting_min_sites(spark):
    cleaned = index_by_doc_id(
        remove_boilerplate(make_corpus(spark, TEXTS, SITES), min_sites=3)
    )
    assert [cleaned[n]["text"] for n in range(7)] == [
        "own\n\npair",
        "\npair",
        "",
        *TEXTS[3:],
    ]
    assert [cleaned[n]["n_removed_lines"] for n in range(7)] == [1, 2, 1, 0, 0, 0, 0]
    assert cleaned[1]["n_chars"] == 5


def test_keeps_first_occurrence_and_drops_emptied_documents(spark):
    cleaned = index_by_doc_id(
        drop_boilerplate(
            make_corpus(spark, TEXTS, SITES), min_sites=3, spare_first=True
        ),
        "text",
    )
    assert cleaned == {0: TEXTS[0], 1: "\npair", 3: TEXTS[3], 4: "own", 5: None, 6: ""}


def test_accepts_custom_site_expression(spark):
    cleaned = remove_boilerplate(
        make_corpus(spark, TEXTS), site=col("doc_id"), min_sites=3
    )
    assert index_by_doc_id(cleaned, "text")[0] == "\npair"


def test_falls_back_to_exact_counts_when_sketch_is_inconclusive(spark):
    site_counts = [50, 990, 998, 999, 1000, 1001, 1010, 5000]
    occurrences = spark.range(1).select(explode(lit(site_counts)).alias("line"))
    occurrences = occurrences.select(
        "line", explode(sequence(lit(1), "line")).alias("site")
    )
    occurrences = occurrences.withColumn("site", xxhash64("line", "site")).repartition(
        4
    )
    actual = {
        row["line"]: row
        for row in as_dicts(
            find_boilerplate_lines(occurrences, min_sites=1000, sketch_bits=7)
        )
    }
    assert {line: row["is_exact"] for line, row in actual.items()} == {
        1000: True,
        1001: True,
        1010: True,
        5000: False,
    }
    assert all(
        row["n_sites"] == line for line, row in actual.items() if row["is_exact"]
    )
