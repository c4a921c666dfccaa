"""Test all operators and stages on nulls, duplicate rows, column name conflicts and empty input."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text
from tests.support import as_dicts, make_df, get_physical_plan
from tickyard.llm import corpus as corpus_module
from tickyard.llm import queries
from tickyard.llm.decontamination import find_contamination
from tickyard.llm.line_dedup import remove_boilerplate
from tickyard.llm.lm_scoring import score_documents
from tickyard.llm.mixing import mix_sources, compute_temperature_weights
from tickyard.llm.near_dedup import group_near_duplicates
from tickyard.llm.pii import find_personal_data
from tickyard.llm.quality import assess_quality
from tickyard.llm.secret_scan import scan_secrets
from tickyard.llm.substring_dedup import remove_repeated_substrings

BENCHMARK_SCHEMA = "item_id long, text string"
# Operators keyed by the name of one of their output columns.
OPERATORS = {
    "contaminated": lambda docs: find_contamination(
        docs, make_df(docs.sparkSession, [(0, generate_text(1))], BENCHMARK_SCHEMA)
    ),
    "secrets": scan_secrets,
    "n_backoffs": score_documents,
    "in_mix": lambda docs: mix_sources(docs, compute_temperature_weights(docs)),
    "personal_data": find_personal_data,
    "n_removed_lines": remove_boilerplate,
    "n_shingles": group_near_duplicates,
    "kept": assess_quality,
    "n_removed": remove_repeated_substrings,
}
CONFLICTING_COLUMNS = [
    "doc",
    "version",
    "row",
    "line",
    "node",
    "size",
    "weight",
    "salt",
    "offset",
    "start",
    "right_lang",
    "a.b",
]
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (None, generate_text(0), "en", "a", None),
    (1, generate_text(1), None, None, 5),
    (1, generate_text(1), None, None, 5),
    (1, generate_text(2), "en", "b", 5),
    (2, "", "en", "a", 0),
    (-3, generate_text(3, 30_000), "en", "a", 0),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return make_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


@pytest.mark.parametrize("column", OPERATORS)
def test_operator_preserves_rows_and_populates_output_column(odd_docs, column):
    result = OPERATORS[column](odd_docs.withColumn(column, lit("stale")))
    rows = as_dicts(result)
    assert len(set(result.columns)) == len(result.columns)
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        row[:2] for row in EDGE_CASE_ROWS
    )
    assert all(
        row[column] not in (None, "stale")
        and {row[name] for name in CONFLICTING_COLUMNS} == {"mine"}
        for row in rows
    )
    first, second = (row for row in rows if row["text"] == generate_text(1))
    assert first == second


@pytest.mark.parametrize("column", OPERATORS)
def test_empty_input_returns_empty_output(spark, column):
    result = OPERATORS[column](make_df(spark, [], DOCUMENTS_SCHEMA))
    assert column in result.columns and result.collect() == []


@pytest.mark.parametrize(
    "stage, n_rows", list(zip(dict(corpus_pipeline.STAGES).values(), (5, 7, 6, 7, 7)))
)
def test_stages_handle_edge_case_rows(spark, sample_dir, odd_docs, stage, n_rows):
    result = stage(spark, odd_docs, sample_dir)
    assert (
        result.columns[: len(odd_docs.columns)] == odd_docs.columns
        and len(result.collect()) == n_rows
    )
    assert stage(spark, odd_docs.limit(0), sample_dir).collect() == []


def test_sql_operators_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, monkeypatch
):
    plans = []
    original_write_and_read = corpus_module.write_and_read

    def record_plan_and_write(df, *args):
        plans.append(get_physical_plan(df))
        return original_write_and_read(df, *args)

    monkeypatch.setattr(corpus_module, "write_and_read", record_plan_and_write)
    for query in (
        queries.quality_verdicts,
        queries.texts_without_boilerplate,
        queries.source_mix,
    ):
        plans.append(get_physical_plan(query(spark, sample_dir)))
    plans.append(
        get_physical_plan(
            queries.chat_digests(
                corpus_module.read_table(spark, sample_dir, "conversations")
            )
        )
    )
    assert not any(
        node in plan
        for plan in plans
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
