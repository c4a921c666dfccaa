"""Compare corpus queries that have a SQL equivalent against DuckDB on the sample tables."""

import pytest

from tests.llm.support import run_sql
from tests.support import assert_same_rows
from tickyard.llm import queries, sql
from tickyard.llm.corpus import read_table


def conversation_digests(spark, data_dir):
    return queries.chat_digests(read_table(spark, data_dir, "conversations"))


SQL_BY_QUERY = {
    queries.quality_verdicts: sql.BASE_QUALITY_MEASURES,
    queries.texts_without_boilerplate: sql.TEXTS_WITHOUT_BOILERPLATE,
    queries.backoff_scores: sql.TRIGRAM_BACKOFF_SCORES,
    conversation_digests: sql.CONVERSATION_DIGESTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, sample_dir, query):
    expected = run_sql(sample_dir, SQL_BY_QUERY[query])
    assert_same_rows(query(spark, sample_dir).select(expected.column_names), expected)
