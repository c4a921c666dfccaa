"""Tests for map-side aggregation of term counts."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tickyard.llm.batches import map_chunks, summed_counts


@pytest.mark.parametrize("max_terms", [0, 12, 1000])
def test_counts_are_exact_for_any_flush_threshold(max_terms):
    rng = np.random.default_rng(0)
    batches = [
        {"term": 2**62 + rng.integers(0, 30, size), "n": rng.integers(1, 9, size)}
        for size in [0, 5, 8] * 9
    ]

    def count_terms(tables):
        return Counter(
            term
            for table in tables
            for term in np.repeat(table["term"], table["n"]).tolist()
        )

    aggregated = list(summed_counts(batches, max_terms))
    assert count_terms(aggregated) == count_terms(batches)
    assert max(len(batch["term"]) for batch in aggregated) <= max_terms + 8


def test_task_emits_one_row_per_term_across_chunks(spark):
    def count_rows(chunk):
        yield {"term": np.array([7]), "n": np.array([len(chunk)])}

    texts = spark.range(100, numPartitions=2).select(lit("word").alias("text"))
    counts = map_chunks(
        texts, count_rows, "term long, n long", chunk_bytes=8, combine=summed_counts
    )
    assert counts.collect() == [(7, 50), (7, 50)]
