"""Test Pfair source mixing against a naive slot-by-slot scheduler."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.llm.support import index_by_doc_id, make_corpus
from tests.support import as_dicts, make_df, session_settings
from tickyard.llm import queries
from tickyard.llm.mixing import (
    mix_sources,
    schedule_pfair_period,
    compute_temperature_weights,
)


def earliest_deadline_first(sources: list[tuple[int, int]]) -> list[tuple]:
    period = sum(weight for weight, _ in sources)
    slot_counts = Counter()
    order = []
    for slot in range(period):
        eligible = [
            source
            for source in sources
            if slot_counts[source] * period // source[0] <= slot
        ]
        order.append(
            min(
                eligible,
                key=lambda source: (
                    -(-(slot_counts[source] + 1) * period // source[0]),
                    source,
                ),
            )
        )
        slot_counts[order[-1]] += 1
    return order


def assert_fair(order: list, shares: dict):
    slot_counts = Counter()
    for n_slots, source in enumerate(order, 1):
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - share * n_slots) < 1
            for name, share in shares.items()
        )


def get_sources_by_slot(rows: list[dict]) -> list:
    slots = sorted({(row["slot"], row["source"]) for row in rows if row["in_mix"]})
    assert [slot for slot, _ in slots] == list(range(len(slots)))
    return [source for _, source in slots]


def make_corpus_with_sources(spark, doc_counts: dict, partitions: int = 3):
    sources = list(Counter(doc_counts).elements())
    return make_corpus(
        spark, ["x" * (1 + n % 9) for n in range(len(sources))], sources, partitions
    )


def make_weights(spark, weights: dict):
    return make_df(spark, list(weights.items()), "source string, weight long")


@pytest.mark.parametrize(
    "weights", [[1], [50, *[1] * 50], [700, 311, 97, 97, 13, 2, 1]], ids=len
)
def test_period_schedule_matches_earliest_deadline_first(spark, weights):
    sources = [(weight, weights[:i].count(weight)) for i, weight in enumerate(weights)]
    rows = (
        schedule_pfair_period(make_df(spark, sources, "weight long, member long"))
        .orderBy("phase")
        .collect()
    )
    order = [(row["weight"], row["member"]) for row in rows]
    assert order == earliest_deadline_first(sources)
    assert_fair(
        order, {source: Fraction(source[0], sum(weights)) for source in sources}
    )


def test_long_period_is_generated_across_multiple_partitions(spark):
    sources = [(weight, member) for weight in (100, 37, 1) for member in range(30)]
    schedule_df = schedule_pfair_period(
        make_df(spark, sources, "weight long, member long")
    )
    rows = sorted(
        as_dicts(schedule_df.withColumn("task", spark_partition_id())),
        key=lambda row: row["phase"],
    )
    assert [(row["weight"], row["member"]) for row in rows] == earliest_deadline_first(
        sources
    )
    assert len({row["task"] for row in rows}) > 1


def test_every_prefix_respects_weights_until_a_source_is_exhausted(spark):
    docs = make_corpus_with_sources(
        spark, {"web": 600, "books": 60, None: 100, "unlisted": 5, "muted": 5}
    )
    weights = make_weights(
        spark, {"web": 5, "books": 3, None: 2, "muted": 0, "absent": 7}
    )
    rows = as_dicts(mix_sources(docs, weights, block_size=4))
    assert_fair(
        get_sources_by_slot(rows),
        {"web": Fraction(5, 10), "books": Fraction(3, 10), None: Fraction(2, 10)},
    )
    assert Counter(row["source"] for row in rows if row["in_mix"]) == {
        "web": 104,
        "books": 60,
        None: 40,
    }
    assert len({row["position"] for row in rows} - {None}) == 760
    assert {row["source"] for row in rows if row["position"] is None} == {
        "unlisted",
        "muted",
    }


def test_exhausted_source_within_max_shortfall_does_not_truncate_mix(spark):
    docs = make_corpus_with_sources(spark, {"web": 900, "note": 1})
    weights = make_weights(spark, {"web": 199, "note": 1})
    assert mix_sources(docs, weights, block_size=1).filter("in_mix").count() == 901
    assert (
        mix_sources(docs, weights, block_size=1, max_shortfall=0)
        .filter("in_mix")
        .count()
        < 400
    )


def test_blocks_support_custom_size_expression(spark):
    docs = make_corpus_with_sources(spark, {"a": 80, "b": 80})
    rows = as_dicts(
        mix_sources(
            docs, make_weights(spark, {"a": 1, "b": 1}), 20, col("n_chars")
        ).orderBy("position")
    )
    cumulative_chars = Counter()
    for row in rows:
        assert row["block"] == cumulative_chars[row["source"]] // 20 == row["slot"] // 2
        cumulative_chars[row["source"]] += row["n_chars"]


def test_order_depends_on_seed_but_not_partitioning(spark):
    def get_positions(partitions: int, seed: int) -> dict:
        docs = make_corpus_with_sources(spark, {"a": 50, "b": 30}, partitions)
        with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
            return index_by_doc_id(
                mix_sources(docs, make_weights(spark, {"a": 2, "b": 1}), seed=seed),
                "position",
            )

    assert get_positions(1, 0) == get_positions(9, 0) != get_positions(1, 1)


def test_temperature_flattens_weights(spark):
    weights = compute_temperature_weights(
        make_corpus_with_sources(spark, {"a": 400, "b": 100, None: 1}), levels=8
    )
    assert dict(weights.collect()) == {"a": 8, "b": 4, None: 1}


def test_sample_document_mix_matches_target_shares(spark, sample_dir):
    rows = as_dicts(queries.source_mix(spark, sample_dir))
    assert_fair(
        get_sources_by_slot(rows), {row["source"]: row["target_share"] for row in rows}
    )
    assert (
        len({row["position"] for row in rows})
        == len(rows)
        < 2 * sum(row["in_mix"] for row in rows)
    )
