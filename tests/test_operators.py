"""Test the general-purpose operators on skewed inputs, where one key holds most of the rows."""

from collections import Counter
from itertools import accumulate
from statistics import median

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    as_dicts,
    assert_same_rows,
    make_df,
    get_physical_plan,
    session_settings,
)
from tickyard.operators import joins, multisets, ordering
from tickyard.operators.components import connected_components

SKEWED_KEYS = ["hot"] * 3000 + [None] * 20 + [f"key{n}" for n in range(1500)]
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def facts(spark):
    return make_df(
        spark,
        [(key, n % 7) for n, key in enumerate(SKEWED_KEYS)],
        "key string, value int",
    ).repartition(16)


@pytest.fixture
def lookup(spark):
    return make_df(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("key5", 4), ("absent", 5)],
        "key string, label int",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_shuffle_fallback_matches_broadcast_join(spark, facts, lookup, how):
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        broadcast_df, shuffle_df = (
            joins.join_lookup(facts, lookup, ["key"], how, limit)
            for limit in (1000, 10)
        )
        assert "Broadcast" in get_physical_plan(
            broadcast_df
        ) and "Broadcast" not in get_physical_plan(shuffle_df)
        assert_same_rows(shuffle_df, broadcast_df)
    assert (
        broadcast_df.count()
        == {"inner": 6021, "left": 7520, "left_semi": 3021, "left_anti": 1499}[how]
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, facts, lookup):
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        joined_rows = as_dicts(
            joins.salted_join(facts, lookup, ["key"]).withColumn(
                "task", spark_partition_id()
            )
        )
    assert len({row["task"] for row in joined_rows if row["key"] == "hot"}) > 2


def test_expand_copies_restores_rows_and_distributes_hot_key(facts):
    expanded_df = multisets.expand_copies(
        multisets.count_copies(facts.select("key")), chunk=100
    )
    rows = as_dicts(expanded_df.withColumn("task", spark_partition_id()))
    assert Counter(row["key"] for row in rows) == Counter(SKEWED_KEYS)
    assert sorted(row["copy_no"] for row in rows if row["key"] == "hot") == list(
        range(3000)
    )
    assert len({row["task"] for row in rows if row["key"] == "hot"}) > 1


def test_row_numbers_have_no_gaps(facts):
    rows = as_dicts(ordering.with_row_numbers(facts, ["key"]))
    assert Counter((row["key"], row["row_no"]) for row in rows) == Counter(
        (key, row_no)
        for key, size in Counter(SKEWED_KEYS).items()
        for row_no in range(size)
    )


def test_running_totals_span_blocks(spark):
    values = [n * n % 11 for n in range(300)]
    schema = "key string, block int, n int, value int"
    df = make_df(
        spark, [("a", n // 40, n, value) for n, value in enumerate(values)], schema
    )
    totals_df = ordering.with_total_before(
        df.repartition(5), "value", ["key"], ["block"], ["n"]
    )
    assert [row.total_before for row in totals_df.orderBy("n").collect()] == [
        0,
        *accumulate(values[:-1]),
    ]


def test_computes_medians_from_frequency_table(spark):
    groups = {
        "odd": [1, 1, 5],
        "even": [1, 2, 2, 8],
        "split": [1, 1, 4, 4],
        "single": [7],
    }
    frequencies = [
        (key, value, count)
        for key, values in groups.items()
        for value, count in Counter(values).items()
    ]
    actual_df = ordering.with_median(
        make_df(spark, frequencies, "key string, value int, n bigint"),
        ["key"],
        "value",
        "n",
    )
    assert dict(actual_df.select("key", "median").collect()) == {
        key: median(values) for key, values in groups.items()
    }


def test_connected_components_handles_long_chains(spark):
    chain = [n * 17 % 41 for n in range(41)]
    edges = [*zip(chain, chain[1:]), (50, 51), (52, 51)]
    edges_df = make_df(
        spark, edges + [(b, a) for a, b in edges], "node int, neighbour int"
    )
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        chain, 0
    ) | dict.fromkeys((50, 51, 52), 50)
    assert connected_components(edges_df.limit(0)).count() == 0
