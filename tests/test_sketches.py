"""Test that sketches stay within their error bounds and stratified samples have the exact expected size."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import desc, explode, expr, lit, sequence

from tests import naive
from tests.support import (
    as_dicts,
    assert_same_rows,
    make_df,
    run_sql,
    session_settings,
    make_tick,
)
from tickyard.market.sql import CONTRACT, VALID_TICKS_CTES
from tickyard.sketches import queries, sampling, summaries
from tickyard.sources.sql import TICK_COLUMNS_SQL
from tickyard.workspace import materialize


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        f"""SELECT comm, trade_month, count(*) AS n_rows, count(DISTINCT ({CONTRACT})) AS contracts,
                   count(DISTINCT ({TICK_COLUMNS_SQL})) AS ticks
            FROM (SELECT *, unnest([0, strftime(trade_date, '%Y%m')::INTEGER]) AS trade_month FROM ticks)
            WHERE comm IS NOT NULL AND trade_date IS NOT NULL GROUP BY ALL""",
    ).to_pylist()
    estimates = naive.group_rows(
        as_dicts(queries.approx_distinct_ticks(spark, data_dir)), "comm", "trade_month"
    )
    assert len(estimates) == len(exact_counts)
    for expected in exact_counts:
        [estimate] = estimates[expected["comm"], expected["trade_month"]]
        assert estimate["n_rows"] == expected["n_rows"]
        for name in ("contracts", "ticks"):
            assert abs(estimate[f"approx_{name}"] - expected[name]) <= max(
                2, 0.05 * expected[name]
            )


def test_row_hash_distinguishes_null_positions(spark):
    df = make_df(spark, [("a", None), (None, "a")], "x string, y string")
    assert df.select(summaries.row_hash(["x", "y"])).distinct().count() == 2


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = naive.group_rows(
        run_sql(data_dir, f"WITH {VALID_TICKS_CTES} SELECT * FROM trades").to_pylist(),
        "comm",
        "contract_type",
    )
    estimates = naive.group_rows(
        as_dicts(queries.approx_trade_quantiles(spark, data_dir)),
        "comm",
        "contract_type",
    )
    assert estimates.keys() == groups.keys()
    for key, trades in groups.items():
        rows, n = sorted(estimates[key], key=lambda row: row["pct"]), len(trades)
        assert [(row["pct"], row["n_trades"]) for row in rows] == [
            (pct, n) for pct in (1, 25, 50, 75, 95, 99)
        ]
        for name in ("volume", "price"):
            values = sorted(trade[name] for trade in trades)
            quantiles = [row[f"approx_{name}"] for row in rows]
            assert quantiles == sorted(quantiles) and set(quantiles) <= set(values)
            for row, value in zip(rows, quantiles):
                assert bisect_left(values, value) <= (row["pct"] + 0.5) / 100 * n + 1
                assert bisect_right(values, value) >= (row["pct"] - 0.5) / 100 * n - 1


def check_busiest_levels(estimates: list[dict], trades: list[dict]) -> None:
    key_columns = ("comm", "mth_code", "contract_year", "price")
    totals = Counter(trade["comm"] for trade in trades)
    trades_by_level = naive.group_rows(trades, *key_columns)
    estimates_by_level = naive.group_rows(estimates, *key_columns)
    assert {
        level
        for level, rows in trades_by_level.items()
        if len(rows) >= 0.002 * totals[level[0]]
    } <= estimates_by_level.keys()
    for level, [row] in estimates_by_level.items():
        assert row["n_trades"] == totals[level[0]]
        assert (
            len(trades_by_level[level])
            >= 0.001 * row["n_trades"]
            >= abs(row["approx_trades"] - len(trades_by_level[level]))
        )


def test_busiest_levels_are_within_error_bounds(spark, data_dir):
    trades = run_sql(
        data_dir,
        f"WITH {VALID_TICKS_CTES} SELECT * FROM trades WHERE contract_type = 'F'",
    ).to_pylist()
    check_busiest_levels(
        as_dicts(queries.approx_busiest_price_levels(spark, data_dir)), trades
    )


def test_busiest_levels_when_cardinality_exceeds_sketch_capacity(spark):
    price = expr("float(if(id % 10 = 0, 1 + floor(sqrt(id % 15000) / 2), 100 + id))")
    ticks_df = (
        make_df(spark, [make_tick()])
        .withColumn("id", explode(sequence(lit(0), lit(90_000))))
        .repartition(3)
    )
    ticks_df = ticks_df.withColumn("price", price).drop("id")
    estimates = as_dicts(summaries.busiest_price_levels(ticks_df))
    assert 0 < len(estimates) < 60
    check_busiest_levels(estimates, as_dicts(ticks_df))


def test_sample_has_exact_size_and_preserves_tick_distribution(spark, data_dir):
    ticks = naive.table(data_dir, "ticks")
    sample = as_dicts(queries.stratified_tick_sample(spark, data_dir))
    sample_by_stratum = naive.group_rows(sample, "trade_date", "comm")
    for stratum, rows in naive.group_rows(ticks, "trade_date", "comm").items():
        size = math.ceil(len(rows) / 100)
        assert [row["weight"] for row in sample_by_stratum[stratum]] == [
            len(rows) / size
        ] * size

    def count_occurrences(rows):
        return Counter(
            repr([row[name] for name in ticks[0]]).replace("-0.0,", "0.0,")
            for row in rows
        )

    assert not count_occurrences(sample) - count_occurrences(ticks)
    for key_fn in (
        lambda row: row["msg_code"],
        lambda row: (row["log_time"] or 0) // 10000,
    ):
        count_errors = Counter(map(key_fn, ticks))
        for row in sample:
            count_errors[key_fn(row)] -= row["weight"]
        assert max(map(abs, count_errors.values())) / len(ticks) <= 30 / math.sqrt(
            len(ticks)
        )


def test_sample_depends_on_seed_but_not_on_partitioning(spark, tmp_path):
    pq.write_table(
        make_df(spark, [make_tick(volume=n % 700) for n in range(2000)]).toArrow(),
        tmp_path / "a.parquet",
        100,
    )
    baseline_sample = as_dicts(
        sampling.stratified_sample(spark.read.parquet(str(tmp_path)), ["comm"])
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = spark.read.parquet(str(tmp_path))
        assert df.rdd.getNumPartitions() > 3
        assert_same_rows(sampling.stratified_sample(df, ["comm"]), baseline_sample)
    df.orderBy(desc("volume")).repartition(3).write.parquet(
        str(tmp_path / "_rewritten" / "ticks")
    )
    rewritten_df = spark.read.parquet(str(tmp_path / "_rewritten" / "ticks"))
    assert_same_rows(
        sampling.stratified_sample(rewritten_df, ["comm"]), baseline_sample
    )
    reseeded_sample = as_dicts(sampling.stratified_sample(df, ["comm"], seed=1))
    assert {row["volume"] for row in reseeded_sample} != {
        row["volume"] for row in baseline_sample
    }


def test_duplicates_are_sampled_as_separate_rows(spark):
    df = materialize(
        make_df(
            spark,
            [make_tick(volume=0)] * 5000
            + [make_tick(volume=n) for n in range(1, 5001)],
        )
    )
    assert (
        430
        < sampling.stratified_sample(df, ["comm"], one_in=10)
        .filter("volume = 0")
        .count()
        < 570
    )
