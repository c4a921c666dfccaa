"""Test the physical plan properties that jobs need to scale to large, skewed tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import make_df, get_physical_plan, session_settings, make_tick
from tickyard.audits import queries as audits
from tickyard.market import bars, quotes
from tickyard.market import queries as market
from tickyard.plans import queries as plans
from tickyard.sources import queries as sources
from tickyard.sources.catalog import read_table
from tickyard.sources.feed import first_responses

SINGLE_SCAN_QUERIES = [
    plans.request_resolve,
    plans.calendar_expand,
    plans.fetch_manifest,
    plans.feed_calendar,
    sources.csv_encode,
    audits.header_drift,
    audits.column_profile,
    audits.daily_count_anomalies,
    market.filled_price_grid,
    market.rolling_vwap,
    market.time_weighted_spread,
    market.realized_volatility,
    market.continuous_futures,
    market.option_chain,
    market.intraday_volume_curve,
    market.daily_tick_summary,
]


@pytest.mark.parametrize("query", SINGLE_SCAN_QUERIES, ids=lambda query: query.__name__)
def test_plan_scans_once_without_python_udfs_joins_or_single_partition(
    spark, sample_dir, query
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert not any(
        node in plan
        for node in ("Python", "InArrow", "InPandas", "SinglePartition", "Join")
    )


def test_time_bars_push_down_filters_and_avoid_sort(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(bars.time_bars(read_table(spark, sample_dir, "ticks")))
    assert "EqualTo(msg_code,T)" in plan and "GreaterThan(price,0.0)" in plan
    assert plan.count("Exchange") == 1 and "Sort" not in plan


def test_responses_per_url_are_limited_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        first_responses(read_table(spark, sample_dir, "feed_responses"), 3)
    )
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_match_quotes_splits_skewed_second_across_tasks(spark, tmp_path):
    rows = [make_tick(volume=n) for n in range(1, 20_000)] + [
        make_tick(log_time=n, msg_code="TB"[n % 2]) for n in range(60)
    ]
    make_df(spark, rows).repartition(4).write.parquet(str(tmp_path / "ticks"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with session_settings(spark, skew_join_conf):
        matched_df = quotes.match_quotes(spark.read.parquet(str(tmp_path / "ticks")))
        assert get_physical_plan(matched_df).count(
            "FileScan"
        ) == 2 and "salt" not in get_physical_plan(matched_df)
        rows = matched_df.withColumn("task", spark_partition_id()).collect()
    hot_rows_per_task = Counter(row.task for row in rows if row.bid_time == 59)
    assert hot_rows_per_task.total() == 19_999 and len(hot_rows_per_task) > 1
