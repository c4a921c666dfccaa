"""Test how the streaming jobs shuffle and partition large micro-batches."""

from tests.support import (
    assert_same_rows,
    make_df,
    record_shuffle_metrics,
    collect_shuffle_metrics,
    make_tick,
)
from tickyard.operators import spreading
from tickyard.schema import TICK_COLUMNS
from tickyard.sources.tick_table import TickTable
from tickyard.streaming import ingest, live
from tickyard.streaming.runner import stream_table


def run_micro_batch(spark, source_dir, rows, start_query) -> None:
    make_df(spark, rows).repartition(3).write.mode("append").parquet(str(source_dir))
    start_query(stream_table(spark, str(source_dir))).awaitTermination()


def test_deduplication_shuffles_ticks_once_and_drops_most_duplicates_map_side(
    spark, tmp_path, monkeypatch
):
    table = TickTable(spark, tmp_path / "ticks")
    rows = [make_tick(volume=n) for n in range(3000)]
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 1000)
    run_micro_batch(
        spark,
        tmp_path / "inbox",
        rows[:1000],
        lambda ticks_df: ingest.store_distinct_ticks(ticks_df, table),
    )
    shuffled_row_counts = record_shuffle_metrics(monkeypatch, table, "write")
    redelivered_rows = [*rows, *rows[-1:] * 3000, make_tick(volume=7, strike=-0.0)]
    run_micro_batch(
        spark,
        tmp_path / "inbox",
        redelivered_rows,
        lambda ticks_df: ingest.store_distinct_ticks(ticks_df, table),
    )
    assert sum(shuffled_row_counts) < 1000 + len(rows) + 20
    assert_same_rows(table.read().select(*TICK_COLUMNS), rows)


def test_trade_reactions_partition_count_scales_with_row_count(
    spark, tmp_path, monkeypatch
):
    reactions = live.TradeReactions(spark, tmp_path / "reactions")
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    partition_counts = record_shuffle_metrics(
        monkeypatch, reactions.table, "append", "numPartitions"
    )
    trades = [
        make_tick(comm=f"C{n}", strike=strike)
        for n in range(300)
        for strike in (0.0, -0.0)
    ]
    for price in (2.0, 1.0, 1.5):
        bids = [
            trade | {"msg_code": "B", "log_time": 83001, "price": price}
            for trade in trades
        ]
        run_micro_batch(
            spark,
            tmp_path / "inbox",
            trades + bids,
            lambda ticks_df: reactions.follow(ticks_df, ticks_df),
        )
    assert min(partition_counts) >= 12 and collect_shuffle_metrics(
        reactions.read(), "numPartitions"
    ) == [9]
    assert (
        reactions.read().select("trade_volume", "n_quotes", "best_bid").collect()
        == [(18, 6, 2.0)] * 300
    )
