"""Test how the as-of join of trades to prevailing quotes is partitioned."""

from tests.support import make_df, collect_shuffle_metrics, get_physical_plan, make_tick
from tickyard.market import quotes
from tickyard.operators import spreading


def test_traded_seconds_sizes_partitions_by_row_count_not_input_splits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    order_book = [("B", 1.0, 0.0), ("B", 2.0, -0.0), ("A", 3.0, 0.0), ("A", 4.0, -0.0)]
    day_ticks = [
        make_tick(),
        *(
            make_tick(log_time=82959, msg_code=code, price=price, strike=strike)
            for code, price, strike in order_book
        ),
    ]
    input_df = make_df(
        spark, [row | {"comm": f"C{n}"} for n in range(200) for row in day_ticks]
    )
    input_df.repartition(3).write.parquet(str(tmp_path / "ticks"))
    ticks_df = spark.read.parquet(str(tmp_path / "ticks"))
    assert (
        "Aggregate"
        not in get_physical_plan(quotes.traded_seconds(ticks_df)).rpartition(
            "Exchange"
        )[2]
    )
    assert collect_shuffle_metrics(
        quotes.traded_seconds(ticks_df), "numPartitions"
    ) == [10, 10]
    assert (
        quotes.match_quotes(ticks_df)
        .select("bid_time", "bid_price", "ask_price")
        .collect()
        == [(82959, 2, 3)] * 200
    )
