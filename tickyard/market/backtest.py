"""Backtest a momentum strategy on one-minute futures bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    lag,
    lit,
    signum,
    struct,
)

from tickyard.market.bars import time_bars
from tickyard.schema import CONTRACT, FUTURE

LOOKBACKS = (5, 20, 60)


def momentum_backtest(
    ticks: DataFrame, commodities: DataFrame, lookbacks: Sequence[int] = LOOKBACKS
) -> DataFrame:
    """Return daily lots traded, P&L, ``equity`` and ``drawdown`` per listed commodity and ``lookback``.

    At each bar's open, a contract's position is set to the sign of the change in the close over the preceding
    ``lookback`` bars. The current bar is excluded to avoid look-ahead bias. The transaction cost is half a tick
    per lot. All lookbacks are computed in one pass over the bars, with at most one bar per contract and minute.
    """
    if min(lookbacks, default=0) < 1:
        raise ValueError("lookbacks must be positive")
    contract_window = Window.partitionBy(*CONTRACT).orderBy("trade_date", "bar_time")
    open_price = col("open_price").cast("double")
    close_price = col("close_price").cast("double")

    def compute_position(lookback: int, bars_ago: int) -> Column:
        change = lag(close_price, bars_ago + 1).over(contract_window) - lag(
            close_price, bars_ago + 1 + lookback
        ).over(contract_window)
        return coalesce(signum(change).cast("int"), lit(0))

    positions = [
        struct(
            lit(lookback).alias("lookback"),
            compute_position(lookback, 1).alias("old"),
            compute_position(lookback, 0).alias("new"),
        )
        for lookback in sorted(set(lookbacks))
    ]
    open_change = coalesce(open_price - lag(open_price).over(contract_window), lit(0.0))
    cumulative_window = Window.partitionBy("lookback", "comm").orderBy("trade_date")
    return (
        time_bars(ticks.filter(col("contract_type") == FUTURE), 60)
        .select(
            "comm",
            "trade_date",
            open_change.alias("move"),
            array(*positions).alias("rules"),
        )
        .select("comm", "trade_date", "move", inline("rules"))
        .groupBy("lookback", "comm", "trade_date")
        .agg(
            expr("sum(abs(new - old)) AS n_lots"), expr("sum(old * move) AS gross_gain")
        )
        .join(commodities.select("comm", "tick_size"), "comm")
        .withColumn("net_gain", expr("gross_gain - n_lots * tick_size / 2"))
        .withColumn("equity", F.sum("net_gain").over(cumulative_window))
        .withColumn(
            "drawdown",
            greatest(F.max("equity").over(cumulative_window), lit(0.0)) - col("equity"),
        )
        .select(
            "lookback",
            "comm",
            "trade_date",
            "n_lots",
            "gross_gain",
            "net_gain",
            "equity",
            "drawdown",
        )
    )
