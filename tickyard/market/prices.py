"""Intraday futures price analytics: realized volatility and outlier detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, log, sqrt, when

from tickyard.functions.clock import hour_of_day, slot_start
from tickyard.market.ticks import close_price, filter_futures_trades, n_trades
from tickyard.operators.joins import join_lookup
from tickyard.operators.ordering import with_median
from tickyard.schema import CONTRACT_DAY
from tickyard.workspace import materialize


def realized_volatility(ticks: DataFrame, slot_seconds: int = 300) -> DataFrame:
    """Return each future's daily volatility: the root sum of squared log returns between traded slots' closes."""
    day_window = Window.partitionBy(*CONTRACT_DAY).orderBy("slot")
    close = col("close_price").cast("double")
    log_return = col("move")
    return (
        filter_futures_trades(ticks)
        .groupBy(*CONTRACT_DAY, slot_start(slot_seconds).alias("slot"))
        .agg(close_price())
        .withColumn("move", log(close / lag(close).over(day_window)))
        .groupBy(*CONTRACT_DAY)
        .agg(
            count(log_return).alias("n_returns"),
            sqrt(F.sum(log_return * log_return)).alias("realized_vol"),
            F.max(F.abs(log_return)).alias("max_move"),
        )
    )


def price_spikes(
    ticks: DataFrame, spikes_path: str, threshold_divisor: int = 20, min_trades: int = 3
) -> DataFrame:
    """Return each future's daily spike count and its price range excluding spikes.

    A spike is a trade more than ``median / threshold_divisor`` from the median price of its contract and hour,
    in an hour with at least ``min_trades`` trades. Spikes are written to ``spikes_path`` with that median.
    """
    hour_keys = [*CONTRACT_DAY, "trade_hour"]
    trades = filter_futures_trades(ticks).withColumn("trade_hour", hour_of_day())
    price_levels = with_median(
        trades.groupBy(*hour_keys, "price").agg(n_trades()),
        hour_keys,
        "price",
        "n_trades",
    )
    price = col("price")
    median = col("median")
    is_spike = col("is_spike")
    spike_condition = (col("group_size") >= min_trades) & (
        threshold_divisor * F.abs(price - median) > median
    )
    price_levels = materialize(price_levels.withColumn("is_spike", spike_condition))

    spike_levels = price_levels.filter(is_spike).select(*hour_keys, "price", "median")
    join_lookup(trades, spike_levels, [*hour_keys, "price"]).drop(
        "trade_hour"
    ).write.parquet(spikes_path)
    return price_levels.groupBy(*CONTRACT_DAY).agg(
        F.sum("n_trades").alias("n_trades"),
        F.sum(when(is_spike, col("n_trades")).otherwise(0)).alias("n_spikes"),
        F.min(when(~is_spike, price)).alias("clean_low"),
        F.max(when(~is_spike, price)).alias("clean_high"),
    )
