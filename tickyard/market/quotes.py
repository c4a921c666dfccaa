"""Quote analytics: as-of joins of trades to quotes, bid-ask spreads and order flow imbalance.

Ticks are pre-aggregated to one row per contract and second, so the size of a contract-day window partition
is bounded by the number of seconds in a day rather than the number of ticks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    last,
    lead,
    lit,
    signum,
    try_divide,
    when,
)

from tickyard.functions.clock import hour_of_day, second_of_day
from tickyard.market.ticks import filter_valid_ticks, filter_trades
from tickyard.operators.spreading import group_by_split, tasks_for_rows
from tickyard.schema import ASK, BID, CONTRACT_DAY, TRADE

CONTRACT_SECOND = (*CONTRACT_DAY, "log_time")


def best_quotes() -> list[Column]:
    """Return aggregate expressions for the highest ``bid`` and the lowest ``ask``."""
    code, price = F.col("msg_code"), F.col("price")
    return [
        F.max(when(code == BID, price)).alias("bid"),
        F.min(when(code == ASK, price)).alias("ask"),
    ]


def spread_contract_days(rows: DataFrame, tasks: int) -> DataFrame:
    """Repartition into ``tasks`` partitions by a new ``shard`` column, a hash of the contract-day key.

    Aggregations and windows that include ``shard`` reuse this partitioning. Partitioning directly by the float
    ``strike`` would not satisfy a window's required distribution, so Spark would shuffle again.
    """
    return rows.withColumn("shard", F.hash(*CONTRACT_DAY)).repartition(tasks, "shard")


def traded_seconds(ticks: DataFrame, horizon_seconds: int | None = None) -> DataFrame:
    """Return the ``high_price`` and prevailing quotes for each contract and second with a trade.

    ``bid_time``, ``bid_price``, ``ask_time`` and ``ask_price`` come from earlier seconds of the same day.
    If ``horizon_seconds`` is set, ``later_bid`` and ``later_ask`` hold the quotes prevailing that many seconds
    later, or at the end of the day if that comes first.
    """
    day_window = Window.partitionBy("shard", *CONTRACT_DAY)
    preceding_window = day_window.orderBy("log_time").rowsBetween(
        Window.unboundedPreceding, -1
    )
    quote_cols = {}
    for side in ("bid", "ask"):
        quoted_at = when(F.col(side).isNotNull(), F.col("log_time"))
        quote_cols[f"{side}_time"] = F.max(quoted_at).over(preceding_window)
        quote_cols[f"{side}_price"] = last(side, ignorenulls=True).over(
            preceding_window
        )
        if horizon_seconds is not None:
            ordered_window = day_window.orderBy(second_of_day())
            horizon_window = ordered_window.rangeBetween(
                Window.unboundedPreceding, horizon_seconds - 1
            )
            quote_cols[f"later_{side}"] = last(side, ignorenulls=True).over(
                horizon_window
            )
    n_partitions = tasks_for_rows(ticks.sparkSession, ticks.count())
    return (
        group_by_split(
            filter_valid_ticks(ticks, TRADE, BID, ASK),
            n_partitions,
            CONTRACT_DAY,
            "log_time",
        )
        .agg(
            *best_quotes(),
            F.max(when(F.col("msg_code") == TRADE, F.col("price"))).alias("high_price"),
        )
        .transform(spread_contract_days, n_partitions)
        .groupBy("shard", *CONTRACT_SECOND)
        .agg(
            F.max("bid").alias("bid"),
            F.min("ask").alias("ask"),
            F.max("high_price").alias("high_price"),
        )
        .withColumns(quote_cols)
        .filter(F.col("high_price").isNotNull())
        .drop("shard", "bid", "ask")
    )


def match_quotes(ticks: DataFrame) -> DataFrame:
    """As-of join each trade to the latest bid and ask from an earlier second of the same day.

    The as-of lookup runs on per-second aggregates. Trades are then equi-joined to the result on contract and
    second, which lets adaptive query execution split skewed partitions.
    """
    trades = filter_trades(ticks).select(*CONTRACT_SECOND, "price", "volume")
    return trades.join(
        traded_seconds(ticks).drop("high_price"), list(CONTRACT_SECOND), "left"
    )


def trading_costs(ticks: DataFrame, horizon_seconds: int = 300) -> DataFrame:
    """Decompose each commodity's daily ``effective_spread`` into ``realized_spread`` and ``price_impact``.

    The effective spread is twice a trade's distance from the mid price. Price impact is the component due to the
    mid moving in the trade's direction over ``horizon_seconds``. All three are volume-weighted averages over
    trades with an uncrossed bid and ask at both the trade time and the horizon.
    """
    totals = count("*").alias("n"), F.sum("volume").alias("lots")
    price_levels = filter_trades(ticks).groupBy(*CONTRACT_SECOND, "price").agg(*totals)
    has_valid_quotes = expr("bid_price <= ask_price AND later_bid <= later_ask")
    price = F.col("price").cast("double")
    lots = when(has_valid_quotes, F.col("lots"))
    mid = expr("(double(bid_price) + ask_price) / 2")
    later_mid = expr("(double(later_bid) + later_ask) / 2")
    costs = {
        "effective_spread": price - mid,
        "realized_spread": price - later_mid,
        "price_impact": later_mid - mid,
    }
    return (
        price_levels.join(
            traded_seconds(ticks, horizon_seconds), list(CONTRACT_SECOND), "left"
        )
        .groupBy("comm", "trade_date")
        .agg(
            F.sum("n").alias("n_trades"),
            F.sum(when(has_valid_quotes, F.col("n")).otherwise(0)).alias("n_measured"),
            F.sum(lots.otherwise(0)).alias("measured_volume"),
            *(
                (F.sum(2 * signum(price - mid) * lots * diff) / F.sum(lots)).alias(col)
                for col, diff in costs.items()
            ),
        )
    )


def time_weighted_spread(ticks: DataFrame) -> DataFrame:
    """Compute each contract's daily mean bid-ask spread, weighting each top-of-book state by its duration."""
    day_window = Window.partitionBy(*CONTRACT_DAY).orderBy("second")
    bid, ask = (
        last(side, ignorenulls=True).over(day_window).cast("double")
        for side in ("bid", "ask")
    )
    spread = F.col("spread")
    duration = F.col("lasted")
    quoted_seconds = F.sum(when(spread >= 0, duration).otherwise(0))
    return (
        filter_valid_ticks(ticks, BID, ASK)
        .groupBy(*CONTRACT_DAY, second_of_day().alias("second"))
        .agg(*best_quotes())
        .withColumns(
            {
                "spread": ask - bid,
                "lasted": coalesce(
                    lead("second").over(day_window) - F.col("second"), lit(0)
                ),
            }
        )
        .groupBy(*CONTRACT_DAY)
        .agg(
            quoted_seconds.alias("quoted_seconds"),
            F.sum(when(spread < 0, duration).otherwise(0)).alias("crossed_seconds"),
            try_divide(
                F.sum(when(spread >= 0, spread * duration)), quoted_seconds
            ).alias("mean_spread"),
        )
    )


def order_flow_imbalance(ticks: DataFrame) -> DataFrame:
    """Compute each commodity's hourly buy, sell and unclassified volume, and the resulting imbalance.

    Trades above the prevailing mid price are classified as buys and trades below it as sells.
    """
    price_levels = (
        filter_trades(ticks)
        .groupBy(*CONTRACT_SECOND, "price")
        .agg(F.sum("volume").alias("volume"))
    )
    side = expr(
        "coalesce(signum(2 * double(price) - (double(bid_price) + ask_price)), 0)"
    )
    volume_aggs = (
        F.sum(when(F.col("side") == sign, F.col("volume")).otherwise(0)).alias(name)
        for name, sign in (("buy_volume", 1), ("sell_volume", -1), ("other_volume", 0))
    )
    return (
        price_levels.join(traded_seconds(ticks), list(CONTRACT_SECOND), "left")
        .withColumn("side", side)
        .groupBy("comm", "trade_date", hour_of_day().alias("trade_hour"))
        .agg(*volume_aggs)
        .withColumn(
            "imbalance",
            expr("try_divide(buy_volume - sell_volume, buy_volume + sell_volume)"),
        )
    )
