"""Resample trades by time or by volume.

Trades are aggregated before window functions are applied, which bounds partition size regardless of trading
activity: at most one row per second for a contract-day, and one row per day or block for a contract's history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    min_by,
    sequence,
    when,
)

from tickyard.functions.clock import seconds_to_hhmmss, second_of_day, slot_start
from tickyard.functions.weekdays import is_weekday, previous_weekday
from tickyard.market.ticks import (
    close_price,
    n_trades,
    notional,
    ohlc,
    total_volume,
    filter_trades,
    vwap,
)
from tickyard.operators.multisets import COPIES_PER_CHUNK, count_copies
from tickyard.operators.ordering import with_total_before
from tickyard.schema import CONTRACT, CONTRACT_DAY
from tickyard.workspace import materialize_with, get_shuffle_partitions


def time_bars(ticks: DataFrame, bar_seconds: int = 60) -> DataFrame:
    """Return each contract's OHLCV bars for every time slot with a trade. ``bar_time`` is the slot start."""
    return (
        filter_trades(ticks)
        .groupBy(*CONTRACT_DAY, slot_start(bar_seconds).alias("bar_time"))
        .agg(*ohlc(), n_trades(), total_volume(), vwap())
        .withColumn("bar_time", seconds_to_hhmmss(col("bar_time")))
    )


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Return each contract's weekday bars, with the log return since the previous weekday and close-to-peak ratio."""
    contract_window = Window.partitionBy(*CONTRACT).orderBy("trade_date")
    close = col("close_price").cast("double")
    is_consecutive = lag("trade_date").over(contract_window) == previous_weekday(
        "trade_date"
    )
    return (
        filter_trades(ticks)
        .filter(is_weekday("trade_date"))
        .groupBy(*CONTRACT_DAY)
        .agg(*ohlc(), total_volume(), vwap())
        .withColumns(
            {
                "log_return": when(
                    is_consecutive, log(close / lag(close).over(contract_window))
                ),
                "peak_ratio": close / F.max(close).over(contract_window),
            }
        )
    )


def volume_bars(
    ticks: DataFrame, bar_volume: int = 500, max_run: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Resample each contract's full history into bars of about ``bar_volume`` lots, without splitting trades.

    A trade's bar is determined by the cumulative volume before it. Identical trades are run-length encoded,
    and each run is allocated to bars arithmetically, without being expanded into individual rows. Runs of more
    than ``max_run`` trades are split across tasks.
    """
    if bar_volume < 1:
        raise ValueError("bar_volume must be positive")
    sort_cols = ["log_time", "price", "volume"]
    runs, metrics = materialize_with(
        count_copies(filter_trades(ticks).select(*CONTRACT_DAY, *sort_cols)),
        copies=F.max("copies"),
    )
    runs = runs.withColumns({"lots": expr("copies * volume"), "block": slot_start(900)})
    runs = with_total_before(runs, "lots", CONTRACT, ["trade_date", "block"], sort_cols)
    if (metrics["copies"] or 0) > max_run:
        runs = _split_long_runs(runs, max_run)

    def first_value(name: str) -> Column:
        return min_by(name, "total_before")

    return (
        _split_runs_by_bar(runs, bar_volume)
        .groupBy(*CONTRACT, "bar_no")
        .agg(
            first_value("trade_date").alias("first_date"),
            first_value("log_time").alias("first_time"),
            first_value("price").alias("open_price"),
            max_by("price", "total_before").alias("close_price"),
            F.sum("n_trades").alias("n_trades"),
            total_volume(),
            vwap(),
        )
    )


def _split_long_runs(runs: DataFrame, max_run: int) -> DataFrame:
    """Split long runs into chunks and repartition them to avoid skew, since one run can span many bars."""
    chunk_offset = col("skipped")
    return (
        runs.withColumn(
            "skipped", explode(sequence(lit(0), col("copies") - 1, lit(max_run)))
        )
        .withColumn("total_before", col("total_before") + chunk_offset * col("volume"))
        .withColumn("copies", least(col("copies") - chunk_offset, lit(max_run)))
        .repartition(
            get_shuffle_partitions(runs.sparkSession), *CONTRACT, "total_before"
        )
    )


def _split_runs_by_bar(runs: DataFrame, bar_volume: int) -> DataFrame:
    """Split each run of identical trades into one row per bar, with its ``n_trades`` and total ``volume``."""
    size = f"{bar_volume:d}L"
    last_piece = f"least(copies - 1, (total_before + (copies - 1) * volume) div {size} - total_before div {size})"
    # Small trades fill consecutive bars; trades of at least ``bar_volume`` each fall in a different bar.
    bar_no = f"(total_before + piece * greatest(volume, {size})) div {size}"

    def count_trades_before(bar: str) -> str:
        return f"least(copies, (greatest({bar} * {size} - total_before, 0) + volume - 1) div volume)"

    return (
        runs.withColumn("piece", expr(f"explode(sequence(0, {last_piece}))"))
        .withColumn("bar_no", expr(bar_no))
        .withColumn(
            "n_trades",
            expr(
                f"{count_trades_before('(bar_no + 1)')} - {count_trades_before('bar_no')}"
            ),
        )
        .withColumn("volume", expr("n_trades * volume"))
    )


def filled_price_grid(ticks: DataFrame, slot_seconds: int = 900) -> DataFrame:
    """Forward-fill each contract's last price, with its age, over the slots from a day's first trade to its last."""
    day_window = Window.partitionBy(*CONTRACT_DAY).orderBy("traded_slot")
    traded_slot = col("traded_slot")
    slot = col("slot")
    return (
        filter_trades(ticks)
        .groupBy(*CONTRACT_DAY, slot_start(slot_seconds).alias("traded_slot"))
        .agg(n_trades(), close_price(), F.max(second_of_day()).alias("last_second"))
        .withColumn(
            "until",
            coalesce(lead(traded_slot).over(day_window) - slot_seconds, traded_slot),
        )
        .withColumn("slot", explode(sequence(traded_slot, "until", lit(slot_seconds))))
        .select(
            *CONTRACT_DAY,
            seconds_to_hhmmss(slot).alias("slot_time"),
            when(slot == traded_slot, col("n_trades")).otherwise(0).alias("n_trades"),
            col("close_price").alias("last_price"),
            (slot + slot_seconds - col("last_second")).alias("age_seconds"),
        )
    )


def rolling_vwap(ticks: DataFrame, period_seconds: int = 300) -> DataFrame:
    """Return the trade count, volume and VWAP over the trailing ``period_seconds`` for each second with a trade."""
    trailing_window = (
        Window.partitionBy(*CONTRACT_DAY)
        .orderBy("second")
        .rangeBetween(1 - period_seconds, 0)
    )
    return (
        filter_trades(ticks)
        .groupBy(*CONTRACT_DAY, "log_time")
        .agg(n_trades(), total_volume(), notional())
        .withColumn("second", second_of_day())
        .withColumns(
            {
                name: F.sum(name).over(trailing_window)
                for name in ("n_trades", "total_volume", "notional")
            }
        )
        .selectExpr(
            *CONTRACT_DAY,
            "log_time",
            "n_trades",
            "total_volume",
            "notional / total_volume AS vwap",
        )
    )
