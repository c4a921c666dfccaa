"""Trading activity aggregated by day, time of day, contract and sector."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    grouping_id,
    lit,
    map_from_entries,
    row_number,
    signum,
    struct,
    try_element_at,
    when,
)

from tickyard.functions.clock import seconds_to_hhmmss, day_slots, slot_start
from tickyard.functions.weekdays import is_weekday, trade_month
from tickyard.market.ticks import n_trades, notional, total_volume, filter_trades
from tickyard.operators.totals import tick_totals
from tickyard.schema import CONTRACT, CONTRACT_DAY, SORT_KEY
from tickyard.workspace import materialize


def price_cents() -> Column:
    """Return an order-independent price checksum: the sum of integer cents, rounded half away from zero."""
    price = col("price").cast("double")
    return F.sum(
        when(F.abs(price) < 1e9, (price * 100 + signum(price) / 2).cast("long"))
    ).alias("price_cents")


def daily_summary(ticks: DataFrame) -> DataFrame:
    """Return the tick count, volume and price checksum for each weekday, commodity and contract type."""
    return tick_totals(ticks.filter(is_weekday("trade_date")), SORT_KEY, price_cents())


def intraday_volume_curve(ticks: DataFrame, slot_seconds: int = 1800) -> DataFrame:
    """Return each commodity's volume, volume share and cumulative share per time slot, across all dates."""
    commodity_volume = F.sum("total_volume").over(Window.partitionBy("comm"))
    cumulative_volume = F.sum("total_volume").over(
        Window.partitionBy("comm").orderBy("slot")
    )
    return (
        filter_trades(ticks)
        .groupBy("comm", slot_start(slot_seconds).alias("slot"))
        .agg(total_volume())
        .groupBy("comm")
        .agg(
            map_from_entries(collect_list(struct("slot", "total_volume"))).alias(
                "traded"
            )
        )
        .withColumn("slot", explode(day_slots(slot_seconds)))
        .withColumn("total_volume", coalesce(try_element_at("traded", "slot"), lit(0)))
        .select(
            "comm",
            seconds_to_hhmmss(col("slot")).alias("slot_time"),
            "total_volume",
            (col("total_volume") / commodity_volume).alias("volume_share"),
            (cumulative_volume / commodity_volume).alias("cumulative_share"),
        )
    )


def top_contracts(ticks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` contracts by volume, with their share of the day's volume.

    The daily total is aggregated separately so each task can prune to its local top N before the final ranking.
    """
    contract_totals = materialize(
        filter_trades(ticks).groupBy(*CONTRACT_DAY).agg(total_volume(), n_trades())
    )
    day_volumes = contract_totals.groupBy("trade_date").agg(
        F.sum("total_volume").alias("day_volume")
    )
    rank_window = Window.partitionBy("trade_date").orderBy(
        desc("total_volume"), *CONTRACT
    )
    return (
        contract_totals.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(day_volumes, "trade_date")
        .withColumn("volume_share", col("total_volume") / col("day_volume"))
        .select(
            "trade_date", "place", *CONTRACT, "total_volume", "n_trades", "volume_share"
        )
    )


def turnover_rollup(ticks: DataFrame, commodities: DataFrame) -> DataFrame:
    """Roll up trades, volume and turnover by month, sector and commodity. ``detail_level`` 0 is the grand total."""
    rollup_cols = ("trade_month", "sector", "comm")
    return (
        filter_trades(ticks)
        .groupBy("comm", "trade_date")
        .agg(n_trades(), total_volume(), notional())
        .join(commodities, "comm", "left")
        .withColumns(
            {"trade_month": trade_month(), "sector": coalesce("sector", lit("unknown"))}
        )
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("detail_level"),
            F.sum("n_trades").alias("n_trades"),
            F.sum("total_volume").alias("total_volume"),
            count_distinct("trade_date").alias("n_days"),
            F.sum(col("notional") * col("multiplier")).alias("turnover"),
        )
        .select(
            "detail_level",
            *rollup_cols,
            "n_trades",
            "total_volume",
            "n_days",
            "turnover"
        )
    )
