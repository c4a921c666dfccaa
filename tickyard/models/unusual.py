"""Detect anomalous trading days relative to each commodity's own baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    count,
    count_if,
    desc_nulls_last,
    expr,
    lit,
    log,
    log1p,
    median,
    nullif,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from tickyard.functions.weekdays import is_weekday
from tickyard.market.prices import realized_volatility
from tickyard.market.quotes import time_weighted_spread
from tickyard.market.ticks import filter_valid_ticks
from tickyard.schema import ASK, BID, FUTURE, TRADE

MEASURES = ("volume", "spread", "volatility", "trade_share", "bid_share")

_DAY = ["comm", "trade_date"]
_MIN_BASELINE_FRACTION = 0.1
# An overflowed volume field holds the maximum 32-bit integer, which is not a real traded volume.
_OVERFLOW = 2**31 - 1
# Factors that convert median and mean absolute deviations to a standard deviation, assuming normality.
_PER_MEDIAN_DEVIATION = 1.4826
_PER_MEAN_DEVIATION = 1.2533


def daily_patterns(
    ticks: DataFrame, commodities: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Compute the :data:`MEASURES` per listed commodity and business day. Unavailable measures are null.

    ``volume`` is in lots. ``spread``, in units of tick size, and ``volatility`` are medians across futures.
    ``trade_share`` is the fraction of messages that are trades, and ``bid_share`` the fraction of quotes that
    are bids. ``is_thin`` flags dates on which the exchange has under 10% of its median message count, such as
    dates with an early outage or with only misdated ticks.
    """
    msg_code = F.col("msg_code")
    volume = F.col("volume")
    message_stats = (
        filter_valid_ticks(ticks, TRADE, BID, ASK)
        .groupBy(*_DAY)
        .agg(
            count("*").alias("n_messages"),
            F.sum(
                when((msg_code == TRADE) & (volume < _OVERFLOW), volume).otherwise(0)
            ).alias("volume"),
            (count_if(msg_code == TRADE) / count("*")).alias("trade_share"),
            try_divide(count_if(msg_code == BID), count_if(msg_code != TRADE)).alias(
                "bid_share"
            ),
        )
    )
    futures = ticks.filter(F.col("contract_type") == FUTURE)
    spreads = (
        time_weighted_spread(futures)
        .groupBy(*_DAY)
        .agg(median("mean_spread").alias("spread"))
    )
    volatilities = (
        realized_volatility(futures)
        .groupBy(*_DAY)
        .agg(median("realized_vol").alias("volatility"))
    )
    trade_date = F.col("trade_date")
    comm_window = Window.partitionBy("comm")
    is_thin = F.col("n_on_exchange") < _MIN_BASELINE_FRACTION * median(
        "n_on_exchange"
    ).over(comm_window)
    return (
        message_stats.join(spreads, _DAY, "left")
        .join(volatilities, _DAY, "left")
        .filter(is_weekday("trade_date"))
        .join(holidays, trade_date == F.col("holiday_date"), "left_anti")
        .join(commodities.select("comm", "tick_size"), "comm")
        .withColumn(
            "n_on_exchange", F.sum("n_messages").over(Window.partitionBy("trade_date"))
        )
        .withColumn("spread", try_divide("spread", F.abs("tick_size")))
        .select(*_DAY, "n_messages", is_thin.alias("is_thin"), *MEASURES)
    )


def rank_unusual_days(patterns: DataFrame, min_days: int = 10) -> DataFrame:
    """Score each day against its commodity's baseline and add ``day_rank``, most anomalous first.

    Robust z-scores use the median and the median absolute deviation, so outliers do not distort the baseline.
    Volume, spread and volatility are log-transformed, and shares are compared in standard errors so that thin
    days do not stand out by chance. Each measure gets a ``_z`` column; ``score`` is their root mean square and
    ``main_measure`` names the largest in magnitude. Measures observed on fewer than ``min_days`` are excluded.
    """
    comm_window = Window.partitionBy("comm")
    scaled = {
        "volume": log1p("volume"),
        "spread": log1p("spread"),
        "volatility": log(F.col("volatility") + 0.001),
        "trade_share": F.col("trade_share"),
        "bid_share": F.col("bid_share"),
    }
    weights = {
        "trade_share": sqrt("n_messages"),
        "bid_share": sqrt(F.col("n_messages") * (1 - F.col("trade_share"))),
    }
    deviations = {
        f"{n}_z": (col - median(col).over(comm_window)) * weights.get(n, 1)
        for n, col in scaled.items()
    }
    z_scores = {}
    for name in deviations:
        mad_scale = (
            nullif(median(F.abs(name)).over(comm_window), lit(0.0))
            * _PER_MEDIAN_DEVIATION
        )
        scale = coalesce(
            mad_scale, avg(F.abs(name)).over(comm_window) * _PER_MEAN_DEVIATION
        )
        z_score = when(F.col(name) == 0, 0.0).otherwise(try_divide(F.col(name), scale))
        z_scores[name] = when(count(name).over(comm_window) >= min_days, z_score)

    magnitudes = array(
        *(
            struct(F.abs(f"{name}_z").alias("size"), lit(name).alias("name"))
            for name in MEASURES
        )
    )
    score = expr(
        "sqrt(try_divide(aggregate(known, 0D, (sum, z) -> sum + z.size * z.size), size(known)))"
    )
    return (
        patterns.withColumns(deviations)
        .withColumns(z_scores)
        .withColumn(
            "known", F.filter(magnitudes, lambda measure: measure["size"].isNotNull())
        )
        .withColumns({"score": score, "main_measure": array_max("known")["name"]})
        .withColumn(
            "day_rank",
            row_number().over(
                comm_window.orderBy(desc_nulls_last("score"), "trade_date")
            ),
        )
        .drop("known")
    )
