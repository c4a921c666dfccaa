"""Which ticks the analytics trust, and the aggregates they share."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, min_by, when

from tickyard.functions.clock import has_valid_time
from tickyard.schema import FUTURE, REQUIRED_COLUMNS, TRADE


def filter_valid_ticks(ticks: DataFrame, *msg_codes: str) -> DataFrame:
    """Ticks of the given kinds that have no null, a valid time, and a finite positive price and volume."""
    price = col("price")
    plausible = (
        has_valid_time()
        & (price > lit(0).cast("float"))
        & (price < lit(math.inf).cast("float"))
    )
    complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS))
    return ticks.filter(
        col("msg_code").isin(*msg_codes) & complete & plausible & (col("volume") > 0)
    )


def filter_trades(ticks: DataFrame) -> DataFrame:
    """The sound trades."""
    return filter_valid_ticks(ticks, TRADE)


def filter_futures_trades(ticks: DataFrame) -> DataFrame:
    """The sound trades in futures."""
    return filter_trades(ticks).filter(col("contract_type") == FUTURE)


def trade_sort_key(time: str = "log_time", price: str = "price") -> Column:
    """One double that orders sound trades by time, then price.

    The logarithms of positive 32-bit floats span less than 256 and lie further apart than this sum's
    rounding step. Unlike a struct, a double keeps aggregations hash-based instead of sorting the ticks.
    """
    return expr(f"{time} * 256D + ln({price})")


def open_price() -> Column:
    """The first price among trades of one day."""
    return min_by("price", trade_sort_key()).alias("open_price")


def close_price(among: Column | None = None) -> Column:
    """The last price among trades of one day, or among those of them that meet a condition."""
    order = trade_sort_key() if among is None else when(among, trade_sort_key())
    return max_by("price", order).alias("close_price")


def ohlc() -> list[Column]:
    """Open, high, low and close of trades of one day."""
    return [
        open_price(),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        close_price(),
    ]


def n_trades() -> Column:
    """The number of trades."""
    return count("*").alias("n_trades")


def total_volume() -> Column:
    """The lots traded."""
    return F.sum("volume").alias("total_volume")


def notional() -> Column:
    """The sum of price times volume, in double precision."""
    return expr("sum(double(price) * volume)").alias("notional")


def vwap() -> Column:
    """The volume-weighted mean price."""
    return expr("sum(double(price) * volume) / sum(volume)").alias("vwap")
