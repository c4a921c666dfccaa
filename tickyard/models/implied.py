"""Black-76 implied volatility from traded option prices."""

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit, pandas_udf, when

from tickyard.functions import black76
from tickyard.market.ticks import filter_trades, vwap
from tickyard.schema import CALL, CONTRACT_DAY, DELIVERY_MONTH, FUTURE, PUT
from tickyard.workspace import ship_package

DAYS_PER_YEAR = 365


def _solve_implied_vol(
    future: pd.Series, strike: pd.Series, years: pd.Series, target: pd.Series
) -> pd.Series:
    return pd.Series(
        black76.implied_vol(
            *(series.to_numpy(float) for series in (future, strike, years, target))
        )
    )


def implied_volatility(ticks: DataFrame, expiries: DataFrame) -> DataFrame:
    """Compute each unexpired option's daily VWAP, its underlying future's VWAP and its Black-76 implied volatility.

    ``implied_vol`` is null if the time value is negligible or no volatility from 1% to 500% matches the price.
    """
    ship_package(ticks.sparkSession)
    contract_type = col("contract_type")
    strike = col("strike").cast("double")
    future = col("future_price")
    is_future = (contract_type == FUTURE) & (strike == 0)
    is_option = contract_type.isin(CALL, PUT) & (strike > 0) & (strike < math.inf)
    delivery_month_window = Window.partitionBy(*DELIVERY_MONTH, "trade_date")

    intrinsic_value = greatest(
        when(contract_type == CALL, future - strike).otherwise(strike - future),
        lit(0.0),
    )
    time_value = col("option_price") - intrinsic_value
    vol = pandas_udf(_solve_implied_vol, "double")(
        future, strike, col("days_left") / DAYS_PER_YEAR, time_value
    )
    return (
        filter_trades(ticks)
        .where(is_future | is_option)
        .groupBy(*CONTRACT_DAY)
        .agg(vwap().alias("option_price"))
        .withColumn(
            "future_price",
            F.max(when(is_future, col("option_price"))).over(delivery_month_window),
        )
        .where(is_option & future.isNotNull())
        .join(expiries, list(DELIVERY_MONTH))
        .where("expiry_date > trade_date")
        .withColumn("days_left", datediff("expiry_date", "trade_date"))
        .withColumn("implied_vol", when(time_value > future * 1e-6, vol))
        .select(
            *CONTRACT_DAY, "option_price", "future_price", "days_left", "implied_vol"
        )
    )
