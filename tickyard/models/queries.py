"""Query entry points that fit models to the tables in a data directory. Saved models go to the shared directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickyard.market.returns import daily_returns
from tickyard.models import (
    direction,
    factors,
    garch,
    implied,
    shapes,
    surface,
    unusual,
    volume,
)
from tickyard.sources.catalog import read_table, read_tables
from tickyard.workspace import new_folder

SPLIT_DATE = date(2025, 3, 14)


def implied_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each option's daily implied volatility."""
    return implied.implied_volatility(*read_tables(spark, sf_dir, "ticks", "expiries"))


def volatility_surface(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a smooth, arbitrage-free volatility surface for each commodity and day."""
    return surface.volatility_surface(implied_volatility(spark, sf_dir))


def garch_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each commodity's GARCH(1,1) parameters and forecast the next day's volatility."""
    return garch.garch_volatility(
        daily_returns(*read_tables(spark, sf_dir, "ticks", "commodities"))
    )


def return_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each commodity's loadings on the top three principal components of daily returns."""
    return factors.return_factors(
        daily_returns(*read_tables(spark, sf_dir, "ticks", "commodities"))
    )


def price_direction_model(
    spark: SparkSession, sf_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Predict the probability of a price increase at each traded second, training on days before ``split_date``."""
    return direction.backtest(
        read_table(spark, sf_dir, "ticks"),
        split_date,
        new_folder(spark, "direction-model"),
    )


def volume_forecast(
    spark: SparkSession, sf_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Forecast each commodity's daily volume, training on days before ``split_date``."""
    tables = read_tables(spark, sf_dir, "ticks", "commodities")
    return volume.backtest(*tables, split_date, new_folder(spark, "volume-model"))


def intraday_shape_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster commodity-days by their hourly volume profile."""
    return shapes.cluster_shapes(
        shapes.daily_shapes(*read_tables(spark, sf_dir, "ticks", "commodities"))
    )


def unusual_trading_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each commodity's trading days by their deviation from its typical pattern."""
    tables = read_tables(spark, sf_dir, "ticks", "commodities", "holidays")
    return unusual.rank_unusual_days(unusual.daily_patterns(*tables))
