"""Market analytics queries over the tables in a data folder. Output tables are written to the shared folder."""

from pyspark.sql import DataFrame, SparkSession

from tickyard.market import (
    activity,
    backtest,
    bars,
    curves,
    events,
    prices,
    quotes,
    returns,
)
from tickyard.schema import CONTRACT
from tickyard.sources.catalog import read_table, read_tables
from tickyard.sources.tick_table import DatePartitionedTable
from tickyard.workspace import new_folder


def _read_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "ticks")


def _round_trip_table(
    rows: DataFrame, name: str, *intraday_sort_cols: str
) -> DataFrame:
    spark = rows.sparkSession
    table = DatePartitionedTable(
        spark,
        new_folder(spark, name),
        rows.schema,
        ("trade_date", *CONTRACT, *intraday_sort_cols),
    )
    table.append(rows)
    return table.read().drop("trade_month")


def minute_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the table of one-minute bars."""
    return _round_trip_table(
        bars.time_bars(_read_ticks(spark, sf_dir), 60), "minute-bars", "bar_time"
    )


def daily_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the table of daily bars, with log returns and the close-to-peak ratio."""
    return _round_trip_table(bars.daily_bars(_read_ticks(spark, sf_dir)), "daily-bars")


def volume_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample each contract's history into bars of about 500 lots."""
    return bars.volume_bars(_read_ticks(spark, sf_dir))


def filled_price_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forward-fill each contract's last price on a 15-minute grid."""
    return bars.filled_price_grid(_read_ticks(spark, sf_dir))


def rolling_vwap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the trailing five-minute volume and VWAP for each second with a trade."""
    return bars.rolling_vwap(_read_ticks(spark, sf_dir))


def trade_quote_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each trade to the bid and ask prevailing just before it (an as-of join)."""
    return quotes.match_quotes(_read_ticks(spark, sf_dir))


def trading_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each commodity's daily effective spread, decomposed into realized spread and price impact."""
    return quotes.trading_costs(_read_ticks(spark, sf_dir))


def momentum_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each commodity's daily P&L and drawdown under a momentum strategy, for three lookbacks."""
    return backtest.momentum_backtest(
        *read_tables(spark, sf_dir, "ticks", "commodities")
    )


def time_weighted_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each contract's daily time-weighted bid-ask spread."""
    return quotes.time_weighted_spread(_read_ticks(spark, sf_dir))


def order_flow_imbalance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the buy/sell imbalance by commodity and hour."""
    return quotes.order_flow_imbalance(_read_ticks(spark, sf_dir))


def realized_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each future's daily realized volatility from five-minute returns."""
    return prices.realized_volatility(_read_ticks(spark, sf_dir))


def price_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write out futures trades with outlier prices and return the daily price range excluding them."""
    return prices.price_spikes(_read_ticks(spark, sf_dir), new_folder(spark, "spikes"))


def price_move_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample each future's price history at every move of at least 0.5%."""
    return events.price_move_events(_read_ticks(spark, sf_dir))


def continuous_futures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one roll-adjusted daily price series for each commodity."""
    return curves.continuous_futures(_read_ticks(spark, sf_dir))


def term_structure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each commodity's daily futures curve."""
    return curves.term_structure(*read_tables(spark, sf_dir, "ticks", "expiries"))


def option_chain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's calls and puts by strike."""
    return curves.option_chain(_read_ticks(spark, sf_dir))


def daily_tick_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the tick table for each weekday, commodity and contract type."""
    return activity.daily_summary(_read_ticks(spark, sf_dir))


def intraday_volume_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each commodity's intraday volume distribution in 30-minute slots."""
    return activity.intraday_volume_curve(_read_ticks(spark, sf_dir))


def top_contracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's top ten contracts by volume."""
    return activity.top_contracts(_read_ticks(spark, sf_dir))


def turnover_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return turnover by month, sector and commodity, with subtotals."""
    return activity.turnover_rollup(*read_tables(spark, sf_dir, "ticks", "commodities"))


def return_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation matrix of the listed commodities' daily returns."""
    return returns.return_correlation(
        returns.daily_returns(*read_tables(spark, sf_dir, "ticks", "commodities"))
    )


def correlation_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster commodities by the correlation of their daily returns."""
    return returns.correlation_clusters(
        return_correlation(spark, sf_dir), read_table(spark, sf_dir, "commodities")
    )
