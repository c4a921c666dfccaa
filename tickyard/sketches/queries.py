"""Sketch and sampling queries over the ticks in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickyard.sketches import sampling, summaries
from tickyard.sources.catalog import read_table
from tickyard.workspace import new_folder, write_and_read


def approx_distinct_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct contract and tick counts per commodity."""
    sketches = summaries.daily_distinct_sketches(read_table(spark, sf_dir, "ticks"))
    return summaries.distinct_estimates(
        write_and_read(sketches, new_folder(spark, "daily-sketches"))
    )


def approx_trade_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate trade size and price percentiles by commodity and contract type."""
    return summaries.trade_quantiles(read_table(spark, sf_dir, "ticks"))


def approx_busiest_price_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the most frequently traded futures price levels for each commodity."""
    return summaries.busiest_price_levels(read_table(spark, sf_dir, "ticks"))


def stratified_tick_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic 1% sample that is stratified to cover every trade date and commodity."""
    return sampling.stratified_sample(
        read_table(spark, sf_dir, "ticks"), ["trade_date", "comm"]
    )
