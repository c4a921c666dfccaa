"""Tick count and volume aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tickyard.schema import SORT_KEY


def tick_totals(
    ticks: DataFrame, keys: Sequence[str] = SORT_KEY, *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_ticks``, ``total_volume`` and any ``extra_aggs`` for each group."""
    return ticks.groupBy(*keys).agg(
        count("*").alias("n_ticks"), F.sum("volume").alias("total_volume"), *extra_aggs
    )


def source_totals(sources: DataFrame, ticks: DataFrame, join_key: str) -> DataFrame:
    """Left-join tick totals onto ``sources``, with ``n_ticks`` set to 0 for sources that have no ticks."""
    return sources.join(tick_totals(ticks, [join_key]), join_key, "left").fillna(
        {"n_ticks": 0}
    )
