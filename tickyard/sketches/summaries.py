"""Approximate distinct counts, quantiles and frequent items using mergeable sketches.

Each task aggregates its partition in bounded memory and only the sketches are shuffled, so skewed group
sizes do not affect the cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat_ws,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    split,
)

from tickyard.functions.weekdays import trade_month
from tickyard.market.ticks import filter_futures_trades, n_trades, filter_trades
from tickyard.schema import CONTRACT, TICK_COLUMNS

PERCENTILES = (1, 25, 50, 75, 95, 99)


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of ``columns``. Null indicators are included because Spark's hash skips nulls."""
    return expr(
        "xxhash64({})".format(", ".join(f"{name}, {name} IS NULL" for name in columns))
    )


def daily_distinct_sketches(ticks: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build HyperLogLog sketches of the contracts and ticks for each commodity and trade date.

    The default precision uses at most 16 KB per sketch and has a standard error of 0.8%.
    """
    return (
        ticks.filter("comm IS NOT NULL AND trade_date IS NOT NULL")
        .select(
            "comm",
            "trade_date",
            row_hash(CONTRACT).alias("contract"),
            row_hash(TICK_COLUMNS).alias("tick"),
        )
        .groupBy("comm", "trade_date")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("contract", precision_bits).alias("contracts"),
            hll_sketch_agg("tick", precision_bits).alias("ticks"),
        )
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct counts by commodity and month; ``trade_month`` 0 covers all dates."""
    return (
        sketches.withColumn("trade_month", explode(array(trade_month(), lit(0))))
        .groupBy("comm", "trade_month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("contracts")).alias("approx_contracts"),
            hll_sketch_estimate(hll_union_agg("ticks")).alias("approx_ticks"),
        )
    )


def trade_quantiles(
    ticks: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2000
) -> DataFrame:
    """Estimate trade size and price percentiles by commodity and type, with relative rank error ``1 / accuracy``."""
    fractions = [pct / 100 for pct in percentiles]
    return (
        filter_trades(ticks)
        .groupBy("comm", "contract_type")
        .agg(
            n_trades(),
            percentile_approx("volume", fractions, accuracy).alias("approx_volume"),
            percentile_approx("price", fractions, accuracy).alias("approx_price"),
        )
        .withColumn("pct", lit(list(percentiles)))
        .select(
            "comm",
            "contract_type",
            "n_trades",
            inline(arrays_zip("pct", "approx_volume", "approx_price")),
        )
        .select(
            "comm", "contract_type", "pct", "n_trades", "approx_volume", "approx_price"
        )
    )


def busiest_price_levels(ticks: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the price levels that account for at least ``min_share`` of a commodity's futures trades.

    A frequent-items sketch estimates each level's share to within ``min_share / 5``. A threshold of
    ``0.75 * min_share`` therefore returns every qualifying level and none below ``min_share / 2``.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(20 / min_share)
    level_key = concat_ws(
        "|",
        col("contract_year").cast("string"),
        col("price").cast("string"),
        "mth_code",
    )
    return (
        filter_futures_trades(ticks)
        .select("comm", level_key.alias("level"))
        .groupBy("comm")
        .agg(
            n_trades(),
            expr(f"approx_top_k(level, {top_k}, {max_items_tracked})").alias("levels"),
        )
        .select("comm", "n_trades", inline("levels"))
        .filter(col("count") >= 0.75 * min_share * col("n_trades"))
        .withColumn("parts", split("item", r"\|", 3))
        .selectExpr(
            "comm",
            "parts[2] AS mth_code",
            "int(parts[0]) AS contract_year",
            "float(parts[1]) AS price",
            "n_trades",
            "count AS approx_trades",
        )
    )
