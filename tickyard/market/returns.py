"""Daily returns, pairwise correlations and correlation clusters for the listed commodities."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lag,
    lit,
    log,
    nanvl,
    stack,
    when,
)

from tickyard.functions.weekdays import is_weekday, previous_weekday, trade_month
from tickyard.market.ticks import filter_futures_trades, vwap
from tickyard.operators.components import connected_components
from tickyard.schema import CONTRACT, CONTRACT_DAY
from tickyard.workspace import materialize, ship_package

_SUM_COLUMNS = ("sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")
_MIN_MAX_COLUMNS = ("low_a", "low_b", "high_a", "high_b")
_MOMENTS_SCHEMA = ", ".join(
    [
        "comm_a string, comm_b string, n_days bigint",
        *(f"{n} double" for n in _SUM_COLUMNS + _MIN_MAX_COLUMNS),
    ]
)


def daily_returns(ticks: DataFrame, commodities: DataFrame) -> DataFrame:
    """Compute each listed commodity's ``daily_return`` as the mean log return of its futures' VWAPs.

    Only futures traded on both the day and the previous weekday are included, so contract rolls cause no jumps.
    """
    contract_window = Window.partitionBy(*CONTRACT).orderBy("trade_date")
    is_consecutive = lag("trade_date").over(contract_window) == previous_weekday(
        "trade_date"
    )
    return (
        filter_futures_trades(ticks)
        .where(is_weekday("trade_date"))
        .groupBy(*CONTRACT_DAY)
        .agg(vwap())
        .withColumn(
            "change",
            when(is_consecutive, log(col("vwap") / lag("vwap").over(contract_window))),
        )
        .where(col("change").isNotNull())
        .groupBy("comm", "trade_date")
        .agg(avg("change").alias("daily_return"))
        .join(commodities.select("comm"), "comm")
    )


def _moment_matrices(month: pd.DataFrame) -> pd.DataFrame:
    """Compute the upper triangles of one month's moment matrices using pairwise-complete observations."""
    wide = month.pivot(
        index="trade_date", columns="comm", values="daily_return"
    ).sort_index(axis=1)
    values = wide.fillna(0.0).to_numpy()
    not_null = wide.notna().to_numpy(dtype=float)
    counts = not_null.T @ not_null
    sums = values.T @ not_null
    sum_squares = (values**2).T @ not_null
    mins = np.full(counts.shape, np.inf)
    maxs = np.full(counts.shape, -np.inf)
    for day_returns in wide.to_numpy():
        pairwise_returns = np.where(np.isnan(day_returns), np.nan, day_returns[:, None])
        mins = np.fmin(mins, pairwise_returns)
        maxs = np.fmax(maxs, pairwise_returns)
    a, b = np.nonzero(np.triu(counts, 1))
    moments = {
        "comm_a": wide.columns[a],
        "comm_b": wide.columns[b],
        "n_days": counts[a, b].astype(np.int64),
    }
    matrices = (
        sums,
        sums.T,
        sum_squares,
        sum_squares.T,
        values.T @ values,
        mins,
        mins.T,
        maxs,
        maxs.T,
    )
    return pd.DataFrame(
        moments
        | {
            name: matrix[a, b]
            for name, matrix in zip(_SUM_COLUMNS + _MIN_MAX_COLUMNS, matrices)
        }
    )


def return_correlation(returns: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute the Pearson correlation of each commodity pair over the days on which both have a return.

    Moment matrices are computed per month and then summed, as for a distributed Gram matrix.
    This avoids a self-join on returns, so the shuffle size is proportional to the result size.
    """
    ship_package(returns.sparkSession)
    correlation = expr(
        "try_divide(sum_ab - sum_a * sum_b / n_days,"
        " sqrt((sum_aa - sum_a * sum_a / n_days) * (sum_bb - sum_b * sum_b / n_days)))"
    )
    return (
        returns.withColumn("trade_month", trade_month())
        .groupBy("trade_month")
        .applyInPandas(_moment_matrices, _MOMENTS_SCHEMA)
        .groupBy("comm_a", "comm_b")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_days", *_SUM_COLUMNS)),
            expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b)").alias(
                "both_vary"
            ),
        )
        .where(col("n_days") >= min_days)
        .withColumn(
            "correlation", when(col("both_vary"), nanvl(correlation, lit(None)))
        )
        .withColumn(
            "correlation",
            expr("if(abs(correlation) > 1, signum(correlation), correlation)"),
        )
        .select("comm_a", "comm_b", "n_days", "correlation")
    )


def correlation_clusters(
    correlations: DataFrame, commodities: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Cluster commodities into connected components, using correlations of at least ``threshold`` as edges."""
    symmetric_edges = stack(lit(2), "comm_a", "comm_b", "comm_b", "comm_a").alias(
        "node", "neighbour"
    )
    edges = materialize(
        correlations.where(col("correlation") >= threshold).select(symmetric_edges)
    )
    members = (
        commodities.select(col("comm").alias("node"))
        .join(connected_components(edges), "node", "left")
        .join(edges.groupBy("node").count(), "node", "left")
        .selectExpr(
            "node AS comm",
            "coalesce(component, node) AS cluster_comm",
            "coalesce(count, 0) AS n_links",
        )
    )
    cluster_size = count("*").over(Window.partitionBy("cluster_comm"))
    return members.select(
        "comm", "cluster_comm", cluster_size.alias("cluster_size"), "n_links"
    )
