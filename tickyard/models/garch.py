"""GARCH(1,1) volatility models (Bollerslev 1986), one for each commodity's daily returns."""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    pandas_udf,
    sort_array,
    struct,
)

from tickyard.workspace import ship_package

_FIT_COLUMNS = ("omega", "alpha", "beta", "log_likelihood", "next_vol")
_MAX_PERSISTENCE = 0.999
_MIN_OMEGA_SHARE = 1e-6
_LONGEST_STEP = 0.05
_SHORTEST_STEP = 1e-5
_LEAST_GAIN = 1e-6


def _likelihoods(
    squared_returns: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the log-likelihood and one-step variance forecast for each candidate parameter set.

    Each row of ``candidates`` is (omega / mean squared return, alpha, beta).
    """
    omega_share, alpha, beta = candidates.T
    omega = omega_share * squared_returns.mean()
    variance = np.full(len(candidates), squared_returns.mean())
    log_likelihood = 0.0
    for squared_return in squared_returns:
        log_likelihood = (
            log_likelihood
            - (np.log(2 * np.pi * variance) + squared_return / variance) / 2
        )
        variance = omega + alpha * squared_return + beta * variance
    return log_likelihood, variance


def fit_garch(returns: np.ndarray) -> tuple[float, ...]:
    """Maximise the Gaussian likelihood with a grid search followed by a pattern search around the best point."""
    squared_returns = np.square(returns)
    grid = [
        (1 - (a + b) / 20, a / 20, b / 20)
        for a, b in product(range(20), repeat=2)
        if a + b < 20
    ]
    search_directions = np.array(list(product((0, -1, 1, -0.25, 0.25), repeat=3)))
    candidates = np.array(grid)
    step = _LONGEST_STEP
    prev_log_likelihood = -np.inf
    while True:
        log_likelihoods, variances = _likelihoods(squared_returns, candidates)
        best = log_likelihoods.argmax()
        omega_share, alpha, beta = best_params = candidates[best]
        # The likelihood is bounded, so improvements eventually stop and the step shrinks below its tolerance.
        step = (
            min(1.5 * step, _LONGEST_STEP)
            if log_likelihoods[best] > prev_log_likelihood + _LEAST_GAIN
            else step / 4
        )
        prev_log_likelihood = log_likelihoods[best]
        if step < _SHORTEST_STEP:
            break
        candidates = np.maximum(
            best_params + step * search_directions, (_MIN_OMEGA_SHARE, 0, 0)
        )
        candidates = candidates[candidates[:, 1] + candidates[:, 2] <= _MAX_PERSISTENCE]
    return (
        omega_share * squared_returns.mean(),
        alpha,
        beta,
        log_likelihoods[best],
        np.sqrt(variances[best]),
    )


def _fit_series(series: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(map(fit_garch, series), columns=_FIT_COLUMNS)


def garch_volatility(returns: DataFrame, min_returns: int = 10) -> DataFrame:
    """Fit GARCH(1,1) to each commodity's returns (one per weekday) and forecast the next day's volatility."""
    spark = returns.sparkSession
    ship_package(spark)
    fit_udf = pandas_udf(
        _fit_series, ", ".join(f"{name} double" for name in _FIT_COLUMNS)
    )
    return (
        returns.repartition(spark.sparkContext.defaultParallelism, "comm")
        .groupBy("comm")
        .agg(
            count("*").alias("n_returns"),
            bool_or(col("daily_return") != 0).alias("moves"),
            sort_array(collect_list(struct("trade_date", "daily_return"))).alias(
                "series"
            ),
        )
        .where((col("n_returns") >= min_returns) & col("moves"))
        .withColumn("fit", fit_udf("series.daily_return"))
        .select("comm", "n_returns", "fit.*")
    )
