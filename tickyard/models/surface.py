"""Arbitrage-free volatility surfaces in the SSVI form of Gatheral and Jacquier (2014).

Total variance at log-moneyness ``k`` is ``theta / 2 * (1 + rho * x + sqrt((x + rho)^2 + 1 - rho^2))``, where
``x = k * eta / sqrt(theta * (1 + theta))`` and ``theta`` is the expiry's at-the-money total variance. There
is no butterfly arbitrage if ``eta * (1 + |rho|) <= 2``, and no calendar arbitrage if ``theta`` is non-decreasing
in expiry. The fit only searches parameters that satisfy both constraints.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    arrays_zip,
    col,
    collect_list,
    exp,
    explode,
    inline,
    lit,
    log,
    pandas_udf,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from tickyard.models.implied import DAYS_PER_YEAR
from tickyard.workspace import ship_package

LOG_MONEYNESS = (-0.2, -0.15, -0.1, -0.05, 0.0, 0.05, 0.1, 0.15, 0.2)

_NOISE_VOL = 0.02
_FLATNESS_REGULARIZATION = 0.05
_TOLERANCE, _MAX_PASSES = 1e-4, 200


def total_variance(k, theta, rho, eta):
    """Compute SSVI total variance from either NumPy arrays or Spark columns."""
    x = k * eta / (theta * (1 + theta)) ** 0.5
    return theta / 2 * (1 + rho * x + ((x + rho) ** 2 + 1 - rho**2) ** 0.5)


def _isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a weighted isotonic regression to each row, using the max-min formula over all interval means."""
    cum_wv, cum_w = (
        np.pad(np.cumsum(a, axis=1), ((0, 0), (1, 0)))
        for a in (values * weights, weights)
    )
    fitted = np.full(values.shape, -np.inf)
    for start in range(values.shape[1]):
        means = (cum_wv[:, start + 1 :] - cum_wv[:, [start]]) / (
            cum_w[:, start + 1 :] - cum_w[:, [start]]
        )
        fitted[:, start:] = np.maximum(
            fitted[:, start:], np.minimum.accumulate(means[:, ::-1], axis=1)[:, ::-1]
        )
    return fitted


def fit_surface(
    k: np.ndarray, years: np.ndarray, vols: np.ndarray
) -> tuple[float, float, np.ndarray, float, bool]:
    """Fit one day's options; return ``rho``, ``eta``, each option's ``theta``, the median error and ``converged``.

    Runs a vectorized grid search over ``rho`` and ``eta``. A Cauchy loss makes the fit robust to mistyped prices,
    and light regularization towards a flat surface stabilizes days with too few strikes to identify a smile.
    The fit has converged once the best candidate's log ``theta`` values change by less than the tolerance.
    """
    rho, eta_frac = (
        axis.reshape(-1, 1)
        for axis in np.meshgrid(np.arange(-9, 10) / 10, np.linspace(0, 1, 13) ** 2)
    )
    eta = eta_frac * 2 / (1 + np.abs(rho))
    expiries, expiry_idx = np.unique(years, return_inverse=True)
    expiry_one_hot = np.eye(len(expiries))[expiry_idx]
    initial_theta = (
        np.array([np.median(vols[expiry_idx == i]) for i in range(len(expiries))]) ** 2
        * expiries
    )
    log_theta = np.tile(np.log(initial_theta), (len(rho), 1))

    def predict_vols() -> np.ndarray:
        return np.sqrt(
            total_variance(k, np.exp(log_theta)[:, expiry_idx], rho, eta) / years
        )

    fitted = predict_vols()
    for _ in range(_MAX_PASSES):
        weights = 1 / (1 + ((vols - fitted) / _NOISE_VOL) ** 2)
        step = (
            (weights * 2 * np.log(vols / fitted))
            @ expiry_one_hot
            / (weights @ expiry_one_hot)
        )
        previous_log_theta, log_theta = log_theta, _isotonic_regression(
            log_theta + step, weights @ expiry_one_hot
        )
        fitted = predict_vols()
        loss = (
            np.log1p(((vols - fitted) / _NOISE_VOL) ** 2).sum(axis=1)
            + _FLATNESS_REGULARIZATION * (eta_frac + rho**2).ravel()
        )
        best = loss.argmin()
        if converged := bool(
            np.abs(log_theta - previous_log_theta)[best].max() < _TOLERANCE
        ):
            break
    median_error = np.median(np.abs(vols - fitted[best]))
    return (
        rho[best, 0],
        eta[best, 0],
        np.exp(log_theta[best, expiry_idx]),
        median_error,
        converged,
    )


def _fit_days(k: pd.Series, years: pd.Series, vols: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        map(fit_surface, k, years, vols),
        columns=["rho", "eta", "theta", "median_error", "converged"],
    )


def volatility_surface(
    implied_vols: DataFrame, log_moneyness: Sequence[float] = LOG_MONEYNESS
) -> DataFrame:
    """Fit a volatility surface per commodity and trade date, and evaluate it on a log-moneyness grid.

    Returns one row per traded delivery month and ``log_moneyness``, with the ``strike``, its ``fitted_vol``,
    and the parameters needed to evaluate :func:`total_variance` at any other point. ``is_extrapolated``
    flags points outside the range of log-moneyness traded for that month.
    """
    spark = implied_vols.sparkSession
    ship_package(spark)
    option = struct(
        (col("days_left") / DAYS_PER_YEAR).alias("years"),
        log(col("strike") / col("future_price")).alias("k"),
        "implied_vol",
        struct("mth_code", "contract_year", "days_left", "future_price").alias("month"),
    )
    daily_options = (
        implied_vols.repartition(
            spark.sparkContext.defaultParallelism, "comm", "trade_date"
        )
        .groupBy("comm", "trade_date")
        .agg(
            sort_array(
                collect_list(when(col("implied_vol").isNotNull(), option))
            ).alias("options")
        )
        .withColumn("n_options", size("options"))
        .where("n_options > 0")
    )
    fit = pandas_udf(
        _fit_days,
        "rho double, eta double, theta array<double>, median_error double, converged boolean",
    )
    k = col("log_moneyness")
    observed_k = F.filter("options", lambda opt: opt["month"] == col("month"))["k"]
    variance = total_variance(k, col("theta"), col("fit.rho"), col("fit.eta"))
    return (
        daily_options.withColumn(
            "fit", fit("options.k", "options.years", "options.implied_vol")
        )
        .select(
            "*",
            inline(array_distinct(arrays_zip("options.month", "fit.theta"))).alias(
                "month", "theta"
            ),
        )
        .withColumn(
            "log_moneyness", explode(lit([float(point) for point in log_moneyness]))
        )
        .select(
            "comm",
            "trade_date",
            "month.*",
            k,
            (col("month.future_price") * exp(k)).alias("strike"),
            sqrt(variance * DAYS_PER_YEAR / col("month.days_left")).alias("fitted_vol"),
            (~k.between(array_min(observed_k), array_max(observed_k))).alias(
                "is_extrapolated"
            ),
            "theta",
            "fit.rho",
            "fit.eta",
            "n_options",
            "fit.median_error",
            "fit.converged",
        )
    )
