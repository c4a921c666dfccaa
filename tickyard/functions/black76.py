"""Black-76 pricing for options on futures at a zero interest rate, vectorized with NumPy."""

import math

import numpy as np

LOWEST_VOL, HIGHEST_VOL = 0.01, 5.0

_QUADRATURE_STEP = 0.5
_QUADRATURE_NODES = (np.arange(13) + 0.5) * _QUADRATURE_STEP
_TOLERANCE = 1e-12


def erfc(x: np.ndarray) -> np.ndarray:
    """Compute the complementary error function, with full relative precision far into the tail.

    The midpoint rule is applied to ``2x/pi * exp(-x^2) * integral of exp(-t^2) / (t^2 + x^2)``, and corrected
    for the integrand's pole (Chiarella and Reichel, 1968).
    """
    abs_x = np.abs(x)
    x_squared = abs_x * abs_x
    integral = _QUADRATURE_STEP * sum(
        math.exp(-node * node) / (node * node + x_squared) for node in _QUADRATURE_NODES
    )
    decay = np.exp(-2 * math.pi / _QUADRATURE_STEP * abs_x)
    tail = 2 / math.pi * abs_x * np.exp(-x_squared) * integral + (
        abs_x < math.pi / _QUADRATURE_STEP
    ) * 2 * decay / (1 + decay)
    return np.where(x < 0, 2 - tail, tail)


def time_value(
    forward: np.ndarray, strike: np.ndarray, years: np.ndarray, vol: np.ndarray
) -> np.ndarray:
    """Compute an option's value above intrinsic, which is the same for calls and puts by put-call parity.

    The out-of-the-money option is priced directly to avoid catastrophic cancellation.
    """
    total_vol = vol * np.sqrt(years)
    low = np.minimum(forward, strike)
    high = np.maximum(forward, strike)
    moneyness = np.log(high / low) / total_vol
    sqrt2 = math.sqrt(2)
    return (
        low * erfc((moneyness - total_vol / 2) / sqrt2)
        - high * erfc((moneyness + total_vol / 2) / sqrt2)
    ) / 2


def vega(
    forward: np.ndarray, strike: np.ndarray, years: np.ndarray, vol: np.ndarray
) -> np.ndarray:
    """Compute the derivative of :func:`time_value` with respect to volatility."""
    total_vol = vol * np.sqrt(years)
    return (
        forward
        * np.sqrt(years / (2 * math.pi))
        * np.exp(-((np.log(forward / strike) / total_vol + total_vol / 2) ** 2) / 2)
    )


def implied_vol(
    forward: np.ndarray, strike: np.ndarray, years: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Solve for the volatilities at which :func:`time_value` equals ``targets``, or NaN where out of range.

    Uses a bracketed Newton's method on the log of the time value. Falls back to bisection when a step
    leaves the bracket or is more than half the size of the previous step.
    """
    low = np.full(len(targets), LOWEST_VOL)
    high = np.full(len(targets), HIGHEST_VOL)
    in_range = (time_value(forward, strike, years, low) <= targets) & (
        targets <= time_value(forward, strike, years, high)
    )
    vols = np.where(in_range, 0.4, np.nan)
    steps = high - low
    unsolved = np.flatnonzero(in_range)
    while len(unsolved):
        vol, target = vols[unsolved], targets[unsolved]
        pricing_args = forward[unsolved], strike[unsolved], years[unsolved], vol
        value = time_value(*pricing_args)
        low[unsolved] = lower_bound = np.where(value < target, vol, low[unsolved])
        high[unsolved] = upper_bound = np.where(value < target, high[unsolved], vol)
        with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
            newton = vol + np.log(target / value) * value / vega(*pricing_args)
        use_newton = (
            (lower_bound <= newton)
            & (newton <= upper_bound)
            & (2 * np.abs(newton - vol) <= steps[unsolved])
        )
        vols[unsolved] = np.where(use_newton, newton, (lower_bound + upper_bound) / 2)
        steps[unsolved] = np.abs(vols[unsolved] - vol)
        unsolved = unsolved[steps[unsolved] > _TOLERANCE]
    return vols
