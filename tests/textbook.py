"""Slow reference implementations of the published statistical methods, used to validate the optimized versions."""

from __future__ import annotations

import math

import numpy as np


def loess_at(
    y: np.ndarray, x0: int, span: int, robustness_weights: np.ndarray
) -> float | None:
    positions = np.arange(len(y))
    distances = np.abs(positions - x0)
    bandwidth = np.sort(distances)[min(span, len(y)) - 1] + max(span - len(y), 0) // 2
    weights = (
        np.clip(1 - (distances / bandwidth) ** 3, 0, None) ** 3 * robustness_weights
    )
    if weights.sum() <= 0:
        return None
    x_mean = np.average(positions, weights=weights)
    y_mean = np.average(y, weights=weights)
    variance = np.average((positions - x_mean) ** 2, weights=weights)
    if math.sqrt(variance) <= 0.001 * (len(y) - 1):
        return y_mean
    return y_mean + np.average((positions - x_mean) * y, weights=weights) / variance * (
        x0 - x_mean
    )


def loess(y: np.ndarray, span: int, robustness_weights: np.ndarray) -> np.ndarray:
    fits = [loess_at(y, x0, span, robustness_weights) for x0 in range(len(y))]
    return np.array([value if fit is None else fit for fit, value in zip(fits, y)])


def weekly_stl(
    y: np.ndarray, seasonal_span: int, trend_span: int, inner: int, outer: int
) -> tuple:
    """Return the trend and seasonal components of an STL decomposition with a 7-day period."""
    n = len(y)
    trend = np.zeros(n)
    robustness_weights = np.ones(n)
    for _ in range(outer + 1):
        for _ in range(inner):
            cycles = np.zeros(n + 14)
            for weekday in range(7):
                subseries, weights = (y - trend)[weekday::7], robustness_weights[
                    weekday::7
                ]
                smoothed = loess(subseries, seasonal_span, weights)
                backcast, forecast = (
                    loess_at(subseries, x0, seasonal_span, weights)
                    for x0 in (-1, len(subseries))
                )
                cycles[weekday::7] = [
                    smoothed[0] if backcast is None else backcast,
                    *smoothed,
                    smoothed[-1] if forecast is None else forecast,
                ]
            low_pass = cycles
            for window in (7, 7, 3):
                low_pass = np.array(
                    [
                        low_pass[i : i + window].mean()
                        for i in range(len(low_pass) - window + 1)
                    ]
                )
            seasonal = cycles[7:-7] - loess(low_pass, 9, np.ones(n))
            trend = loess(y - seasonal, trend_span, robustness_weights)
        if outer:
            abs_residuals = np.abs(y - trend - seasonal)
            scaled = abs_residuals / (6 * np.median(abs_residuals))
            robustness_weights = np.select(
                [scaled <= 0.001, scaled <= 0.999], [1, (1 - scaled**2) ** 2]
            )
    return trend, seasonal


def dickey_fuller(y: np.ndarray) -> tuple[int, float]:
    """Return the AIC-selected lag order and the augmented Dickey-Fuller test statistic."""
    diffs = np.diff(y)

    def fit_ols(lag: int, start: int) -> tuple[float, float]:
        rows = range(start, len(diffs))
        design = np.array(
            [
                [y[t], 1, *[diffs[t - offset] for offset in range(1, lag + 1)]]
                for t in rows
            ]
        )
        coefficients, (sse,), *_ = np.linalg.lstsq(design, diffs[start:])
        variance = sse / (len(rows) - lag - 2) * np.linalg.inv(design.T @ design)[0, 0]
        return len(rows) * math.log(sse / len(rows)) + 2 * (lag + 2), coefficients[
            0
        ] / math.sqrt(variance)

    max_lag = min(math.ceil(12 * (len(y) / 100) ** 0.25), len(y) // 2 - 2)
    best_lag = min(range(max_lag + 1), key=lambda lag: fit_ols(lag, max_lag)[0])
    return best_lag, fit_ols(best_lag, best_lag)[1]


def fit_simple_exponential_smoothing(y: np.ndarray) -> tuple[float, float, float]:
    """Grid-search alpha with least-squares initial levels and return the best (SSE, alpha, final level)."""
    fits = []
    for alpha in np.linspace(0.002, 0.998, 499):
        level, errors = 0.0, []
        for value in y:
            errors.append(value - level)
            level += alpha * errors[-1]
        decay = (1 - alpha) ** np.arange(len(y))
        init_level = decay @ errors / (decay @ decay)
        fits.append(
            (
                ((errors - init_level * decay) ** 2).sum(),
                alpha,
                level + init_level * (1 - alpha) ** len(y),
            )
        )
    return min(fits)
