"""Per-series STL decomposition into trend, seasonal and residual (Cleveland, Cleveland, McRae and Terpenning, 1990)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.outliers import (
    FENCE_COLUMNS,
    outside_fences,
    with_array_fences,
)
from shelfcast.operators.series import (
    fit_per_series,
    pack_series,
    packed,
    unpack_series,
)
from shelfcast.spec import SALES, PanelSpec

COMPONENTS = ("trend", "seasonal", "residual")


@dataclass(frozen=True)
class StlSettings:
    """STL parameters. The trend and low-pass spans are derived from these and the period.

    Attributes:
        seasonal_span: Window length of the cycle-subseries smoother, in cycles. Must be odd.
        inner_passes: Number of inner loop iterations, each updating the seasonal and trend components.
        reweightings: Number of robustness iterations, each downweighting days with large residuals in the last fit.
    """

    seasonal_span: int
    inner_passes: int
    reweightings: int


ROBUST = StlSettings(seasonal_span=7, inner_passes=2, reweightings=15)
NON_ROBUST_STL = StlSettings(seasonal_span=11, inner_passes=5, reweightings=0)


def components(values: Column, period: int, settings: StlSettings) -> Column:
    """Decompose ``values`` into a struct of ``COMPONENTS`` arrays; null if shorter than two periods or on overflow."""
    result_type = (
        f"struct<{', '.join(f'{name}: array<double>' for name in COMPONENTS)}>"
    )
    return fit_per_series(
        lambda batch: [_decompose(y, period, settings) for y in batch],
        result_type,
        values,
    )


def stl_forecast_season(values: Column, period: int, settings: StlSettings) -> Column:
    """Return the last seasonal cycle plus the last seasonally adjusted value; null when ``components`` is null."""

    def forecast(y: np.ndarray) -> np.ndarray | None:
        result = _decompose(y, period, settings)
        return (
            result and (y[-1] - result["seasonal"][-1]) + result["seasonal"][-period:]
        )

    return fit_per_series(
        lambda batch: list(map(forecast, batch)), "array<double>", values
    )


def decompose(
    panel: DataFrame, spec: PanelSpec = SALES, settings: StlSettings = ROBUST
) -> DataFrame:
    """Return each row's target with its additive ``trend``, ``seasonal`` and ``residual`` components."""
    series = with_stl_components(pack_series(panel, spec), spec, settings)
    return unpack_series(series, COMPONENTS).select(
        *spec.row_key, spec.target, *COMPONENTS
    )


def with_stl_components(
    series: DataFrame, spec: PanelSpec = SALES, settings: StlSettings = ROBUST
) -> DataFrame:
    """Add the ``COMPONENTS`` arrays to packed series."""
    decomposed_df = series.withColumn(
        "_components", components(packed(spec.target), spec.season, settings)
    )
    return decomposed_df.select(*series.columns, "_components.*")


def residual_outliers(panel: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    """Return each row with its robust ``stl_residual``, the series' residual IQR fences and ``is_outlier``."""
    series = with_stl_components(pack_series(panel, spec), spec).drop(
        "trend", "seasonal"
    )
    return unpack_series(
        with_array_fences(series, F.col("residual")), ["residual"]
    ).select(
        *spec.row_key,
        spec.target,
        F.col("residual").alias("stl_residual"),
        *FENCE_COLUMNS,
        outside_fences("residual").alias("is_outlier"),
    )


class _Loess:
    """Local linear regression with a tricube kernel, stored as one column of weights per evaluation point.

    Each of ``eval_points`` is fitted from the nearest ``span`` of ``n_obs`` observations, spaced ``stride``
    apart starting at index ``first``. Striding lets a single smoother handle all cycle-subseries.
    """

    def __init__(
        self,
        eval_points: np.ndarray,
        n_obs: np.ndarray | int,
        span: int,
        first: np.ndarray | int = 0,
        stride: int = 1,
    ):
        width = np.minimum(span, n_obs)
        left = np.clip(eval_points - span // 2, 0, n_obs - width)
        position = left + np.arange(span)[:, None]
        bandwidth = (
            np.maximum(eval_points - left, left + width - 1 - eval_points)
            + np.maximum(span - n_obs, 0) // 2
        )
        self._offset = (position - eval_points).astype(float)
        distance = np.minimum(np.abs(self._offset) / bandwidth, 1)
        tricube_base = (1 - distance * distance * distance) * (position < n_obs)
        self._kernel = tricube_base * tricube_base * tricube_base
        self._index = first + stride * np.minimum(position, n_obs - 1)
        # Below this weighted variance of the positions, the slope cannot be estimated and a mean is fitted instead.
        self._least_spread = (0.001 * (n_obs - 1)) ** 2
        self.reweight(None)

    def reweight(self, robustness_weights: np.ndarray | None) -> None:
        weight = (
            self._kernel
            if robustness_weights is None
            else self._kernel * robustness_weights.take(self._index)
        )
        moment = weight * self._offset
        total_weight = weight.sum(axis=0)
        mean_offset = moment.sum(axis=0) / total_weight
        variance = (
            np.einsum("ij,ij->j", moment, self._offset) / total_weight
            - mean_offset * mean_offset
        )
        slope_factor = (
            np.where(variance > self._least_spread, mean_offset / variance, 0)
            / total_weight
        )
        self._weights = (
            weight * (1 / total_weight + slope_factor * mean_offset)
            - moment * slope_factor
        )

    def __call__(self, values: np.ndarray) -> np.ndarray:
        """Return the smoothed values; NaN where all neighbours have zero weight."""
        return np.einsum("ij,ij->j", self._weights, values.take(self._index))


def _decompose(
    y: np.ndarray, period: int, settings: StlSettings
) -> dict[str, np.ndarray] | None:
    n = len(y)
    if n < 2 * period:
        return None
    if y.min() == y.max():
        return dict(zip(COMPONENTS, (y, np.zeros(n), np.zeros(n))))

    cycle, phase = np.divmod(np.arange(-period, n + period), period)
    cycle_smoother = _Loess(
        cycle, (n - phase + period - 1) // period, settings.seasonal_span, phase, period
    )
    trend_smoother = _Loess(
        np.arange(n), n, _ceil_to_odd(1.5 * period / (1 - 1.5 / settings.seasonal_span))
    )
    low_pass_smoother = _Loess(np.arange(n), n, _ceil_to_odd(period + 1))
    period_kernel = np.full(period, 1 / period)
    low_pass_kernel = np.convolve(
        np.convolve(period_kernel, period_kernel), np.full(3, 1 / 3)
    )

    trend, seasonal = np.zeros(n), np.zeros(n)
    for iteration in range(1 + settings.reweightings):
        if iteration:
            robustness_weights = _bisquare_weights(y - trend - seasonal)
            cycle_smoother.reweight(robustness_weights)
            trend_smoother.reweight(robustness_weights)
        for _ in range(settings.inner_passes):
            cycles = _smooth_cycle_subseries(cycle_smoother, y - trend, period)
            seasonal = cycles[period:-period] - low_pass_smoother(
                np.convolve(cycles, low_pass_kernel, "valid")
            )
            deseasonalized = y - seasonal
            trend = _fill_nan(trend_smoother(deseasonalized), deseasonalized)
    residual = y - trend - seasonal
    return (
        dict(zip(COMPONENTS, (trend, seasonal, residual)))
        if np.isfinite(residual).all()
        else None
    )


def _smooth_cycle_subseries(
    smoother: _Loess, detrended: np.ndarray, period: int
) -> np.ndarray:
    """Smooth the cycle-subseries, extended by one period at each end. NaN fits fall back to the nearest value."""
    cycles = smoother(detrended)
    if np.isnan(cycles).any():
        interior = _fill_nan(cycles[period:-period], detrended)
        cycles = _fill_nan(
            cycles, np.concatenate([interior[:period], interior, interior[-period:]])
        )
    return cycles


def _bisquare_weights(residual: np.ndarray) -> np.ndarray | None:
    """Compute robustness weights. As in published STL, scaled residuals within 0.001 of 0 or 1 snap to that bound."""
    scale = 6 * np.median(np.abs(residual))
    if not scale > 0:
        return None
    scaled = np.abs(residual) / scale
    return np.where(
        scaled <= 0.001, 1, np.where(scaled <= 0.999, (1 - scaled * scaled) ** 2, 0)
    )


def _fill_nan(values: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(values), fallback, values)


def _ceil_to_odd(number: float) -> int:
    return math.ceil(number) // 2 * 2 + 1
