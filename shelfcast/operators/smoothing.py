"""Per-series exponential smoothing: automatic ETS and the Theta method.

ETS follows Hyndman, Koehler, Snyder and Grose (2002), and Theta follows Hyndman and Billah (2003).
Smoothing is a recursion over days. To reduce loop overhead, it is vectorized over two array axes:
the series in a batch and the candidate parameters. No state is shared along either axis, so a
series gets the same fit regardless of its batch.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.series import DAYS_COLUMN, fit_per_series, pack_series, packed
from shelfcast.spec import SALES, PanelSpec

NONE = "N"
ADDITIVE = "A"
DAMPED = "Ad"
MULTIPLICATIVE = "M"

_DAMPING_RANGE = (0.8, 0.98)
_Z_SCORE_90 = 1.6448536269514722

# The search runs in logit space, where every point maps to valid parameters. Its axes are: alpha, beta as a
# fraction of alpha, gamma as a fraction of 1 - alpha, the damping, and the weight that interpolates the
# initial level between the full-series estimate and the estimate from the first days.
_SEARCH_START = (-1.5, -4.0, -3.0, 0.0, 1.0)
_SEARCH_STEPS = tuple(2.5 * 0.68**i for i in range(11))
# Number of (series, model form) pairs optimized together; small enough for the arrays to fit in the CPU cache.
_SEARCH_BATCH_SIZE = 1024


class EtsSpec(NamedTuple):
    """The form of an ETS model: its error, trend and seasonal component types."""

    error: str
    trend: str
    season: str

    def free_axes(self) -> list[bool]:
        """Return a mask of the search axes that are free parameters for this model form."""
        return [
            True,
            self.trend != NONE,
            self.season != NONE,
            self.trend == DAMPED,
            True,
        ]

    def n_parameters(self, period: int) -> int:
        """Count the smoothing parameters, initial states and error variance."""
        return (
            sum(self.free_axes())
            + (self.trend != NONE)
            + (period - 1) * (self.season != NONE)
            + 1
        )


def _build_ets_specs(error: str, *seasons: str) -> list[EtsSpec]:
    return [
        EtsSpec(error, trend, season)
        for season in seasons
        for trend in (NONE, ADDITIVE, DAMPED)
    ]


# Models in a family share one recursion. Any multiplicative component requires a strictly positive series.
_ADDITIVE_FAMILY = _build_ets_specs(ADDITIVE, NONE, ADDITIVE)
_POSITIVE_FAMILIES = (
    _build_ets_specs(MULTIPLICATIVE, NONE, ADDITIVE),
    _build_ets_specs(MULTIPLICATIVE, MULTIPLICATIVE),
)
_SES_SPEC = EtsSpec(ADDITIVE, NONE, NONE)


class _EtsFit(NamedTuple):
    """A fitted ETS model. ``seasonal`` starts with the term for the first forecast day."""

    form: EtsSpec
    aicc: float
    alpha: float
    beta: float
    gamma: float
    phi: float
    level: float
    slope: float
    seasonal: np.ndarray

    def forecast(self, horizon: int) -> np.ndarray:
        trend = self.level + self.slope * np.cumsum(
            self.phi ** np.arange(1, horizon + 1)
        )
        seasonal = np.resize(self.seasonal, horizon)
        return (
            trend * seasonal if self.form.season == MULTIPLICATIVE else trend + seasonal
        )


def auto_ets(history: Column, spec: PanelSpec = SALES) -> Column:
    """Forecast with the lowest-AICc ETS model. Returns null if ``history`` is shorter than two seasons."""
    period, horizon = spec.season, spec.horizon

    def forecast_batch(batch: list[np.ndarray]) -> list[np.ndarray | None]:
        return [
            _finite_or_none(fit.forecast(horizon)) if fit else None
            for fit in _select_best_fits(batch, period)
        ]

    return fit_per_series(forecast_batch, "array<double>", history)


def theta(history: Column, spec: PanelSpec = SALES) -> Column:
    """Forecast with the standard Theta method. Returns null if ``history`` is shorter than two seasons."""
    period, horizon = spec.season, spec.horizon
    return fit_per_series(
        lambda batch: _forecast_theta(batch, period, horizon), "array<double>", history
    )


def ets_report(panel: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    """Report the model form that ``auto_ets`` selects for each series, with its smoothing parameters and AICc.

    ``status`` is ``fitted``, ``constant`` (nothing to estimate), ``too_short`` or ``failed``. Parameters that
    do not apply to the selected form are null.
    """
    period, values = spec.season, packed(spec.target)
    result_type = (
        "struct<error: string, trend: string, season: string,"
        " alpha: double, beta: double, gamma: double, phi: double, aicc: double>"
    )
    fit_summary = fit_per_series(
        lambda batch: [_summarise_fit(fit) for fit in _select_best_fits(batch, period)],
        result_type,
        values,
    )
    fitted_df = pack_series(panel, spec).select(
        *spec.keys,
        F.size(DAYS_COLUMN).cast("bigint").alias("n_days"),
        fit_summary.alias("fit"),
    )
    status = (
        F.when(F.col("n_days") < 2 * period, "too_short")
        .when(F.isnull("fit.error"), "failed")
        .when(F.isnull("fit.aicc"), "constant")
        .otherwise("fitted")
    )
    form = F.when(
        F.isnotnull("fit.error"),
        F.format_string("ETS(%s,%s,%s)", "fit.error", "fit.trend", "fit.season"),
    )
    return fitted_df.select(
        *spec.keys, "n_days", status.alias("status"), form.alias("form"), "fit.*"
    )


def _summarise_fit(fit: _EtsFit | None) -> dict[str, str | float] | None:
    if fit is None:
        return None
    if fit.aicc == -math.inf:
        return fit.form._asdict()
    param_names = itertools.compress(
        ("alpha", "beta", "gamma", "phi"), fit.form.free_axes()
    )
    return {
        **fit.form._asdict(),
        "aicc": fit.aicc,
        **{name: getattr(fit, name) for name in param_names},
    }


def _select_best_fits(batch: list[np.ndarray], period: int) -> list[_EtsFit | None]:
    positive_batch = [y if (y > 0).all() else y[:0] for y in batch]
    fits_by_family = [
        _fit_family(batch, _ADDITIVE_FAMILY, period),
        *[_fit_family(positive_batch, family, period) for family in _POSITIVE_FAMILIES],
    ]
    return [
        min(filter(None, fits), key=lambda fit: fit.aicc, default=None)
        for fits in zip(*fits_by_family)
    ]


def _forecast_theta(
    batch: list[np.ndarray], period: int, horizon: int
) -> list[np.ndarray | None]:
    adjustments = [_theta_seasonal_adjustment(y, period, horizon) for y in batch]
    deseasonalized = [
        (y - offset[: len(y)]) / factor[: len(y)]
        for y, (factor, offset) in zip(batch, adjustments)
    ]
    forecasts = []
    for y, (factor, offset), fit in zip(
        deseasonalized, adjustments, _fit_family(deseasonalized, [_SES_SPEC], period)
    ):
        if fit is None:
            forecasts.append(None)
            continue
        n = len(y)
        drift = (
            _slope(y)
            / 2
            * (np.arange(horizon) + (1 - (1 - fit.alpha) ** n) / fit.alpha)
        )
        forecasts.append(_finite_or_none((fit.level + drift) * factor[n:] + offset[n:]))
    return forecasts


def _theta_seasonal_adjustment(
    y: np.ndarray, period: int, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return daily seasonal factors and offsets through the horizon; 1 and 0 unless seasonality is significant."""
    n = len(y)
    factor = np.ones(n + horizon)
    offset = np.zeros(n + horizon)
    if n < 2 * period or y.min() == y.max():
        return factor, offset
    centred = y - y.mean()
    acf = np.array([centred[lag:] @ centred[:-lag] for lag in range(1, period + 1)]) / (
        centred @ centred
    )
    if not abs(acf[-1]) > _Z_SCORE_90 * np.sqrt((1 + 2 * acf[:-1] @ acf[:-1]) / n):
        return factor, offset
    if y.min() > 0:
        return (
            np.resize(
                _classical_seasonal_indices(y, period, multiplicative=True), n + horizon
            ),
            offset,
        )
    return factor, np.resize(
        _classical_seasonal_indices(y, period, multiplicative=False), n + horizon
    )


def _classical_seasonal_indices(
    y: np.ndarray, period: int, multiplicative: bool
) -> np.ndarray:
    """Compute seasonal indices as the mean deviation from a centred moving average at each seasonal position."""
    window = (
        np.ones(period) if period % 2 else np.array([0.5, *np.ones(period - 1), 0.5])
    )
    days = np.arange(period // 2, len(y) - period // 2)
    remove_component = np.divide if multiplicative else np.subtract
    detrended = remove_component(y[days], np.convolve(y, window / period, "valid"))
    seasonal_indices = np.bincount(days % period, detrended) / np.bincount(
        days % period
    )
    return remove_component(seasonal_indices, seasonal_indices.mean())


def _slope(y: np.ndarray) -> float:
    time = np.arange(len(y)) - (len(y) - 1) / 2
    return (time * (y - y[0])).sum() / (time * time).sum()


def _finite_or_none(forecast: np.ndarray) -> np.ndarray | None:
    return forecast if np.isfinite(forecast).all() else None


def _fit_family(
    batch: list[np.ndarray], forms: Sequence[EtsSpec], period: int
) -> list[_EtsFit | None]:
    """Return the best fit among ``forms`` for each series, or ``None``. Series are batched by similar length."""
    fits: list[_EtsFit | None] = [None] * len(batch)
    non_constant_indices = []
    for index, y in enumerate(batch):
        if len(y) < 2 * period:
            continue
        if y.min() == y.max():
            fits[index] = _EtsFit(
                _SES_SPEC, -math.inf, 1.0, 0.0, 0.0, 1.0, y[0], 0.0, np.zeros(period)
            )
        else:
            non_constant_indices.append(index)
    non_constant_indices.sort(key=lambda index: -len(batch[index]))
    for chunk in itertools.batched(
        non_constant_indices, _SEARCH_BATCH_SIZE // len(forms)
    ):
        for index, fit in zip(
            chunk,
            _CompassSearch(
                [batch[index] for index in chunk], forms, period
            ).best_fits(),
        ):
            fits[index] = fit
    return fits


class _CompassSearch:
    """Maximum likelihood estimation by compass search, for one model family and series sorted longest first.

    Each step evaluates every free axis in both directions and moves along all axes that improve the fit.
    """

    def __init__(self, series: list[np.ndarray], forms: Sequence[EtsSpec], period: int):
        self.forms, self.period = forms, period
        self.lengths = np.array([len(y) for y in series])
        self.scales = np.array([np.abs(y).max() for y in series])
        scaled = [y / scale for y, scale in zip(series, self.scales)]
        self.values = np.stack(
            [np.pad(y, (0, self.lengths[0] - len(y))) for y in scaled], axis=1
        )[:, :, None]
        self.starts = np.array([self._starting_states(y) for y in scaled])
        self.free = np.array([form.free_axes() for form in forms])

    def best_fits(self) -> list[_EtsFit | None]:
        """Return the lowest-AICc fit for each series, with its smoothing parameters and final states."""
        deviance, params, (level, slope, seasonal) = self._smooth(
            self._best_points(), np.arange(len(self.forms))
        )
        n = self.lengths[:, None]
        k = np.array([form.n_parameters(self.period) for form in self.forms])
        aicc = np.where(n > k + 1, deviance + 2 * k * n / (n - k - 1), np.inf)
        fits = []
        for row, (best, length, scale) in enumerate(
            zip(aicc.argmin(axis=1), self.lengths, self.scales)
        ):
            form, idx = self.forms[best], (row, best)
            season = np.roll(seasonal[:, row, best], -length) * (
                1 if form.season == MULTIPLICATIVE else scale
            )
            fit = _EtsFit(
                form,
                aicc[idx],
                *[p[idx] for p in params],
                level[idx] * scale,
                slope[idx] * scale,
                season,
            )
            fits.append(fit if np.isfinite(fit.aicc) else None)
        return fits

    def _best_points(self) -> np.ndarray:
        n_series, (n_forms, n_axes) = len(self.lengths), self.free.shape
        directions = np.concatenate(
            [np.zeros((1, n_axes)), np.eye(n_axes), -np.eye(n_axes)]
        )
        trial_mask = np.column_stack([np.ones(n_forms, bool), self.free, self.free])
        form_indices = np.nonzero(trial_mask)[0]
        centre = np.tile(_SEARCH_START, (n_series, n_forms, 1))
        best_points = centre.copy()
        min_deviance = np.full((n_series, n_forms), np.inf)
        for step in _SEARCH_STEPS:
            deviance = np.full((n_series, *trial_mask.shape), np.inf)
            deviance[:, trial_mask] = self._smooth(
                (centre[:, :, None] + step * directions)[:, trial_mask], form_indices
            )[0]
            improved = deviance.min(axis=2) < min_deviance
            best_points[improved] = (
                centre + step * directions[deviance.argmin(axis=2)]
            )[improved]
            min_deviance = np.minimum(min_deviance, deviance.min(axis=2))
            dev_centre, dev_up, dev_down = np.split(deviance, [1, 1 + n_axes], axis=2)
            centre += (
                step
                * np.where(dev_up < dev_down, 1, -1)
                * (np.minimum(dev_up, dev_down) < dev_centre)
            )
        return best_points

    def _starting_states(self, y: np.ndarray) -> list[list[float]]:
        """Estimate each form's initial states: full-series level, early level, slope and seasonal indices."""
        stats_by_season_type = {}
        n_early_days = 2 * self.period
        for season_type in {form.season for form in self.forms}:
            multiplicative = season_type == MULTIPLICATIVE
            season = (
                np.zeros(self.period)
                if season_type == NONE
                else _classical_seasonal_indices(y, self.period, multiplicative)
            )
            adjusted = (np.divide if multiplicative else np.subtract)(
                y, season[np.arange(len(y)) % self.period]
            )
            stats_by_season_type[season_type] = (
                adjusted.mean(),
                adjusted[:n_early_days].mean(),
                _slope(adjusted),
                season,
            )
        states = []
        for form in self.forms:
            mean, early_mean, slope, season = stats_by_season_type[form.season]
            slope = 0.0 if form.trend == NONE else slope
            states.append(
                [
                    mean - slope * (len(y) + 1) / 2,
                    early_mean - slope * (n_early_days + 1) / 2,
                    slope,
                    *season,
                ]
            )
        return states

    def _smooth(
        self, points: np.ndarray, form_indices: np.ndarray
    ) -> tuple[np.ndarray, tuple, tuple]:
        """Smooth each series (rows) at each point (columns); return -2 log likelihood, parameters and final states."""
        alpha, beta_fraction, gamma_fraction, damping, early_weight = 1 / (
            1 + np.exp(-np.moveaxis(points, 2, 0).copy())
        )
        _, has_trend, is_seasonal, is_damped, _ = self.free[form_indices].T
        beta = alpha * beta_fraction * has_trend
        gamma = (1 - alpha) * gamma_fraction * is_seasonal
        phi = np.where(is_damped, np.interp(damping, (0, 1), _DAMPING_RANGE), 1.0)
        states = np.moveaxis(self.starts[:, form_indices], 2, 0).copy()
        level = states[0] + early_weight * (states[1] - states[0])
        slope = states[2]
        seasonal = states[3:]
        sse = np.zeros_like(level)
        log_forecast_sum = np.zeros_like(level)

        # Series are sorted longest first, so only the leading rows are still active in each range of days.
        for start, end in itertools.pairwise([0, *np.unique(self.lengths)]):
            active_rows = slice(np.count_nonzero(self.lengths >= end))
            arrays = (
                alpha,
                beta,
                gamma,
                phi,
                level,
                slope,
                seasonal,
                sse,
                log_forecast_sum,
            )
            self._advance(
                range(start, end),
                *[array[..., active_rows, :] for array in (self.values, *arrays)],
            )

        n = self.lengths[:, None]
        variance = np.maximum(sse / n, np.finfo(float).eps ** 1.5)
        deviance = (
            n * (np.log(2 * np.pi * variance) + 1 + 2 * np.log(self.scales)[:, None])
            + 2 * log_forecast_sum
        )
        return (
            np.where(np.isfinite(deviance), deviance, np.inf),
            (alpha, beta, gamma, phi),
            (level, slope, seasonal),
        )

    def _advance(self, days: range, *arrays: np.ndarray) -> None:
        """Apply the error-correction equations in place over ``days``."""
        (
            values,
            alpha,
            beta,
            gamma,
            phi,
            level,
            slope,
            seasonal,
            sse,
            log_forecast_sum,
        ) = arrays
        multiplicative_error = self.forms[0].error == MULTIPLICATIVE
        multiplicative_season = self.forms[0].season == MULTIPLICATIVE
        for day in days:
            season = seasonal[day % self.period]
            slope *= phi
            level += slope
            forecast = level * season if multiplicative_season else level + season
            error = values[day] - forecast
            sse += np.square(error / forecast if multiplicative_error else error)
            if multiplicative_error:
                log_forecast_sum += np.log(forecast)
            level_error, season_error = (
                (error / season, error / level)
                if multiplicative_season
                else (error, error)
            )
            level += alpha * level_error
            slope += beta * level_error
            season += gamma * season_error
