"""Univariate forecasting models, and operators that apply them to every series in a panel.

A forecaster is a column expression that maps an array of past values to an array of forecasts, so any
number of models and folds needs just one aggregation by series and no joins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import explode_variants, series_label
from shelfcast.operators.decomposition import NON_ROBUST_STL, stl_forecast_season
from shelfcast.operators.panel import DateRange
from shelfcast.operators.series import DAYS_COLUMN, pack_series
from shelfcast.operators.smoothing import auto_ets, theta
from shelfcast.spec import SALES, PanelSpec


@dataclass(frozen=True)
class Forecaster:
    """A per-series forecasting model.

    Attributes:
        name: Display name used on leaderboards.
        column: Name of the output column for the forecasts.
        forecast: Maps a date-ordered, possibly empty array of values to an array of ``spec.horizon``
            forecasts, or to null if the model cannot be fitted.
    """

    name: str
    column: str
    forecast: Callable[[Column, PanelSpec], Column]


def naive(history: Column, spec: PanelSpec) -> Column:
    """Repeat the last value over the forecast horizon."""
    return F.array_repeat(F.try_element_at(history, F.lit(-1)), spec.horizon)


def seasonal_naive(history: Column, spec: PanelSpec) -> Column:
    """Repeat the last season over the forecast horizon; null if the history is shorter than one season."""
    return F.when(F.size(history) >= spec.season, _repeat_last_season(history, spec))


def mstl(history: Column, spec: PanelSpec) -> Column:
    """Repeat the last STL season plus the last seasonally adjusted value; null with fewer than two seasons."""
    return _repeat_last_season(
        stl_forecast_season(history, spec.season, NON_ROBUST_STL), spec
    )


NAIVE = Forecaster("Naive", "naive", naive)
SEASONAL_NAIVE = Forecaster("SeasonalNaive", "seasonal_naive", seasonal_naive)
THETA = Forecaster("Theta", "theta", theta)
AUTO_ETS = Forecaster("AutoETS", "auto_ets", auto_ets)
MSTL = Forecaster("MSTL", "mstl", mstl)

SIMPLE_MODELS = (NAIVE, SEASONAL_NAIVE)
STATISTICAL_MODELS = (*SIMPLE_MODELS, THETA, AUTO_ETS, MSTL)


def forecast(
    panel: DataFrame,
    models: Sequence[Forecaster] = STATISTICAL_MODELS,
    spec: PanelSpec = SALES,
) -> DataFrame:
    """Forecast ``spec.horizon`` days past each series' end, returning keys, ``step``, date and a column per model."""
    series_df = _with_forecasts(pack_series(panel, spec), models, spec)
    steps_df = series_df.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(spec.horizon)))
    )
    return steps_df.select(
        *spec.keys,
        "step",
        F.date_add("origin", "step").alias(spec.time),
        *_forecasts_at_step(models),
    )


def backtest(
    panel: DataFrame,
    folds: Sequence[DateRange],
    models: Sequence[Forecaster] = STATISTICAL_MODELS,
    spec: PanelSpec = SALES,
) -> DataFrame:
    """Return each fold's actuals with the forecasts made from the series' history before that fold.

    Columns: date, keys, the target, ``fold`` (1-based), ``step`` (the date's position in the fold) and
    one per model, null where it gave no forecast. History rows are treated as consecutive, ignoring gaps.
    """
    fold_bounds = {
        fold_id: {"first": F.lit(fold.first), "last": F.lit(fold.last)}
        for fold_id, fold in enumerate(folds, 1)
    }
    start, end = F.col("first"), F.col("last")
    series_df = pack_series(
        panel.where(F.col(spec.time) <= max(fold.last for fold in folds)), spec
    )
    splits_df = series_df.select(
        "*", explode_variants("fold", fold_bounds)
    ).withColumns(
        {
            "actuals": F.filter(
                DAYS_COLUMN, lambda day: day[spec.time].between(start, end)
            ),
            DAYS_COLUMN: F.filter(DAYS_COLUMN, lambda day: day[spec.time] < start),
        }
    )
    forecasts_df = _with_forecasts(splits_df, models, spec).select(
        "*", F.inline("actuals")
    )
    return forecasts_df.withColumn("step", F.datediff(spec.time, "origin")).select(
        *spec.row_key,
        spec.target,
        "fold",
        (F.datediff(spec.time, start) + 1).alias("step"),
        *_forecasts_at_step(models),
    )


def to_long_format(panel: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    """Convert a panel to the ``unique_id``, ``ds``, ``y`` schema that most forecasting libraries expect."""
    return panel.select(
        series_label(spec.keys).alias("unique_id"),
        F.col(spec.time).alias("ds"),
        F.col(spec.target).alias("y"),
    )


def _with_forecasts(
    series_df: DataFrame, models: Sequence[Forecaster], spec: PanelSpec
) -> DataFrame:
    """Replace the ``days`` array with ``origin`` (its last date) and one forecast array per model."""
    history_df = series_df.withColumns(
        {
            "origin": F.try_element_at(DAYS_COLUMN, F.lit(-1))[spec.time],
            "history": F.col(DAYS_COLUMN)[spec.target],
        }
    )
    forecasts = {
        model.column: model.forecast(F.col("history"), spec) for model in models
    }
    return history_df.drop(DAYS_COLUMN).withColumns(forecasts).drop("history")


def _forecasts_at_step(models: Sequence[Forecaster]) -> list[Column]:
    return [
        F.try_element_at(model.column, "step").alias(model.column) for model in models
    ]


def _repeat_last_season(values: Column, spec: PanelSpec) -> Column:
    seasons = F.array_repeat(
        F.slice(values, -spec.season, spec.season), spec.horizon // spec.season + 1
    )
    return F.slice(F.flatten(seasons), 1, spec.horizon)
