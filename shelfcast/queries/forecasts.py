"""Queries for per-series statistical forecasting, backtesting and scoring of submitted forecasts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import series_label
from shelfcast.operators import scoring
from shelfcast.operators.forecasters import (
    AUTO_ETS,
    MSTL,
    NAIVE,
    SEASONAL_NAIVE,
    SIMPLE_MODELS,
    STATISTICAL_MODELS,
    THETA,
    Forecaster,
    backtest,
    forecast,
    to_long_format,
)
from shelfcast.operators.panel import SalesHistory, DateRange
from shelfcast.operators.scaling import DistinctValues
from shelfcast.operators.scoring import (
    get_forecast_columns,
    build_leaderboard,
    score_models,
)
from shelfcast.operators.smoothing import ets_report
from shelfcast.operators.validation import (
    N_FOLDS,
    ValidationSplits,
    describe_folds,
    describe_segments,
    train_test_split,
)
from shelfcast.plans.prepare import load_history, save_holdout_split
from shelfcast.sources.tables import read_table
from shelfcast.sources.workspace import create_scratch_dir
from shelfcast.spec import SALES


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the panel into a training set and a holdout of the last 16 days, then save and summarise both."""
    return describe_segments(
        save_holdout_split(spark, folder, f"{create_scratch_dir(spark)}/split")
    )


def expanding_folds(
    spark: SparkSession,
    folder: str,
    n_folds: int = N_FOLDS,
    fold_days: int = SALES.horizon,
) -> DataFrame:
    """Return the date ranges and row counts of the expanding-window validation folds before the holdout."""
    history = load_history(spark, folder)
    return describe_folds(
        history.panel(),
        ValidationSplits.of_span(history.panel_span, n_folds, fold_days).folds,
    )


def series_long_format(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training set in long format, with columns ``unique_id``, ``ds`` and ``y``."""
    history = load_history(spark, folder)
    train, _ = train_test_split(history.panel(), _get_holdout_range(history))
    return to_long_format(train)


def forecast_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each series' holdout by repeating its last training value."""
    return _forecast_holdout(spark, folder, NAIVE)


def forecast_seasonal_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each series' holdout by repeating its last training week."""
    return _forecast_holdout(spark, folder, SEASONAL_NAIVE)


def forecast_theta(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each series' holdout using the Theta method with weekly seasonal adjustment."""
    return _forecast_holdout(spark, folder, THETA)


def forecast_auto_ets(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each series' holdout using its best-fitting exponential smoothing (ETS) model."""
    return _forecast_holdout(spark, folder, AUTO_ETS)


def forecast_mstl(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each series' holdout as its last seasonally adjusted value plus its weekly seasonal component."""
    return _forecast_holdout(spark, folder, MSTL)


def ets_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the ETS model selected on each series' full history, with its smoothing parameters and AICc."""
    return ets_report(load_history(spark, folder).panel())


def forecast_panel(
    spark: SparkSession,
    folder: str,
    models: Sequence[Forecaster] = STATISTICAL_MODELS,
    horizon: int = SALES.horizon,
) -> DataFrame:
    """Forecast every series for ``horizon`` days after the panel ends, with one column per model."""
    forecasts = forecast(
        load_history(spark, folder).panel(), models, replace(SALES, horizon=horizon)
    )
    return forecasts.select(
        *SALES.keys,
        F.col("date").alias("ds"),
        series_label(SALES.keys).alias("unique_id"),
        *[model.column for model in models],
    )


def naive_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the two naive baselines by holdout error across all series."""
    history = load_history(spark, folder)
    backtest_df = _backtest(history, [_get_holdout_range(history)], SIMPLE_MODELS)
    return build_leaderboard(
        score_models(backtest_df, get_forecast_columns(SIMPLE_MODELS))
    )


def naive_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the errors of the two naive baselines by validation fold and forecast step."""
    history = load_history(spark, folder)
    backtest_df = _backtest(
        history, ValidationSplits.of_span(history.panel_span).folds, SIMPLE_MODELS
    )
    return score_models(
        backtest_df, get_forecast_columns(SIMPLE_MODELS), by=["fold", "step"]
    )


def statistical_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the RMSLE of all five statistical models per validation fold, and its mean across folds."""
    history = load_history(spark, folder)
    backtest_df = _backtest(
        history, ValidationSplits.of_span(history.panel_span).folds, STATISTICAL_MODELS
    )
    scores = score_models(
        backtest_df, get_forecast_columns(STATISTICAL_MODELS), by=["fold"]
    ).drop("mae")
    return scores.withColumn(
        "mean_rmsle", F.avg("rmsle").over(Window.partitionBy("model"))
    )


def best_model_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' holdout error for the five statistical models, along with the best model."""
    history = load_history(spark, folder)
    backtest_df = _backtest(history, [_get_holdout_range(history)], STATISTICAL_MODELS)
    return scoring.best_model_per_series(
        backtest_df, get_forecast_columns(STATISTICAL_MODELS)
    )


def align_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Join holdout actuals to each submitted model's forecasts, filling missing forecasts with 0."""
    aligned_df, _ = _aligned_submissions(spark, folder)
    return aligned_df


def score_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the submitted models by holdout error across all series."""
    return scoring.rank_submissions(*_aligned_submissions(spark, folder))


def error_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each submitted model's holdout error by product family, store type and date."""
    return scoring.error_breakdown(
        align_forecasts(spark, folder), read_table(spark, folder, "stores")
    )


def _get_holdout_range(history: SalesHistory) -> DateRange:
    return history.span.tail(SALES.horizon)


def _select_required_rows(
    history: SalesHistory, first_fold: DateRange, models: Sequence[Forecaster]
) -> DataFrame:
    """Build only the panel rows that ``models`` need; the naive baselines look back just one season."""
    if set(models) <= set(SIMPLE_MODELS):
        return history.panel(since=first_fold.first - dt.timedelta(SALES.season))
    return history.panel()


def _forecast_holdout(spark: SparkSession, folder: str, model: Forecaster) -> DataFrame:
    history = load_history(spark, folder)
    train, _ = train_test_split(
        _select_required_rows(history, _get_holdout_range(history), [model]),
        _get_holdout_range(history),
    )
    return forecast(train, [model]).withColumnRenamed(model.column, "yhat")


def _backtest(
    history: SalesHistory, folds: Sequence[DateRange], models: Sequence[Forecaster]
) -> DataFrame:
    return backtest(_select_required_rows(history, folds[0], models), folds, models)


def _aligned_submissions(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DistinctValues]:
    history = load_history(spark, folder)
    submissions = read_table(spark, folder, "planner_forecasts")
    holdout = _get_holdout_range(history)
    models = scoring.get_submitted_models(submissions)
    return (
        scoring.align_submissions(
            history.panel(since=holdout.first), submissions, holdout, models
        ),
        models,
    )
