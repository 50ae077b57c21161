"""Scores and leaderboards. A missing or negative forecast is scored as 0, so models cannot gain by omitting rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.metrics import bias, is_log_defined, mae, place, rmsle
from shelfcast.functions.values import floor_at_zero, alias_columns, explode_variants
from shelfcast.operators.enrich import with_store_attributes
from shelfcast.operators.forecasters import Forecaster
from shelfcast.operators.panel import DateRange
from shelfcast.operators.scaling import DistinctValues
from shelfcast.operators.versions import (
    get_latest_submissions,
    filter_valid_submissions,
)
from shelfcast.spec import SALES, PanelSpec

# Scores within this tolerance count as a tie.
TIE_TOLERANCE = 1e-9
UNKNOWN_STORE_TYPE = "None"


def get_forecast_columns(models: Sequence[Forecaster]) -> dict[str, str]:
    """Map each model's name to its forecast column."""
    return {model.name: model.column for model in models}


def score_models(
    df: DataFrame,
    models: Mapping[str, str],
    by: Sequence[str] = (),
    spec: PanelSpec = SALES,
) -> DataFrame:
    """Compute ``n``, ``rmsle`` and ``mae`` per model and ``by`` group. ``models`` maps names to forecast columns."""

    def build_error_struct(column: str) -> Column:
        forecast = floor_at_zero(column)
        return F.struct(
            rmsle(spec.target, forecast).alias("rmsle"),
            mae(spec.target, forecast).alias("mae"),
        )

    wide_scores = (
        df.where(is_log_defined(spec.target))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            *[build_error_struct(column).alias(column) for column in models.values()],
        )
    )
    per_model = explode_variants(
        "model", {name: {"errors": F.col(column)} for name, column in models.items()}
    )
    return wide_scores.select(*by, "n", per_model).select("model", *by, "n", "errors.*")


def build_leaderboard(
    scores: DataFrame, tie_tolerance: float = TIE_TOLERANCE
) -> DataFrame:
    """Return one row per model with ``n``, ``rmsle`` and a unique rank in ``place``; ties are broken by name."""
    ranked = scores.withColumn("place", place("rmsle", tie_tolerance))
    return ranked.select(
        "model",
        "n",
        "rmsle",
        F.row_number().over(Window.orderBy("place", "model")).alias("place"),
    )


def best_model_per_series(
    df: DataFrame, models: Mapping[str, str], spec: PanelSpec = SALES
) -> DataFrame:
    """Return ``n``, each model's ``rmsle_<column>`` and ``best_model`` per series; ties go to the first listed."""
    scores = {
        f"rmsle_{column}": rmsle(spec.target, floor_at_zero(column))
        for column in models.values()
    }
    per_series = (
        df.where(is_log_defined(spec.target))
        .groupBy(*spec.keys)
        .agg(F.count("*").alias("n"), *alias_columns(scores))
    )
    min_rmsle = F.array_min(F.array(*scores))
    candidates = [
        F.when(F.col(score) - min_rmsle <= TIE_TOLERANCE, name)
        for name, score in zip(models, scores)
    ]
    return per_series.withColumn("best_model", F.coalesce(*candidates))


def get_submitted_models(forecasts: DataFrame) -> DistinctValues:
    """Return the models with at least one valid submission."""
    return DistinctValues.of(filter_valid_submissions(forecasts), "model")


def align_submissions(
    panel: DataFrame,
    forecasts: DataFrame,
    date_range: DateRange,
    models: DistinctValues,
) -> DataFrame:
    """Return each panel row in ``date_range`` once per model, with ``yhat`` floored at 0 and ``has_forecast``."""
    actuals = panel.where(date_range.holds()).select(*SALES.row_key, "sales")
    submissions = get_latest_submissions(forecasts).where(date_range.holds())
    joined = models.repeat(actuals).join(submissions, [*SALES.row_key, "model"], "left")
    return joined.withColumns(
        {"yhat": floor_at_zero("yhat"), "has_forecast": F.isnotnull("yhat")}
    )


def rank_submissions(aligned: DataFrame, models: DistinctValues) -> DataFrame:
    """Return each model's scored row count, missing forecast count, pooled errors and rank; near ties share a rank."""
    scores = (
        aligned.where(is_log_defined("sales"))
        .groupBy("model")
        .agg(
            F.count("*").alias("n"),
            F.count_if(~F.col("has_forecast")).alias("n_missing"),
            *_error_metrics(),
        )
    )
    all_model_scores = models.table.join(scores, "model", "left").fillna(
        0, ["n", "n_missing"]
    )
    return all_model_scores.withColumn("place", place("rmsle", TIE_TOLERANCE))


def error_breakdown(aligned: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute each model's errors and bias for every ``member`` of the family, store type and date dimensions."""
    dimension_columns = {
        "family": F.col("family"),
        "store_type": F.coalesce("store_type", F.lit(UNKNOWN_STORE_TYPE)),
        "date": F.date_format("date", "yyyy-MM-dd"),
    }
    dimensions = explode_variants(
        "dimension",
        {name: {"member": column} for name, column in dimension_columns.items()},
    )
    return (
        with_store_attributes(aligned.where(is_log_defined("sales")), stores)
        .select("model", "sales", "yhat", dimensions)
        .groupBy("model", "dimension", "member")
        .agg(
            F.count("*").alias("n"),
            *_error_metrics(),
            bias("sales", "yhat").alias("bias"),
        )
    )


def daily_errors(actuals: DataFrame, submissions: DataFrame) -> DataFrame:
    """Compute errors per model and date, over the actuals with a matching row from ``get_latest_submissions``."""
    joined = actuals.where(is_log_defined("sales")).join(submissions, SALES.row_key)
    floored = joined.withColumn("yhat", floor_at_zero("yhat"))
    return floored.groupBy("model", "date").agg(
        F.count("*").alias("n"), *_error_metrics()
    )


def _error_metrics() -> list[Column]:
    return [rmsle("sales", "yhat").alias("rmsle"), mae("sales", "yhat").alias("mae")]
