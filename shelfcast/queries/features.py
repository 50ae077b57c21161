"""Queries for the feature table and its individual feature groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.dates import date_features
from shelfcast.functions.values import alias_columns
from shelfcast.operators import history_features
from shelfcast.operators.anomaly import fit_and_score
from shelfcast.operators.encoding import fit_ordinal_codes, save_codes
from shelfcast.operators.enrich import (
    build_enriched_panel,
    with_oil_price,
    with_store_attributes_by_series,
)
from shelfcast.operators.features import (
    ANOMALY_FLAG,
    ANOMALY_INPUTS,
    CATEGORY_COLUMNS,
    anomaly_inputs,
    summarise_dropped_rows,
    filter_complete_rows,
    encode_plans,
)
from shelfcast.operators.history_features import (
    add_rolling_stats,
    lag_features,
    oil_lag_feature,
    ewma_columns,
)
from shelfcast.operators.versions import get_latest_plans
from shelfcast.plans import features
from shelfcast.plans.audit import audit_leakage
from shelfcast.plans.prepare import load_reference_tables, load_history
from shelfcast.sources.tables import read_table
from shelfcast.sources.workspace import materialize, create_scratch_dir
from shelfcast.spec import SALES


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build, save and return the complete, encoded feature table for the forecast horizon."""
    return features.build_from_raw(
        spark, folder, create_scratch_dir(spark)
    ).features.rows


def audit_feature_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per feature, the saved rows in the last 16 days that differ from their values as of the forecast origin."""
    scratch_dir = create_scratch_dir(spark)
    build_result = features.build_from_raw(spark, folder, scratch_dir)
    return audit_leakage(
        spark,
        build_result.panel.path,
        build_result.features.path,
        f"{scratch_dir}/leakage",
    )


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute date parts, days since the panel's first date and yearly Fourier terms for each panel row."""
    history = load_history(spark, folder)
    return history.panel().select(
        *SALES.row_key, *alias_columns(date_features("date", history.panel_span.first))
    )


def horizon_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sales lags of 16 to 365 days and the 16-day oil price lag for each panel row."""
    history = load_history(spark, folder)
    panel_with_oil = with_oil_price(
        history.panel(), read_table(spark, folder, "oil_quotes"), history.span
    )
    return panel_with_oil.select(
        *SALES.row_key, *alias_columns(lag_features() | oil_lag_feature())
    )


def rolling_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 7-, 14- and 28-day rolling mean and standard deviation of sales, lagged by the horizon."""
    return add_rolling_stats(load_history(spark, folder).panel()).drop(
        "sales", "onpromotion"
    )


def ewma_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute two exponentially weighted moving averages over each series' full history, lagged by the horizon."""
    history = load_history(spark, folder)
    return history.panel().select(
        *SALES.row_key, *alias_columns(ewma_columns(history.span))
    )


def anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Score panel rows with an isolation forest on recent level, volatility and promotions, and flag the top 2%."""
    inputs = materialize(anomaly_inputs(load_history(spark, folder).panel()))
    model, scored_df = fit_and_score(
        inputs, inputs, inputs.count(), ANOMALY_INPUTS, SALES.row_key
    )
    return model.flag_scored(scored_df, ANOMALY_FLAG)


def feature_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Count the panel rows dropped from the feature table, by series and reason."""
    history = load_history(spark, folder)
    panel = with_store_attributes_by_series(
        history.panel(with_age=True), history, read_table(spark, folder, "stores")
    )
    return summarise_dropped_rows(
        with_oil_price(panel, read_table(spark, folder, "oil_quotes"), history.span)
    )


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ordinal code and row count for each value of the feature table's six categorical columns."""
    panel = build_enriched_panel(
        load_history(spark, folder),
        *load_reference_tables(spark, folder),
        with_age=True,
    )
    return fit_ordinal_codes(filter_complete_rows(panel), CATEGORY_COLUMNS)


def encode_planned_days(spark: SparkSession, folder: str) -> DataFrame:
    """Encode planned days with the ordinal codes fitted on history; unseen categories map to -1."""
    codes = save_codes(
        category_codes(spark, folder), f"{create_scratch_dir(spark)}/codes"
    )
    plans = get_latest_plans(read_table(spark, folder, "planned_days"))
    stores = read_table(spark, folder, "stores")
    events = read_table(spark, folder, "holiday_events")
    encoded_plans = encode_plans(plans, stores, events, codes)
    return encoded_plans.select(
        *SALES.row_key, *[f"{name}_code" for name in CATEGORY_COLUMNS]
    )


def planned_day_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lag, rolling and EWMA features for the planned days within the forecast horizon."""
    history = load_history(spark, folder)
    plans = get_latest_plans(read_table(spark, folder, "planned_days"))
    return history_features.planned_day_features(history.panel(), plans, history.span)
