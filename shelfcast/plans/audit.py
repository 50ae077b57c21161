"""Audit a saved feature table for look-ahead leakage, which makes holdout scores overly optimistic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.boosting import model_inputs
from shelfcast.operators.encoding import decode
from shelfcast.operators.features import ANOMALY_FLAG, build_inference_features
from shelfcast.operators.leakage import mask_future_values, compare_features
from shelfcast.operators.panel import DateRange
from shelfcast.plans.features import fit_features, load_fitted
from shelfcast.plans.prepare import load_panel
from shelfcast.sources.series_table import SeriesTable
from shelfcast.sources.sinks import read_saved_result, write_parquet
from shelfcast.sources.workspace import scratch_scope
from shelfcast.spec import SALES


def audit_leakage(
    spark: SparkSession, panel_path: str, features_path: str, report_path: str
) -> DataFrame:
    """Save and return a report comparing each model input in the last horizon with its point-in-time value.

    The horizon's rows are rebuilt from the panel as of the cutoff, with the category codes, anomaly model and
    threshold refitted without any later rows. Means are omitted for the anomaly flag, since two isolation
    forests differ due to random sampling as well as their training data.
    """
    with scratch_scope(spark):
        panel = load_panel(spark, panel_path)
        features = read_saved_result(spark, features_path, made_by="build_features")
        return write_parquet(
            _build_leakage_report(
                panel, features, load_fitted(spark, features_path).codes
            ),
            report_path,
        )


def _build_leakage_report(
    panel: SeriesTable, features: DataFrame, saved_codes: DataFrame
) -> DataFrame:
    date_range = DateRange.of(panel.rows)
    train_range = DateRange(
        date_range.first, date_range.last - dt.timedelta(SALES.horizon)
    )
    refitted, _ = fit_features(panel.where(train_range.holds()))
    point_in_time_df = build_inference_features(
        mask_future_values(panel.rows, train_range.last),
        date_range,
        train_range,
        refitted,
    )

    horizon_df = features.where(F.col("date") > train_range.last).withColumn(
        "saved_family", F.col("family")
    )
    decoded_df = decode(horizon_df, saved_codes, "family")
    saved_df = decoded_df.withColumnsRenamed(
        {"family": "family_name", "saved_family": "family"}
    )
    report = compare_features(
        saved_df,
        point_in_time_df,
        ["date", "store_nbr", "family_name"],
        model_inputs(features),
    )
    masked_means = {
        name: F.when(F.col("feature") != ANOMALY_FLAG, F.col(name))
        for name in ("mean_built", "mean_known")
    }
    return report.withColumns(masked_means)
