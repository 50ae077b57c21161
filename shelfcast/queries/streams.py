"""Queries that run a stream over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.workspace import create_scratch_dir
from shelfcast.streaming.catalog import open_stream


def stream_sales_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest sales for each store, family and date in the feed."""
    return open_stream(
        spark, "current_sales", folder, create_scratch_dir(spark)
    ).catch_up()


def stream_csv_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly totals per store from the uploaded sales files, deduplicating resent lines."""
    return open_stream(
        spark, "monthly_intake", folder, create_scratch_dir(spark)
    ).catch_up()


def stream_enrich_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each feed message with store attributes, the last known oil price and the day's holiday."""
    return open_stream(
        spark, "enriched_feed", folder, create_scratch_dir(spark)
    ).catch_up()


def stream_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return chain-wide totals for each date in the feed, with corrections applied."""
    return open_stream(
        spark, "current_totals", folder, create_scratch_dir(spark)
    ).catch_up()


def stream_series_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest sales, 7-day rolling statistics and EWMAs for each series in the feed."""
    return open_stream(
        spark, "series_state", folder, create_scratch_dir(spark)
    ).catch_up()


def stream_forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast errors per submitted model and date, using the feed's sales as actuals."""
    return open_stream(
        spark, "forecast_errors", folder, create_scratch_dir(spark)
    ).catch_up()


def stream_outlier_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed messages whose sales fall outside their series' historical outlier fences."""
    return open_stream(
        spark, "outlier_alerts", folder, create_scratch_dir(spark)
    ).catch_up()
