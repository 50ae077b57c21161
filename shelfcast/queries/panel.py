"""Queries for validating the raw inputs, building the panel and inspecting its intermediate stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import enrich, summaries
from shelfcast.operators.quality import run_quality_checks
from shelfcast.plans import prepare
from shelfcast.plans.prepare import load_reference_tables, load_history
from shelfcast.sources.tables import read_table
from shelfcast.sources.workspace import create_scratch_dir


def prepare_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build, save and return the dense daily panel with store attributes, oil price, holidays and log sales."""
    return prepare.prepare_panel(
        spark, folder, f"{create_scratch_dir(spark)}/panel"
    ).panel.rows


def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Run ten data quality checks on the raw tables, counting issues that would distort the panel."""
    return run_quality_checks(
        read_table(spark, folder, "daily_sales"), *load_reference_tables(spark, folder)
    )


def densify_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-fill sales over the full date, store and family grid, flagging which rows were reported."""
    return load_history(spark, folder).grid()


def daily_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per day in the sales date range, with its gap-filled oil price and holiday attributes."""
    oil = read_table(spark, folder, "oil_quotes")
    events = read_table(spark, folder, "holiday_events")
    return enrich.daily_calendar(load_history(spark, folder).span, oil, events)


def series_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' first and last sale dates and its counts of trimmed and zero-sales days."""
    history = load_history(spark, folder)
    return summaries.series_activity(history.panel(), history.span)


def panel_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date bounds, distinct key counts and row counts of the fact table, the grid and the panel."""
    return summaries.panel_extent(load_history(spark, folder))
