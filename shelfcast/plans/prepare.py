"""Stage 1: build the panel from the four raw tables and save it."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.concurrency import run_concurrently
from shelfcast.errors import InputError
from shelfcast.operators.enrich import daily_calendar, build_enriched_panel
from shelfcast.operators.panel import SalesHistory
from shelfcast.operators.quality import InvalidKeyCounts, count_invalid_keys
from shelfcast.operators.scaling import choose_partition_count
from shelfcast.operators.validation import ValidationSplits, with_segment
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.refreshable import (
    Coverage,
    RefreshableTable,
    content_hash,
    repartition_by_bucket,
)
from shelfcast.sources.series_table import SeriesTable
from shelfcast.sources.sinks import (
    SavedResult,
    is_write_complete,
    read_saved_result,
    log_saved_result,
    write_parquet,
)
from shelfcast.sources.tables import read_table, get_undeclared_columns
from shelfcast.sources.workspace import create_scratch_dir
from shelfcast.spec import SALES

log = logging.getLogger(__name__)

RAW_TABLES = ("daily_sales", "stores", "oil_quotes", "holiday_events")


@dataclass(frozen=True)
class PrepareResult:
    """The saved panel and the counts of sales rows dropped for null or duplicate keys."""

    panel: SavedResult
    ignored: InvalidKeyCounts


def load_history(spark: SparkSession, raw_folder: str) -> SalesHistory:
    """Load the sales export from ``raw_folder``."""
    return SalesHistory(read_table(spark, raw_folder, "daily_sales"))


def load_reference_tables(spark: SparkSession, raw_folder: str) -> list[DataFrame]:
    """Load the stores, oil quotes and holiday events from ``raw_folder``, in that order."""
    return [read_table(spark, raw_folder, name) for name in RAW_TABLES[1:]]


def load_panel(spark: SparkSession, panel_path: str) -> SeriesTable:
    """Load the saved panel bucketed by series. Any other layout is first copied to a bucketed scratch table."""
    if is_write_complete(spark, panel_path) and (
        bucketed_table := SeriesTable.open(spark, panel_path)
    ):
        return bucketed_table
    df = read_saved_result(spark, panel_path, made_by="prepare_panel")
    return SeriesTable.write(
        df,
        f"{create_scratch_dir(spark)}/panel",
        choose_partition_count(spark, df.count()),
    )


def daily_table(df: DataFrame, path: str) -> KeyedTable:
    """Return the table at ``path`` with the schema of ``df``, keyed by series and date."""
    return KeyedTable(
        df.sparkSession, path, df.schema, SALES.row_key, dated_by=SALES.time
    )


def prepare_panel(
    spark: SparkSession,
    raw_folder: str,
    panel_path: str,
    refreshable: bool = False,
    extra_columns: bool = False,
) -> PrepareResult:
    """Build the enriched panel from the Parquet or CSV tables in ``raw_folder`` and save it bucketed by series.

    Args:
        panel_path: The output folder. Existing output is overwritten.
        refreshable: Partition the panel by month and store instead, so that ``refresh_panel`` can update it in
            place. This costs an extra shuffle and a copy of the export.
        extra_columns: Keep additional numeric columns from the sales and stores tables as model inputs.
            Days without a sales row have no values for them and are excluded from the feature table.
    """
    if refreshable and extra_columns:
        raise InputError(
            "a panel with extra columns cannot be refreshed, since the feed does not carry them"
        )
    tables = [
        read_table(spark, raw_folder, name, extra_columns and name in RAW_TABLES[:2])
        for name in RAW_TABLES
    ]
    return prepare_tables(*tables, panel_path, refreshable)


def prepare_tables(
    sales: DataFrame,
    stores: DataFrame,
    oil: DataFrame,
    events: DataFrame,
    panel_path: str,
    refreshable: bool = False,
) -> PrepareResult:
    """Build and save the panel like ``prepare_panel``, from already loaded tables. All extra columns are kept."""
    spark = sales.sparkSession

    def save_panel() -> DataFrame:
        history = SalesHistory(
            sales, unfilled=get_undeclared_columns(sales, "daily_sales")
        )
        history = repartition_by_bucket(history) if refreshable else history
        panel = build_enriched_panel(history, stores, oil, events)
        if not refreshable:
            return SeriesTable.write(panel, panel_path, history.n_partitions).rows
        coverage = Coverage.of_context(
            history.span,
            daily_calendar(history.span, oil, events),
            content_hash(stores),
        )
        return RefreshableTable.create(panel, history, panel_path, coverage).rows.read()

    invalid_key_counts, saved_df = run_concurrently(
        spark, lambda: count_invalid_keys(sales), save_panel
    )
    if any(invalid_key_counts):
        log.warning(
            "ignored %d sales rows with a null key and %d with a repeated one",
            *invalid_key_counts,
        )
    return PrepareResult(log_saved_result(saved_df, panel_path), invalid_key_counts)


def save_holdout_split(spark: SparkSession, raw_folder: str, path: str) -> DataFrame:
    """Save the panel under ``path`` as ``segment=train`` and ``segment=holdout`` partitions for downstream jobs."""
    history = load_history(spark, raw_folder)
    holdout = ValidationSplits.of_span(history.panel_span, n_folds=0).holdout
    return write_parquet(with_segment(history.panel(), holdout), path, "segment")
