"""Read and write the results that are passed between jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import InputError
from shelfcast.sources.files import SUCCESS_MARKER_OPTIONS, has_success_marker
from shelfcast.sources.keyed_table import PERIOD, has_unfinished_upsert
from shelfcast.sources.series_table import SeriesTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SavedResult:
    """A saved result: its path, the DataFrame read back from it, and its row and column counts."""

    path: str
    rows: DataFrame
    n_rows: int
    n_columns: int


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    writer = df.write.options(partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS)
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with RFC 4180 CSV files that have a header row, preserving strings exactly."""
    df.write.options(**SUCCESS_MARKER_OPTIONS).csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def log_saved_result(df: DataFrame, path: str) -> SavedResult:
    """Log the row and column counts of a table just read back from ``path`` and return its ``SavedResult``."""
    result = SavedResult(path, df, df.count(), len(df.columns))
    log.info(
        "wrote %d rows and %d columns to %s", result.n_rows, result.n_columns, path
    )
    return result


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a success marker and no unfinished upsert."""
    return has_success_marker(spark, path) and not has_unfinished_upsert(spark, path)


def read_saved_result(
    spark: SparkSession, path: str, made_by: str, schema: str | None = None
) -> DataFrame:
    """Read the Parquet result that job ``made_by`` wrote to ``path``, preserving any bucketing.

    Args:
        schema: DDL schema. Required for a partitioned table that may be empty, since it then has no data files.

    Raises:
        InputError: The result is missing or only partially written.
    """
    if not is_write_complete(spark, path):
        raise InputError(f"no finished result lies at {path}; run {made_by} first")
    bucketed = SeriesTable.open(spark, path)
    return (
        bucketed.rows
        if bucketed
        else spark.read.load(path, "parquet", schema).drop(PERIOD)
    )
