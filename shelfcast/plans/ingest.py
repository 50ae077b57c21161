"""Ingestion of uploaded sales files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.sinks import write_parquet
from shelfcast.sources.uploads import (
    get_accepted_lines,
    parse_lines,
    read_upload_files,
    get_rejected_lines,
)
from shelfcast.sources.workspace import persisted


@dataclass(frozen=True)
class IngestResult:
    """Saved ingestion output: accepted typed rows, and quarantined lines with their upload and rejection reason."""

    accepted: DataFrame
    quarantine: DataFrame


def ingest_uploads(uploads: DataFrame, output_folder: str) -> IngestResult:
    """Parse ``uploads`` and overwrite the ``accepted`` and ``quarantine`` tables in ``output_folder``."""
    with persisted(parse_lines(uploads)) as parsed_df:
        return IngestResult(
            write_parquet(get_accepted_lines(parsed_df), f"{output_folder}/accepted"),
            write_parquet(get_rejected_lines(parsed_df), f"{output_folder}/quarantine"),
        )


def ingest_folder(
    spark: SparkSession, upload_folder: str, output_folder: str
) -> IngestResult:
    """Run ``ingest_uploads`` on a folder of CSV files."""
    return ingest_uploads(read_upload_files(spark, upload_folder), output_folder)
