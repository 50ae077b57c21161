"""Streaming ingestion of uploaded sales files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.scaling import broadcast_if_small
from shelfcast.sources.schemas import SCHEMAS
from shelfcast.sources.uploads import (
    SALES_COLUMNS,
    get_accepted_lines,
    parse_lines,
    get_rejected_lines,
)
from shelfcast.sources.workspace import persisted
from shelfcast.streaming.table_stream import TableStream, open_keyed_table

_STORE_MONTH_KEYS = ["store_nbr", "month_start"]


def monthly_intake(uploads: DataFrame, folder: str) -> TableStream:
    """Maintain totals per store and month over all accepted lines, deduplicating resubmitted lines.

    Accepted lines are stored in ``<folder>/accepted`` and rejected ones in ``<folder>/quarantine``.
    An ``onpromotion`` sum that overflows 64 bits becomes null, so that an upload cannot fail the stream.
    """
    accepted = open_keyed_table(
        uploads,
        f"{folder}/accepted",
        SCHEMAS["daily_sales"],
        list(SALES_COLUMNS),
        "date",
    )
    quarantine = open_keyed_table(
        uploads,
        f"{folder}/quarantine",
        "upload_id BIGINT, line_no INT, line STRING, reason STRING",
        ["upload_id", "line_no"],
        None,
    )
    totals = open_keyed_table(
        uploads,
        f"{folder}/monthly_totals",
        "store_nbr BIGINT, month_start DATE, n_lines BIGINT, n_missing_sales BIGINT,"
        " sales DOUBLE, onpromotion BIGINT",
        _STORE_MONTH_KEYS,
        "month_start",
    )

    def process_batch(batch_df: DataFrame) -> None:
        with persisted(parse_lines(batch_df)) as lines:
            quarantine.insert_new(get_rejected_lines(lines))
            valid_df = get_accepted_lines(lines).drop("upload_id")
            accepted.insert_new(valid_df)
            affected_keys = broadcast_if_small(
                _with_month_start(valid_df).select(*_STORE_MONTH_KEYS).distinct()
            )
            affected_lines = _with_month_start(
                accepted.read_partitions_of(valid_df)
            ).join(affected_keys, _STORE_MONTH_KEYS, "left_semi")
            totals.upsert(
                _aggregate_monthly_totals(affected_lines), outdated=affected_keys
            )

    return TableStream(uploads, folder, totals, process_batch)


def _with_month_start(lines: DataFrame) -> DataFrame:
    return lines.withColumn("month_start", F.trunc("date", "month"))


def _aggregate_monthly_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*_STORE_MONTH_KEYS).agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.isnull("sales")).alias("n_missing_sales"),
        *[
            F.try_sum(F.coalesce(name, F.lit(0))).alias(name)
            for name in ("sales", "onpromotion")
        ],
    )
