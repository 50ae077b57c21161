"""Streams over the store feed. Each takes the feed as a streaming DataFrame and its own output directory."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import all_present
from shelfcast.operators.enrich import enrich_messages
from shelfcast.operators.outliers import outside_fences, series_fences
from shelfcast.operators.panel import SalesHistory
from shelfcast.operators.scaling import broadcast_if_small, filter_by_keys
from shelfcast.operators.scoring import daily_errors
from shelfcast.operators.series_state import (
    INTERNAL_STATE_COLUMNS,
    STATE_SCHEMA,
    update_states,
)
from shelfcast.operators.summaries import daily_totals
from shelfcast.operators.versions import (
    COMBINED_VERSION,
    get_latest_reports,
    get_latest_submissions,
    filter_valid_submissions,
    deduplicate_latest,
    nullify_non_finite,
)
from shelfcast.plans.refresh import set_unkeyed_aside
from shelfcast.sources.files import read_json, write_json
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.schemas import SCHEMAS
from shelfcast.sources.sinks import is_write_complete, write_parquet
from shelfcast.sources.workspace import materialize
from shelfcast.spec import SALES
from shelfcast.streaming.table_stream import TableStream, open_keyed_table

_KEY_DDL = "date DATE, store_nbr BIGINT, family STRING"
_MEASURES_DDL = "sales DOUBLE, onpromotion BIGINT"
_ROWS_PER_BUCKET = 50_000_000
_MIN_BUCKETS = 8
_MAX_BUCKETS = 4_096


def current_sales(feed: DataFrame, folder: str) -> TableStream:
    """Maintain the latest message per date, store and family, with the message count in ``n_messages``."""
    schema = f"{_KEY_DDL}, msg_id BIGINT, sent_at TIMESTAMP_NTZ, {_MEASURES_DDL}, n_messages BIGINT"
    table = open_keyed_table(
        feed, f"{folder}/current_sales", schema, SALES.row_key, "date"
    )

    def get_latest_with_count(messages: DataFrame, _: DataFrame) -> DataFrame:
        return get_latest_reports(messages, F.count("*").alias("n_messages"))

    return _build_recompute_stream(feed, folder, table, get_latest_with_count)


def current_totals(feed: DataFrame, folder: str) -> TableStream:
    """Maintain daily totals across all stores. A correction replaces the earlier message's contribution."""
    schema = f"date DATE, n_series BIGINT, {_MEASURES_DDL}, sales_log1p DOUBLE"
    table = open_keyed_table(feed, f"{folder}/daily_totals", schema, ["date"], None)
    return _build_recompute_stream(
        feed,
        folder,
        table,
        lambda messages, _: daily_totals(get_latest_reports(messages)),
    )


def forecast_errors(feed: DataFrame, forecasts: DataFrame, folder: str) -> TableStream:
    """Maintain daily error metrics for each submitted model against the actuals reported so far."""
    schema = "model STRING, date DATE, n BIGINT, rmsle DOUBLE, mae DOUBLE"
    # Upsert by date alone, because a correction can leave a model with no forecast/actual pairs on that date.
    table = open_keyed_table(feed, f"{folder}/forecast_errors", schema, ["date"], None)

    def compute_errors(messages: DataFrame, dates: DataFrame) -> DataFrame:
        submissions = get_latest_submissions(
            _filter_by_keys(filter_valid_submissions(forecasts), dates)
        )
        return daily_errors(get_latest_reports(messages), submissions)

    return _build_recompute_stream(feed, folder, table, compute_errors)


def series_state(feed: DataFrame, sales: DataFrame, folder: str) -> TableStream:
    """Maintain the latest state of every series seen in the feed, using both the ``sales`` export and the feed.

    On the first run, the export is copied into a table hash-bucketed by store. Each batch incrementally updates
    the saved states with its new dates. History is read only for series that are new, corrected or have no sales
    yet, and only from their buckets. A replayed batch is treated as a correction, so replays are idempotent.
    """
    export = _get_or_create_bucketed_export(sales, f"{folder}/export")
    n_buckets = export.n_buckets
    message_log = open_keyed_table(
        feed,
        f"{folder}/messages",
        SCHEMAS["sales_feed"],
        ["store_nbr", "msg_id"],
        None,
        n_buckets,
    )
    table = open_keyed_table(
        feed, f"{folder}/series_state", STATE_SCHEMA, list(SALES.keys), None, n_buckets
    )

    def process_batch(batch_df: DataFrame) -> None:
        set_unkeyed_aside(batch_df, f"{folder}/unkeyed")
        valid_df = batch_df.where(all_present(SALES.row_key))
        message_log.insert_new(valid_df)
        earliest_dates = valid_df.groupBy(*SALES.keys).agg(
            F.min("date").alias("earliest")
        )
        affected_series = earliest_dates.join(
            table.read_partitions_of(valid_df), list(SALES.keys), "left"
        )
        is_incremental = F.coalesce(
            F.col("has_sold") & (F.col("earliest") > F.col("last_date")), F.lit(False)
        )
        affected_series = materialize(
            affected_series.withColumn("goes_on", is_incremental)
        )
        recompute_keys = affected_series.where(~F.col("goes_on")).select(*SALES.keys)
        records = valid_df.withColumn("id", F.lit(None).cast("bigint"))
        if n_recompute_keys := recompute_keys.count():
            for source in (export, message_log):
                history = filter_by_keys(
                    source.read_partitions_of(recompute_keys),
                    recompute_keys,
                    n_recompute_keys,
                )
                records = records.unionByName(history, allowMissingColumns=True)
        latest_records = deduplicate_latest(
            nullify_non_finite(records), SALES.row_key, COMBINED_VERSION
        )
        table.upsert(
            update_states(affected_series.where("goes_on"), latest_records),
            outdated=affected_series,
        )

    return TableStream(feed, folder, table, process_batch, INTERNAL_STATE_COLUMNS)


def enriched_feed(
    feed: DataFrame, stores: DataFrame, oil: DataFrame, events: DataFrame, folder: str
) -> TableStream:
    """Deduplicate messages and enrich them with store attributes, the last known oil price and holidays."""
    schema = (
        f"msg_id BIGINT, {_KEY_DDL}, {_MEASURES_DDL}, city STRING, state STRING, store_type STRING, cluster INT,"
        " oil_price DOUBLE, holiday_type STRING, locale STRING, is_holiday INT, is_national INT,"
        " sales_log1p DOUBLE"
    )
    table = open_keyed_table(
        feed, f"{folder}/enriched_feed", schema, ["msg_id"], "date"
    )

    def process_batch(batch_df: DataFrame) -> None:
        table.insert_new(enrich_messages(batch_df, stores, oil, events))

    return TableStream(
        feed.where(all_present(SALES.row_key)), folder, table, process_batch
    )


def outlier_alerts(feed: DataFrame, sales: DataFrame, folder: str) -> TableStream:
    """Emit one alert per message whose sales fall outside the outlier fences of its series.

    The fences are computed from the ``sales`` export and saved on the first run. They are never refreshed.
    """
    spark = feed.sparkSession
    fences_path = f"{folder}/fences"
    if not is_write_complete(spark, fences_path):
        write_parquet(series_fences(SalesHistory(sales).panel()), fences_path)
    fences = spark.read.parquet(fences_path)
    schema = f"msg_id BIGINT, {_KEY_DDL}, sales DOUBLE, lower_fence DOUBLE, upper_fence DOUBLE"
    table = open_keyed_table(feed, f"{folder}/alerts", schema, ["msg_id"], "date")
    messages = nullify_non_finite(feed).where(all_present(SALES.row_key))
    alerts = messages.join(fences, list(SALES.keys)).where(outside_fences("sales"))
    return TableStream(alerts, folder, table, table.insert_new)


def _get_or_create_bucketed_export(sales: DataFrame, path: str) -> KeyedTable:
    """Return the export hash-bucketed by store, writing it on the first run. Rows with null keys are dropped."""
    spark = sales.sparkSession
    metadata_path = f"{path}.json"
    saved_n_buckets = read_json(spark, metadata_path)
    n_buckets = saved_n_buckets or min(
        max(math.ceil(sales.count() / _ROWS_PER_BUCKET), _MIN_BUCKETS), _MAX_BUCKETS
    )
    export = open_keyed_table(
        sales,
        path,
        f"id BIGINT, {_KEY_DDL}, sales DOUBLE",
        ["store_nbr", "id"],
        None,
        n_buckets,
    )
    if not saved_n_buckets:
        export.replace(sales.where(all_present(SALES.row_key)))
        write_json(spark, metadata_path, n_buckets)
    return export


def _build_recompute_stream(
    feed: DataFrame,
    folder: str,
    table: KeyedTable,
    compute: Callable[[DataFrame, DataFrame], DataFrame],
) -> TableStream:
    """Build a stream that logs each message once, then recomputes and upserts the affected keys of ``table``.

    ``compute`` receives all logged messages for those keys, and the keys themselves. Recomputing from the log
    instead of applying deltas makes replays idempotent and prevents rounding errors from accumulating.
    """
    message_log = open_keyed_table(
        feed, f"{folder}/messages", SCHEMAS["sales_feed"], ["msg_id"], "date"
    )

    def process_batch(batch_df: DataFrame) -> None:
        set_unkeyed_aside(batch_df, f"{folder}/unkeyed")
        valid_df = batch_df.where(all_present(SALES.row_key))
        message_log.insert_new(valid_df)
        affected_keys = broadcast_if_small(valid_df.select(*table.key).distinct())
        messages = message_log.read_partitions_of(valid_df)
        table.upsert(
            compute(_filter_by_keys(messages, affected_keys), affected_keys),
            outdated=affected_keys,
        )

    return TableStream(feed, folder, table, process_batch)


def _filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return df.join(keys_df, keys_df.columns, "left_semi")
