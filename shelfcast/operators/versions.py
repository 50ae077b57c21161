"""Deduplication of versioned records, keeping the latest version for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import all_present, finite
from shelfcast.operators.scaling import choose_partition_count
from shelfcast.spec import SALES

# Columns that order the versions of a row, oldest first.
EXPORT_VERSION = ("id",)
FEED_VERSION = ("sent_at", "msg_id")
# Export rows have no ``sent_at`` and nulls sort first, so feed messages always take precedence.
COMBINED_VERSION = (*FEED_VERSION, *EXPORT_VERSION)

# Rows are counted in this many hash buckets to detect hot keys (keys with very many versions).
_NUM_HASH_BUCKETS = 4096
_MIN_HOT_KEY_ROWS = 1_000


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, the only missing-value marker that operators handle."""
    return df.withColumns(
        {
            name: finite(name)
            for name, dtype in df.dtypes
            if dtype in ("float", "double")
        }
    )


def deduplicate_latest(
    df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the latest row per key by ``version_cols``, plus ``extra_aggs``. Rows with a null in the key are dropped.

    Rows with the same key and version must be exact duplicates. Each task partially aggregates its rows
    before the shuffle, so hot keys do not cause skew.
    """
    ordering = (
        F.col(version_cols[0]) if len(version_cols) == 1 else F.struct(*version_cols)
    )
    latest_values = [
        F.max_by(name, ordering).alias(name)
        for name in df.columns
        if name not in key_cols
    ]
    return (
        df.where(all_present(key_cols))
        .groupBy(*key_cols)
        .agg(*latest_values, *extra_aggs)
    )


def deduplicate_latest_large(
    df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Run ``deduplicate_latest`` on a large table with mostly unique keys. Eagerly scans the key columns first.

    Map-side aggregation saves nothing on unique keys and makes each task buffer all its input, so the rows are
    first repartitioned according to the row count. Only hash buckets with a hot key are aggregated map-side.
    """
    df = df.where(all_present(key_cols))
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(_NUM_HASH_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    n_rows = sum(bucket_sizes.values())
    n_partitions = choose_partition_count(df.sparkSession, n_rows)
    skew_threshold = max(
        2 * n_rows / _NUM_HASH_BUCKETS, n_rows / n_partitions / 10, _MIN_HOT_KEY_ROWS
    )
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    non_skewed_df = deduplicate_latest(
        df.where(~bucket.isin(hot_buckets)).repartition(n_partitions, *key_cols),
        key_cols,
        version_cols,
        *extra_aggs,
    )
    return (
        non_skewed_df.unionByName(
            deduplicate_latest(
                df.where(bucket.isin(hot_buckets)), key_cols, version_cols, *extra_aggs
            )
        )
        if hot_buckets
        else non_skewed_df
    )


def current_facts(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest export row for each day, store and family."""
    return deduplicate_latest_large(
        nullify_non_finite(sales), SALES.row_key, EXPORT_VERSION, *extra_aggs
    )


def get_latest_reports(feed: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest feed message for each day, store and family."""
    return deduplicate_latest(
        nullify_non_finite(feed), SALES.row_key, FEED_VERSION, *extra_aggs
    )


def get_latest_plans(daily_plans: DataFrame) -> DataFrame:
    """Return the latest plan revision for each day, store and family."""
    return deduplicate_latest(daily_plans, SALES.row_key, ["id"]).drop("id")


def filter_valid_submissions(forecasts: DataFrame) -> DataFrame:
    """Rename ``ds`` to ``date`` and keep submitted forecasts with a non-null model, series key and date."""
    return forecasts.withColumnRenamed("ds", SALES.time).where(
        all_present([*SALES.row_key, "model"])
    )


def get_latest_submissions(forecasts: DataFrame) -> DataFrame:
    """Return the latest submitted forecast for each model, day, store and family."""
    submissions = nullify_non_finite(filter_valid_submissions(forecasts))
    return deduplicate_latest(
        submissions, [*SALES.row_key, "model"], ["forecast_id"]
    ).drop("forecast_id")
