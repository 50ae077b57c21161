"""Build the model's feature table from the panel (historical dates) or from the plans (future dates)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_features
from shelfcast.functions.metrics import is_log_defined
from shelfcast.functions.values import all_present, any_of, alias_columns
from shelfcast.operators.anomaly import AnomalyModel, in_sample_pool
from shelfcast.operators.encoding import UNKNOWN_CODE, add_codes, replace_with_codes
from shelfcast.operators.enrich import (
    STORE_COLUMNS,
    build_daily_oil_prices,
    with_holiday,
    with_oil_price,
    with_store_attributes,
)
from shelfcast.operators.history_features import (
    ROLLING_WINDOWS,
    add_rolling_stats_by_date,
    add_history_features,
    add_rolling_stats,
    history_columns,
    lag_features,
    latest_history_features,
    oil_lag_feature,
    planned_day_features,
    warm_up_days,
)
from shelfcast.operators.panel import DateRange
from shelfcast.operators.scaling import lookup
from shelfcast.sources.series_table import SeriesTable
from shelfcast.spec import SALES

CATEGORY_COLUMNS = ("family", "city", "state", "store_type", "holiday_type", "locale")
ANOMALY_INPUTS = ("sales_roll_mean_7", "sales_roll_std_7", "onpromotion")
ANOMALY_FLAG = "is_anomaly_profile"


@dataclass(frozen=True)
class FittedArtifacts:
    """Category codes and anomaly model, fitted on historical data and reused unchanged at inference."""

    codes: DataFrame
    anomalies: AnomalyModel


def anomaly_inputs(panel: DataFrame) -> DataFrame:
    """Return each row's key and ``ANOMALY_INPUTS`` (recent level, volatility, promotions), filling nulls with 0."""
    inputs_df = add_rolling_stats(panel, windows=[7]).select(
        *SALES.row_key, *ANOMALY_INPUTS
    )
    return inputs_df.fillna(0, list(ANOMALY_INPUTS))


def sampled_anomaly_inputs(panel: DataFrame, n_rows: int) -> DataFrame:
    """Compute the anomaly inputs for only the forest's sample pool, given a panel of ``n_rows`` rows.

    Sampling depends only on the row key, so the panel is filtered to the sampled rows and their 7-day lookback
    before the window is applied.
    """

    def is_sampled(offset_days: int) -> Column:
        return in_sample_pool([F.date_add("date", offset_days), *SALES.keys], n_rows)

    required_df = panel.where(
        any_of(map(is_sampled, (0, *range(SALES.horizon, SALES.horizon + 7))))
    )
    return (
        add_rolling_stats_by_date(required_df, 7)
        .where(is_sampled(0))
        .select(*SALES.row_key, *ANOMALY_INPUTS)
    )


def filter_complete_rows(panel_with_age: DataFrame) -> DataFrame:
    """Keep rows that are past the warm-up period and have no nulls, so that every feature is defined."""
    return panel_with_age.where(
        (F.col("age") >= warm_up_days()) & all_present(panel_with_age.columns)
    ).drop("age")


def get_complete_row_categories(panel: DataFrame) -> DataFrame:
    """Return the ``CATEGORY_COLUMNS`` values that occur in the rows kept by ``filter_complete_rows``.

    A value is kept if its last row in any series is kept, so an aggregation avoids sorting the panel.
    """
    group_cols = dict.fromkeys((*SALES.keys, *CATEGORY_COLUMNS))
    bounds_df = panel.groupBy(
        *group_cols, all_present(panel.columns).alias("complete")
    ).agg(F.min("date").alias("first"), F.max("date").alias("last"))
    age_df = bounds_df.withColumn(
        "age", F.datediff("last", F.min("first").over(Window.partitionBy(*SALES.keys)))
    )
    return filter_complete_rows(age_df).where("complete").select(*CATEGORY_COLUMNS)


def summarise_dropped_rows(panel_with_age: DataFrame) -> DataFrame:
    """Count each series' rows: total, dropped by ``filter_complete_rows`` (by first matching reason) and kept."""
    reasons = {
        "n_warmup": F.col("age") < warm_up_days(),
        "n_no_store": ~all_present(STORE_COLUMNS),
        "n_no_oil": F.isnull("oil_price"),
        "n_no_target": ~is_log_defined("sales"),
        "n_kept": F.lit(True),
    }
    first_reason = F.coalesce(
        *[F.when(condition, i) for i, condition in enumerate(reasons.values())]
    )
    counts = [
        F.count_if(F.col("reason") == i).alias(name) for i, name in enumerate(reasons)
    ]
    return (
        panel_with_age.withColumn("reason", first_reason)
        .groupBy(*SALES.keys)
        .agg(F.count("*").alias("n_rows"), *counts)
    )


def build_feature_table(
    panel: SeriesTable, dates: DateRange, codes: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Build the complete, encoded feature rows of an enriched panel in one pass, sorted by date within each series.

    Codes and anomaly flags are joined without shuffling the bucketed panel. Warm-up rows serve as window
    input only, so their rolling statistics are skipped.

    Args:
        anomalies: Keys of the rows to mark with ``ANOMALY_FLAG``.
    """
    panel_cols = panel.rows.columns
    df = panel.attach(
        panel.rows, anomalies.withColumn(ANOMALY_FLAG, F.lit(1)), ["date"]
    )
    df = add_codes(
        df.withColumn("_complete", all_present(panel_cols)),
        codes,
        CATEGORY_COLUMNS,
        panel.lookup,
    )
    # Encode family last, since the table is bucketed by its string value.
    df = replace_with_codes(df, [name for name in CATEGORY_COLUMNS if name != "family"])
    warm_up_cutoff = F.date_add(
        "date", warm_up_days() + 1 - F.row_number().over(SALES.timeline())
    )
    df = df.withColumns({**oil_lag_feature(), "_warm_from": warm_up_cutoff})
    df = add_history_features(df, dates, wanted_from=F.col("_warm_from")).where(
        "_complete"
    )
    return replace_with_codes(df, ["family"]).select(
        *panel_cols,
        *alias_columns(date_features("date", dates.first)),
        *history_columns(),
        *oil_lag_feature(),
        F.coalesce(ANOMALY_FLAG, F.lit(0)).alias(ANOMALY_FLAG),
    )


def build_inference_features(
    panel: DataFrame,
    dates: DateRange,
    train_dates: DateRange,
    artifacts: FittedArtifacts,
) -> DataFrame:
    """Build the model inputs, plus ``family_name``, for all rows of an enriched panel after ``train_dates``.

    Nothing is refitted and no row is dropped, so inputs may be null.
    """
    df = latest_history_features(
        panel, DateRange(train_dates.following(1).first, dates.last)
    )
    df = artifacts.anomalies.transform(
        add_codes(df, artifacts.codes, CATEGORY_COLUMNS), ANOMALY_FLAG
    )
    features_df = df.withColumns(
        {"family_name": F.col("family"), **date_features("date", train_dates.first)}
    )
    return replace_with_codes(features_df, CATEGORY_COLUMNS)


def encode_plans(
    plans: DataFrame, stores: DataFrame, events: DataFrame, codes: DataFrame
) -> DataFrame:
    """Add each plan's store and holiday columns, and ``<column>_code`` for the ``CATEGORY_COLUMNS``."""
    return add_codes(
        with_holiday(with_store_attributes(plans, stores), events),
        codes,
        CATEGORY_COLUMNS,
    )


def build_planned_feature_table(
    panel: DataFrame,
    dates: DateRange,
    plans: DataFrame,
    stores: DataFrame,
    oil: DataFrame,
    events: DataFrame,
    artifacts: FittedArtifacts,
) -> DataFrame:
    """Build the model inputs, plus ``step`` and ``family_name``, for plans within one horizon after ``dates``.

    The model was trained without nulls, so lags that fall before the start of a short series are imputed with
    its recent mean (a better estimate than 0), and a missing cluster is treated as an unseen category.
    """
    df = encode_plans(
        planned_day_features(panel, plans, dates), stores, events, artifacts.codes
    )
    oil_lags_df = build_daily_oil_prices(oil, dates).select(
        F.date_add("date", SALES.horizon).alias("date"),
        F.col("oil_price").alias(f"oil_lag_{SALES.horizon}"),
    )
    df = lookup(with_oil_price(df, oil, dates), oil_lags_df, ["date"], dates.n_days)
    recent_mean_col = f"sales_roll_mean_{max(ROLLING_WINDOWS)}"
    df = artifacts.anomalies.transform(df, ANOMALY_FLAG).withColumns(
        {
            "family_name": F.col("family"),
            "cluster": F.coalesce("cluster", F.lit(int(UNKNOWN_CODE))),
            **{name: F.coalesce(name, recent_mean_col) for name in lag_features()},
            **date_features("date", dates.first),
        }
    )
    return replace_with_codes(df, CATEGORY_COLUMNS)
