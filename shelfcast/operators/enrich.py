"""Enrichment of sales data with store attributes, oil prices and holidays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import finite, to_log_scale, zero_if_missing
from shelfcast.operators.impute import fill_forward_backward
from shelfcast.operators.panel import SalesHistory, DateRange
from shelfcast.operators.scaling import lookup
from shelfcast.spec import SALES

STORE_COLUMNS = ("city", "state", "store_type", "cluster")
HOLIDAY_COLUMNS = ("holiday_type", "locale", "is_holiday", "is_national")

# Non-holidays use this sentinel instead of null, so they are not removed when rows with nulls are dropped.
NO_HOLIDAY = "None"
NATIONAL = "National"


def select_store_attributes(stores: DataFrame) -> DataFrame:
    """Return the store dimension with its columns renamed to match the panel schema."""
    return stores.withColumnRenamed("type", "store_type")


def with_store_attributes(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the store attributes, which are null for unknown stores."""
    return lookup(df, select_store_attributes(stores), ["store_nbr"], stores.count())


def with_store_attributes_by_series(
    panel: DataFrame, history: SalesHistory, stores: DataFrame
) -> DataFrame:
    """Add the store attributes to a panel derived from ``history`` without shuffling the panel.

    The store dimension grows with the data, so it is co-partitioned with the series instead of broadcast.
    """
    attributes_df = select_store_attributes(stores)
    join_keys = list(history.partitioned_by)
    copartitioned_df = history.by_series(
        history.families.repeat(attributes_df)
        if "family" in join_keys
        else attributes_df
    )
    return panel.join(copartitioned_df.hint("shuffle_hash"), join_keys, "left")


def filter_observed_events(events: DataFrame) -> DataFrame:
    """Keep events observed on their listed date. Events whose ``transferred`` flag is true or null are dropped."""
    return events.where(~F.col("transferred") & F.col("date").isNotNull())


def holidays_by_date(events: DataFrame) -> DataFrame:
    """Aggregate observed events by date into a count and the first non-null type and locale in file order."""

    def first_non_null(name: str) -> Column:
        return F.min_by(name, F.when(F.col(name).isNotNull(), F.col("src_order")))

    return (
        filter_observed_events(events)
        .groupBy("date")
        .agg(
            F.count("*").alias("n_events"),
            first_non_null("type").alias("holiday_type"),
            first_non_null("locale").alias("locale"),
        )
    )


def with_holiday(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``n_events`` and the holiday columns. A holiday applies to all stores, regardless of its locale."""
    return _with_holiday_defaults(
        lookup(df, holidays_by_date(events), ["date"], events.count())
    )


def _with_holiday_defaults(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "n_events": F.coalesce("n_events", F.lit(0)),
            "holiday_type": F.coalesce("holiday_type", F.lit(NO_HOLIDAY)),
            "locale": F.coalesce("locale", F.lit(NO_HOLIDAY)),
            "is_holiday": F.col("n_events").isNotNull().cast("int"),
            "is_national": F.col("locale").eqNullSafe(NATIONAL).cast("int"),
        }
    )


def filter_valid_quotes(oil: DataFrame) -> DataFrame:
    """Return the dates that have a finite oil price, with that price as ``quote``."""
    return oil.select("date", finite("dcoilwtico").alias("quote")).dropna()


def build_daily_oil_prices(oil: DataFrame, date_range: DateRange) -> DataFrame:
    """Return ``oil_price`` and ``oil_quoted`` for each day in ``date_range``, using only quotes within the range.

    Missing prices are forward-filled, and days before the first quote are backfilled from it.
    The fill runs on a single partition, which holds one row per day regardless of the size of the sales data.
    """
    daily_df = date_range.days(oil.sparkSession).join(
        filter_valid_quotes(oil).where(date_range.holds()), "date", "left"
    )
    filled_df = fill_forward_backward(
        daily_df, SALES.by(), column="quote", output="oil_price"
    )
    return filled_df.select(
        "date", "oil_price", F.col("quote").isNotNull().alias("oil_quoted")
    )


def with_oil_price(df: DataFrame, oil: DataFrame, date_range: DateRange) -> DataFrame:
    """Add the ``build_daily_oil_prices`` price. Rows after the range get its last price; rows before it get null."""
    prices_df = build_daily_oil_prices(oil, date_range).select(
        F.col("date").alias("_priced_on"), "oil_price"
    )
    keyed_df = df.withColumn("_priced_on", F.least("date", F.lit(date_range.last)))
    return lookup(keyed_df, prices_df, ["_priced_on"], date_range.n_days).drop(
        "_priced_on"
    )


def daily_calendar(
    date_range: DateRange, oil: DataFrame, events: DataFrame
) -> DataFrame:
    """Build a date dimension with the oil price and holiday columns for each day in ``date_range``."""
    return _with_holiday_defaults(
        build_daily_oil_prices(oil, date_range).join(
            holidays_by_date(events), "date", "left"
        )
    )


def build_enriched_panel(
    history: SalesHistory,
    stores: DataFrame,
    oil: DataFrame,
    events: DataFrame,
    with_age: bool = False,
) -> DataFrame:
    """Build the panel with store, oil price, holiday and log sales columns, keeping series partitioning and date order.

    Extra measures in ``history`` and extra columns in ``stores`` are passed through and become model features.
    """
    panel = history.panel(with_age)
    enriched_df = with_store_attributes_by_series(panel, history, stores)
    enriched_df = lookup(
        enriched_df,
        daily_calendar(history.span, oil, events),
        ["date"],
        history.span.n_days,
    )
    return enriched_df.select(*panel.columns, *_enrichment_columns(stores))


def enrich_rows(
    df: DataFrame, stores: DataFrame, calendar: DataFrame, date_range: DateRange
) -> DataFrame:
    """Add the ``build_enriched_panel`` columns to a panel subset, using the ``daily_calendar`` of the panel's range."""
    enriched_df = lookup(
        with_store_attributes(df, stores), calendar, ["date"], date_range.n_days
    )
    return enriched_df.select(*df.columns, *_enrichment_columns(stores))


def enrich_messages(
    messages: DataFrame, stores: DataFrame, oil: DataFrame, events: DataFrame
) -> DataFrame:
    """Return feed messages with ``msg_id`` and the enriched panel columns, using the oil price as of each date."""
    enriched_df = with_holiday(with_store_attributes(messages, stores), events)
    enriched_df = with_oil_price(
        enriched_df, oil, DateRange.of(filter_valid_quotes(oil))
    )
    measures = {name: zero_if_missing(name) for name in ("sales", "onpromotion")}
    return enriched_df.withColumns(measures).select(
        "msg_id", *SALES.row_key, *measures, *_enrichment_columns(stores)
    )


def _enrichment_columns(stores: DataFrame) -> list[Column | str]:
    store_columns = select_store_attributes(stores).drop("store_nbr").columns
    return [
        *store_columns,
        "oil_price",
        *HOLIDAY_COLUMNS,
        to_log_scale("sales").alias(SALES.log_target),
    ]
