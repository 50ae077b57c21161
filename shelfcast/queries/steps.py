"""Individual steps of the larger jobs, exposed as standalone queries for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import dates
from shelfcast.functions.values import floor_at_zero, from_log_scale, to_log_scale
from shelfcast.operators.encoding import (
    add_codes,
    fit_ordinal_codes,
    save_codes,
    replace_with_codes,
)
from shelfcast.operators.enrich import (
    HOLIDAY_COLUMNS,
    build_enriched_panel,
    with_holiday,
    with_oil_price,
    with_store_attributes_by_series,
)
from shelfcast.operators.features import CATEGORY_COLUMNS, filter_complete_rows
from shelfcast.operators.imputation_trial import mask_days
from shelfcast.operators.versions import (
    current_facts,
    get_latest_submissions,
    nullify_non_finite,
)
from shelfcast.plans.prepare import load_reference_tables, load_history
from shelfcast.sources.schemas import SCHEMAS
from shelfcast.sources.sinks import write_csv, write_parquet
from shelfcast.sources.tables import read_csv, read_table
from shelfcast.sources.workspace import materialize, create_scratch_dir
from shelfcast.spec import SALES


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sales export, validate its schema and replace non-finite sales with null."""
    return nullify_non_finite(read_table(spark, folder, "daily_sales"))


def parquet_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the facts and their export ids to Parquet and read them back."""
    return write_parquet(
        current_facts(read_table(spark, folder, "daily_sales")),
        f"{create_scratch_dir(spark)}/facts",
    )


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the facts to CSV with a header and read them back by column name, in the export's column order."""
    path = f"{create_scratch_dir(spark)}/facts.csv"
    write_csv(current_facts(read_table(spark, folder, "daily_sales")), path)
    return read_csv(
        spark, path, SCHEMAS["daily_sales"], line_breaks=True, empty_text=True
    )


def coerce_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed message with its send date and the number of days since its trading date."""
    messages = (
        read_table(spark, folder, "sales_feed")
        .select("msg_id", "date", "sent_at")
        .distinct()
    )
    sent_on = dates.coerce_date("sent_at")
    return messages.select(
        "msg_id",
        "date",
        sent_on.alias("sent_on"),
        F.datediff(sent_on, "date").alias("days_late"),
    )


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Generate one row per day from the earliest to the latest fact date."""
    return load_history(spark, folder).span.days(spark)


def trim_inactive(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the grid rows before each series' first sale and add each row's age within its series."""
    return load_history(spark, folder).panel(with_age=True)


def join_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Join the store attributes to the panel."""
    history = load_history(spark, folder)
    return with_store_attributes_by_series(
        history.panel(), history, read_table(spark, folder, "stores")
    )


def join_exogenous(spark: SparkSession, folder: str) -> DataFrame:
    """Join the gap-filled daily oil price to the panel."""
    history = load_history(spark, folder)
    return with_oil_price(
        history.panel(), read_table(spark, folder, "oil_quotes"), history.span
    )


def join_events(spark: SparkSession, folder: str) -> DataFrame:
    """Join each day's holiday to the panel."""
    panel = load_history(spark, folder).panel()
    return with_holiday(panel, read_table(spark, folder, "holiday_events")).select(
        *panel.columns, *HOLIDAY_COLUMNS
    )


def log_target(spark: SparkSession, folder: str) -> DataFrame:
    """Return the panel with log-transformed sales and ``restored``, the inverse transform of a perfect prediction."""
    log_panel = (
        load_history(spark, folder)
        .panel()
        .withColumn(SALES.log_target, to_log_scale("sales"))
    )
    return log_panel.withColumn("restored", from_log_scale(SALES.log_target)).drop(
        "onpromotion"
    )


def mask_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the panel with ``visible``, its sales with the imputation trial's two-week window masked."""
    return mask_days(load_history(spark, folder).panel()).drop("onpromotion")


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the enriched panel to rows for which every feature can be computed."""
    return filter_complete_rows(
        build_enriched_panel(
            load_history(spark, folder),
            *load_reference_tables(spark, folder),
            with_age=True,
        )
    )


def ordinal_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal-encode the six categorical columns of the complete panel rows."""
    complete_df = materialize(drop_incomplete(spark, folder))
    codes = save_codes(
        fit_ordinal_codes(complete_df, CATEGORY_COLUMNS),
        f"{create_scratch_dir(spark)}/codes",
    )
    return replace_with_codes(
        add_codes(complete_df, codes, CATEGORY_COLUMNS), CATEGORY_COLUMNS
    )


def clip_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest submitted forecasts with ``scored_as``, which is 0 for missing or negative predictions."""
    submissions = get_latest_submissions(read_table(spark, folder, "planner_forecasts"))
    return submissions.withColumn("scored_as", floor_at_zero("yhat"))
