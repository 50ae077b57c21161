"""Sales diagnostics: totals, distributions, seasonality, stationarity and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import decomposition, outliers, stationarity, summaries
from shelfcast.operators.anomaly import compare_outliers
from shelfcast.operators.autocorrelation import autocorrelation
from shelfcast.operators.series import repartition_by_series
from shelfcast.operators.versions import current_facts
from shelfcast.plans import diagnose
from shelfcast.plans.prepare import load_history, prepare_panel
from shelfcast.sources.tables import read_table
from shelfcast.sources.workspace import materialize, create_scratch_dir
from shelfcast.spec import SALES

_VERDICTS = ("stl_residual", "outlier_residual_iqr", "outlier_iso_forest")


def diagnose_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Save all diagnostics and return chain-wide daily totals with their STL residual and two outlier flags."""
    scratch_dir = create_scratch_dir(spark)
    prepare_panel(spark, folder, f"{scratch_dir}/panel")
    daily_df = diagnose.diagnose_panel(
        spark, f"{scratch_dir}/panel", scratch_dir, f"{folder}/feature_importances.csv"
    )
    return daily_df.select(
        "date", "sales", "onpromotion", *summaries.SEASONAL_COLUMNS, *_VERDICTS
    )


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the panel by day on the raw and log scales."""
    return summaries.chain_totals(_load_sales_panel(spark, folder))


def target_transform_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the spread and skewness of sales per family, before and after the log transform."""
    return summaries.transform_profile(_load_sales_panel(spark, folder), by=["family"])


def seasonal_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box-plot statistics of chain-wide daily sales for each weekday and each month."""
    return summaries.seasonal_box_stats(daily_totals(spark, folder))


def family_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact box-plot statistics of store-level daily sales by family and weekday."""
    return outliers.box_stats(
        summaries.with_seasonal_columns(_load_sales_panel(spark, folder)),
        ["family", "day_of_week"],
        "sales",
    )


def total_acf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the autocorrelation of chain-wide daily sales at lags up to five weeks, with a 95% confidence band."""
    return autocorrelation(daily_totals(spark, folder), SALES.by())


def series_acf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the autocorrelation of each series at lags up to five weeks, with a 95% confidence band."""
    return autocorrelation(_load_sales_panel(spark, folder))


def stl_decompose(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each series into trend, weekly seasonality and residual using outlier-robust STL."""
    return decomposition.decompose(_load_sales_panel(spark, folder))


def stationarity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run unit-root tests on chain-wide daily totals on the raw and log scales."""
    return stationarity.stationarity_report(daily_totals(spark, folder))


def series_adf(spark: SparkSession, folder: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each series."""
    return stationarity.adf_test(_load_sales_panel(spark, folder))


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days on which a series' sales fall outside its own IQR fences."""
    return outliers.iqr_outliers(_load_sales_panel(spark, folder))


def residual_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return all panel rows, flagging outliers after removing trend and weekly seasonality."""
    return decomposition.residual_outliers(_load_sales_panel(spark, folder))


def store_outlier_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's daily totals with residual-based and isolation-forest outlier flags."""
    store_spec = SALES.by("store_nbr")
    totals = materialize(
        summaries.daily_totals(_load_sales_panel(spark, folder), by=store_spec.keys)
    )
    flagged_df = compare_outliers(repartition_by_series(totals, store_spec), store_spec)
    return flagged_df.select("store_nbr", "date", "sales", "onpromotion", *_VERDICTS)


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and 98th percentile of sales by family and calendar month using sketches."""
    df = summaries.with_seasonal_columns(_load_sales_panel(spark, folder))
    return outliers.approx_quantiles(
        df, ["family", "month"], "sales", {**outliers.QUARTILES, "p98": 0.98}
    )


def approx_outlier_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Compute IQR fences per family from approximate quartiles of reported sales, and count the outliers."""
    facts = current_facts(read_table(spark, folder, "daily_sales"))
    reported_sales = materialize(
        facts.where(F.isnotnull("sales")).select("family", "sales")
    )
    return outliers.count_outliers_with_approx_fences(
        reported_sales, ["family"], "sales"
    )


def approx_active_series(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of stores and series with sales, per month and overall, to size the panel."""
    return summaries.estimate_active_series(load_history(spark, folder).rows)


def _load_sales_panel(spark: SparkSession, folder: str) -> DataFrame:
    return load_history(spark, folder).panel()
