"""Queries for detecting gaps in sales, imputing them and benchmarking the imputation methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import impute
from shelfcast.operators.imputation_trial import (
    rank_methods,
    reconstruct,
    score_reconstruction,
)
from shelfcast.plans.prepare import load_history, prepare_panel
from shelfcast.plans.repair import repair_panel
from shelfcast.sources.workspace import create_scratch_dir
from shelfcast.spec import SALES


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find each series' runs of consecutive days without valid sales, with the sales before and after each gap."""
    return impute.find_gaps(load_history(spark, folder).facts())


def fill_forward_backward(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill missing sales in each series, and backward-fill leading gaps."""
    return impute.fill_forward_backward(_load_reported_sales(spark, folder))


def interpolate_time(spark: SparkSession, folder: str) -> DataFrame:
    """Linearly interpolate missing sales in the fact table by elapsed days; no rows are added."""
    return impute.interpolate_time(
        load_history(spark, folder).facts().drop("onpromotion")
    )


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean observed sales per series and weekday, with counts of observed and missing days."""
    return impute.weekday_profile(_load_reported_sales(spark, folder))


def impute_seasonal_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing sales with the series' value a week earlier, falling back to a week later."""
    return impute.impute_seasonal_naive(_load_reported_sales(spark, folder))


def impute_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing sales with the series' mean for that weekday."""
    return impute.impute_weekday_profile(_load_reported_sales(spark, folder))


def impute_seasonal_interp(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing sales with the series' weekday mean plus the interpolated residual."""
    return impute.impute_seasonal_interp(_load_reported_sales(spark, folder))


def imputation_reconstruction(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' actual sales and three methods' imputed values for a masked two-week window."""
    return reconstruct(load_history(spark, folder).panel())


def imputation_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each imputation method's error per series over the masked two-week window."""
    return score_reconstruction(imputation_reconstruction(spark, folder))


def imputation_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the imputation methods by benchmark error within each product family."""
    return rank_methods(imputation_benchmark(spark, folder), by=["family"])


def repair_panel_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Impute store outages and invalid sales in the saved panel using each family's top-ranked method."""
    scratch_dir = create_scratch_dir(spark)
    prepare_panel(spark, folder, f"{scratch_dir}/panel")
    result = repair_panel(
        spark,
        folder,
        f"{scratch_dir}/panel",
        f"{scratch_dir}/repaired",
        f"{scratch_dir}/repairs",
    )
    repaired_df = result.panel.attach(result.panel.rows, result.repairs, ["date"])
    return repaired_df.select(
        *SALES.row_key,
        F.isnotnull("cause").alias("is_gap"),
        "method",
        "sales",
        SALES.log_target,
    )


def _load_reported_sales(spark: SparkSession, folder: str) -> DataFrame:
    return load_history(spark, folder).reported_days().drop("onpromotion")
