"""Aggregations and summary statistics for the panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import calendar_parts
from shelfcast.functions.metrics import is_log_defined
from shelfcast.functions.values import (
    alias_columns,
    explode_variants,
    stable_sum,
    to_log_scale,
)
from shelfcast.operators.outliers import daily_box_stats
from shelfcast.operators.panel import SalesHistory, DateRange
from shelfcast.spec import SALES, PanelSpec

SEASONAL_COLUMNS = ("day_of_week", "month")

# Distinct counts are exact up to 2^14 and have a standard error of 0.8% above that.
_SKETCH_BITS = 14


def daily_totals(
    df: DataFrame,
    by: Sequence[str] = (),
    spec: PanelSpec = SALES,
    sum_cols: Sequence[str] = ("onpromotion",),
    avg_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by date and ``by``: ``n_series``, the sums of the target and log target, and extra measures.

    The log target is a sum of logs, not the log of the sum. Nulls count as 0 in sums.
    Columns in ``sum_cols`` or ``avg_cols`` that are missing from ``df`` are ignored.
    """
    sums = {
        spec.target: stable_sum(spec.target),
        **{name: F.sum(name) for name in sum_cols if name in df.columns},
        spec.log_target: F.sum(to_log_scale(spec.target)),
    }
    means = {name: _stable_mean(name) for name in avg_cols if name in df.columns}
    return (
        df.groupBy(*by, spec.time)
        .agg(F.count("*").alias("n_series"), *alias_columns(sums | means))
        .fillna(0, list(sums))
    )


def get_populated_measures(df: DataFrame, candidate_cols: Sequence[str]) -> list[str]:
    """Return the ``candidate_cols`` that exist in ``df`` and have at least one non-null value."""
    return [
        name
        for name in candidate_cols
        if name in df.columns and not df.where(F.isnotnull(name)).isEmpty()
    ]


def _stable_mean(col_name: str) -> Column:
    """Compute the mean, with no rounding error when all values are equal, regardless of row count."""
    return F.when(F.min(col_name) == F.max(col_name), F.min(col_name)).otherwise(
        F.try_divide(stable_sum(col_name), F.count(col_name))
    )


def with_seasonal_columns(df: DataFrame) -> DataFrame:
    """Add the ``SEASONAL_COLUMNS`` for each date: day of week (Monday is 0) and month."""
    date_parts = calendar_parts("date")
    return df.withColumns({name: date_parts[name] for name in SEASONAL_COLUMNS})


def chain_totals(panel: DataFrame) -> DataFrame:
    """Return ``daily_totals`` across all series, with the ``SEASONAL_COLUMNS`` added."""
    return with_seasonal_columns(daily_totals(panel))


def seasonal_box_stats(totals: DataFrame) -> DataFrame:
    """Compute box-plot statistics of ``chain_totals`` sales for each weekday and each month."""
    unpivoted_df = totals.unpivot("sales", list(SEASONAL_COLUMNS), "season", "bucket")
    return daily_box_stats(unpivoted_df, ["season", "bucket"], "sales")


def transform_profile(
    panel: DataFrame, by: Sequence[str], spec: PanelSpec = SALES
) -> DataFrame:
    """Compute per-group count, mean, standard deviation and skewness of the raw and log target on the same rows."""
    measures = {
        spec.target: F.col(spec.target),
        spec.log_target: to_log_scale(spec.target),
    }

    def compute_moments(value: Column) -> Column:
        # Merging partial moments can leave a tiny nonzero variance for constant values, so check the range.
        skew = F.when(F.min(value) < F.max(value), F.skewness(value))
        return F.struct(
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std"),
            skew.alias("skew"),
        )

    wide_df = (
        panel.where(is_log_defined(spec.target))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            *[compute_moments(value).alias(name) for name, value in measures.items()],
        )
    )
    return wide_df.unpivot([*by, "n"], list(measures), "measure", "moments").select(
        *by, "measure", "n", "moments.*"
    )


def series_activity(
    panel: DataFrame, date_range: DateRange, spec: PanelSpec = SALES
) -> DataFrame:
    """Summarize each series: first and last sale, days trimmed from ``date_range``, days kept, zero days and total."""
    date_col = F.col(spec.time)
    target_col = F.col(spec.target)
    return panel.groupBy(*spec.keys).agg(
        F.min(F.when(target_col > 0, date_col)).alias("first_sale_date"),
        F.max(F.when(target_col > 0, date_col)).alias("last_sale_date"),
        (date_range.n_days - F.count("*")).alias("n_trimmed"),
        F.count("*").alias("n_days"),
        F.count_if(target_col == 0).alias("n_zero_days"),
        F.sum(target_col).alias(f"total_{spec.target}"),
    )


def panel_extent(history: SalesHistory) -> DataFrame:
    """Return date bounds and counts for the facts, grid and panel stages.

    The grid and panel are not materialized: their sizes are derived from each series' first sale.
    """
    date_range, date_col = history.span, F.col("date")
    series_stats = (
        history.facts()
        .groupBy(*SALES.keys)
        .agg(
            F.count("*").alias("n_facts"),
            F.min(F.when(F.col("sales") > 0, date_col)).alias("first_sale"),
        )
    )
    counts = series_stats.agg(
        F.count_distinct("store_nbr").alias("n_stores"),
        F.count_distinct("family").alias("n_families"),
        F.count("*").alias("n_observed"),
        F.count("first_sale").alias("n_selling"),
        F.coalesce(F.sum("n_facts"), F.lit(0)).alias("n_facts"),
        F.coalesce(
            F.sum(F.datediff("first_sale", F.lit(date_range.first))), F.lit(0)
        ).alias("n_trimmed"),
        F.min("first_sale").alias("first_sale"),
    ).withColumn("n_fact_dates", history.rows.agg(F.count_distinct(date_col)).scalar())

    n_pairs = F.col("n_stores") * F.col("n_families")
    first_date, last_date = (
        F.when(n_pairs > 0, F.lit(bound))
        for bound in (date_range.first, date_range.last)
    )
    panel_start = F.when(F.col("n_selling") == n_pairs, F.col("first_sale")).otherwise(
        first_date
    )

    def count_days_from(start: Column) -> Column:
        return F.coalesce(F.datediff(last_date, start) + 1, F.lit(0)).cast("bigint")

    def build_stage_stats(
        start: Column, n_dates: Column, n_series: Column, n_rows: Column
    ) -> dict[str, Column]:
        return {
            "first_date": start,
            "last_date": last_date,
            "n_dates": n_dates,
            "n_stores": F.col("n_stores"),
            "n_families": F.col("n_families"),
            "n_series": n_series,
            "n_rows": n_rows,
        }

    n_grid_rows = n_pairs * date_range.n_days
    stages = {
        "facts": build_stage_stats(
            first_date, F.col("n_fact_dates"), F.col("n_observed"), F.col("n_facts")
        ),
        "grid": build_stage_stats(
            first_date, count_days_from(first_date), n_pairs, n_grid_rows
        ),
        "panel": build_stage_stats(
            panel_start,
            count_days_from(panel_start),
            n_pairs,
            n_grid_rows - F.col("n_trimmed"),
        ),
    }
    return counts.select(explode_variants("stage", stages))


def estimate_active_series(sales: DataFrame) -> DataFrame:
    """Count rows with sales and estimate the distinct active stores and series per ``period`` (a month or ``all``).

    Scans the raw rows once and shuffles only sketches. A theta sketch retains the smallest hashes
    it has seen, so duplicates and row order do not affect the estimates.
    """
    key_hashes = {
        "n_stores": F.xxhash64("store_nbr"),
        "n_series": F.xxhash64(*SALES.keys),
    }
    monthly_df = (
        sales.where(F.col("sales") > 0)
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            *[
                F.theta_sketch_agg(value, _SKETCH_BITS).alias(name)
                for name, value in key_hashes.items()
            ],
        )
    )
    overall_df = monthly_df.agg(
        F.lit("all").alias("period"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *[F.theta_union_agg(name, _SKETCH_BITS).alias(name) for name in key_hashes],
    )
    periods_df = monthly_df.select(
        F.date_format("month", "yyyy-MM").alias("period"), "n_rows", *key_hashes
    ).union(overall_df)
    return periods_df.withColumns(
        {name: F.theta_sketch_estimate(name) for name in key_hashes}
    )
