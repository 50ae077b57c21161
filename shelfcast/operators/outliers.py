"""Box-plot statistics and outlier detection using interquartile range (IQR) fences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import as_column, interpolate, alias_columns
from shelfcast.operators.quantiles import exact_quantiles, value_counts
from shelfcast.operators.scaling import join_summary
from shelfcast.operators.series import DAYS_COLUMN, pack_series, packed, unpack_series
from shelfcast.spec import SALES, PanelSpec

IQR_MULTIPLIER = 1.5
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FENCE_COLUMNS = ("lower_fence", "upper_fence")

# Values this close to a fence count as inliers, so rounding errors are not flagged as outliers.
FENCE_TOLERANCE = 1e-9
# Accuracy for percentile_approx; the relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def fences(q1: Column, q3: Column) -> dict[str, Column]:
    """Build ``lower_fence`` and ``upper_fence``, ``IQR_MULTIPLIER`` times the IQR below ``q1`` and above ``q3``."""
    margin = (q3 - q1) * IQR_MULTIPLIER
    return {"lower_fence": q1 - margin, "upper_fence": q3 + margin}


def outside_fences(value: Column | str, tolerance: float = FENCE_TOLERANCE) -> Column:
    """Return whether ``value`` is outside the row's fences; false if the value or the fences are null."""
    value = as_column(value)
    return (
        (value < F.col("lower_fence") - tolerance)
        | (value > F.col("upper_fence") + tolerance)
    ).eqNullSafe(True)


def with_array_fences(series_df: DataFrame, values: Column) -> DataFrame:
    """Add exact IQR fences for the array ``values``, which must not contain nulls; null if the array is null."""
    sorted_values = F.col("_ordered")

    def quantile(probability: float) -> Column:
        position = (F.size(sorted_values) - 1) * probability
        lower, upper = (
            F.get(sorted_values, round_fn(position).cast("int"))
            for round_fn in (F.floor, F.ceil)
        )
        return interpolate(lower, upper, position)

    df = series_df.withColumn("_ordered", F.sort_array(values))
    return df.withColumns(fences(quantile(0.25), quantile(0.75))).drop("_ordered")


def series_fences(panel: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    """Compute exact IQR fences of the target for each series."""
    series_df = panel.groupBy(*spec.keys).agg(
        F.collect_list(spec.target).alias("values")
    )
    return with_array_fences(series_df, F.col("values")).drop("values")


def iqr_outliers(panel: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    """Return the rows whose target is outside their series' IQR fences, along with the fences."""
    series_df = with_array_fences(pack_series(panel, spec), packed(spec.target))
    outliers_df = series_df.withColumn(
        DAYS_COLUMN, F.filter(DAYS_COLUMN, lambda day: outside_fences(day[spec.target]))
    )
    return unpack_series(outliers_df, []).select(
        *spec.row_key, spec.target, *FENCE_COLUMNS
    )


def box_stats(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute ``n``, exact quartiles, whiskers and the outlier count per group, for groups of any size."""
    counts_df = value_counts(rows, keys, column)
    return _aggregate_box_stats(
        join_summary(counts_df, exact_quantiles(counts_df, keys, QUARTILES), keys), keys
    )


def daily_box_stats(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute ``box_stats`` in a single pass, for groups that have at most one row per calendar day."""
    group_window = Window.partitionBy(*keys)
    quartiles = {
        name: F.percentile(column, probability).over(group_window)
        for name, probability in QUARTILES.items()
    }
    values_df = rows.where(F.isnotnull(column)).select(
        *keys,
        F.col(column).alias("value"),
        F.lit(1).alias("weight"),
        *alias_columns(quartiles),
    )
    return _aggregate_box_stats(values_df, keys)


def approx_quantiles(
    rows: DataFrame, keys: Sequence[str], column: str, probabilities: dict[str, float]
) -> DataFrame:
    """Compute the exact count ``n`` and approximate quantiles per group. Only the quantile sketches are shuffled."""
    estimates = F.percentile_approx(
        column, list(probabilities.values()), SKETCH_ACCURACY
    )
    summary_df = rows.groupBy(*keys).agg(
        F.count(column).alias("n"), estimates.alias("estimates")
    )
    return summary_df.select(
        *keys,
        "n",
        *[F.get("estimates", i).alias(name) for i, name in enumerate(probabilities)],
    )


def count_outliers_with_approx_fences(
    rows: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Compute approximate quartiles and fences per group, with exact counts of rows below and above the fences.

    ``rows`` is scanned twice.
    """
    quartiles_df = approx_quantiles(rows, keys, column, {"q1": 0.25, "q3": 0.75})
    summary_df = quartiles_df.withColumns(fences(F.col("q1"), F.col("q3")))
    return (
        join_summary(rows, summary_df, keys)
        .groupBy(*summary_df.columns)
        .agg(
            F.count_if(F.col(column) < F.col("lower_fence")).alias("n_low"),
            F.count_if(F.col(column) > F.col("upper_fence")).alias("n_high"),
        )
    )


def _aggregate_box_stats(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate box-plot statistics per group. Whiskers are the minimum and maximum values inside the fences."""
    is_outlier = outside_fences("value")
    inlier = F.when(~is_outlier, F.col("value"))
    return (
        values_df.withColumns(fences(F.col("q1"), F.col("q3")))
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("n"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.min(inlier).alias("whisker_low"),
            F.max(inlier).alias("whisker_high"),
            F.sum(F.when(is_outlier, F.col("weight")).otherwise(0)).alias("n_outliers"),
        )
    )
