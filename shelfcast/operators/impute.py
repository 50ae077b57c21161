"""Gap detection and missing-value imputation for daily series.

Missing values are nulls. The operators work within each series, so they need no shuffle on a table
that is already partitioned by series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.spec import SALES, PanelSpec

WEEKDAYS = range(7)


def fill_forward_backward(
    df: DataFrame,
    spec: PanelSpec = SALES,
    column: str | None = None,
    output: str = "filled",
) -> DataFrame:
    """Forward-fill ``column`` (the target by default), then backfill leading nulls."""
    column = column or spec.target
    expanding_window = spec.timeline().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_value = F.last(column, ignorenulls=True).over(expanding_window)
    first_value = F.first(column, ignorenulls=True).over(spec.whole_series())
    return df.withColumn(output, F.coalesce(last_value, first_value))


def interpolate_time(
    df: DataFrame,
    spec: PanelSpec = SALES,
    column: str | None = None,
    output: str = "filled",
) -> DataFrame:
    """Linearly interpolate nulls in ``column`` by date rather than row position.

    Trailing nulls are forward-filled and leading nulls stay null.
    """
    value = F.col(column or spec.target)
    day = F.col(spec.time)
    observed_df = df.withColumn(
        "_known",
        F.when(value.isNotNull(), F.struct(day.alias("day"), value.alias("value"))),
    )
    # lag and lead find a neighbour in one pass; an unbounded following frame is rescanned for every row.
    neighbours_df = observed_df.withColumns(
        {
            "_before": F.expr("lag(_known) IGNORE NULLS").over(spec.timeline()),
            "_after": F.expr("lead(_known) IGNORE NULLS").over(spec.timeline()),
        }
    )
    prev_obs = F.col("_before")
    next_obs = F.col("_after")
    fraction = F.try_divide(
        F.datediff(day, prev_obs.day), F.datediff(next_obs.day, prev_obs.day)
    )
    interpolated = prev_obs.value + (next_obs.value - prev_obs.value) * fraction
    filled_df = neighbours_df.withColumn(
        output, F.coalesce(value, interpolated, prev_obs.value)
    )
    return filled_df.drop("_known", "_before", "_after")


def impute_seasonal_naive(
    df: DataFrame,
    spec: PanelSpec = SALES,
    column: str | None = None,
    output: str = "filled",
) -> DataFrame:
    """Fill nulls in ``column`` from one season earlier, or else one season later. Requires a row for every day.

    Imputed values do not propagate, so the middle of a gap longer than two seasons stays null.
    """
    column = column or spec.target
    timeline = spec.timeline()
    lag_value = F.lag(column, spec.season).over(timeline)
    lead_value = F.lead(column, spec.season).over(timeline)
    return df.withColumn(output, F.coalesce(column, lag_value, lead_value))


def impute_weekday_profile(
    df: DataFrame,
    spec: PanelSpec = SALES,
    column: str | None = None,
    output: str = "filled",
) -> DataFrame:
    """Fill nulls in ``column`` with the series' mean for that weekday."""
    column = column or spec.target
    return df.withColumn(output, F.coalesce(column, _weekday_mean(column, spec)))


def impute_seasonal_interp(
    df: DataFrame,
    spec: PanelSpec = SALES,
    column: str | None = None,
    output: str = "filled",
) -> DataFrame:
    """Remove weekly seasonality from ``column``, interpolate the residuals and add the seasonality back.

    The seasonal component is included in the result as ``weekday_mean``.
    """
    column = column or spec.target
    profile_df = df.withColumn("weekday_mean", _weekday_mean(column, spec))
    return interpolate_around_profile(profile_df, spec, column, output)


def interpolate_around_profile(
    df: DataFrame, spec: PanelSpec, column: str, output: str
) -> DataFrame:
    """Like ``impute_seasonal_interp``, for a DataFrame that already has a ``weekday_mean`` column."""
    mean = F.col("weekday_mean")
    residuals_df = interpolate_time(
        df.withColumn("_rest", F.col(column) - mean), spec, "_rest", "_rest"
    )
    return residuals_df.withColumn(
        output, F.coalesce(column, mean + F.col("_rest"))
    ).drop("_rest")


def select_rows_near_gaps(df: DataFrame, spec: PanelSpec, column: str) -> DataFrame:
    """Select at least one season of rows on each side of a null in ``column``, with the full-series ``weekday_mean``.

    Imputation needs only these rows. ``df`` is scanned three times, so it should be a materialised table.
    """
    keys = list(spec.keys)
    weekday = F.weekday(spec.time)
    cycle = F.floor(F.unix_date(spec.time) / spec.season)
    gaps_df = df.where(F.isnull(column)).select(
        *keys, F.explode(F.sequence(cycle - 1, cycle + 1)).alias("_cycle")
    )
    cycles_df = gaps_df.groupBy(*keys).agg(F.collect_set("_cycle").alias("_cycles"))
    means = F.array(
        *[F.avg(F.when(weekday == dow, F.col(column))) for dow in WEEKDAYS]
    ).alias("_means")
    series_df = df.groupBy(*keys).agg(means).join(cycles_df.hint("shuffle_hash"), keys)
    near_gaps_df = df.join(series_df.hint("shuffle_hash"), keys).where(
        F.array_contains("_cycles", cycle)
    )
    return near_gaps_df.select(
        *df.columns, F.get("_means", weekday).alias("weekday_mean")
    )


def weekday_profile(df: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    """Compute observed and missing counts and the target mean per series and weekday (Monday is 0)."""
    return df.groupBy(*spec.keys, F.weekday(spec.time).alias("day_of_week")).agg(
        F.count(spec.target).alias("n_observed"),
        F.count_if(F.isnull(spec.target)).alias("n_missing"),
        F.avg(spec.target).alias(f"mean_{spec.target}"),
    )


def find_gaps(df: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    """Find each run of missing days between a series' first and last row, with the values before and after it.

    Missing dates do not need rows: a gap is detected at the next non-null row, or at the series' last row.
    """
    value = F.col(spec.target)
    day = F.col(spec.time)
    timeline = spec.timeline()
    preceding_window = timeline.rowsBetween(Window.unboundedPreceding, -1)
    last_observed = F.max(F.when(value.isNotNull(), day)).over(preceding_window)
    is_last = F.lead(day).over(timeline).isNull()
    candidates_df = df.select(
        *spec.keys,
        F.coalesce(
            F.date_add(last_observed, 1), F.min(day).over(preceding_window), day
        ).alias("gap_start"),
        F.when(value.isNotNull(), F.date_sub(day, 1))
        .when(is_last, day)
        .alias("gap_end"),
        F.last(value, ignorenulls=True).over(preceding_window).alias("before"),
        value.alias("after"),
    )
    return candidates_df.where(F.col("gap_start") <= F.col("gap_end")).select(
        *spec.keys,
        "gap_start",
        "gap_end",
        (F.datediff("gap_end", "gap_start") + 1).cast("bigint").alias("n_days"),
        F.col("before").alias(f"{spec.target}_before"),
        F.col("after").alias(f"{spec.target}_after"),
    )


def _weekday_mean(column: str, spec: PanelSpec) -> Column:
    """Return the row's weekday mean. Seven series-wide averages avoid the two sorts a per-weekday window needs."""
    weekday = F.weekday(spec.time)
    series_window = spec.whole_series()
    means = [
        F.avg(F.when(weekday == dow, F.col(column))).over(series_window)
        for dow in WEEKDAYS
    ]
    return F.get(F.array(*means), weekday)
