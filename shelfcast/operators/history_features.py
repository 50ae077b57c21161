"""Lag, rolling-window and exponentially weighted moving average (EWMA) features.

Forecasts are made ``spec.horizon`` days ahead, so to avoid leakage no feature uses a more recent value.
The input must have a row for every day of each series, so that row offsets equal day offsets.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import any_of, alias_columns
from shelfcast.operators.panel import DateRange
from shelfcast.spec import SALES, PanelSpec

# Target lags in days beyond the horizon; a 16-day horizon gives lags of 16 to 365 days.
LAG_OFFSETS = (0, 7, 14, 23, 30, 349)
ROLLING_WINDOWS = (7, 14, 28)
EWMA_SPANS = (7, 28)

# Weights in ``ewma_columns`` stay above this, so all significant history fits in a double without underflow.
_MIN_WEIGHT = 1e-250
_NEGLIGIBLE_WEIGHT = 1e-17


def default_lags(spec: PanelSpec = SALES) -> list[int]:
    """Return the default lags, in days, for the horizon of ``spec``."""
    return [spec.horizon + offset for offset in LAG_OFFSETS]


def warm_up_days(spec: PanelSpec = SALES) -> int:
    """Return the number of days at the start of a series for which the longest lag is null."""
    return max(default_lags(spec))


def lookback_days(spec: PanelSpec = SALES) -> int:
    """Return the days of history the features need. EWMA weights of older values are below double precision."""
    return max(
        warm_up_days(spec),
        spec.horizon
        + math.ceil(math.log(_NEGLIGIBLE_WEIGHT, decay_factor(max(EWMA_SPANS)))),
    )


def history_columns(spec: PanelSpec = SALES) -> list[str]:
    """Return the names of the columns that ``add_history_features`` adds."""
    return [
        *[f"{spec.target}_lag_{days}" for days in default_lags(spec)],
        *[
            f"{spec.target}_roll_{stat}_{days}"
            for days in ROLLING_WINDOWS
            for stat in ("mean", "std")
        ],
        *[f"{spec.target}_ewma_{span}" for span in EWMA_SPANS],
    ]


def lag_column(column: str, days: int, spec: PanelSpec = SALES) -> Column:
    """Lag ``column`` by ``days`` within each series; null if that falls before the start of the series.

    Raises:
        ValueError: The lag is shorter than the horizon, so it would not be available at forecast time.
    """
    if days < spec.horizon:
        raise ValueError(
            f"a lag of {days} days is shorter than the {spec.horizon}-day horizon"
        )
    return F.lag(column, days).over(spec.timeline())


def lag_features(
    spec: PanelSpec = SALES, days: Sequence[int] | None = None
) -> dict[str, Column]:
    """Build ``<target>_lag_<n>`` for each ``n`` in ``days``, which defaults to ``default_lags``."""
    days = default_lags(spec) if days is None else days
    return {f"{spec.target}_lag_{n}": lag_column(spec.target, n, spec) for n in days}


def oil_lag_feature(spec: PanelSpec = SALES) -> dict[str, Column]:
    """Build ``oil_lag_<horizon>``, the latest oil price available at forecast time."""
    return {f"oil_lag_{spec.horizon}": lag_column("oil_price", spec.horizon, spec)}


def decay_factor(span: int) -> float:
    """Return the daily EWMA decay factor (1 - alpha) for ``span``."""
    if span < 2:
        raise ValueError("the span of a weighted mean must be at least 2 days")
    return 1 - 2 / (span + 1)


def ewma_columns(
    dates: DateRange,
    spec: PanelSpec = SALES,
    spans: Sequence[int] = EWMA_SPANS,
    summed_until: dt.date | None = None,
) -> dict[str, Column]:
    """Build ``<target>_ewma_<span>``, the EWMA of all values that are at least one horizon old.

    The EWMA is a ratio of two sums, so any date can be the anchor with weight 1. A fixed anchor turns both
    into running sums, which avoids recursion. One anchor covers about five years of rows before the
    weights risk underflowing a double, so longer panels use several.

    Args:
        dates: A date range covering all rows that need an EWMA.
        summed_until: Cutoff date for history that is omitted from the input and supplied as ``_decayed_sums`` columns.
    """
    date_col = F.col(spec.time)
    value = F.col(spec.target)
    age = F.datediff(F.lit(dates.last), date_col)
    history_window = spec.timeline().rowsBetween(
        Window.unboundedPreceding, -spec.horizon
    )
    columns = {}
    for span in spans:
        log_decay = math.log(decay_factor(span))
        means = []
        for anchor in reversed(
            range(0, max(dates.n_days, 1), int(math.log(_MIN_WEIGHT) / log_decay))
        ):
            decay_days = age - anchor - spec.horizon
            weight = F.when(
                (decay_days >= 0) & value.isNotNull(), F.exp(decay_days * log_decay)
            )
            sums = [
                F.sum(value * weight).over(history_window),
                F.sum(weight).over(history_window),
            ]
            if summed_until:
                scale = math.exp(
                    ((dates.last - summed_until).days - anchor - spec.horizon)
                    * log_decay
                )
                sums = [
                    F.zeroifnull(total) + scale * F.zeroifnull(name)
                    for total, name in zip(sums, _ewma_sum_names(span))
                ]
            means.append(F.when(age >= anchor, F.try_divide(*sums)))
        columns[f"{spec.target}_ewma_{span}"] = F.coalesce(*means)
    return columns


def _ewma_sum_names(span: int) -> tuple[str, str]:
    return f"_weighted_sum_{span}", f"_weight_{span}"


def _decayed_sums(df: DataFrame, anchor_date: dt.date, spec: PanelSpec) -> DataFrame:
    """Aggregate the numerator and denominator of each EWMA per series, with a weight of 1 on ``anchor_date``."""
    value, sums = F.col(spec.target), {}
    for span in EWMA_SPANS:
        weight = F.exp(
            F.datediff(F.lit(anchor_date), spec.time) * math.log(decay_factor(span))
        )
        sums |= zip(_ewma_sum_names(span), (F.sum(value * weight), F.sum(weight)))
    return df.where(value.isNotNull()).groupBy(*spec.keys).agg(*alias_columns(sums))


def add_rolling_stats(
    panel: DataFrame, spec: PanelSpec = SALES, windows: Sequence[int] = ROLLING_WINDOWS
) -> DataFrame:
    """Add the rolling mean and sample standard deviation, lagged by one horizon, for each size in ``windows``.

    Partial windows are allowed. The mean of no values is null; the standard deviation of fewer than two is 0.

    Spark re-aggregates a sliding frame for every row, which costs several times as much as reading the values
    with lags. Moments are therefore computed from lags over one short block (a week for the default windows),
    and longer windows merge the moments of their blocks.
    """
    block_size = math.gcd(*windows)
    timeline = spec.timeline()
    lags = {
        f"_value_{i}": lag_column(spec.target, spec.horizon + i, spec).cast("double")
        for i in range(block_size)
    }
    names = [
        [f"_{field}_{i}" for field in _Moments._fields]
        for i in range(max(windows) // block_size)
    ]
    moments = dict(zip(names[0], _compute_moments([*map(F.col, lags)])))
    prev_moments = {
        name: F.lag(source, i * block_size, 0.0).over(timeline)
        for i in range(1, len(names))
        for name, source in zip(names[i], names[0])
    }
    blocks = [_Moments(*map(F.col, block_names)) for block_names in names]
    stats = {}
    for days in windows:
        stats |= _rolling_columns(
            _merge_moments(blocks[: days // block_size]), days, spec
        )
    return (
        panel.withColumns(lags)
        .withColumns(moments)
        .withColumns(prev_moments)
        .select(*panel.columns, *alias_columns(stats))
    )


def add_rolling_stats_by_date(
    df: DataFrame, days: int, spec: PanelSpec = SALES
) -> DataFrame:
    """Like ``add_rolling_stats`` for one window, but with a date range frame, so rows outside it may be missing."""
    date_window = Window.partitionBy(*spec.keys).orderBy(F.unix_date(spec.time))
    frame = date_window.rangeBetween(1 - spec.horizon - days, -spec.horizon)
    values_df = df.withColumn(
        "_values",
        F.reverse(F.collect_list(F.col(spec.target).cast("double")).over(frame)),
    )
    moments = _compute_moments([F.get("_values", i) for i in range(days)])
    return values_df.select(
        *df.columns, *alias_columns(_rolling_columns(moments, days, spec))
    )


class _Moments(NamedTuple):
    """Count, mean and sum of squared deviations from the mean."""

    n: Column
    mean: Column
    squares: Column


def _compute_moments(values: Sequence[Column]) -> _Moments:
    """Compute the moments of the non-null ``values``, shifted by the first so equal values have exactly 0 variance."""
    first = F.coalesce(*values, F.lit(0.0))
    n = sum(value.isNotNull().cast("double") for value in values)
    offsets = [F.coalesce(value - first, F.lit(0.0)) for value in values]
    shift = sum(offsets) / F.greatest(n, F.lit(1.0))
    return _Moments(
        n,
        first + shift,
        F.greatest(sum(x * x for x in offsets) - n * shift * shift, F.lit(0.0)),
    )


def _rolling_columns(
    moments: _Moments, days: int, spec: PanelSpec
) -> dict[str, Column]:
    n, mean, sum_sq = moments
    return {
        f"{spec.target}_roll_mean_{days}": F.when(n > 0, mean),
        f"{spec.target}_roll_std_{days}": F.when(
            n > 1, F.sqrt(sum_sq / (n - 1))
        ).otherwise(0.0),
    }


def _merge_moments(blocks: Sequence[_Moments]) -> _Moments:
    """Merge the moments of ``blocks``, using the first block's mean as the reference point."""
    first, *others = blocks
    if not others:
        return first
    n = sum((block.n for block in others), first.n)
    shift = sum(block.n * (block.mean - first.mean) for block in others)
    sum_sq = sum(
        (block.squares + block.n * (block.mean - first.mean) ** 2 for block in others),
        first.squares,
    )
    return _Moments(
        n, first.mean + shift / n, F.greatest(sum_sq - shift * shift / n, F.lit(0.0))
    )


def add_history_features(
    panel: DataFrame,
    dates: DateRange,
    spec: PanelSpec = SALES,
    wanted_from: Column | None = None,
) -> DataFrame:
    """Add ``history_columns`` to a panel whose rows lie within ``dates``.

    Args:
        wanted_from: First date to return, constant within a series. Earlier rows are used only as
            input, which skips their rolling windows, the most expensive step.
    """
    df = panel.withColumns(lag_features(spec) | ewma_columns(dates, spec))
    if wanted_from is None:
        df = add_rolling_stats(df, spec)
    else:
        date_col = F.col(spec.time)
        lookback = spec.horizon + max(ROLLING_WINDOWS)
        df = add_rolling_stats(
            df.where(date_col > F.date_sub(wanted_from, lookback)), spec
        )
        df = df.where(date_col >= wanted_from)
    return df.select(*panel.columns, *history_columns(spec))


def latest_history_features(
    panel: DataFrame, output_dates: DateRange, spec: PanelSpec = SALES
) -> DataFrame:
    """Return the rows in ``output_dates``, the panel's last days, with ``oil_lag_feature`` and ``history_columns``.

    Only rows needed by a lag or rolling window are sorted and windowed. All other rows contribute only to
    the EWMAs, so they are pre-aggregated without sorting.
    """
    if not output_dates.n_days:
        return latest_history_features(
            panel.limit(0), DateRange(output_dates.first, output_dates.first), spec
        )
    date_col = F.col(spec.time)
    lag_days = default_lags(spec)
    lookbacks = {*range(spec.horizon + max(ROLLING_WINDOWS)), *lag_days}
    required_offsets = sorted(
        {
            offset - lookback
            for offset in range(output_dates.n_days)
            for lookback in lookbacks
        }
    )
    date_ranges = _group_consecutive_days(
        [output_dates.first + dt.timedelta(offset) for offset in required_offsets]
    )
    is_required = any_of(date_range.holds(spec.time) for date_range in date_ranges)
    cutoff = date_ranges[-1].first - dt.timedelta(1)
    sums_df = _decayed_sums(
        panel.where(~is_required & (date_col <= cutoff)), cutoff, spec
    )
    df = panel.where(is_required).join(
        sums_df.hint("shuffle_hash"), list(spec.keys), "left"
    )

    def lag_target(days: int) -> Column:
        """A lag's source dates lie in one contiguous range, so its row offset is the same for every output date."""
        return F.lag(
            spec.target, required_offsets.index(0) - required_offsets.index(-days)
        ).over(spec.timeline())

    lags = oil_lag_feature(spec) | dict(
        zip(lag_features(spec), map(lag_target, lag_days))
    )
    df = add_rolling_stats(
        df.withColumns(lags | ewma_columns(output_dates, spec, summed_until=cutoff)),
        spec,
    )
    return df.where(date_col >= output_dates.first).select(
        *panel.columns, *oil_lag_feature(spec), *history_columns(spec)
    )


def _group_consecutive_days(days: Sequence[dt.date]) -> list[DateRange]:
    """Group sorted ``days`` into contiguous date ranges."""
    starts = [i for i, day in enumerate(days) if i == 0 or (day - days[i - 1]).days > 1]
    return [
        DateRange(days[start], days[end - 1])
        for start, end in zip(starts, [*starts[1:], len(days)])
    ]


def planned_day_features(
    panel: DataFrame, plans: DataFrame, dates: DateRange, spec: PanelSpec = SALES
) -> DataFrame:
    """Return the plans within one horizon after ``dates``, with ``step`` and ``history_columns`` added.

    Each series is extended with null targets and uses the same windows as the training rows. Plans for
    a series without history get 0 for the standard deviations and null for the other features.
    """
    future_dates = dates.following(spec.horizon)
    date_col = F.col(spec.time)
    steps = F.explode(
        F.sequence(F.lit(0), F.when(date_col == dates.last, spec.horizon).otherwise(0))
    )
    extended_df = panel.select(*spec.row_key, spec.target, steps.alias("step")).select(
        F.date_add(date_col, "step").alias(spec.time),
        *spec.keys,
        F.when(F.col("step") == 0, F.col(spec.target)).alias(spec.target),
    )
    features_df = add_history_features(
        extended_df,
        DateRange(dates.first, future_dates.last),
        spec,
        F.lit(future_dates.first),
    )
    planned_df = plans.where(future_dates.holds(spec.time)).join(
        features_df.hint("merge"), spec.row_key, "left"
    )
    return planned_df.select(
        *spec.row_key,
        F.datediff(date_col, F.lit(dates.last)).alias("step"),
        *[
            F.coalesce(name, F.lit(0)).alias(name)
            for name in plans.columns
            if name not in spec.row_key
        ],
        *history_columns(spec),
    ).fillna(0.0, [f"{spec.target}_roll_std_{days}" for days in ROLLING_WINDOWS])
