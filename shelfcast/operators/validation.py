"""Date-based holdouts and validation folds shared by all series. Training dates always precede evaluation dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import TooFewDates
from shelfcast.functions.values import explode_variants
from shelfcast.operators.panel import DateRange
from shelfcast.spec import SALES, PanelSpec

N_FOLDS = 3


@dataclass(frozen=True)
class ValidationSplits:
    """Consecutive validation folds, oldest first, followed by the holdout.

    Each split trains on all earlier dates (an expanding window).
    """

    folds: tuple[DateRange, ...]
    holdout: DateRange

    @classmethod
    def of_rows(
        cls,
        df: DataFrame,
        n_folds: int = N_FOLDS,
        fold_days: int | None = None,
        spec: PanelSpec = SALES,
    ) -> ValidationSplits:
        """Build the splits from the latest distinct dates in ``df``.

        The holdout has ``spec.horizon`` dates. Each fold has ``fold_days`` dates, defaulting to ``spec.horizon``.

        Raises:
            TooFewDates: The first split would have no training dates.
        """
        lengths = _block_lengths(n_folds, fold_days, spec)
        latest_dates = (
            df.select(spec.time)
            .distinct()
            .orderBy(F.desc(spec.time))
            .limit(sum(lengths) + 1)
        )
        return cls._over(sorted(day for (day,) in latest_dates.collect()), lengths)

    @classmethod
    def of_span(
        cls,
        date_range: DateRange,
        n_folds: int = N_FOLDS,
        fold_days: int | None = None,
        spec: PanelSpec = SALES,
    ) -> ValidationSplits:
        """Build the same splits as ``of_rows`` for a table known to have rows on every day of ``date_range``."""
        lengths = _block_lengths(n_folds, fold_days, spec)
        day_offsets = reversed(range(min(date_range.n_days, sum(lengths) + 1)))
        return cls._over(
            [date_range.last - dt.timedelta(offset) for offset in day_offsets], lengths
        )

    @classmethod
    def _over(
        cls, dates: Sequence[dt.date], lengths: Sequence[int]
    ) -> ValidationSplits:
        if len(dates) <= sum(lengths):
            raise TooFewDates(
                f"too few dates: {len(lengths) - 1} fold(s) and a holdout need at least {sum(lengths) + 1}"
                f" distinct dates, but the data has {len(dates)}"
            )
        splits, start = [], len(dates) - sum(lengths)
        for length in lengths:
            splits.append(DateRange(dates[start], dates[start + length - 1]))
            start += length
        return cls(tuple(splits[:-1]), splits[-1])


def train_test_split(
    df: DataFrame, test_range: DateRange, spec: PanelSpec = SALES
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training rows before ``test_range`` and test rows within it."""
    return df.where(F.col(spec.time) < test_range.first), df.where(
        test_range.holds(spec.time)
    )


def with_segment(
    df: DataFrame,
    holdout: DateRange,
    spec: PanelSpec = SALES,
    train_label: str = "train",
) -> DataFrame:
    """Add a ``segment`` column: ``train_label`` before the holdout starts and ``holdout`` from then on."""
    return df.withColumn(
        "segment",
        F.when(F.col(spec.time) < holdout.first, train_label).otherwise("holdout"),
    )


def describe_segments(panel: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    """Summarize each ``segment``: date range (assumed contiguous), series count, row count and target total."""
    series_stats = panel.groupBy("segment", *spec.keys).agg(
        F.min(spec.time).alias("first"),
        F.max(spec.time).alias("last"),
        F.count("*").alias("n_rows"),
        F.sum(spec.target).alias("total"),
    )
    return series_stats.groupBy("segment").agg(
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        (F.datediff(F.max("last"), F.min("first")) + 1).cast("bigint").alias("n_dates"),
        F.count("*").alias("n_series"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("total").alias(f"total_{spec.target}"),
    )


def describe_folds(
    df: DataFrame, folds: Sequence[DateRange], spec: PanelSpec = SALES
) -> DataFrame:
    """Return the training and validation date bounds and row counts for each ``fold``, numbered from 1."""
    date_col = F.col(spec.time)
    row_count = F.col("count")
    fold_bounds = {
        fold_number: {"val_start": F.lit(fold.first), "val_end": F.lit(fold.last)}
        for fold_number, fold in enumerate(folds, 1)
    }
    is_train = date_col < F.col("val_start")
    is_validation = date_col.between(F.col("val_start"), F.col("val_end"))
    return (
        df.groupBy(date_col)
        .count()
        .select(date_col, row_count, explode_variants("fold", fold_bounds))
        .groupBy("fold")
        .agg(
            F.min(F.when(is_train, date_col)).alias("train_start"),
            F.max(F.when(is_train, date_col)).alias("train_end"),
            F.min("val_start").alias("val_start"),
            F.max("val_end").alias("val_end"),
            F.sum(F.when(is_train, row_count).otherwise(0)).alias("train_rows"),
            F.sum(F.when(is_validation, row_count).otherwise(0)).alias("val_rows"),
        )
    )


def _block_lengths(n_folds: int, fold_days: int | None, spec: PanelSpec) -> list[int]:
    fold_days = spec.horizon if fold_days is None else fold_days
    if n_folds < 0 or fold_days < 1:
        raise ValueError(
            "the number of folds cannot be negative, and a fold needs at least one date"
        )
    return [fold_days] * n_folds + [spec.horizon]
