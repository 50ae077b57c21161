"""Forecast error metrics, aggregated over all rows in a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.values import as_column, to_log_scale


def is_log_defined(actual: Column | str) -> Column:
    """Return true for sales above -1, where log1p is defined and the row can be scored."""
    return as_column(actual) > -1


def rmsle(actual: Column | str, forecast: Column | str) -> Column:
    """Compute the root mean squared logarithmic error."""
    return F.sqrt(F.avg(F.pow(to_log_scale(forecast) - to_log_scale(actual), 2)))


def mae(actual: Column | str, forecast: Column | str) -> Column:
    """Compute the mean absolute error over the rows that have a forecast."""
    return F.avg(F.abs(as_column(forecast) - as_column(actual)))


def bias(actual: Column | str, forecast: Column | str) -> Column:
    """Compute the mean of forecast minus actual. Positive values indicate over-forecasting."""
    return F.avg(as_column(forecast) - as_column(actual))


def place(
    error_col: str, tolerance: float, partition_cols: Sequence[str] = ()
) -> Column:
    """Rank each row as 1 plus the number of rows whose ``error_col`` is lower by more than ``tolerance``.

    Errors that differ only by rounding therefore tie. Intended for leaderboards, which have
    one row per model in each ``partition_cols`` group.
    """
    partition_clause = (
        f"PARTITION BY {', '.join(f'`{name}`' for name in partition_cols)}"
        if partition_cols
        else ""
    )
    tied_or_worse_frame = f"ORDER BY `{error_col}` DESC RANGE BETWEEN UNBOUNDED PRECEDING AND {tolerance!r}D FOLLOWING"
    return F.expr(
        f"CAST(1 + count(`{error_col}`) OVER ({partition_clause}) - count(`{error_col}`) OVER ({partition_clause} {tied_or_worse_frame}) AS INT)"
    )
