"""Column helpers for missing values, log transforms and labels."""

from __future__ import annotations

import operator
import sys
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above every number."""
    return F.when(F.abs(value) <= sys.float_info.max, as_column(value))


def zero_if_missing(value: Column | str) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.coalesce(finite(value), F.lit(0))


def floor_at_zero(forecast: Column | str) -> Column:
    """Replace null, non-finite and negative forecasts with 0 for scoring."""
    return F.greatest(finite(forecast), F.lit(0.0))


def to_log_scale(sales: Column | str) -> Column:
    """Return ln(1 + sales), which stabilizes the variance and preserves zeros; null for sales <= -1."""
    return F.log1p(sales)


def from_log_scale(prediction: Column | str) -> Column:
    """Convert a log-scale prediction back to sales units, clipped at zero."""
    return F.expm1(floor_at_zero(prediction))


def interpolate(lower: Column, upper: Column, position: Column) -> Column:
    """Linearly interpolate between adjacent sorted values using the fractional part of ``position``."""
    return lower + (upper - lower) * (position - F.floor(position))


def stable_sum(value: Column | str) -> Column:
    """Sum doubles deterministically, regardless of task completion order.

    Each value is split into three bit ranges, whose sums are exact for values of typical magnitude.
    This matters where a last-digit difference could change the outcome of a robust fit or a threshold check.
    """
    value = as_column(value)
    coarse, fine = (
        F.coalesce(finite(F.rint(value * scale)) / scale, value)
        for scale in (2.0**8, 2.0**36)
    )
    return F.sum(coarse) + F.nanvl(
        F.sum(fine - coarse) + F.sum(value - fine), F.lit(0.0)
    )


def series_label(key_cols: Iterable[str]) -> Column:
    """Concatenate the key columns of a series with underscores."""
    return F.concat_ws("_", *key_cols)


def all_present(columns: Iterable[str]) -> Column:
    """Return true where all columns are non-null, as a predicate that Spark can push down to Parquet."""
    return reduce(operator.and_, map(F.isnotnull, columns), F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true where any of the conditions holds."""
    return reduce(operator.or_, conditions, F.lit(False))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def explode_variants(
    label_col: str, variants: Mapping[str | int, Mapping[str, Column]]
) -> Column:
    """Build a generator expression that emits one row per variant: its key in ``label_col``, then its columns.

    Unlike ``unpivot``, it supports multiple values per variant and preserves the input partitioning.
    """
    structs = [
        F.struct(F.lit(variant).alias(label_col), *alias_columns(columns))
        for variant, columns in variants.items()
    ]
    return F.inline(F.array(*structs))
