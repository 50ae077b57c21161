"""Features derived from the date alone."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.values import as_column

SATURDAY = 5


def coerce_date(value: Column | str) -> Column:
    """Cast a date, timestamp or ISO string to a date, returning null for invalid strings."""
    return as_column(value).try_cast("date")


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the weekday (Monday is 0), month, year, day of month, day of year and a 0/1 weekend flag."""
    return {
        "day_of_week": F.weekday(date_col),
        "month": F.month(date_col),
        "year": F.year(date_col),
        "day_of_month": F.dayofmonth(date_col),
        "day_of_year": F.dayofyear(date_col),
        "is_weekend": (F.weekday(date_col) >= SATURDAY).cast("int"),
    }


def time_index(date_col: Column | str, origin: dt.date) -> Column:
    """Return the number of days since ``origin``, which lets a tree model capture a trend."""
    return F.datediff(date_col, F.lit(origin))


def fourier_terms(
    date_col: Column | str, period: float = 365.25, order: int = 3
) -> dict[str, Column]:
    """Return sine and cosine terms for the first ``order`` harmonics of the day of year.

    Names have the form ``sin_365_25_1``, because a dot in a column name would need quoting everywhere.
    """
    period_label = f"{period:g}".replace(".", "_")
    terms = {}
    for harmonic in range(1, order + 1):
        angle = F.dayofyear(date_col) * (2 * math.pi * harmonic / period)
        terms[f"sin_{period_label}_{harmonic}"] = F.sin(angle)
        terms[f"cos_{period_label}_{harmonic}"] = F.cos(angle)
    return terms


def date_features(date_col: Column | str, origin: dt.date) -> dict[str, Column]:
    """Return the calendar parts, ``time_idx`` relative to ``origin``, and the yearly Fourier terms."""
    return {
        **calendar_parts(date_col),
        "time_idx": time_index(date_col, origin),
        **fourier_terms(date_col),
    }
