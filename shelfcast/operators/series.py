"""Pack series into arrays for model fits that are sequential in time and cannot be expressed in SQL.

Spark aggregates each series into one row and sends thousands of them to Python per Arrow batch. Only
the values are serialized, and a fit can process many series at once. A series has one value per day,
so row size is bounded by the date range regardless of the number of series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfcast.operators.scaling import choose_partition_count
from shelfcast.spec import SALES, PanelSpec

DAYS_COLUMN = "days"


def repartition_by_series(saved_df: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    """Repartition a saved table by series key across all cores.

    Spark sizes tasks by input bytes, which gives too little parallelism for a compute-heavy fit.
    """
    return saved_df.repartition(
        choose_partition_count(saved_df.sparkSession, saved_df.count()), *spec.keys
    )


def pack_series(
    df: DataFrame, spec: PanelSpec = SALES, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Collect each series into one row, with ``days``: date-sorted structs of date, target and ``extra_columns``."""
    days = F.sort_array(
        F.collect_list(F.struct(spec.time, spec.target, *extra_columns))
    )
    return df.groupBy(*spec.keys).agg(days.alias(DAYS_COLUMN))


def packed(name: str) -> Column:
    """Extract one field of a packed series as an array."""
    return F.col(DAYS_COLUMN)[name]


def unpack_series(series: DataFrame, daily_columns: Sequence[str]) -> DataFrame:
    """Explode to one row per day, zipping the ``daily_columns`` arrays with ``days``; a null array gives nulls."""
    series_columns = [
        name for name in series.columns if name not in (DAYS_COLUMN, *daily_columns)
    ]
    rows = series.select(
        *series_columns,
        F.inline(
            F.arrays_zip(
                DAYS_COLUMN, *[_null_to_empty_array(name) for name in daily_columns]
            )
        ),
    )
    return rows.select(*series_columns, f"{DAYS_COLUMN}.*", *daily_columns)


def fit_per_series(
    fit_fn: Callable[..., Sequence], result_type: str, *arrays: Column
) -> Column:
    """Apply ``fit_fn`` to batches of series in an Arrow UDF.

    ``fit_fn`` receives one list of numpy arrays for each of ``arrays`` and returns one value of
    ``result_type`` per series. It returns ``None`` for a series it cannot fit, so floating-point
    warnings such as overflow and division by zero are suppressed.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def fit_batch(*columns: pa.Array) -> pa.Array:
        with np.errstate(all="ignore"):
            return pa.array(fit_fn(*map(_arrow_lists_to_numpy, columns)), arrow_type)

    # The fits are deterministic. Marking the UDF nondeterministic stops Spark from re-evaluating it for a later filter.
    udf = F.arrow_udf(fit_batch, spark_type).asNondeterministic()
    return udf(*[array.cast("array<double>") for array in arrays])


def _arrow_lists_to_numpy(lists: pa.Array) -> list[np.ndarray]:
    end_offsets = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
    return np.split(lists.flatten().to_numpy(zero_copy_only=False), end_offsets)[:-1]


def _null_to_empty_array(name: str) -> Column:
    return F.coalesce(name, F.array()).alias(name)
