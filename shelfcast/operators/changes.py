"""Change detection between a saved table snapshot and its rebuilt version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import any_of
from shelfcast.operators.history_features import add_history_features, history_columns
from shelfcast.operators.panel import DateRange
from shelfcast.spec import SALES, PanelSpec

INSERT = "insert"
UPDATE = "update"
UPSERT = "upsert"
DELETE = "delete"


def is_delete() -> Column:
    """Return a predicate that matches the delete records in a change set."""
    return F.col("change_type") == DELETE


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, n_partitions: int, spec: PanelSpec = SALES
) -> DataFrame:
    """Return changed rows by series and date, with ``change_type`` and the values of ``new_df`` (null for deletes).

    Only the columns of ``new_df`` are compared, using null-safe equality.
    """
    return _compare_snapshots(old_df, new_df, n_partitions, spec).where(
        F.isnotnull("change_type")
    )


def compute_feature_changes(
    existing_df: DataFrame,
    panel: DataFrame,
    date_range: DateRange,
    n_partitions: int,
    spec: PanelSpec = SALES,
) -> DataFrame:
    """Compute the changes that sync existing history features with ``panel``, which must lie within ``date_range``.

    The weighted mean depends on all earlier values, so a series is stale from its first changed date onward.
    Those rows are returned as upserts, and rows no longer in the panel as deletes. Deleted rows fall outside
    their series' date range and have a null target, so they do not affect any window feature.
    """
    diff_df = _compare_snapshots(
        existing_df, panel.select(*spec.row_key, spec.target), n_partitions, spec
    )
    first_change = F.min(F.when(F.isnotnull("change_type"), F.col(spec.time))).over(
        spec.whole_series()
    )
    changed_series = diff_df.withColumn("_first_change", first_change).where(
        F.isnotnull("_first_change")
    )
    return add_history_features(
        changed_series, date_range, spec, F.col("_first_change")
    ).select(
        *spec.row_key,
        spec.target,
        *[
            F.when(~is_delete().eqNullSafe(True), F.col(name)).alias(name)
            for name in history_columns(spec)
        ],
        F.when(is_delete(), DELETE).otherwise(UPSERT).alias("change_type"),
    )


def _compare_snapshots(
    old_df: DataFrame, new_df: DataFrame, n_partitions: int, spec: PanelSpec
) -> DataFrame:
    """Like ``diff_snapshots``, but keep unchanged rows. The window sorts each date's old row just before its new row."""
    value_columns = [name for name in new_df.columns if name not in spec.row_key]
    day, is_new = F.col(spec.time), F.col("_is_new")
    union_df = old_df.select(
        *new_df.columns, F.lit(False).alias("_is_new")
    ).unionByName(new_df.withColumn("_is_new", F.lit(True)))
    window = Window.partitionBy(*spec.keys).orderBy(day, is_new)
    has_old_row = F.lag(day).over(window).eqNullSafe(day)
    has_changed = any_of(
        ~F.col(name).eqNullSafe(F.lag(name).over(window)) for name in value_columns
    )
    diff_df = union_df.repartition(n_partitions, *spec.keys).select(
        *spec.row_key,
        F.when(~is_new, DELETE)
        .when(~has_old_row, INSERT)
        .when(has_changed, UPDATE)
        .alias("change_type"),
        *[F.when(is_new, F.col(name)).alias(name) for name in value_columns],
        F.lead(day).over(window).eqNullSafe(day).alias("_replaced"),
    )
    return diff_df.where(~F.col("_replaced")).drop("_replaced")
