"""Detect look-ahead leakage: features that use data unavailable at forecast time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import alias_columns
from shelfcast.spec import SALES

# Values match if they differ by no more than this, relative to max(1, abs(built value)).
TOLERANCE = 1e-6


def mask_future_values(panel: DataFrame, origin: dt.date) -> DataFrame:
    """Return an enriched panel as of the end of ``origin``, with later sales nulled and the oil price forward-filled.

    Calendar, holiday, store and promotion columns are known in advance and are left unchanged.
    """
    is_past = F.col("date") <= origin
    prices_df = panel.where(is_past & F.isnotnull("oil_price"))
    last_prices_df = prices_df.groupBy(*SALES.keys).agg(
        F.max_by("oil_price", "date").alias("_last_price")
    )
    joined_df = panel.join(
        last_prices_df.hint("shuffle_hash"), list(SALES.keys), "left"
    )
    oil_price = F.when(is_past, F.col("oil_price")).otherwise(F.col("_last_price"))
    masked_targets = {
        name: F.when(is_past, F.col(name)) for name in (SALES.target, SALES.log_target)
    }
    return joined_df.withColumns({**masked_targets, "oil_price": oil_price}).select(
        *panel.columns
    )


def compare_features(
    built_df: DataFrame,
    as_of_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
) -> DataFrame:
    """Compare built and point-in-time values per ``feature``: ``n``, ``n_changed``, ``mean_built``, ``mean_known``.

    Rows are left-joined on ``keys``. A null on only one side counts as a change, so an unmatched built row
    differs in every non-null feature. If ``built_df`` is empty, the counts are 0 and the means are null.
    """

    def pack_features(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *keys,
            F.array(*[F.col(feature).cast("double") for feature in features]).alias(
                name
            ),
        )

    def explode_with_index(values: Column, name: str) -> Column:
        return F.posexplode(values).alias("number", name)

    joined_df = pack_features(built_df, "built").join(
        pack_features(as_of_df, "known"), list(keys), "left"
    )
    actual = F.col("saved")
    expected = F.get("known", "number")
    is_match = actual.eqNullSafe(expected) | (
        F.abs(actual - expected) <= TOLERANCE * F.greatest(F.abs(actual), F.lit(1))
    )
    aggs = {
        "n": F.count("*"),
        "n_changed": F.count("*") - F.count_if(is_match),
        "mean_built": F.avg(actual),
        "mean_known": F.avg(expected),
    }
    stats_df = (
        joined_df.select("known", explode_with_index(F.col("built"), "saved"))
        .groupBy("number")
        .agg(*alias_columns(aggs))
    )
    names_df = built_df.sparkSession.range(1).select(
        explode_with_index(F.lit(list(features)), "feature")
    )
    return (
        names_df.join(stats_df, "number", "left")
        .drop("number")
        .fillna(0, ["n", "n_changed"])
    )
