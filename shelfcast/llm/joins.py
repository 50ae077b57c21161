"""Broadcast and salted joins for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_GROUPS = 250_000
ROWS_PER_SALT = 200
MAX_SALTS = 4096
MAX_SALTED_KEYS = 2000


def attach(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    size: str,
    salt_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to ``groups``, a materialized table with one narrow row per ``key``.

    Uses a broadcast join for up to ``MAX_BROADCAST_GROUPS`` groups, and ``attach_salted`` otherwise.
    """
    if groups.count() <= MAX_BROADCAST_GROUPS:
        return rows.join(F.broadcast(groups), key, how)
    return attach_salted(rows, groups, key, size, salt_columns, how)


def attach_salted(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    size: str,
    salt_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join like ``attach``, using salting to support ``groups`` of any row count and width.

    The ``size`` column of ``groups`` holds the row count per key. The ``MAX_SALTED_KEYS`` most frequent
    keys are salted in proportion to it, so any unsalted key has a negligible share of the rows.
    The salt is a hash of ``salt_columns``, so it is deterministic across task retries.
    """
    key_hash = F.xxhash64(key)
    required_salts = F.least(F.ceil(F.col(size) / ROWS_PER_SALT), F.lit(MAX_SALTS))
    skewed_groups = (
        groups.where(F.col(size) > ROWS_PER_SALT)
        .orderBy(F.desc(size))
        .limit(MAX_SALTED_KEYS)
    )
    salt_counts = dict(skewed_groups.select(key_hash, required_salts).collect())
    if not salt_counts:
        return rows.join(groups, key, how)
    values_sql = ", ".join(
        f"({hash_value}L, {n_salts})" for hash_value, n_salts in salt_counts.items()
    )
    salted_keys = F.broadcast(
        rows.sparkSession.sql(f"VALUES {values_sql} AS keys(_key_hash, _salts)")
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key_hash", key_hash).join(
            salted_keys, "_key_hash", "left"
        )
        return joined.withColumn("_salt", salt).drop("_key_hash", "_salts")

    n_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = with_salt(rows, F.pmod(F.hash(*salt_columns), n_salts))
    replicated_groups = with_salt(groups, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_rows.join(replicated_groups, [key, "_salt"], how).drop("_salt")
