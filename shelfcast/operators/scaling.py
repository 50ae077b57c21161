"""Sizing helpers and joins that choose a strategy based on table size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import median_low

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfcast.sources.workspace import materialize

ROWS_PER_TASK = 2_000_000
MAX_TASKS = 250_000
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_KEYS = 1_000_000
MAX_LISTED_MEMBERS = 1_000
SALTS = 256


def choose_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Choose a partition count that uses every core and limits tasks to roughly ``ROWS_PER_TASK`` rows.

    The count is capped at ``MAX_TASKS`` to avoid too many shuffle blocks. Past the cap, tasks grow and sorts spill.
    """
    cores = spark.sparkContext.defaultParallelism
    return min(cores * max(1, math.ceil(n_rows / (cores * ROWS_PER_TASK))), MAX_TASKS)


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Estimate the current executors' storage memory, excluding a cluster's driver, which Spark also lists."""
    memory_status = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toVector()
    )
    sizes = [memory_status.apply(i)._1() for i in range(memory_status.size())]
    return max(1, len(sizes) - 1) * median_low(sizes)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count ``table`` and mark it for broadcast if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, n_keys: int, how: str = "left_semi"
) -> DataFrame:
    """Filter ``rows`` by joining to ``keys``, which has ``n_keys`` rows and only join key columns.

    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast to avoid shuffling ``rows``.
    """
    hinted_keys = F.broadcast(keys) if n_keys <= MAX_BROADCAST_KEYS else keys
    return rows.join(hinted_keys, keys.columns, how).select(*rows.columns)


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], table_rows: int
) -> DataFrame:
    """Left-join ``table``, which has ``table_rows`` rows, to rows whose join keys may be skewed.

    A small table is broadcast. A larger one uses a salted join to spread every key across partitions.
    """
    if table_rows <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table), list(on), "left")
    return _salted_join(rows, table, on, "left")


def join_summary(rows: DataFrame, summary: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join a summary with one row per group to ``rows``, materializing and counting it before the join."""
    summary = materialize(summary)
    return lookup(rows, summary, on, summary.count())


@dataclass(frozen=True)
class DistinctValues:
    """The distinct values of a column, such as the product families.

    Attributes:
        table: The values as a one-column table.
        listed: The same values as a list, or ``None`` if there are more than ``MAX_LISTED_MEMBERS``.
    """

    table: DataFrame
    listed: list | None

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> DistinctValues:
        """Return the distinct values of ``column`` in ``rows``."""
        table = rows.select(column).distinct()
        values = [value for (value,) in table.limit(MAX_LISTED_MEMBERS + 1).collect()]
        return cls(table, values if len(values) <= MAX_LISTED_MEMBERS else None)

    def repeat(self, rows: DataFrame) -> DataFrame:
        """Cross-join ``rows`` with the distinct values, adding the value as a new column."""
        if self.listed is None:
            return _salted_join(rows, self.table, [], "inner")
        (field,) = self.table.schema.fields
        return rows.withColumn(
            field.name, F.explode(F.lit(self.listed).cast(ArrayType(field.dataType)))
        )


def _salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on salted keys. The salt is a hash of the row, so partitioning is deterministic across task retries."""
    salt = F.pmod(F.hash(*rows.columns), F.lit(SALTS))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )
    return (
        rows.withColumn("_salt", salt)
        .join(replicated.hint("merge"), [*on, "_salt"], how)
        .drop("_salt")
    )
