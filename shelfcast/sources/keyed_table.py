"""A Parquet table with idempotent inserts and upserts, partitioned by month, hash bucket or both."""

from __future__ import annotations

import datetime as dt
import secrets
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfcast.sources.files import (
    SUCCESS_MARKER_OPTIONS,
    exists,
    has_entry_with_suffix,
    has_success_marker,
    write_success_marker,
    read_json,
    read_partitioned,
    write_json,
)
from shelfcast.sources.workspace import materialize, scratch_scope

PERIOD = "period"

# Maximum number of keys per broadcast. Keys that differ only in the day of the month count as one.
KEYS_PER_STEP = 400_000
# Each upsert adds a file to every affected partition. A partition is compacted after this many upserts.
UPSERTS_PER_GATHERING = 8

# Spark's readers skip names that start with an underscore, so these paths are not read as table data.
_STAGED_ROWS = "_upsert/rows"
_STAGED_PERIODS = "_upsert/periods.json"
_UPSERT_COUNTS = "_upsert/counts.json"

_ATTEMPT_NUMBER = "mapreduce.job.application.attempt.id"
# Spark assigns files to tasks by size and count, so capping rows per file bounds the rows a copy task sorts.
_SHORT_FILES = {"maxRecordsPerFile": "250000"}


def keyed_table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` holds a table in the ``KeyedTable`` layout with at least one completed write."""
    return has_success_marker(spark, path) and not has_entry_with_suffix(
        spark, path, ".parquet"
    )


def has_unfinished_upsert(spark: SparkSession, path: str) -> bool:
    """Return whether an upsert into the table at ``path`` was interrupted while overwriting partitions."""
    return bool(read_json(spark, f"{path}/{_STAGED_PERIODS}"))


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer Parquet table whose rows are updated by key.

    An update reads and rewrites only the affected partitions.

    Attributes:
        key: Columns used to match rows, with null-safe equality.
        dated_by: Date column that determines a row's month, which must be the same for all versions of a key.
        n_buckets: Number of hash buckets per month, or per table if it is not partitioned by month.
        bucketed_by: Column hashed to assign a row's bucket. Defaults to the first column of ``key``.
        hashed_with: Name of the SQL hash function. With ``hash``, buckets match Spark's hash partitioning.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    dated_by: str | None = None
    n_buckets: int = 1
    bucketed_by: str | None = None
    hashed_with: str = "xxhash64"

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally pruned to ``buckets``. The result is empty if the table does not exist yet."""
        return self._stored(buckets).drop(PERIOD)

    def buckets_of(self, rows: DataFrame) -> list[int] | None:
        """Return the buckets that ``rows`` belong to, or ``None`` if they span all buckets."""
        if self.n_buckets == 1:
            return None
        buckets = [
            bucket for (bucket,) in rows.select(self._bucket()).distinct().collect()
        ]
        return buckets if len(buckets) < self.n_buckets else None

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` belong to, pruning all others."""
        return self._read_periods(self._periods_of(rows))

    def read_keys_of(self, rows: DataFrame) -> DataFrame:
        """Materialize the stored rows whose keys occur in ``rows``, without shuffling the rest of the table."""
        (key_bitmaps, key_counts), stored_df = self._marks(rows), self._stored()
        matched_dfs = [
            materialize(self._by_marks(stored_df, key_bitmaps, batch, "left_semi"))
            for batch in _batch_partitions(key_counts)
        ]
        return reduce(DataFrame.unionByName, matched_dfs or [stored_df.limit(0)]).drop(
            PERIOD
        )

    def read_days(
        self, first: dt.date, last: dt.date, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the rows dated ``first`` to ``last`` inclusive, pruning by month and optionally by ``buckets``."""
        month_filter = F.substring_index(PERIOD, "_", 1).between(
            first.isoformat()[:7], last.isoformat()[:7]
        )
        date_filter = (
            month_filter
            & F.col(self.dated_by).between(first, last)
            & F.lit(first <= last)
        )
        return self._stored(buckets).where(date_filter).drop(PERIOD)

    def replace(self, rows: DataFrame, gathered: bool = False) -> None:
        """Overwrite the table with ``rows``. Set ``gathered`` to skip the shuffle if already clustered by partition."""
        partitioned_df = self._with_period(rows) if gathered else self._clustered(rows)
        writer = partitioned_df.write.options(
            partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS, **_SHORT_FILES
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=PERIOD)

    def insert_new(self, rows: DataFrame) -> None:
        """Append the rows whose key is not in the table yet. Rows that share a key must be exact duplicates."""
        new_df = rows.distinct()
        if exists(self.spark, self.path):
            new_df = self._without(new_df, self.read_partitions_of(rows))
        # With the default attempt id, this write would also commit leftover task output from a killed job.
        writer = (
            self._clustered(new_df)
            .write.options(**SUCCESS_MARKER_OPTIONS)
            .option(_ATTEMPT_NUMBER, 1 + secrets.randbits(30))
        )
        writer.parquet(self.path, mode="append", partitionBy=PERIOD)

    def upsert(self, rows: DataFrame, outdated: DataFrame | None = None) -> None:
        """Upsert ``rows``, replacing the stored rows whose keys occur in ``outdated``.

        ``outdated`` defaults to ``rows`` and must include all of its keys; any additional keys are deleted.
        All affected partitions are fully staged before any is overwritten, and the next access completes an
        interrupted overwrite, so a failure neither loses nor duplicates rows.

        The outdated keys are broadcast for one batch of partitions at a time to avoid shuffling the stored rows.
        """
        if not exists(self.spark, self.path):
            self.replace(rows)
            return
        with scratch_scope(self.spark):
            key_bitmaps, key_counts = self._marks(
                rows if outdated is None else outdated
            )
            if not key_counts:
                return
            stored_df = self._stored()
            upsert_counts = Counter(
                read_json(self.spark, f"{self.path}/{_UPSERT_COUNTS}")
            )
            upsert_counts.update(list(key_counts))
            to_compact = {
                period: n
                for period, n in key_counts.items()
                if upsert_counts[period] % UPSERTS_PER_GATHERING == 0
            }
            shuffle_df = rows.select(*self.schema.names)
            if to_compact:
                shuffle_df = shuffle_df.unionByName(
                    self._by_marks(
                        stored_df, key_bitmaps, to_compact, "left_anti"
                    ).drop(PERIOD)
                )
            self._stage(self._clustered(shuffle_df), "overwrite")
            for batch in _batch_partitions(
                {
                    period: n
                    for period, n in key_counts.items()
                    if period not in to_compact
                }
            ):
                self._stage(
                    self._by_marks(stored_df, key_bitmaps, batch, "left_anti"), "append"
                )
        write_json(self.spark, f"{self.path}/{_STAGED_PERIODS}", list(key_counts))
        write_json(self.spark, f"{self.path}/{_UPSERT_COUNTS}", upsert_counts)
        self._finish_upsert()

    def _stage(self, rows: DataFrame, mode: str) -> None:
        writer = rows.write.options(partitionOverwriteMode="static", **_SHORT_FILES)
        writer.parquet(f"{self.path}/{_STAGED_ROWS}", mode=mode, partitionBy=PERIOD)

    def _finish_upsert(self) -> None:
        periods = read_json(self.spark, f"{self.path}/{_STAGED_PERIODS}")
        if not periods:
            return
        staged_df = read_partitioned(
            self.spark, f"{self.path}/{_STAGED_ROWS}", self._stored_schema
        )
        writer = staged_df.write.options(
            partitionOverwriteMode="dynamic", **_SHORT_FILES
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=PERIOD)
        # A dynamic overwrite skips partitions with no staged rows, so clear those explicitly.
        for empty_period in set(periods) - {
            period for (period,) in staged_df.select(PERIOD).distinct().collect()
        }:
            staged_df.drop(PERIOD).limit(0).write.parquet(
                f"{self.path}/{PERIOD}={empty_period}", mode="overwrite"
            )
        write_success_marker(self.spark, self.path)
        write_json(self.spark, f"{self.path}/{_STAGED_PERIODS}", [])

    @property
    def _undated_key(self) -> list[str]:
        return [name for name in self.key if name != self.dated_by]

    def _day_bit(self) -> Column:
        if self.dated_by not in self.key:
            return F.lit(1)
        return F.call_function("shiftleft", F.lit(1), F.dayofmonth(self.dated_by) - 1)

    def _marks(self, rows: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        """Return the keys of ``rows`` with a day-of-month bitmap in ``_days``, and the key count per partition."""
        grouped = rows.groupBy(self._period().alias(PERIOD), *self._undated_key)
        key_bitmaps = materialize(grouped.agg(F.bit_or(self._day_bit()).alias("_days")))
        return key_bitmaps, {
            period: n
            for period, n in key_bitmaps.groupBy(PERIOD).count().collect()
            if period
        }

    def _by_marks(
        self,
        stored_df: DataFrame,
        key_bitmaps: DataFrame,
        key_counts: Mapping[str, int],
        how: str,
    ) -> DataFrame:
        """Semi- or anti-join ``stored_df`` with ``key_bitmaps``, restricted to the partitions in ``key_counts``."""
        partition_filter = F.expr(f"{PERIOD} IN ({', '.join(map(repr, key_counts))})")
        keys = key_bitmaps.where(partition_filter).toDF(
            *[f"_other_{name}" for name in key_bitmaps.columns]
        )
        key_conditions = [
            F.col(name).eqNullSafe(F.col(f"_other_{name}"))
            for name in (PERIOD, *self._undated_key)
        ]
        day_condition = F.col("_other__days").bitwiseAND(self._day_bit()) != 0
        lookup_df = (
            F.broadcast(keys) if sum(key_counts.values()) <= KEYS_PER_STEP else keys
        )
        return stored_df.where(partition_filter).join(
            lookup_df, [*key_conditions, day_condition], how
        )

    def _without(self, rows: DataFrame, other_df: DataFrame) -> DataFrame:
        keys = other_df.select(
            *[F.col(name).alias(f"_other_{name}") for name in self.key]
        )
        return rows.join(
            keys,
            [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in self.key],
            "left_anti",
        )

    @property
    def _stored_schema(self) -> StructType:
        return StructType([*self.schema.fields, StructField(PERIOD, StringType())])

    def _stored(self, buckets: Collection[int] | None = None) -> DataFrame:
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], self._stored_schema)
        self._finish_upsert()
        rows = read_partitioned(self.spark, self.path, self._stored_schema)
        return (
            rows
            if buckets is None
            else rows.where(
                F.substring_index(PERIOD, "_", -1).isin([*map(str, buckets)])
            )
        )

    def _read_periods(self, periods: list[str]) -> DataFrame:
        return self._stored().where(F.col(PERIOD).isin(periods)).drop(PERIOD)

    def _bucket(self) -> Column:
        return F.pmod(
            F.call_function(self.hashed_with, self.bucketed_by or self.key[0]),
            F.lit(self.n_buckets),
        )

    def _period(self) -> Column:
        """Return a row's partition value, such as ``2024-01``, ``7`` or ``2024-01_7``."""
        bucket = self._bucket().cast("string")
        if not self.dated_by:
            return bucket if self.n_buckets > 1 else F.lit("all")
        month = F.date_format(self.dated_by, "yyyy-MM")
        return F.concat(month, F.lit("_"), bucket) if self.n_buckets > 1 else month

    def _periods_of(self, rows: DataFrame) -> list[str]:
        """Collect the partition values of ``rows``. The result is bounded at one entry per month and bucket."""
        return [
            period
            for (period,) in rows.select(self._period()).distinct().collect()
            if period
        ]

    def _with_period(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names, self._period().alias(PERIOD))

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Cluster rows by partition to avoid small files. The rebalance splits large partitions across tasks."""
        df = self._with_period(rows)
        return (
            df.hint("rebalance", PERIOD) if self.dated_by or self.n_buckets > 1 else df
        )


def _batch_partitions(key_counts: Mapping[str, int]) -> Iterator[dict[str, int]]:
    """Yield batches of partitions with at most ``KEYS_PER_STEP`` keys. A larger partition gets its own batch."""
    batch, total = {}, 0
    for period, n_keys in sorted(key_counts.items()):
        if batch and total + n_keys > KEYS_PER_STEP:
            yield batch
            batch, total = {}, 0
        batch[period], total = n_keys, total + n_keys
    if batch:
        yield batch
