"""An incrementally refreshed daily table that logs ingested feed messages and the resulting changes.

A refresh logs the messages, writes a changeset, records its path, applies it and records the commit.
These records are never overwritten, so an interrupted refresh can resume from its own changeset.

The table, its message log and its export snapshot are bucketed identically by store. A late correction is
computed from its own bucket alone and rewrites only that bucket's partitions for the affected months.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfcast.errors import InputError
from shelfcast.functions.values import all_present
from shelfcast.operators.changes import is_delete
from shelfcast.operators.panel import SalesHistory, DateRange
from shelfcast.sources.files import exists, read_json, write_json
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.schemas import SCHEMAS
from shelfcast.sources.sinks import write_parquet
from shelfcast.sources.workspace import scratch_scope
from shelfcast.spec import SALES

SERIES_PER_BUCKET, MAX_BUCKETS = 1_000, 1_024


@dataclass(frozen=True)
class Coverage:
    """A table's date range and, for enriched tables, hashes of each day's calendar row and of the stores table."""

    span: DateRange
    day_hashes: Mapping[str, int] = field(default_factory=dict)
    stores_hash: int | None = None

    @classmethod
    def of_context(
        cls, span: DateRange, calendar: DataFrame, stores_hash: int | None
    ) -> Coverage:
        """Build the coverage of a panel enriched with the ``daily_calendar`` of ``span`` and the stores table."""
        calendar_json = F.to_json(
            F.struct(*calendar.drop("oil_quoted", "n_events").columns)
        )
        day_hashes = dict(
            calendar.select(
                F.col("date").cast("string"), F.xxhash64(calendar_json)
            ).collect()
        )
        return cls(span, day_hashes, stores_hash)

    def days_changed_since(self, previous: Coverage) -> list[dt.date]:
        """Return the dates in ``previous`` whose calendar hash has changed."""
        changed = previous.day_hashes.items() - self.day_hashes.items()
        return sorted(dt.date.fromisoformat(day) for day, _ in changed)


@dataclass(frozen=True)
class RefreshInputs:
    """Inputs to a refresh: the ``saved`` table, its ``export`` snapshot and all logged ``messages``.

    Attributes:
        pending: Messages that have not been applied yet.
        buckets: Buckets that contain the pending messages, or ``None`` for all buckets.
    """

    saved: KeyedTable
    coverage: Coverage
    export: KeyedTable
    messages: KeyedTable
    pending: DataFrame
    buckets: list[int] | None

    def reports(self, buckets: list[int] | None) -> DataFrame:
        """Return the union of the export rows and feed messages in ``buckets``."""
        messages = self.messages.read(buckets).drop("refresh")
        return self.export.read(buckets).unionByName(messages, allowMissingColumns=True)


@dataclass(frozen=True)
class RefreshableTable:
    """A table with one row per series and day, and refresh metadata in a directory that Spark's readers skip."""

    rows: KeyedTable

    @classmethod
    def create(
        cls, rows: DataFrame, history: SalesHistory, path: str, coverage: Coverage
    ) -> RefreshableTable:
        """Overwrite ``path`` with ``rows``, which must be derived from the export in ``history`` alone.

        If ``history`` was partitioned by ``repartition_by_bucket``, the rows are written without another shuffle.
        """
        n_buckets = _get_bucket_count(history)
        metadata = {
            **_coverage_to_json(coverage),
            "schema": rows.schema.jsonValue(),
            "n_buckets": n_buckets,
            "hash": "hash",
        }
        table = cls._as_created(rows.sparkSession, path, metadata)
        table.rows.replace(rows, gathered=history.partitioned_by == ("store_nbr",))
        table._export.replace(history.rows)
        write_json(
            rows.sparkSession, _get_refresh_record_path(path, 0, "applied"), metadata
        )
        return table

    @staticmethod
    def lies_at(spark: SparkSession, path: str) -> bool:
        """Return whether a fully created table exists at ``path``."""
        return (
            read_json(spark, _get_refresh_record_path(path, 0, "applied")) is not None
        )

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, upstream_job: str
    ) -> RefreshableTable:
        """Open the table that ``upstream_job`` created at ``path``.

        Raises:
            InputError: No fully created table exists at ``path``.
        """
        metadata = read_json(spark, _get_refresh_record_path(path, 0, "applied"))
        if metadata is None:
            raise InputError(
                f"no finished table that can be refreshed lies at {path}; run {upstream_job} first"
            )
        return cls._as_created(spark, path, metadata)

    def refresh(
        self,
        feed: DataFrame,
        changes_dir: str,
        compute_changes: Callable[[RefreshInputs], tuple[DataFrame, Coverage]],
    ) -> DataFrame:
        """Ingest ``feed``, apply the changes that ``compute_changes`` derives from it and return them.

        The changeset is saved to ``<changes_dir>/refresh=<refresh_id>``. If the previous refresh was interrupted
        after recording its changeset, it is completed first and its changes are included in the result.
        """
        spark = self.rows.spark
        path = self.rows.path
        refresh_id = 0
        recovered_paths = []
        while record := read_json(
            spark, _get_refresh_record_path(path, refresh_id, "applied")
        ):
            latest_record, refresh_id = record, refresh_id + 1
        if interrupted_record := read_json(
            spark, _get_refresh_record_path(path, refresh_id, "listed")
        ):
            recovered_paths.append(
                self._apply(
                    refresh_id, interrupted_record, _coverage_from_json(latest_record)
                )
            )
            latest_record = interrupted_record
            refresh_id = refresh_id + 1

        message_log = self._messages
        valid_df = feed.where(all_present(SALES.row_key))
        previous_coverage = _coverage_from_json(latest_record)
        # An interrupted attempt may have logged messages in any bucket.
        buckets = (
            None
            if exists(spark, _get_refresh_record_path(path, refresh_id, "started"))
            else message_log.buckets_of(valid_df)
        )
        write_json(spark, _get_refresh_record_path(path, refresh_id, "started"), True)
        message_log.insert_new(valid_df.withColumn("refresh", F.lit(refresh_id)))
        pending_df = (
            message_log.read(buckets)
            .where(F.col("refresh") == refresh_id)
            .drop("refresh")
        )
        with scratch_scope(spark):
            changes, coverage = compute_changes(
                RefreshInputs(
                    self.rows,
                    previous_coverage,
                    self._export,
                    message_log,
                    pending_df,
                    buckets,
                )
            )
            new_record = {
                **_coverage_to_json(coverage),
                "changes": f"{changes_dir}/refresh={refresh_id}",
            }
            write_parquet(
                changes.select(*self._changes_schema.names), new_record["changes"]
            )
        write_json(
            spark, _get_refresh_record_path(path, refresh_id, "listed"), new_record
        )
        return spark.read.schema(self._changes_schema).parquet(
            *recovered_paths, self._apply(refresh_id, new_record, previous_coverage)
        )

    @classmethod
    def _as_created(
        cls, spark: SparkSession, path: str, metadata: dict
    ) -> RefreshableTable:
        bucket_spec = (
            metadata["n_buckets"],
            "store_nbr",
            metadata.get("hash", KeyedTable.hashed_with),
        )
        return cls(
            KeyedTable(
                spark,
                path,
                StructType.fromJson(metadata["schema"]),
                SALES.row_key,
                SALES.time,
                *bucket_spec,
            )
        )

    @property
    def _export(self) -> KeyedTable:
        schema = StructType.fromDDL(SCHEMAS["daily_sales"])
        return replace(
            self.rows,
            path=f"{self.rows.path}/_refresh/export",
            schema=schema,
            key=["id"],
            dated_by=None,
        )

    @property
    def _messages(self) -> KeyedTable:
        schema = StructType.fromDDL(f"{SCHEMAS['sales_feed']}, refresh INT")
        return replace(
            self.rows,
            path=f"{self.rows.path}/_refresh/messages",
            schema=schema,
            key=["msg_id"],
        )

    @property
    def _changes_schema(self) -> StructType:
        return StructType([*self.rows.schema, StructField("change_type", StringType())])

    def _apply(self, refresh_id: int, record: dict, previous_coverage: Coverage) -> str:
        """Apply a changeset and return its path. If it only adds new dates, append it to avoid rewriting partitions."""
        spark = self.rows.spark
        changes = spark.read.schema(self._changes_schema).parquet(record["changes"])
        if changes.where(previous_coverage.span.holds()).isEmpty():
            self.rows.insert_new(changes)
        else:
            self.rows.upsert(changes.where(~is_delete()), outdated=changes)
        write_json(
            spark,
            _get_refresh_record_path(self.rows.path, refresh_id, "applied"),
            record,
        )
        return record["changes"]


def repartition_by_bucket(history: SalesHistory) -> SalesHistory:
    """Repartition ``history`` to match its ``RefreshableTable``, unless a store has too many series for one task."""
    return (
        history
        if history.families.listed is None
        else history.by_store(_get_bucket_count(history))
    )


def content_hash(rows: DataFrame) -> int | None:
    """Compute an order-independent hash of ``rows``, which must be distinct."""
    return rows.select(F.bit_xor(F.xxhash64(F.to_json(F.struct("*"))))).first()[0]


def _get_bucket_count(history: SalesHistory) -> int:
    return min(
        math.ceil(history.estimated_series / SERIES_PER_BUCKET) or 1, MAX_BUCKETS
    )


def _get_refresh_record_path(path: str, refresh_id: int, status: str) -> str:
    return f"{path}/_refresh/{refresh_id}.{status}.json"


def _coverage_to_json(coverage: Coverage) -> dict:
    span = [coverage.span.first.isoformat(), coverage.span.last.isoformat()]
    return {"span": span, "days": coverage.day_hashes, "stores": coverage.stores_hash}


def _coverage_from_json(record: dict) -> Coverage:
    return Coverage(
        DateRange(*map(dt.date.fromisoformat, record["span"])),
        record["days"],
        record["stores"],
    )
