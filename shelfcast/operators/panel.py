"""Build gap-free daily series from a sparse sales export.

Terminology used throughout the package:

fact
    The latest export row for a day, store and family.
span
    The date range from the earliest to the latest fact.
grid
    The cross product of span dates, stores and families, including store-family pairs that never
    occur in the export. Missing measures are filled with 0.
panel
    The grid without the days before each series' first positive sale. A series with no positive
    sales is kept in full.

The grid is never built separately and joined to the facts. Instead, each fact is exploded into one
row per day up to the next fact, so only the sparse rows are shuffled, and only once.
"""

from __future__ import annotations

import copy
import datetime as dt
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import all_present, any_of, alias_columns
from shelfcast.operators import scaling
from shelfcast.operators.scaling import DistinctValues, choose_partition_count
from shelfcast.operators.versions import (
    COMBINED_VERSION,
    EXPORT_VERSION,
    deduplicate_latest,
    nullify_non_finite,
)
from shelfcast.spec import SALES, PanelSpec

# Hash buckets per family, used to detect skew from frequently restated series.
_NUM_BUCKETS = 1024
# Size of the k-minimum-values (KMV) sketch used to estimate the number of stores.
_SKETCH_SIZE = 64
_SMALL_PART = 100_000


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range. It is empty if ``last`` is before ``first``."""

    first: dt.date
    last: dt.date

    @classmethod
    def between(cls, first: dt.date | None, last: dt.date | None) -> DateRange:
        """Build a range from aggregated bounds. Null bounds (no input rows) give an empty range."""
        return (
            cls(first, last)
            if first and last
            else cls(dt.date(1970, 1, 2), dt.date(1970, 1, 1))
        )

    @classmethod
    def of(cls, rows: DataFrame, column: str = SALES.time) -> DateRange:
        """Return the range from the earliest to the latest date in ``rows``."""
        return cls.between(*rows.agg(F.min(column), F.max(column)).first())

    @property
    def n_days(self) -> int:
        """The number of days in the range."""
        return max((self.last - self.first).days + 1, 0)

    def tail(self, n_days: int) -> DateRange:
        """Return the range of ``n_days`` days ending on ``last``."""
        return DateRange(self.last - dt.timedelta(n_days - 1), self.last)

    def following(self, n_days: int) -> DateRange:
        """Return the range of ``n_days`` days immediately after ``last``."""
        return DateRange(self.last + dt.timedelta(1), self.last + dt.timedelta(n_days))

    def holds(self, column: str = SALES.time) -> Column:
        """Return a predicate that is true where the date in ``column`` is within the range."""
        return F.col(column).between(self.first, self.last)

    def days(self, spark: SparkSession, column: str = SALES.time) -> DataFrame:
        """Return a date spine with one row per day in the range."""
        offsets = spark.range(self.n_days, numPartitions=1)
        return offsets.select(
            F.date_add(F.lit(self.first), F.col("id").cast("int")).alias(column)
        )


def slice_series(
    panel: DataFrame,
    keys: Mapping[str, object],
    date_range: DateRange | None = None,
    spec: PanelSpec = SALES,
) -> DataFrame:
    """Filter the panel to the key values in ``keys`` and, optionally, to ``date_range``."""
    for name, value in keys.items():
        panel = panel.where(F.col(name) == value)
    return panel if date_range is None else panel.where(date_range.holds(spec.time))


@dataclass(frozen=True)
class _ExportStats:
    """Export statistics used for planning, computed in one scan of the key columns."""

    span: DateRange
    families: DistinctValues
    n_series: int
    n_tasks: int
    has_hot_series: bool

    @classmethod
    def of(cls, rows: DataFrame, spec: PanelSpec) -> _ExportStats:
        family_key = spec.keys[-1]
        row_count = F.col("n_rows")
        store_hash = F.xxhash64(F.lit(0), *spec.keys[:-1])
        buckets = rows.groupBy(family_key, F.pmod(store_hash, F.lit(_NUM_BUCKETS))).agg(
            F.min(spec.time).alias("first"),
            F.max(spec.time).alias("last"),
            F.count("*").alias("n_rows"),
            F.min(store_hash).alias("least_hash"),
        )
        common_aggs = [
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum(row_count).alias("n_rows"),
        ]
        mean_excluding_max = (F.sum(row_count) - F.max(row_count)) / F.greatest(
            F.count("*") - 1, F.lit(1)
        )
        per_family = buckets.groupBy(family_key).agg(
            *common_aggs,
            F.lit(1).alias("n_families"),
            (F.max(row_count) - mean_excluding_max).alias("excess"),
            F.slice(F.sort_array(F.collect_list("least_hash")), 1, _SKETCH_SIZE).alias(
                "least_hashes"
            ),
        )
        stats_rows = per_family.limit(scaling.MAX_LISTED_MEMBERS + 1).collect()
        family_values = sorted(row[family_key] for row in stats_rows)
        n_stores = _estimate_distinct(
            {hash_value for row in stats_rows for hash_value in row.least_hashes}
        )
        if len(stats_rows) > scaling.MAX_LISTED_MEMBERS:
            overall = per_family.agg(
                *common_aggs,
                F.count("*").alias("n_families"),
                F.max("excess").alias("excess"),
            )
            family_values, stats_rows = None, overall.collect()

        def get_values(name: str) -> list:
            return [row[name] for row in stats_rows]

        span = DateRange.between(
            min(get_values("first"), default=None),
            max(get_values("last"), default=None),
        )
        # Size partitions for the dense grid, even if the export is very sparse.
        n_series = n_stores * sum(get_values("n_families"))
        n_tasks = choose_partition_count(
            rows.sparkSession, max(sum(get_values("n_rows")), n_series * span.n_days)
        )
        # A series is a hot key if it would add more than 10% to its task's load.
        skew_limit = max(sum(get_values("n_rows")) / n_tasks / 10, 4 * span.n_days)
        families = DistinctValues(rows.select(family_key).distinct(), family_values)
        return cls(
            span,
            families,
            n_series,
            n_tasks,
            has_hot_series=max(get_values("excess"), default=0) > skew_limit,
        )


def _estimate_distinct(min_hashes: set[int]) -> int:
    """Estimate the distinct count from the smallest signed 64-bit hashes (a KMV sketch)."""
    if len(min_hashes) < _SKETCH_SIZE:
        return len(min_hashes)
    return (_SKETCH_SIZE - 1) * 2**64 // (sorted(min_hashes)[_SKETCH_SIZE - 1] + 2**63)


class SalesHistory:
    """Builds daily tables from a raw export that may contain duplicates, restatements and null keys.

    Args:
        rows: The raw export. Every column that is not a key or version is treated as a numeric measure.
        spec: The last key is treated as the family: the grid pairs each of its values with each
            combination of the preceding keys.
        version: Columns that order the rows of one series and day, oldest first.
        unfilled: Measures, such as a price, whose missing values stay null instead of being filled with 0.
    """

    def __init__(
        self,
        rows: DataFrame,
        spec: PanelSpec = SALES,
        version: Sequence[str] = EXPORT_VERSION,
        unfilled: Sequence[str] = (),
    ):
        self.spec, self.partitioned_by = spec, spec.keys
        self.rows = nullify_non_finite(rows).where(all_present(spec.row_key))
        self._version = list(version)
        self._unfilled = unfilled
        self._measures = [
            name for name in rows.columns if name not in (*spec.row_key, *version)
        ]

    @classmethod
    def with_feed(cls, sales: DataFrame, feed: DataFrame) -> SalesHistory:
        """Combine the export with the store feed. Feed messages take precedence over export rows."""
        return cls(
            sales.unionByName(feed, allowMissingColumns=True), version=COMBINED_VERSION
        )

    @property
    def span(self) -> DateRange:
        """The date range from the earliest to the latest fact."""
        return self._extent.span

    @property
    def families(self) -> DistinctValues:
        """The distinct values of the last key column."""
        return self._extent.families

    @property
    def estimated_series(self) -> int:
        """The approximate number of series in the grid."""
        return self._extent.n_series

    @property
    def n_partitions(self) -> int:
        """The number of partitions used when this history's tables are partitioned by series."""
        return self._extent.n_tasks

    @cached_property
    def panel_span(self) -> DateRange:
        """The panel's date range, which starts after the earliest fact if every series is trimmed."""
        day = F.col(self.spec.time)
        has_sales = F.col(self.spec.target) > 0
        first_day_facts = deduplicate_latest(
            self.rows.where(day == self.span.first), self.spec.row_key, self._version
        )
        return (
            DateRange.of(self.panel(), self.spec.time)
            if first_day_facts.where(has_sales).isEmpty()
            else self.span
        )

    def by_series(self, rows: DataFrame) -> DataFrame:
        """Co-partition ``rows`` with this history's tables, so that joining them shuffles only ``rows``."""
        return rows.repartition(self.n_partitions, *self.partitioned_by)

    def by_store(self, n_buckets: int) -> SalesHistory:
        """Return a copy partitioned by store, each partition within one of ``n_buckets`` Spark ``hash`` buckets."""
        history = copy.copy(self)
        history.partitioned_by = self.spec.keys[:-1]
        history._extent = replace(
            self._extent, n_tasks=n_buckets * math.ceil(self.n_partitions / n_buckets)
        )
        return history

    def facts(self) -> DataFrame:
        """Return the latest row per series and day, leaving missing measures null."""
        return self._newest_by_series(self._shuffle_input()).select(
            *self.spec.row_key, *self._measures
        )

    def reported_days(self) -> DataFrame:
        """Return every day from each series' first to its last fact, with nulls for gaps and missing measures."""
        runs = self.facts().withColumn(
            "_n_days", F.coalesce(self._days_to_next_row(), F.lit(1))
        )
        return self._stretch(runs, F.lit(None))

    def series(self) -> DataFrame:
        """Return the grid's series keys: the cross product of stores and families."""
        store_keys = self.spec.keys[:-1]
        return (
            self.families.repeat(self.rows.select(*store_keys).distinct())
            if store_keys
            else self.families.table
        )

    def grid(self) -> DataFrame:
        """Build the grid, with a ``reported`` flag that is true for rows that come from a fact."""
        reported = (F.col("_offset") == 0) & any_of(map(F.isnotnull, self._version))
        return self._stretch(self._grid_runs(), F.lit(0), reported=reported)

    def panel(self, with_age: bool = False, since: dt.date | None = None) -> DataFrame:
        """Build the panel.

        Args:
            with_age: Add ``age``, the number of days since the series' first row.
            since: Build only the rows on or after this date.
        """
        day = F.col(self.spec.time)
        start = F.col("_start")
        extra_columns = (
            {"age": F.datediff(day, start) + F.col("_offset")} if with_age else {}
        )
        runs = self._grid_runs().where(day >= start)
        if since is None:
            return self._stretch(runs, F.lit(0), **extra_columns)
        overlapping_runs = runs.where(F.date_add(day, "_n_days") > since)
        return self._stretch(overlapping_runs, F.lit(0), **extra_columns).where(
            day >= since
        )

    @cached_property
    def _extent(self) -> _ExportStats:
        return _ExportStats.of(self.rows, self.spec)

    def _shuffle_input(self) -> DataFrame:
        """Return the rows to shuffle by series. If a series is hot, deduplicate first to reduce skew map-side."""
        if self._extent.has_hot_series:
            return deduplicate_latest(self.rows, self.spec.row_key, self._version)
        return self.rows

    def _newest_by_series(self, rows: DataFrame) -> DataFrame:
        day = F.col(self.spec.time)
        version_window = Window.partitionBy(*self.spec.keys).orderBy(
            day, *self._version
        )
        is_superseded = F.lead(day).over(version_window).eqNullSafe(day)
        return (
            self.by_series(rows)
            .withColumn("_restated", is_superseded)
            .where(~F.col("_restated"))
        )

    def _grid_runs(self) -> DataFrame:
        """Return facts with ``_n_days`` (grid days covered) and ``_start`` (the series' first date in the panel).

        Every series gets a placeholder row on the span's first day. Its version is null, so a fact supersedes it.
        """
        day = F.col(self.spec.time)
        first = F.lit(self.span.first)
        last = F.lit(self.span.last)
        placeholders = self.series().withColumn(self.spec.time, first)
        rows = self._newest_by_series(
            self._shuffle_input().unionByName(placeholders, allowMissingColumns=True)
        )
        first_sale_date = F.min(F.when(F.col(self.spec.target) > 0, day)).over(
            self.spec.whole_series()
        )
        return rows.withColumns(
            {
                "_n_days": F.coalesce(
                    self._days_to_next_row(), F.datediff(last, day) + 1
                ),
                "_start": F.coalesce(first_sale_date, first),
            }
        )

    def _days_to_next_row(self) -> Column:
        return F.datediff(
            F.lead(self.spec.time).over(self.spec.timeline()), self.spec.time
        )

    def _stretch(
        self, runs: DataFrame, fill_value: Column, **extra_columns: Column
    ) -> DataFrame:
        """Explode each run into ``_n_days`` daily rows, of which only the first keeps its measures.

        Gaps and missing measures get ``fill_value``, except in ``unfilled`` columns.
        """
        offset = F.col("_offset")
        measures = {name: F.when(offset == 0, F.col(name)) for name in self._measures}
        measures |= {
            name: F.coalesce(col, fill_value)
            for name, col in measures.items()
            if name not in self._unfilled
        }
        exploded = runs.withColumn(
            "_offset", F.explode(F.sequence(F.lit(0), F.col("_n_days") - 1))
        )
        day = F.date_add(self.spec.time, offset).alias(self.spec.time)
        return exploded.select(
            day,
            *self.spec.keys,
            *alias_columns(measures),
            *alias_columns(extra_columns),
        )


class PartialHistory(SalesHistory):
    """Export rows and feed messages for a subset of a grid's ``series``, where the grid covers ``span``."""

    def __init__(
        self, rows: DataFrame, series: DataFrame, n_series: int, span: DateRange
    ):
        super().__init__(
            rows, version=[name for name in COMBINED_VERSION if name in rows.columns]
        )
        self._series = series
        families = DistinctValues(series.select(self.spec.keys[-1]).distinct(), None)
        n_rows = n_series * span.n_days
        # For a small subset, deduplicating up front is cheaper than scanning for skew.
        dedup_first = (
            n_rows <= _SMALL_PART
            or _ExportStats.of(self.rows, self.spec).has_hot_series
        )
        self._extent = _ExportStats(
            span,
            families,
            n_series,
            choose_partition_count(rows.sparkSession, n_rows),
            dedup_first,
        )

    def series(self) -> DataFrame:
        """Return the series keys of this subset of the grid."""
        return self._series
