"""Daily tables bucketed by series key, with each bucket sorted by series and date.

Spark plans windows, per-series aggregates and joins on such a table without shuffling it. The data is plain
Parquet, with the bucket metadata in a sidecar file. Spark reads bucketing only from its catalog, so the table
is temporarily registered as an external table during planning and needs no persistent metastore.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import scaling
from shelfcast.sources.files import (
    SUCCESS_MARKER_OPTIONS,
    qualify_path,
    read_json,
    write_json,
)
from shelfcast.spec import SALES, PanelSpec

_BUCKET_METADATA_FILE = "_buckets.json"


@dataclass(frozen=True)
class SeriesTable:
    """A DataFrame (``rows``) bucketed by its series ``keys`` into ``n_buckets`` buckets."""

    rows: DataFrame
    n_buckets: int
    keys: tuple[str, ...]

    @classmethod
    def write(
        cls, rows: DataFrame, path: str, n_buckets: int, spec: PanelSpec = SALES
    ) -> SeriesTable:
        """Overwrite the table at ``path`` with ``rows``, one file per bucket, and read it back.

        Input that is already partitioned by series into ``n_buckets`` partitions is not shuffled again.
        """
        spark = rows.sparkSession
        sort_columns = [*spec.keys, spec.time]
        n_buckets = min(
            n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
        writer = (
            rows.repartition(n_buckets, *spec.keys)
            .write.bucketBy(n_buckets, list(spec.keys))
            .sortBy(sort_columns)
        )
        with catalog_entry(spark) as name:
            writer.saveAsTable(
                name,
                "parquet",
                "overwrite",
                path=qualify_path(spark, path),
                **SUCCESS_MARKER_OPTIONS,
            )
        metadata = {
            "columns": rows.schema.toNullable().toDDL(),
            "n_buckets": n_buckets,
            "order": sort_columns,
        }
        write_json(spark, f"{path}/{_BUCKET_METADATA_FILE}", metadata)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> SeriesTable | None:
        """Open the table that ``write`` saved at ``path``, or return ``None`` if there is no bucket metadata."""
        metadata = read_json(spark, f"{path}/{_BUCKET_METADATA_FILE}")
        if metadata is None:
            return None
        sort_columns = [f"`{name}`" for name in metadata["order"]]
        with catalog_entry(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({metadata['columns']}) USING parquet CLUSTERED BY ({', '.join(sort_columns[:-1])}) "
                f"SORTED BY ({', '.join(sort_columns)}) INTO {metadata['n_buckets']} BUCKETS LOCATION :path",
                args={"path": qualify_path(spark, path)},
            )
            return cls(
                spark.table(name), metadata["n_buckets"], tuple(metadata["order"][:-1])
            )

    def where(self, condition: Column) -> SeriesTable:
        """Filter rows by ``condition``, preserving the bucketing."""
        return replace(self, rows=self.rows.where(condition))

    def attach(
        self, rows: DataFrame, right_df: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Left-join ``right_df`` to ``rows`` of this table on the series keys and ``on``, shuffling only ``right_df``.

        Joining on more than the series keys would shuffle both sides. Instead, ``right_df`` is aggregated into
        one map per series, which is then looked up by ``on``. Each row must have at most one match.
        """
        value_columns = [
            name for name in right_df.columns if name not in (*self.keys, *on)
        ]
        map_key = F.struct(*on)
        if list(on) == [SALES.time]:
            # Map lookups are linear scans, and plain dates (never null in rows) compare much faster than structs.
            map_key, right_df = F.col(SALES.time), right_df.where(
                F.isnotnull(SALES.time)
            )
        value_map = F.map_from_entries(
            F.collect_list(F.struct(map_key, F.struct(*value_columns)))
        ).alias("_notes")
        series_maps = (
            right_df.repartition(self.n_buckets, *self.keys)
            .groupBy(*self.keys)
            .agg(value_map)
        )
        joined = rows.join(series_maps.hint("shuffle_hash"), list(self.keys), "left")
        return joined.withColumn("_notes", F.try_element_at("_notes", map_key)).select(
            *rows.columns, "_notes.*"
        )

    def lookup(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        on: Sequence[str],
        n_lookup_rows: int,
    ) -> DataFrame:
        """Apply ``scaling.lookup`` to ``rows`` of this table, preserving the bucketing for any ``lookup_df`` size."""
        if n_lookup_rows <= scaling.MAX_BROADCAST_ROWS:
            return scaling.lookup(rows, lookup_df, on, n_lookup_rows)
        distinct_keys = self.rows.select(*dict.fromkeys((*self.keys, *on))).distinct()
        return self.attach(
            rows, scaling.lookup(distinct_keys, lookup_df, on, n_lookup_rows), on
        )


@contextmanager
def catalog_entry(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files and existing plans stay valid."""
    name = f"spark_catalog.default.shelfcast_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
