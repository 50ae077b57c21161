"""Join narrow results back onto wide rows without shuffling the wide rows.

A join on row id would shuffle the rows. Instead, each task writes its rows in chunks of consecutive ids to a table
bucketed by chunk key (``shelf``). Each chunk's results are shuffled to its bucket and collected into arrays, which
each row indexes by its offset. Nothing is broadcast, so the query plan is the same at any data size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.series_table import catalog_entry
from shelfcast.sources.workspace import create_scratch_dir

# A chunk has at most 16,384 rows, which bounds the size of every group and array.
SHELF_BITS = 14
# Extra buckets make it less likely that chunks from different tasks hash to the same bucket.
_BUCKETS_PER_PARTITION = 3


@dataclass(frozen=True)
class NumberedRows:
    """``rows`` with a unique ``id`` and chunk key (``shelf``), saved to shared storage to survive executor loss."""

    rows: DataFrame
    n_buckets: int

    @classmethod
    def save(cls, rows: DataFrame) -> NumberedRows:
        """Assign ids and save ``rows`` as a bucketed table. The input must not have ``id`` or ``shelf`` columns.

        Counting partitions runs any shuffles in the input plan an extra time, so materialize such inputs first.
        """
        spark = rows.sparkSession
        target_buckets = _BUCKETS_PER_PARTITION * max(rows.rdd.getNumPartitions(), 1)
        n_buckets = min(
            target_buckets,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        numbered = rows.withColumn("id", F.monotonically_increasing_id()).select(
            "*", _id_bucket()
        )
        with catalog_entry(spark) as table_name:
            writer = numbered.write.bucketBy(n_buckets, "shelf")
            writer.saveAsTable(
                table_name, "parquet", path=f"{create_scratch_dir(spark)}/rows"
            )
            return cls(spark.table(table_name), n_buckets)

    def attach(self, results: DataFrame) -> DataFrame:
        """Join the columns of ``results`` onto the saved rows. ``results`` must have exactly one row per ``id``."""
        columns = [name for name in results.columns if name != "id"]
        bucketed = results.select("*", _id_bucket()).repartition(
            self.n_buckets, "shelf"
        )
        chunks = bucketed.groupBy("shelf").agg(
            F.sort_array(F.collect_list(F.struct("id", *columns))).alias("results")
        )
        arrays = chunks.select(
            "shelf", *(F.col("results")[name].alias(name) for name in columns)
        )
        offset = (F.col("id") % (1 << SHELF_BITS)).cast("int")
        joined = self.rows.join(arrays.hint("shuffle_hash"), "shelf", "left")
        return joined.withColumns({name: F.col(name)[offset] for name in columns})


def _id_bucket() -> Column:
    return F.shiftright("id", SHELF_BITS).alias("shelf")
