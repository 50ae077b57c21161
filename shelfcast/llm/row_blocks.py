"""A tall matrix stored as row blocks, for iterative training algorithms that only need sums over rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.sources.workspace import create_scratch_dir

# Maximum number of partial sums that a single task or the driver combines.
FAN_IN = 256
# Spark reads 4,096 rows per batch and each row holds one block, so blocks must stay small.
_BLOCK_BYTES = 1 << 12
_BLOCKS_AT_ONCE = 256


@dataclass(frozen=True)
class RowBlocks:
    """A matrix with ``width`` columns of type ``dtype``, persisted to shared storage to survive executor loss."""

    blocks: DataFrame
    n_partitions: int
    width: int
    dtype: type

    @classmethod
    def save(
        cls,
        rows: DataFrame,
        to_matrices: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
        width: int,
        dtype: type,
    ) -> RowBlocks:
        """Apply ``to_matrices`` to each partition of ``rows`` and write the resulting blocks to Parquet."""
        rows_per_block = max(_BLOCK_BYTES // (width * np.dtype(dtype).itemsize), 1)

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for matrix in to_matrices(batches):
                blocks = [
                    matrix[i : i + rows_per_block].astype(dtype)
                    for i in range(0, len(matrix), rows_per_block)
                ]
                yield pa.record_batch(
                    {
                        "block": pa.array(
                            [block.tobytes() for block in blocks], pa.binary()
                        )
                    }
                )

        spark = rows.sparkSession
        path = f"{create_scratch_dir(spark)}/blocks"
        rows.mapInArrow(serialize_blocks, "block binary").write.option(
            "parquet.enable.dictionary", False
        ).parquet(path)
        blocks_df = spark.read.schema("block binary").parquet(path)
        return cls(blocks_df, blocks_df.rdd.getNumPartitions(), width, dtype)

    def sum(self, map_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum ``map_fn`` over submatrices that cover each row exactly once, in one pass without shuffling rows."""
        width, dtype = self.width, self.dtype
        zero = np.asarray(map_fn(np.zeros((0, width), dtype)))

        def compute_partial_sums(
            df: DataFrame, evaluate: Callable[[bytes], np.ndarray]
        ) -> DataFrame:
            def sum_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                blocks = (
                    block.as_py() for batch in batches for block in batch["block"]
                )
                total = sum(
                    (
                        evaluate(b"".join(chunk))
                        for chunk in batched(blocks, _BLOCKS_AT_ONCE)
                    ),
                    zero,
                )
                yield pa.record_batch({"block": [total.tobytes()]})

            return df.mapInArrow(sum_partition, "block binary")

        def merge_sums(buffer: bytes) -> np.ndarray:
            return (
                np.frombuffer(buffer, zero.dtype).reshape(-1, *zero.shape).sum(axis=0)
            )

        sums_df = compute_partial_sums(
            self.blocks,
            lambda buffer: map_fn(np.frombuffer(buffer, dtype).reshape(-1, width)),
        )
        n_sums = self.n_partitions
        while n_sums > FAN_IN:
            n_sums = math.ceil(n_sums / FAN_IN)
            sums_df = compute_partial_sums(sums_df.repartition(n_sums), merge_sums)
        return merge_sums(b"".join(row.block for row in sums_df.collect()))
