"""Shared utilities for operators that run Python code inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sized
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20
_ORDINARY_WORD_LENGTH = 24
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class BoundedCache(dict):
    """Memoize ``compute``, with a capacity of ``limit`` measured in ``cache_weight`` units.

    When the cache is full, the newest third of its entries is evicted, since words seen early tend to be frequent.
    A cache hit runs no Python code, which makes ``map(cache.__getitem__, words)`` fast.
    """

    def __init__(self, compute: Callable[[Any], Any], limit: int) -> None:
        self._compute = compute
        self._limit = limit
        self._room_taken = 0

    def __missing__(self, key: Sized) -> Any:
        value = self._compute(key)
        if self._room_taken >= self._limit:
            self._room_taken -= sum(
                cache_weight(self.popitem()[0]) for _ in range(len(self) // 3 + 1)
            )
        self._room_taken += cache_weight(key)
        self[key] = value
        return value


def cache_weight(word: Sized) -> int:
    """Estimate a word's memory cost in typical words. In scripts without spaces, one word can be a whole page."""
    return 1 + len(word) // _ORDINARY_WORD_LENGTH


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Each batch has several off-heap copies and can reach 64 MB by default. Sessions from ``get_session``
    already set a limit. This is meant for jobs that are given a different session; operators never call it.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_BYTES)


def iter_releasing_memory(items: Iterable[Any]) -> Iterator[Any]:
    """Yield each item, releasing unused memory to the OS once it has been processed.

    Arrow and NumPy use separate allocators. Each would otherwise retain its peak allocation for the worker's
    lifetime, including during later tasks and while idle.
    """
    for item in items:
        yield item
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def broadcast_model(
    spark: SparkSession, load_model: Callable[[bytes], Any], model_bytes: bytes
) -> Callable[[], Any]:
    """Broadcast a serialized model and return a getter that loads it once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"content": model_bytes})

    def get_model() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = load_model(cache["content"])
        return cache["built"]

    return get_model


def to_utf8_bytes(text: Column) -> Column:
    """Cast text to binary so that even invalid UTF-8 can be passed to Python. Nulls become empty values."""
    return F.coalesce(text, F.lit("")).cast("binary")


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split batches into slices with about ``max_bytes`` of ``text``, yielding (other columns, texts)."""
    for batch in _slice_batches(batches, max_bytes):
        yield batch.drop_columns("text"), batch["text"].to_numpy(zero_copy_only=False)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Rebatch the input into blocks of about ``max_bytes``, yielding (other columns, ``text`` column)."""
    buffer: list[pa.RecordBatch] = []
    buffered_bytes = 0

    def flush() -> tuple[pa.RecordBatch, pa.Array]:
        block = pa.concat_batches(buffer)
        buffer.clear()
        return block.drop_columns("text"), block["text"].cast(pa.large_binary())

    for batch in _slice_batches(batches, min(max_bytes, SLICE_BYTES)):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= max_bytes:
            buffered_bytes = 0
            yield flush()
    if buffer:
        yield flush()


def map_texts(
    func_factory: Callable[[], Callable[[str], Any]], result_type: str, text: Column
) -> Column:
    """Call ``func_factory`` once per task and apply the function it returns to each text, treating null as empty."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            yield pa.array(
                [func(text.as_py().decode(errors="replace")) for text in texts],
                arrow_type,
            )

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for a filter.
    return F.arrow_udf(map_batches, spark_type).asNondeterministic()(
        to_utf8_bytes(text)
    )


def map_blocks(
    func: Callable[[pa.LargeBinaryArray], pa.Array],
    result_type: str,
    text: Column,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Like ``map_texts``, but apply a vectorized ``func`` to blocks of about ``max_bytes`` of valid UTF-8 texts."""

    def map_batch(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": texts})], max_bytes)
        return pa.concat_arrays([func(block) for _, block in blocks])

    return F.arrow_udf(map_batch, result_type).asNondeterministic()(
        to_utf8_bytes(F.make_valid_utf8(text))
    )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_releasing_memory(batches):
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // max_bytes
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)
