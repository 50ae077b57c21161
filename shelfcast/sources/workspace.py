"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.files import create_temp_dir

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SCRATCH_SCOPE_DIR: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for ``DataFrame.checkpoint``.

    A local session without that setting gets a temporary folder. A cluster without it is refused,
    because no other folder is known to be visible to every executor.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir, _ = create_temp_dir(spark, Path(tempfile.gettempdir()).as_uri())
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that lasts until its ``scratch_scope`` or the application ends."""
    scratch_dir, _ = create_temp_dir(
        spark, _SCRATCH_SCOPE_DIR.get() or ensure_checkpoint_dir(spark)
    )
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created inside the block. They must not be read afterwards."""
    scope_dir, cleanup = create_temp_dir(spark, ensure_checkpoint_dir(spark))
    token = _SCRATCH_SCOPE_DIR.set(scope_dir)
    try:
        yield
    finally:
        _SCRATCH_SCOPE_DIR.reset(token)
        cleanup()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage, enables column pruning downstream, and gives Spark accurate size statistics.
    """
    return _write_and_read_back(create_scratch_dir(rows.sparkSession), rows)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate scratch tables that it created."""
    scratch_dir = create_scratch_dir(spark)
    with scratch_scope(spark):
        return _write_and_read_back(scratch_dir, compute())


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the actions inside the block and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read_back(scratch_dir: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(f"{scratch_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
