"""SparkSession setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share their initial steps, so keep the generated code cached across jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let window functions reuse a bucketed table's sort order instead of sorting again.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Keep Arrow batches small: each batch sent to a Python worker has several copies outside the JVM heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Recording the Python call site of every expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Resource sizing and the shared directory come from the cluster configuration."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
