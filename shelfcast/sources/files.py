"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Write option that forces a _SUCCESS marker, even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = threading.Lock()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def has_success_marker(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def write_success_marker(spark: SparkSession, directory: str) -> None:
    """Write the ``_SUCCESS`` marker, which Spark omits after a dynamic partition overwrite."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{directory}/_SUCCESS")
    fs.createNewFile(hadoop_path)


def has_entry_with_suffix(spark: SparkSession, directory: str, suffix: str) -> bool:
    """Return whether any direct child of ``directory`` has a name ending in ``suffix``."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return any(
        entry.getPath().getName().endswith(suffix)
        for entry in fs.listStatus(hadoop_path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned Parquet table with one listing task per core instead of Spark's one per directory."""
    with _LISTING_LOCK:
        if spark.conf.get(_LISTING_PARALLELISM_KEY, None):
            return spark.read.schema(schema).parquet(path)
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
        try:
            return spark.read.schema(schema).parquet(path)
        finally:
            spark.conf.unset(_LISTING_PARALLELISM_KEY)


def hash_file_metadata(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Hash the paths, sizes and modification times of all files under ``paths`` without reading their content."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def list_hidden_files(spark: SparkSession, directory: str) -> list[str]:
    """List the entries under ``directory`` that Spark skips for their ``_`` or ``.`` prefix, except empty files."""
    fs, parent_glob = _get_fs_and_path(spark, directory)
    hidden_paths = []
    while fs.globStatus(parent_glob.suffix("/*")):
        entries = fs.globStatus(parent_glob.suffix("/[_.]*"))
        hidden_paths += [
            entry.getPath().toString()
            for entry in entries
            if entry.isDirectory() or entry.getLen()
        ]
        parent_glob = parent_glob.suffix("/*")
    return sorted(hidden_paths)


def create_temp_dir(spark: SparkSession, parent: str) -> tuple[str, Callable[[], None]]:
    """Create a uniquely named directory in ``parent`` that is deleted when the application exits.

    Returns:
        The directory path and a cleanup function that deletes it early.
    """
    path = f"{parent.rstrip('/')}/shelfcast-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return path, cleanup


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, such as a record of a job's progress."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a JSON file, returning ``None`` if it is missing or was truncated by an interrupted write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
