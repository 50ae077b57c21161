"""Concurrent execution of independent sequences of Spark jobs."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *funcs: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run ``funcs`` in up to ``max_workers`` threads (one each by default) and return their results in order.

    A sequence of short Spark jobs leaves cores idle between jobs, which the other threads can use. Threads
    inherit the caller's job group, tags and scratch scope. If any calls fail, the first failure in argument
    order is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers or len(funcs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(func))
            for func in funcs
        ]
    return [future.result() for future in futures]
