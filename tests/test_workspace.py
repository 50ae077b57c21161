"""Scratch tables are kept while their job runs and deleted when it ends."""

from pathlib import Path

import pytest

from shelfcast.concurrency import run_concurrently
from shelfcast.sources.files import exists
from shelfcast.sources.workspace import (
    materialize,
    materialize_with_cleanup,
    create_scratch_dir,
    scratch_scope,
)


def test_scratch_scope_cleans_up_own_and_worker_thread_dirs_on_failure(spark):
    unscoped_dir = create_scratch_dir(spark)
    with pytest.raises(InterruptedError), scratch_scope(spark):
        scoped_dirs = [
            create_scratch_dir(spark),
            *run_concurrently(spark, lambda: create_scratch_dir(spark)),
        ]
        with scratch_scope(spark):
            nested_dir = create_scratch_dir(spark)
        assert [exists(spark, path) for path in (*scoped_dirs, nested_dir)] == [
            True,
            True,
            False,
        ]
        raise InterruptedError
    assert [
        exists(spark, path)
        for path in (*scoped_dirs, unscoped_dir, create_scratch_dir(spark))
    ] == [False, False, True, True]


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediate_tables(spark):
    intermediate_files = []

    def build_self_union():
        numbers_df = materialize(spark.range(4))
        intermediate_files.extend(numbers_df.inputFiles())
        return numbers_df.union(numbers_df)

    assert materialize_with_cleanup(spark, build_self_union).count() == 8
    assert intermediate_files and not [
        file for file in intermediate_files if exists(spark, file)
    ]
