"""Tests for idempotency and failure recovery of inserts and upserts."""

import pytest
from pyspark.sql.types import StructType

from shelfcast import InputError
from shelfcast.sources import keyed_table
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.sinks import read_saved_result
from tests.support import day, make_df, written_plans

SCHEMA = "date DATE, name STRING, value INT"
JANUARY = day(0)
FEBRUARY = day(40)
MARCH = day(70)
INITIAL_ROWS = [(JANUARY, "a", 1), (JANUARY, None, 2), (FEBRUARY, "a", 3)]


class SimulatedFailure(Exception):
    pass


def stop(*_):
    raise SimulatedFailure


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path / "table"),
        StructType.fromDDL(SCHEMA),
        ["date", "name"],
        "date",
    )
    assert table.read().collect() == []
    table.replace(make_df(spark, INITIAL_ROWS, SCHEMA))
    return table


def content(table):
    return sorted(map(tuple, table.read().collect()), key=lambda row: row[2])


def test_upsert_does_not_rewrite_unaffected_partitions(spark, table, tmp_path):
    february_files = sorted((tmp_path / "table" / "period=2024-02").iterdir())
    table.upsert(make_df(spark, [(JANUARY, None, 4), (MARCH, "a", 5)], SCHEMA))
    assert content(table) == [
        INITIAL_ROWS[0],
        INITIAL_ROWS[2],
        (JANUARY, None, 4),
        (MARCH, "a", 5),
    ]
    assert sorted((tmp_path / "table" / "period=2024-02").iterdir()) == february_files


def test_upsert_deletes_last_row_in_partition(spark, table):
    table.upsert(
        make_df(spark, [], SCHEMA), outdated=make_df(spark, [INITIAL_ROWS[2]], SCHEMA)
    )
    assert content(table) == INITIAL_ROWS[:2]


def test_insert_skips_existing_keys_and_duplicates(spark, table):
    for _ in range(2):
        table.insert_new(
            make_df(spark, [INITIAL_ROWS[1], (MARCH, "b", 4), (MARCH, "b", 4)], SCHEMA)
        )
    assert content(table) == [*INITIAL_ROWS, (MARCH, "b", 4)]


def test_insert_does_not_commit_orphaned_files_from_failed_insert(spark, table):
    df = make_df(spark, [(MARCH, "b", 4)], SCHEMA)
    df.write.parquet(
        f"{table.path}/_temporary/0/task_202401010000_0001_m_000000/period=2024-03"
    )
    table.insert_new(df)
    assert content(table) == [*INITIAL_ROWS, (MARCH, "b", 4)]


def test_failure_during_staging_leaves_table_unchanged(spark, table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(keyed_table, "write_json", stop)
        table.upsert(make_df(spark, [(JANUARY, "a", 9)], SCHEMA))
    assert content(table) == INITIAL_ROWS


def test_interrupted_commit_is_rejected_by_readers_and_recovered_by_writer(
    spark, table, monkeypatch
):
    original_write_json = keyed_table.write_json

    def write_json_then_fail(*args):
        original_write_json(*args)
        make_df(spark, [], SCHEMA).write.parquet(
            f"{table.path}/period=2024-01", mode="overwrite"
        )
        stop()

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(keyed_table, "write_json", write_json_then_fail)
        table.upsert(make_df(spark, [(JANUARY, "a", 9)], SCHEMA))
    with pytest.raises(InputError):
        read_saved_result(spark, table.path, made_by="the upsert")
    assert content(table) == [*INITIAL_ROWS[1:], (JANUARY, "a", 9)]
    assert read_saved_result(spark, table.path, made_by="the upsert").count() == 3


def test_upsert_batches_outdated_keys_without_shuffling_existing_rows(
    spark, table, monkeypatch
):
    monkeypatch.setattr(keyed_table, "KEYS_PER_STEP", 2)
    rows = [(JANUARY, None, 4), (day(30), "a", 5), (FEBRUARY, "a", 6)]
    with written_plans() as plans:
        table.upsert(make_df(spark, rows, SCHEMA))
    assert content(table) == [INITIAL_ROWS[0], *rows]
    assert ["hashpartitioning" in plan for plan in plans if "LeftAnti" in plan] == [
        False,
        False,
    ]


def test_repeated_upserts_trigger_file_compaction(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "UPSERTS_PER_GATHERING", 2)
    rows = [(day(1), "a", 4), (JANUARY, "a", 5)]
    for row in rows:
        table.upsert(make_df(spark, [row], SCHEMA))
    assert content(table) == [*INITIAL_ROWS[1:], *rows]
    assert len(list((tmp_path / "table" / "period=2024-01").glob("*.parquet"))) == 1


def test_partition_discovery_tasks_are_capped_at_default_parallelism(spark, table):
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    n_months = 40 + sc.defaultParallelism
    table.replace(
        make_df(
            spark, [(day(31 * month), "a", month) for month in range(n_months)], SCHEMA
        )
    )
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        df = table.read()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    assert df.count() == n_months and spark.conf.getAll == original_conf
    (stage_id,) = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("listing")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert tracker.getStageInfo(stage_id).numTasks == sc.defaultParallelism


def test_key_lookup_does_not_shuffle(spark, table):
    lookup_rows = [
        (JANUARY, None, 0),
        (day(1), "a", 0),
        (FEBRUARY, "a", 0),
        (FEBRUARY, "a", 0),
        (None, "a", 0),
    ]
    with written_plans() as plans:
        matched_df = table.read_keys_of(make_df(spark, lookup_rows, SCHEMA))
    assert sorted(matched_df.collect()) == INITIAL_ROWS[1:]
    assert ["hashpartitioning" in plan for plan in plans if "LeftSemi" in plan] == [
        False
    ]
    assert table.read_keys_of(make_df(spark, [], SCHEMA)).isEmpty()
